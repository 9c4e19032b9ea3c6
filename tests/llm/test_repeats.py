from collections import defaultdict
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scenelake.llm import queries
from scenelake.llm.arrays import TextBlock
from scenelake.llm.minimizers import find_passages
from scenelake.llm.repeats import (
    SECTION_PASSAGES,
    _find_occurrences,
    _RepeatSearch,
    remove_repeats,
    find_repeat_groups,
)
from scenelake.llm.suffix_array import find_maximal_repeats
from tests.llm import brute_force
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
    read_sample_column,
    with_clashing_columns,
)

SMALL_ALPHABET_TEXTS = st.lists(st.text("ab", max_size=24), min_size=1, max_size=4)


def collect_removed_and_kept(df):
    return [
        ([tuple(span) for span in spans], bytes(kept))
        for spans, kept in collect_sorted_by_id(df, "removed", "kept")
    ]


@settings(deadline=None)
@given(SMALL_ALPHABET_TEXTS, st.integers(1, 4))
def test_find_maximal_repeats_matches_brute_force(texts, min_length):
    texts = [text.encode() for text in texts]
    suffixes = [
        (doc_id, offset)
        for doc_id, text in enumerate(texts)
        for offset in range(len(text))
    ]
    actual = [
        (texts[occurrences[0][0]][occurrences[0][1] :][:length], set(occurrences))
        for length, occurrences in find_maximal_repeats(texts, suffixes, min_length)
    ]
    assert sorted(actual) == sorted(
        brute_force.maximal_repeats(texts, min_length).items()
    )


@settings(deadline=None)
@given(SMALL_ALPHABET_TEXTS, st.integers(1, 12))
def test_passages_cover_each_window_once_and_equal_windows_share_minimizer(
    texts, width
):
    minimizers, positions = defaultdict(set), []
    for row, start, end, key, anchor in zip(
        *find_passages(TextBlock.of(pa.array(texts)), width)
    ):
        for offset in range(start, end - width + 1):
            positions.append((row, offset))
            minimizers[texts[row][offset : offset + width]].add(
                (key, start + anchor - offset)
            )
    assert positions == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - width + 1)
    ]
    assert all(len(window_minimizers) == 1 for window_minimizers in minimizers.values())


def test_remove_repeats_matches_brute_force_on_edge_cases_and_long_texts(spark):
    shared = generate_text(150, seed=1)
    ascii_text = generate_text(300, seed=2).replace("é", "e")
    texts = [
        f"{generate_text(90, 3)} {shared} {generate_text(90, 4)}",
        f"é{shared}é{generate_text(20, 5)}è{shared[:600]}",
        f"<{ascii_text[:400]}>{ascii_text[500:899]}>",
        f"({ascii_text[:400]}){ascii_text[500:899]})",
        ascii_text[1000:1300],
        ascii_text[1300:1600],
        ascii_text[1000:1600],
        f"{LONG_TEXT} {shared[200:]}",
        *EDGE_CASE_TEXTS,
    ]
    expected = brute_force.without_repeats(texts, 400)
    assert (
        collect_removed_and_kept(
            remove_repeats(with_clashing_columns(documents(spark, texts)))
        )
        == expected
    )
    assert [spans for spans, _ in expected[2:7]] == [[(1, 401)], [(1, 401)], [], [], []]


@pytest.mark.parametrize(
    "section_passages",
    [SECTION_PASSAGES, 2],
    ids=["whole sections", "divided sections"],
)
def test_remove_repeats_matches_brute_force_when_most_documents_share_a_line(
    spark, as_if_large, section_passages
):
    rng = Random(5)
    boilerplate = "all rights are reserved here"
    texts = [
        "".join(rng.choices(["a", "b", "ab", boilerplate], k=12)) for _ in range(60)
    ]
    result_df = remove_repeats(documents(spark, texts), 40, section_passages)
    assert collect_removed_and_kept(result_df) == brute_force.without_repeats(texts, 40)


@pytest.mark.parametrize(
    "section_passages",
    [SECTION_PASSAGES, 8],
    ids=["whole sections", "divided sections"],
)
def test_near_duplicates_produce_at_most_one_range_per_passage(spark, section_passages):
    original = "".join(Random(9).choices("abcdefgh", k=160))
    texts = [
        f"{original[:offset]}#{original[offset + 1 :]}"
        for offset in range(len(original))
    ]
    passages = find_passages(TextBlock.of(pa.array(texts)), 40)
    docs_df = documents(spark, texts)
    assert _find_occurrences(
        docs_df, _RepeatSearch(40, section_passages, nested=False)
    ).count() <= len(passages.rows)
    assert collect_removed_and_kept(
        remove_repeats(docs_df, 40, section_passages)
    ) == brute_force.without_repeats(texts, 40)


def collect_word_runs(df):
    return [
        [tuple(run) for run in runs]
        for runs in collect_sorted_by_id(df, "repeated_words")
    ]


def test_repeated_words_match_brute_force_and_do_not_affect_removal(spark):
    at_threshold = generate_text(51, seed=1)
    below_threshold = generate_text(50, seed=2)
    halves = (generate_text(30, seed=3), generate_text(30, seed=4))
    texts = [
        f"A {at_threshold} B {below_threshold} C",
        f"D {below_threshold} E\n" + at_threshold.replace(" ", " \t\n"),
        *halves,
        " ".join(halves),
        f"{LONG_TEXT} {at_threshold}",
        *EDGE_CASE_TEXTS,
    ]
    result_df = remove_repeats(
        with_clashing_columns(documents(spark, texts)), min_words=51
    )
    expected = brute_force.repeated_words(texts, 51)
    assert collect_word_runs(result_df) == expected
    assert expected[:6] == [[(1, 52)], [(52, 103)], [], [], [], [(200_000, 200_051)]]
    assert collect_removed_and_kept(result_df) == brute_force.without_repeats(
        texts, 400
    )


def test_repeated_words_match_brute_force_when_most_documents_share_a_line(
    spark, as_if_large
):
    rng = Random(5)
    boilerplate = "all rights are reserved here"
    texts = [
        " ".join(rng.choices(["a", "b", "ab", boilerplate], k=12)) for _ in range(60)
    ]
    result_df = remove_repeats(documents(spark, texts), section_passages=2, min_words=8)
    assert collect_word_runs(result_df) == brute_force.repeated_words(texts, 8)


def collect_repeat_groups(spark, texts, min_length):
    """Map the bytes of each reported repeat to its set of ``(doc_id, start)`` occurrences."""
    groups = defaultdict(set)
    for group_id, length, doc_id, start in find_repeat_groups(
        documents(spark, texts), min_length
    ).collect():
        groups[group_id, texts[doc_id].encode()[start : start + length]].add(
            (doc_id, start)
        )
    assert (
        len({group_id for group_id, _ in groups})
        == len({substring for _, substring in groups})
        == len(groups)
    )
    return {substring: occurrences for (_, substring), occurrences in groups.items()}


def test_repeat_groups_match_brute_force_maximal_repeats(spark, as_if_large):
    short = generate_text(8, seed=6)
    long = generate_text(50, seed=7)
    texts = [
        f"1{short}2",
        f"3{short}4{long}",
        f"5{short}6 7{short}8",
        f"9{long}!",
        long,
        "unrelated",
    ]
    groups = collect_repeat_groups(spark, texts, 40)
    assert groups == brute_force.maximal_repeats([text.encode() for text in texts], 40)
    assert [len(groups[substring.encode()]) for substring in (short, long)] == [4, 3]


def test_more_frequent_nested_repeat_and_remainder_form_separate_groups(spark):
    common = generate_text(20, seed=6)
    rare = generate_text(20, seed=7)
    groups = collect_repeat_groups(
        spark, [f"1{common}{rare}2", f"3{common}{rare}4", f"5{common}6"], 40
    )
    assert groups.pop(common.encode()) == {(0, 1), (1, 1), (2, 1)}
    [(remainder, occurrences)] = groups.items()
    assert remainder.endswith(rare.encode()) and sorted(
        doc_id for doc_id, _ in occurrences
    ) == [0, 1]


def test_overlapping_repeat_groups_list_all_occurrences_and_cover_removed_spans(spark):
    rng = Random(8)
    texts = [
        "".join(rng.choices(["a", "b", "abab", "a long line"], k=20)) for _ in range(8)
    ]
    covered = set()
    for substring, occurrences in collect_repeat_groups(spark, texts, 12).items():
        starts = (
            (doc_id, offset)
            for doc_id, text in enumerate(texts)
            for offset in range(len(text))
        )
        assert occurrences == {
            (doc_id, offset)
            for doc_id, offset in starts
            if texts[doc_id].encode().startswith(substring, offset)
        }
        covered |= {
            (doc_id, offset + i)
            for doc_id, offset in occurrences
            for i in range(len(substring))
        }
    removed = enumerate(spans for spans, _ in brute_force.without_repeats(texts, 12))
    assert covered == {
        (doc_id, offset)
        for doc_id, spans in removed
        for span in spans
        for offset in range(*span)
    }


def test_removes_repeats_across_duplicate_rows_and_null_ids(spark):
    first = generate_text(100, seed=7)
    second = generate_text(100, seed=8)
    docs_df = documents(
        spark,
        [first, first, second, second, generate_text(100, seed=9)],
        ids=[1, 1, None, None, None],
    )
    assert sorted(
        len(row["kept"]) > 0 for row in remove_repeats(docs_df).collect()
    ) == [False] * 4 + [True]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_tables(spark, sample_dir):
    texts = read_sample_column(sample_dir, "documents", "text")
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept),
            len(spans),
            sha256(kept).hexdigest(),
        )
        for text, (spans, kept) in zip(texts, brute_force.without_repeats(texts, 400))
    ]
    report_df = queries.repeated_substrings(spark, sample_dir)
    assert (
        collect_sorted_by_id(
            report_df, "n_bytes", "n_removed", "n_spans", "kept_sha256"
        )
        == expected
    )


def test_report_counts_repeats_over_fifty_words_that_are_too_short_to_remove(
    spark, tmp_path
):
    shared, duplicate = (" ".join(f"{letter}{i}" for i in range(51)) for letter in "sc")
    texts = [
        f"{generate_text(80, 1)} {shared}",
        f"{shared} {generate_text(80, 2)}",
        generate_text(200, 3),
        duplicate,
        duplicate,
        None,
    ]
    documents(spark, texts, ids=[None, 1, 1, 2, 2, None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = queries.repeated_substrings(spark, str(tmp_path)).select(
        "kept_sha256", "n_removed", "n_repeated_words"
    )
    digests = [sha256((text or "").encode()).hexdigest() for text in texts]
    assert sorted(map(tuple, report_df.collect())) == sorted(
        zip(digests, [0] * 6, [51, 51, 0, 51, 51, 0])
    )
