from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scenelake.llm import queries
from scenelake.llm.decontamination import (
    SHARD_BYTES,
    drop_contaminated,
    find_contamination,
)
from scenelake.llm.wu_manber import WuManber
from tests.llm import brute_force
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
    read_sample_column,
    with_clashing_columns,
    words,
)
from tests.support import find_exchanges, physical_plan

BENCHMARK_WORDS = words(30, seed=1)
BENCHMARK_ITEMS = [
    (10, " ".join(BENCHMARK_WORDS)),
    (9, " ".join(BENCHMARK_WORDS[5:20])),
    (9, " ".join(BENCHMARK_WORDS[5:20])),
    (3, "Short, ITEM!"),
    (None, "nobody owns these words"),
    (4, None),
    (5, "?!"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


@settings(deadline=None)
@given(
    st.integers(1, 7),
    st.lists(st.integers(0, 2), min_size=7),
    st.lists(st.integers(0, 3), max_size=400),
)
def test_wu_manber_matches_brute_force(length, source, text):
    patterns = sorted(
        {tuple(source[i : i + length]) for i in range(len(source) - length + 1)}
    )
    starts, pattern_ids = WuManber(np.array(patterns)).search(np.array(text, np.int64))
    windows = enumerate(tuple(text[i : i + length]) for i in range(len(text)))
    assert list(zip(starts, pattern_ids)) == [
        (i, patterns.index(window)) for i, window in windows if window in patterns
    ]


def test_most_shift_table_entries_have_maximum_shift():
    matcher = WuManber(np.random.default_rng(0).integers(5000, size=(200, 10)))
    assert matcher.shifts.max() == 8 and np.mean(matcher.shifts == 8) > 0.9


@pytest.mark.parametrize(
    "shard_bytes", [SHARD_BYTES, 150], ids=["one shard", "several shards"]
)
def test_hits_match_brute_force(spark, shard_bytes):
    texts = [
        f"{generate_text(20, 2)} {'-'.join(BENCHMARK_WORDS[3:16]).upper().replace('É', 'é')} {generate_text(20, 3)}",
        " ".join(BENCHMARK_WORDS[:9]),
        " ".join(BENCHMARK_WORDS[9:]),
        "a short item, and a short item again; nobody owns these words",
        f"{LONG_TEXT} {' '.join(BENCHMARK_WORDS[-10:])}",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_clashing_columns(documents(spark, texts))
    hits_df = find_contamination(
        docs, with_clashing_columns(benchmark(spark)), shard_bytes=shard_bytes
    )
    expected = brute_force.benchmark_hits(texts, BENCHMARK_ITEMS)
    assert collect_sorted_by_id(hits_df, "n_words", "hit_words", "item_ids") == expected
    assert [item_ids for _, _, item_ids in expected[:5]] == [
        ["10", "9"],
        [],
        ["10", "9"],
        ["3"],
        ["10"],
    ]


@pytest.mark.parametrize(
    "shard_bytes", [SHARD_BYTES, 150], ids=["one shard", "several shards"]
)
def test_drop_contaminated_preserves_clean_rows_duplicates_and_columns(
    spark, shard_bytes
):
    texts = [
        "clean",
        "clean",
        None,
        "",
        " ".join(BENCHMARK_WORDS),
        "short item",
        "clean",
    ]
    ids = [1, 1, 2, None, None, 1, None]
    docs = with_clashing_columns(documents(spark, texts, ids))
    clean_df = drop_contaminated(docs, benchmark(spark), shard_bytes=shard_bytes)
    assert clean_df.columns == docs.columns
    assert sorted(clean_df.collect(), key=repr) == sorted(
        (docs.collect()[i] for i in (0, 1, 2, 3, 6)), key=repr
    )


def test_empty_tables_produce_no_hits(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    assert find_contamination(
        documents(spark, ["two words"]), benchmark(spark, [])
    ).collect() == [(0, 2, [], [])]


def test_corpus_is_searched_once_without_shuffle(spark):
    plan = physical_plan(
        drop_contaminated(documents(spark, ["text"]), benchmark(spark))
    )
    assert not find_exchanges(plan) and plan.count(") ArrowEvalPython") == 1


def test_report_matches_brute_force_on_sample_tables(spark, sample_dir):
    items = list(
        zip(
            *(
                read_sample_column(sample_dir, "benchmark", name, "item_id")
                for name in ("item_id", "text")
            )
        )
    )
    expected = [
        (
            count,
            len(hits),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            bool(hits),
        )
        for count, hits, ids in brute_force.benchmark_hits(
            read_sample_column(sample_dir, "documents", "text"), items
        )
    ]
    report = queries.benchmark_contamination(spark, sample_dir)
    assert (
        collect_sorted_by_id(
            report, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
        )
        == expected
    )
    assert any(contaminated for *_, contaminated in expected)
