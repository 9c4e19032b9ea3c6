from random import Random

import pytest

from scenelake.llm import queries
from scenelake.llm.repetition import RepetitionRules, evaluate_repetition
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
from tests.support import find_exchanges, physical_plan

NGRAM_SIZES = tuple(RepetitionRules().max_ngram_shares)


def assert_metrics_match_brute_force(result_df, texts):
    expected = [
        brute_force.compute_repetition_metrics(text, NGRAM_SIZES) for text in texts
    ]
    assert collect_sorted_by_id(result_df, *expected[0]) == [
        pytest.approx(tuple(row.values())) for row in expected
    ]


def test_metrics_match_brute_force(spark):
    rng, fragments = Random(1), [
        "a ",
        "b ",
        "é#\t",
        "longer-than-eight-bytes ",
        "\n",
        "\r\n",
        "<|>\x0b",
        "\u2003",
    ]
    texts = [
        *("".join(rng.choices(fragments, k=size)) for size in range(80)),
        *EDGE_CASE_TEXTS,
        f"{LONG_TEXT}\nx y z\nx y z",
    ]
    assert_metrics_match_brute_force(
        evaluate_repetition(with_clashing_columns(documents(spark, texts))), texts
    )


def test_rules_at_threshold_boundaries(spark):
    line = generate_text(2, seed=1)
    phrase = generate_text(25, seed=2)
    cases = {
        generate_text(49, seed=3): (True, False),
        generate_text(50, seed=3): (False, True),
        f"{phrase} {generate_text(49, seed=4)} {phrase}": (True, False),
        f"{phrase} {generate_text(50, seed=4)} {phrase}": (False, False),
        f"{phrase} {generate_text(400, seed=4)} {phrase}": (False, True),
        "\n".join(f"{line}\n{generate_text(1, seed)}" for seed in range(10, 60)): (
            False,
            False,
        ),
        None: (True, False),
    }
    result_df = evaluate_repetition(documents(spark, cases))
    assert collect_sorted_by_id(result_df, "base_failed", "kept") == list(
        cases.values()
    )
    assert collect_sorted_by_id(result_df, "broken_rules")[5] == [
        "dup_line_share",
        "dup_2gram_share",
    ]


def test_evaluates_rows_independently_without_shuffle(spark):
    result_df = evaluate_repetition(
        documents(spark, [generate_text(60, seed=1)] * 3, ids=[1, 1, None])
    )
    assert collect_sorted_by_id(result_df, "doc_id", "n_repeat_words", "kept") == [
        (1, 0, True),
        (1, 0, True),
        (None, 0, True),
    ]
    assert not find_exchanges(physical_plan(result_df))
    assert evaluate_repetition(documents(spark, [])).collect() == []


def test_sample_report_matches_brute_force_and_keeps_high_quality_documents(
    spark, sample_dir
):
    report_df = queries.repetition_rules(spark, sample_dir)
    assert_metrics_match_brute_force(
        report_df, read_sample_column(sample_dir, "documents", "text")
    )
    high_quality_df = report_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    ).where("quality = 1 AND n_words >= 50")
    assert high_quality_df.where("kept").count() >= 0.99 * high_quality_df.count() > 0
