from dataclasses import replace
from random import Random

import pytest

from scenelake.llm import cluster_links, queries
from scenelake.llm.chosen_path import PathPlan
from scenelake.llm.near_duplicates import (
    JoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    collect_sorted_by_id,
    generate_text,
    read_sample_column,
    with_clashing_columns,
    words,
)

SMALL_JOIN_SETTINGS = JoinSettings(bucket_sets=8, block_sets=6)


def assert_clusters_match_brute_force(docs, texts, settings=JoinSettings()):
    expected = brute_force.find_similarity_clusters(
        texts, settings.shingle_words, settings.threshold
    )
    assert (
        collect_sorted_by_id(
            cluster_near_duplicates(docs, settings), "class_id", "n_links"
        )
        == expected
    )
    return expected


def test_clustering_is_transitive_with_inclusive_threshold_and_handles_edge_cases(
    spark,
):
    base = words(54, seed=1)
    at_threshold = [" ".join(base), " ".join(base[:44]).upper(), " ".join(base[11:])]
    chain = [
        " ".join(words(200, seed=2)[offset : offset + 100])
        for offset in range(0, 100, 10)
    ]
    texts = [
        *at_threshold,
        *chain,
        LONG_TEXT,
        replace_words(LONG_TEXT, 2000, seed=3),
        *EDGE_CASE_TEXTS,
    ]
    expected = assert_clusters_match_brute_force(
        with_clashing_columns(documents(spark, texts)), texts
    )
    assert expected[:3] == [(0, 1), (0, 1), (2, 0)] and {
        class_id for class_id, _ in expected[3:13]
    } == {3}


def test_finds_all_links_under_skew_from_duplicates_and_boilerplate(spark, as_if_large):
    original = generate_text(150, seed=1)
    boilerplate = generate_text(60, seed=2)
    texts = [original] * 40 + [
        replace_words(original, 1 + seed % 4, seed) for seed in range(100, 160)
    ]
    texts += [f"{boilerplate} {generate_text(40, 200 + n // 2)} {n}" for n in range(80)]
    Random(0).shuffle(texts)
    assert_clusters_match_brute_force(
        documents(spark, texts), texts, SMALL_JOIN_SETTINGS
    )


def test_counts_links_in_large_near_identical_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    def assert_no_tiles(tiles, key, compute, schema):
        assert tiles.isEmpty()
        return spark.createDataFrame([], schema)

    monkeypatch.setattr(cluster_links, "map_groups", assert_no_tiles)
    original = generate_text(200, seed=1)
    clusters = cluster_near_duplicates(
        documents(spark, [replace_words(original, 1, seed) for seed in range(10, 3010)])
    )
    assert collect_sorted_by_id(clusters, "class_id", "n_links") == [(0, 2999)] * 3000


@pytest.mark.parametrize("recall", [0.5, 0.9999])
def test_meets_target_recall_for_pairs_at_threshold(spark, recall):
    texts = [
        " ".join(words(54, seed)[:length])
        for seed in range(1000)
        for length in (54, 44)
    ]
    linked_count = (
        cluster_near_duplicates(documents(spark, texts), JoinSettings(recall=recall))
        .where("n_links = 1")
        .count()
    )
    assert linked_count >= recall * len(texts)


def test_higher_recall_and_deeper_paths_require_more_runs():
    plan = PathPlan(threshold=0.8, recall=0.99, bucket_sets=10)
    assert 0 < plan.more_runs([], 3) < replace(plan, recall=0.9999).more_runs([], 3)
    assert (
        plan.more_runs([3] * plan.more_runs([], 3), 3)
        == 0
        < plan.more_runs([9] * plan.more_runs([], 3), 9)
    )


def test_custom_shingle_size_and_threshold(spark):
    texts = [
        replace_words(generate_text(40, seed % 5), seed % 13, seed)
        for seed in range(10, 70)
    ]
    assert_clusters_match_brute_force(
        documents(spark, texts), texts, JoinSettings(2, 0.5, block_sets=6)
    )


def test_keeps_one_row_per_cluster_with_duplicate_rows_and_null_ids(spark):
    first, second, third = (generate_text(100, seed) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (7, replace_words(first, 1, 9)),
        (None, first),
        (None, second),
        (None, second),
        (5, third),
    ]
    ids, texts = zip(*rows, (8, None), (9, ""), (None, None))
    docs = with_clashing_columns(documents(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(deduplicated_df.collect(), key=repr) == sorted(
        (docs.collect()[i] for i in (0, 4, 6, 7, 8, 9)), key=repr
    )


def test_empty_table_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_tables(spark, sample_dir):
    expected = brute_force.find_similarity_clusters(
        read_sample_column(sample_dir, "documents", "text")
    )
    assert (
        collect_sorted_by_id(
            queries.near_duplicate_classes(spark, sample_dir), "class_id", "n_links"
        )
        == expected
    )
