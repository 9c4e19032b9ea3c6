"""Tests that skew-aware operators match plain joins and windows and distribute hot keys across partitions."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scenelake.operators import joins, skew, windows
from scenelake.operators.catalogue import find_duplicate_groups
from scenelake.operators.components import find_connected_components
from scenelake.schemas import Table
from scenelake.session import session_settings
from scenelake.sources.literals import create_local_df
from tests.support import assert_same_rows, find_exchanges, physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, of which 50% share one hot key and 10% have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 10 != 1, F.col("id") % 700)
    return spark.range(3000).select(
        "id", key.alias("key"), F.pmod(F.hash("id"), F.lit(50)).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(0, 700, 3).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    assert_same_rows(
        skew.salted_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_salting_distributes_hot_key_across_partitions(spark, skewed):
    joined = skew.salted_join(
        skewed,
        spark.range(700).select(F.col("id").alias("key"), F.hex("id").alias("name")),
        ["key"],
    )
    partition_sizes = (
        joined.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 1000


def test_hot_keys_are_detected_by_sampling(spark):
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    )
    with session_settings(spark, {skew.HOT_KEY_ROWS_CONF: "20000"}):
        assert skew.find_hot_keys(df, ["key"]).table.count() == 1
        assert not skew.find_hot_keys(df.where("key >= 0"), ["key"])


@pytest.mark.parametrize(
    "hot_keys", [1_500, 40_000], ids=["a row per key", "keys share slots"]
)
def test_all_hot_keys_are_salted_regardless_of_cardinality(spark, hot_keys):
    df = spark.range(10 * hot_keys).withColumn("key", F.col("id") % hot_keys)
    detected = skew.find_hot_keys(df, ["key"])
    salt_counts = (
        detected.with_salt(df, ["key"], "salt")
        .groupBy("key")
        .agg(F.count_distinct("salt").alias("salts"))
    )
    assert salt_counts.where("salts > 1").count() == hot_keys
    assert detected.table.count() <= 1 << 14
    assert (
        skew.salted_join(
            df, spark.range(hot_keys).toDF("key"), ["key"], "inner", detected
        ).count()
        == 10 * hot_keys
    )


def test_salt_bucket_count_scales_with_key_frequency(spark):
    df = spark.range(106).select(
        F.when(F.col("id") < 100, 1)
        .when(F.col("id") < 105, 2)
        .otherwise(3)
        .alias("key")
    )
    bucket_counts = dict(
        skew.find_hot_keys(df, ["key"])
        .with_ways(df, ["key"], "ways")
        .distinct()
        .collect()
    )
    assert bucket_counts[1] > bucket_counts[2] > bucket_counts[3] == 1


@pytest.mark.parametrize(("limit", "is_broadcast"), [(200_000, True), (50_000, False)])
def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, limit, is_broadcast
):
    lookup_df = spark.range(100).withColumn("text", F.repeat(F.lit("x"), 1000))
    with session_settings(spark, {skew.BROADCAST_BYTES_CONF: str(limit)}):
        joined = spark.range(1000).join(joins.broadcast_if_small(lookup_df), "id")
    assert ("BroadcastHashJoin" in physical_plan(joined)) == is_broadcast


def test_size_estimate_includes_struct_fields_and_arrays_are_never_broadcast(spark):
    text = F.repeat(F.lit("x"), 1000)
    batch = joins.Batch.of(
        spark.range(100).withColumns({"nested": F.struct(text), "list": F.array("id")})
    )
    with session_settings(spark, {skew.BROADCAST_BYTES_CONF: "50000"}):
        assert [batch.select(name).is_small for name in ("id", "nested", "list")] == [
            True,
            False,
            False,
        ]


@pytest.mark.parametrize(
    ("limit", "most_rows"),
    [(100_000, 2_001), (10_000, 2_200), (3_000, 9_000), (1_000, 40_001)],
    ids=["hashes", "Bloom filter", "overfilled Bloom filter", "no filter"],
)
def test_prefilter_keeps_all_matching_rows_without_shuffling_table(
    spark, limit, most_rows
):
    table = spark.range(40_001).select(
        F.nullif("id", F.lit(0)).alias("key"), F.hex("id").alias("payload")
    )
    batch = joins.Batch.of(
        spark.range(0, 40_001, 20).select(
            F.nullif("id", F.lit(0)).cast("int").alias("key")
        )
    )
    with session_settings(spark, {skew.BROADCAST_BYTES_CONF: str(limit)}):
        prefiltered = batch.narrow(table, ["key"])
    keys = [key for key, _ in prefiltered.collect()]
    assert {None, *range(20, 40_001, 20)} <= set(keys) and len(set(keys)) == len(
        keys
    ) <= most_rows
    assert not any(
        "payload#" in exchange
        for exchange in find_exchanges(physical_plan(prefiltered))
    )


@pytest.mark.parametrize(
    ("count", "is_joined"), [(0, False), (100, False), (101, True)]
)
def test_filter_by_values_switches_to_join_above_threshold(
    spark, skewed, count, is_joined
):
    filtered = joins.filter_by_values(skewed, "key", spark.range(count))
    assert_same_rows(filtered, skewed.where(F.col("key") < count))
    assert ("Join" in physical_plan(filtered)) == is_joined


def test_overlapping_title_and_checksum_duplicates_form_one_group(spark):
    row_id = F.col("id")
    products = spark.range(3000).select(
        F.format_string("u%04d", row_id).alias("uuid"),
        F.when(row_id.between(1000, 1999), "one title")
        .otherwise(F.hex(row_id))
        .alias("title"),
        F.md5(F.when(row_id >= 1999, "one file").otherwise(F.hex(row_id))).alias(
            "checksum"
        ),
    )
    assert sorted(find_duplicate_groups(products).collect()) == [
        (f"u{n}", "u1000", 2000) for n in range(1000, 3000)
    ]


def test_sequence_has_no_gaps_across_partitions(skewed):
    numbered, count = windows.with_sequence(
        skewed.orderBy(F.desc("id")), "n", first=2**40
    )
    assert count == 3000
    assert all(row["n"] == 2**40 + 2999 - row["id"] for row in numbered.collect())
    assert windows.with_sequence(skewed.where("id < 0"), "n")[1] == 0


def test_rank_matches_row_number_window(skewed):
    order = [F.desc("value"), "id"]
    window = Window.partitionBy("key")
    expected = skewed.withColumns(
        {
            "n": F.row_number().over(window.orderBy(*order)),
            "size": F.count("*").over(window),
        }
    )
    assert_same_rows(
        windows.with_rank(skewed, ["key"], order, "n", size="size"), expected
    )
    assert_same_rows(
        windows.first_per_group(skewed, ["key"], order, 900, "n"),
        expected.where("n <= 900").drop("size"),
    )


@pytest.mark.parametrize("limit", [0, 1 << 20], ids=["salted", "broadcast"])
def test_group_values_match_window_aggregates(spark, skewed, limit):
    aggregates = {"least": F.min("id"), "size": F.count("*")}
    keys = ["key", "value"]
    expected = skewed.withColumns(
        {name: expr.over(Window.partitionBy(keys)) for name, expr in aggregates.items()}
    )
    with session_settings(spark, {skew.BROADCAST_BYTES_CONF: str(limit)}):
        assert_same_rows(windows.with_group_values(skewed, keys, aggregates), expected)


def test_max_of_preceding_rows_propagates_across_partitions(skewed):
    sparse_value = F.when(F.col("id") % 1000 == 10, F.col("value"))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.withColumn("seen", F.max(sparse_value).over(preceding_window))
    actual = windows.with_earlier_max(skewed, ["key"], ["id"], {"seen": sparse_value})
    assert_same_rows(actual, expected)
    assert max(map(len, actual.rdd.glom().collect())) < 1000


def test_connected_components_of_long_chains_stars_and_random_edges(spark):
    rng = Random(3)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((n, n + 1) for n in range(200, 300)),
        *((450, n) for n in range(400, 500)),
    ]
    edges += [
        (rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(120)
    ] + [(900, 900)]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    edges_df = create_local_df(
        spark,
        Table.of("links", a="bigint", b="bigint"),
        ({"a": a, "b": b} for a, b in edges),
    )
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        sorted(find_connected_components(edges_df).select("node", "root").collect())
        == expected
    )
    assert find_connected_components(edges_df.limit(0)).isEmpty()
