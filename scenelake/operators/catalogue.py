"""Queries over the hub's product catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.functions.links import product_links
from scenelake.functions.tile_filter import (
    DEFAULT_TILE_FILTER,
    TileFilter,
    first_failing_item,
    matches_tile_filter,
)
from scenelake.functions.times import day_of, search_days
from scenelake.functions.titles import standard_parts, tile_of
from scenelake.operators.components import find_connected_components
from scenelake.operators.joins import Batch
from scenelake.operators.skew import find_hot_keys, salted_join
from scenelake.operators.windows import with_group_values, with_rank
from scenelake.schemas import STORED_STATUSES, RETRYABLE_STATUSES
from scenelake.settings import PAGE_SIZE, Collection


def in_collection(collection: Collection) -> Column:
    """Return a predicate for products that match the collection's platform and processing level."""
    return (F.col("platform_name") == collection.platform) & (
        F.col("processing_level") == collection.level
    )


def filter_eligible_products(
    products: DataFrame,
    collection: Collection = Collection(),
    tile_filter: TileFilter = DEFAULT_TILE_FILTER,
) -> DataFrame:
    """Return the products in ``collection`` that pass the tile filter."""
    return products.where(
        in_collection(collection) & matches_tile_filter(F.col("title"), tile_filter)
    )


def products_to_offers(
    products: DataFrame, tile_filter: TileFilter, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert products that have an ingestion time and pass the tile filter to offers for their first search day."""
    ingested_at = F.col("ingested_at")
    eligible = products.where(
        ingested_at.isNotNull() & matches_tile_filter(F.col("title"), tile_filter)
    )
    return eligible.select(
        "uuid",
        search_days(ingested_at)[0].alias("query_day"),
        "title",
        ingested_at.alias("ingestion_date"),
        *keep,
    )


def build_daily_search_results(
    products: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Build paginated daily search results in feed order. Products ingested at midnight appear in both days."""
    results = products.select(
        F.explode(search_days(F.col("ingested_at"))).alias("search_day"),
        "uuid",
        "ingested_at",
    )
    ranked = with_rank(
        results, ["search_day"], ["ingested_at", "uuid"], "rank", size="total_results"
    )
    index = F.col("rank") - 1
    return ranked.select(
        *results.columns,
        index.alias("result_index"),
        (index - index % page_size).alias("page_start"),
        "total_results",
    )


def evaluate_tile_filter(
    products: DataFrame, filter_items: Sequence[str] = DEFAULT_TILE_FILTER
) -> DataFrame:
    """Report whether each product passes the tile filter and, if not, the first filter item that rejects it."""
    title = F.col("title")
    dropped_by = F.when(~F.col("kept"), first_failing_item(title, filter_items)).alias(
        "dropped_by"
    )
    return products.withColumn("kept", matches_tile_filter(title, filter_items)).select(
        "uuid", "kept", dropped_by
    )


def parse_titles(products: DataFrame) -> DataFrame:
    """Parse the tile ID and its components from each title, plus the remaining fields for standard titles."""
    title, tile = F.col("title"), F.col("tile")
    return products.select(
        "uuid", tile_of(title).alias("tile"), standard_parts(title).alias("parts")
    ).select(
        "uuid",
        "tile",
        tile.substr(1, 2).cast("int").alias("tile_zone"),
        tile.substr(3, 1).alias("band"),
        tile.substr(4, 2).alias("square"),
        *(
            f"parts.{name}"
            for name in (
                "satellite",
                "level_code",
                "sensed_at",
                "baseline",
                "orbit",
                "produced_at",
            )
        ),
    )


def build_manifest(
    products: DataFrame, granules: DataFrame, base_url: str
) -> DataFrame:
    """List the products missing from the granule table, with their download and checksum URLs."""
    new_products = products.join(granules, "uuid", "left_anti").select(
        "uuid", "size_bytes"
    )
    return new_products.withColumns(product_links(F.col("uuid"), base_url))


def compute_daily_coverage(products: DataFrame, granules: DataFrame) -> DataFrame:
    """Count stored, failed, pending and unseen products per ingestion day, and compute the fraction stored."""
    status = F.col("download_status")
    product_days = products.select(
        "uuid", day_of(F.col("ingested_at")).alias("ingestion_day")
    )
    daily_counts = (
        product_days.where(F.col("ingestion_day").isNotNull())
        .join(granules, "uuid", "left")
        .groupBy("ingestion_day")
        .agg(
            F.count("*").alias("offered"),
            F.count_if(status.isin(*STORED_STATUSES)).alias("held"),
            F.count_if(status.isin(*RETRYABLE_STATUSES)).alias("failed"),
            F.count_if(~status.isin(*STORED_STATUSES, *RETRYABLE_STATUSES)).alias(
                "pending"
            ),
            F.count_if(status.isNull()).alias("unseen"),
        )
    )
    return daily_counts.withColumn("coverage", F.col("held") / F.col("offered"))


def find_duplicate_groups(products: DataFrame) -> DataFrame:
    """Find products transitively linked by equal titles or checksums, with each group's minimum uuid and size.

    To avoid pairwise comparisons, each shared title or checksum is represented by its minimum uuid (the anchor), so a
    product has at most two anchors. Only products with two different anchors add an edge, and connected components are
    computed on those edges alone, regardless of how many duplicates a title or file has.
    """
    checksum = F.col("checksum")
    digest = F.when(checksum.rlike(r"^[0-9a-fA-F]{32}\z"), F.unhex(checksum))
    match_keys = products.select(
        "uuid",
        F.stack(
            F.lit(2), F.lit(False), F.col("title").cast("binary"), F.lit(True), digest
        ).alias("is_digest", "trait"),
    ).where(F.col("trait").isNotNull())
    # Titles share a common prefix, so sort by hash first to avoid costly comparisons.
    match_keys = match_keys.withColumn("trait_hash", F.xxhash64("trait"))
    key_aggs = {"anchor": F.min("uuid"), "sharers": F.count("*")}
    duplicates = with_group_values(
        match_keys, ["trait_hash", "is_digest", "trait"], key_aggs
    ).where(F.col("sharers") > 1)
    members = Batch.of(
        duplicates.groupBy("uuid").agg(
            F.min("anchor").alias("node"), F.max("anchor").alias("other")
        )
    )

    components = find_connected_components(members.rows.select("node", "other"))
    anchors = members.rows.groupBy("node").count().join(components, "node", "left")
    anchors = anchors.select(
        "node", "count", F.coalesce("root", "node").alias("group_uuid")
    )
    hot_groups = find_hot_keys(components, ["root"], max_rows=members.max_rows)
    groups = with_group_values(
        anchors, ["group_uuid"], {"group_size": F.sum("count")}, hot_groups
    )
    hot_anchors = find_hot_keys(members.rows, ["node"], max_rows=members.max_rows)
    return salted_join(members.rows, groups, ["node"], "inner", hot_anchors).select(
        "uuid", "group_uuid", "group_size"
    )
