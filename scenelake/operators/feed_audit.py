"""Audit reports on the stored feed: invalid pages, incomplete reads and available granules."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scenelake.functions.predicates import first_matching_label
from scenelake.functions.titles import tile_of
from scenelake.operators.joins import Batch
from scenelake.operators.skew import find_hot_keys
from scenelake.operators.windows import with_earlier_max
from scenelake.scratch import materialize
from scenelake.session import get_task_count
from scenelake.settings import PAGE_SIZE, LOOKBACK_DAYS
from scenelake.sources.feed import is_entry

READ_KEY = ("read_id", "query_day")

_REQUESTS_PER_BLOCK = 10_000
_SKETCH_BITS = 14


def with_item_counts(parsed: DataFrame) -> DataFrame:
    """Add the total and malformed item counts for each page."""
    malformed_items = F.filter("items", lambda item: ~is_entry(item))
    return parsed.withColumns(
        {
            "item_count": _array_size_or_zero(F.col("items")),
            "broken_items": _array_size_or_zero(malformed_items),
        }
    )


def check_completeness(parsed: DataFrame) -> DataFrame:
    """Check each read's fetched item count against its reported total, using the first usable page at each offset."""
    page = F.struct("page_id", F.size("items").alias("item_count"), "total_results")
    first_pages = parsed.groupBy(*READ_KEY, "start_offset").agg(
        F.min(F.when(F.col("items").isNotNull(), page)).alias("page")
    )
    reads = first_pages.groupBy(*READ_KEY).agg(
        F.count("page").alias("page_count"),
        F.coalesce(F.sum("page.item_count"), F.lit(0)).alias("fetched_items"),
        F.max("page.total_results").alias("total_results"),
    )
    return reads.withColumn(
        "complete", F.col("fetched_items") >= F.col("total_results")
    )


def build_page_plan(parsed: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """List the page requests needed to reach each read's total, flagging those with a usable response."""
    usable_pages = parsed.where(F.col("verdict") == "USABLE")
    responses = materialize(
        usable_pages.groupBy(*READ_KEY, "start_offset").agg(
            F.max("total_results").alias("total")
        )
    )
    requests = _build_page_requests(
        responses.groupBy(*READ_KEY).agg(
            F.lit(0).alias("start"), F.max("total").alias("stop")
        ),
        page_size,
    )
    fetched_offsets = responses.select(
        *READ_KEY, "start_offset", F.lit(True).alias("answered")
    )
    return requests.join(fetched_offsets, [*READ_KEY, "start_offset"], "left").select(
        *READ_KEY,
        "start_offset",
        F.col("item_count").alias("expected_items"),
        F.isnotnull("answered").alias("answered"),
    )


def missing_pages(parsed: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the requests needed to fetch the items not covered by each read's usable pages.

    Unlike ``build_page_plan``, this uses the actual page ranges, including short and overlapping pages. A page with
    items but no total, or a positive total but no items, is requested again. A read whose responses were all rejected
    or malformed must restart; its total is unknown, so ``missing_items`` is null.
    """
    start = F.col("start")
    covered_until = F.col("reached")
    offsets = Batch.of(
        parsed.groupBy(
            *READ_KEY, F.col("start_offset").cast("bigint").alias("start")
        ).agg(
            F.max(F.array_size("items")).alias("item_count"),
            F.max("known_results").alias("total"),
        )
    )
    covered_ranges = offsets.rows.where("item_count > 0").select(
        *READ_KEY, start, (start + F.col("item_count")).alias("stop")
    )
    # Add a sentinel range starting at each read's total so the trailing gap needs no special handling.
    sentinel_ranges = offsets.rows.groupBy(*READ_KEY).agg(
        F.coalesce(F.max("total"), F.lit(1)).alias("start"),
        F.lit(sys.maxsize).alias("stop"),
        F.isnull(F.max("total")).alias("lacks_total"),
    )
    ranges = covered_ranges.unionByName(sentinel_ranges, allowMissingColumns=True)
    hot = find_hot_keys(covered_ranges, READ_KEY, max_rows=offsets.max_rows)
    gaps = with_earlier_max(
        ranges, READ_KEY, ["start", "stop"], {"reached": F.col("stop")}, hot
    ).select(
        *READ_KEY,
        "lacks_total",
        F.greatest(covered_until, F.lit(0)).alias("start"),
        start.alias("stop"),
    )
    missing_items = F.when(
        ~F.col("lacks_total").eqNullSafe(True), F.col("item_count")
    ).alias("missing_items")
    return _build_page_requests(gaps, page_size).select(
        *READ_KEY, "start_offset", missing_items
    )


def deduplicate_granules(entries: DataFrame) -> DataFrame:
    """Return the first entry for each granule, with its listing count and number of distinct days listed."""
    first_entry = F.min(
        F.struct("query_day", "page_id", "entry_index", "title", "ingestion_date")
    )
    per_day = entries.groupBy("uuid", "query_day").agg(
        first_entry.alias("first"), F.count("*").alias("listings")
    )
    granules = per_day.groupBy("uuid").agg(
        F.min("first").alias("first"),
        F.sum("listings").alias("listings"),
        F.count("*").alias("days_listed"),
    )
    return granules.select(
        "uuid",
        "first.query_day",
        "first.page_id",
        "first.title",
        "first.ingestion_date",
        "listings",
        "days_listed",
    )


def compute_first_seen_lag(entries: DataFrame) -> DataFrame:
    """Count granules by query day and days until first listed, with the cumulative share at each lag."""
    first_seen = entries.groupBy("query_day", "uuid").agg(
        F.min(F.col("fetched_at").cast("date")).alias("seen_on")
    )
    lags = first_seen.groupBy(
        "query_day", F.datediff("seen_on", "query_day").alias("lag_days")
    )
    day_window = Window.partitionBy("query_day")
    cumulative_share = F.sum("granules").over(day_window.orderBy("lag_days")) / F.sum(
        "granules"
    ).over(day_window)
    return lags.agg(F.count("*").alias("granules")).withColumn(
        "seen_share", cumulative_share
    )


def find_catalogue_drift(entries: DataFrame, products: DataFrame) -> DataFrame:
    """Find products whose latest feed entry differs from the catalogue, reporting the first finding for each.

    NEVER_LISTED products are unavailable from the feed, and WITHDRAWN products are no longer in the catalogue.
    """
    latest_entry = F.max_by(
        F.struct("title", "ingestion_date"), F.struct("page_id", "entry_index")
    ).alias("listed")
    feed_entry = F.col("listed")
    title = F.col("title")
    findings = {
        "NEVER_LISTED": feed_entry.isNull(),
        "WITHDRAWN": title.isNull(),
        "TITLE_DIFFERS": feed_entry["title"] != title,
        "TIME_DIFFERS": ~feed_entry["ingestion_date"].eqNullSafe(F.col("ingested_at")),
    }
    joined = entries.groupBy("uuid").agg(latest_entry).join(products, "uuid", "full")
    return joined.select(
        "uuid",
        first_matching_label(findings).alias("finding"),
        feed_entry["title"].alias("feed_title"),
        title.alias("catalogue_title"),
        feed_entry["ingestion_date"].alias("feed_time"),
        F.col("ingested_at").alias("catalogue_time"),
    ).where(F.col("finding").isNotNull())


def estimate_distinct_counts(
    entries: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count listings per day and estimate distinct granules, tiles, and granules in that day's lookback window.

    Entries are aggregated into daily theta sketches, which are unioned for each window. Every estimate comes from a
    union, which retains exactly the smallest hashes and is therefore unaffected by row order or duplicates.
    """

    def build_sketch(value: Column) -> Column:
        return F.theta_sketch_agg(value, _SKETCH_BITS)

    def estimate_cardinality(sketches: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(sketches, _SKETCH_BITS))

    daily_sketches = entries.groupBy(F.col("query_day").alias("listed_on")).agg(
        F.count("*").alias("listings"),
        # Hash first because theta sketches ignore empty strings.
        build_sketch(F.xxhash64("uuid")).alias("granules"),
        build_sketch(tile_of(F.col("title"))).alias("tiles"),
    )
    window_sketches = daily_sketches.withColumn(
        "query_day",
        F.explode(F.sequence("listed_on", F.date_add("listed_on", lookback_days))),
    )

    def get_same_day_value(column: str) -> Column:
        return F.when(F.col("listed_on") == F.col("query_day"), F.col(column))

    estimates = window_sketches.groupBy("query_day").agg(
        F.sum(get_same_day_value("listings")).alias("listings"),
        estimate_cardinality(get_same_day_value("granules")).alias("granules"),
        estimate_cardinality(get_same_day_value("tiles")).alias("tiles"),
        estimate_cardinality(F.col("granules")).alias("sweep_granules"),
    )
    return estimates.where(F.col("listings").isNotNull())


def _build_page_requests(ranges: DataFrame, page_size: int) -> DataFrame:
    """Split each read's ``[start, stop)`` ranges into page requests with ``start_offset`` and ``item_count``.

    Ranges are split into blocks and repartitioned before generating offsets, to spread large ranges across tasks.
    """
    start = F.col("start")
    stop = F.col("stop")
    block_start = F.col("block")
    block_size = page_size * _REQUESTS_PER_BLOCK
    offsets = F.sequence(
        block_start, F.least(block_start + block_size, stop) - 1, F.lit(page_size)
    )
    return (
        ranges.where(start < stop)
        .withColumn("block", F.explode(F.sequence(start, stop - 1, F.lit(block_size))))
        .repartition(get_task_count(ranges), *READ_KEY, "block")
        .withColumn("start_offset", F.explode(offsets.cast("array<int>")))
        .withColumn(
            "item_count",
            F.least(F.lit(page_size), stop - F.col("start_offset")).cast("int"),
        )
    )


def _array_size_or_zero(items: Column) -> Column:
    return F.coalesce(F.array_size(items), F.lit(0)).cast("bigint")
