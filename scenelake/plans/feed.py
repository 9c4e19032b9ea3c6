"""Plans that parse and audit the stored feed and select granules to download."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.functions.links import SearchQuery
from scenelake.jobs import feed_ingest, prefilter
from scenelake.operators import admission, feed_audit
from scenelake.operators.feed_walk import traverse_pagination
from scenelake.plans.defaults import HUB_URL
from scenelake.plans.workspace import Workspace
from scenelake.schemas import CATALOGUE_PRODUCT, FEED_PAGE, GRANULE
from scenelake.settings import PAGE_SIZE
from scenelake.sources.feed import explode_page_entries, parse_pages
from scenelake.sources.tables import read_repartitioned, read_table


def feed_parse(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Parse the stored search pages into a table of entries partitioned by query day."""
    workspace = Workspace(spark, data_dir, work_dir)
    with workspace.page_files() as pages:
        return feed_ingest.ingest_pages(workspace.ledger(), pages)


def feed_page_triage(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Classify hub responses as usable, empty, malformed or refused, and quarantine malformed and refused pages."""
    ledger = Workspace(spark, data_dir, work_dir).ledger()
    return feed_ingest.triage_pages(
        ledger, read_repartitioned(spark, data_dir, FEED_PAGE)
    )


def feed_page_plan(
    spark: SparkSession, data_dir: str, *, page_size: int = PAGE_SIZE
) -> DataFrame:
    """List the page requests that each search needs, and flag those already answered."""
    return feed_audit.build_page_plan(_read_pages(spark, data_dir), page_size)


def feed_missing_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    page_size: int = PAGE_SIZE,
    search_url: str = f"{HUB_URL}/search",
) -> DataFrame:
    """List the search requests, with their URLs, needed to backfill the missing items of each feed read."""
    link = SearchQuery(page_size=page_size).link(
        search_url, F.col("query_day"), F.col("start_offset")
    )
    return feed_audit.missing_pages(_read_pages(spark, data_dir), page_size).withColumn(
        "search_link", link
    )


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each search's fetched item count against the total reported by the hub."""
    return feed_audit.check_completeness(_read_pages(spark, data_dir))


def feed_page_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each search's pagination to find the resume offset of incomplete searches."""
    return traverse_pagination(_read_pages(spark, data_dir))


def feed_union_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all daily feeds and deduplicate to one row per granule."""
    return feed_audit.deduplicate_granules(_entries(spark, data_dir))


def feed_first_seen_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag in days before granules first appear in the feed, to tune the sweep's delay and lookback."""
    return feed_audit.compute_first_seen_lag(
        explode_page_entries(_read_pages(spark, data_dir))
    )


def feed_catalogue_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with the catalogue to find unlisted or withdrawn products and title or time mismatches."""
    return feed_audit.find_catalogue_drift(
        _entries(spark, data_dir), read_table(spark, data_dir, CATALOGUE_PRODUCT)
    )


def approx_distinct_granules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct granule and tile counts per day, and its distinct granule count per sweep."""
    return feed_audit.estimate_distinct_counts(
        explode_page_entries(_read_pages(spark, data_dir))
    )


def known_granule_prefilter(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Save a Bloom filter of known granules, and use only that filter to identify definitely new feed granules."""
    ledger = Workspace(spark, data_dir, work_dir).ledger()
    prefilter.save_bloom_filter(ledger, read_table(spark, data_dir, GRANULE))
    return prefilter.with_maybe_known(
        ledger,
        explode_page_entries(_read_pages(spark, data_dir)).select("uuid").distinct(),
    )


def admission_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run admission: return each candidate granule's insert, retry or skip decision, and flag stuck granules."""
    return admission.dry_run_admission(
        _offers(spark, data_dir), read_table(spark, data_dir, GRANULE)
    )


def admission_budget(
    spark: SparkSession, data_dir: str, *, budget: int = 100
) -> DataFrame:
    """Select at most ``budget`` granules to download per query day."""
    decisions_df = admission.with_admission_decision(
        _offers(spark, data_dir), read_table(spark, data_dir, GRANULE)
    )
    return admission.limit_to_daily_budget(
        decisions_df.select("uuid", "query_day", "ingestion_date", "decision"), budget
    )


def _read_pages(
    spark: SparkSession, data_dir: str, with_dates: bool = False
) -> DataFrame:
    return parse_pages(read_repartitioned(spark, data_dir, FEED_PAGE), with_dates)


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_page_entries(_read_pages(spark, data_dir, with_dates=True))


def _offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return admission.first_offers(
        admission.filter_eligible_entries(_entries(spark, data_dir))
    )
