"""Admission rules that determine which granules from the feed to download."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scenelake.functions.predicates import any_of
from scenelake.functions.text import once
from scenelake.functions.tile_filter import (
    DEFAULT_TILE_FILTER,
    TileFilter,
    matches_tile_filter,
)
from scenelake.functions.times import day_of, in_search_day
from scenelake.functions.titles import starts_like
from scenelake.operators.windows import first_per_group
from scenelake.schemas import PENDING_STATUSES, RETRYABLE_STATUSES, Table
from scenelake.settings import Collection
from scenelake.sources.literals import create_local_df

_RUN_DAY = Table.of("run_day", plan_day="date", run_order="int")


def filter_eligible_entries(
    entries: DataFrame,
    tile_filter: TileFilter = DEFAULT_TILE_FILTER,
    collections: Sequence[Collection] = (Collection(),),
) -> DataFrame:
    """Return entries ingested within their query day that match the requested platform, level and tiles."""
    title = F.col("title")
    in_collection = any_of(
        starts_like(title, collection.title_start) for collection in collections
    )
    return (
        entries.where(in_collection & matches_tile_filter(title, tile_filter))
        .withColumn("ingestion_date", once(F.col("ingestion_date")))
        .where(in_search_day(F.col("ingestion_date"), F.col("query_day")))
    )


def first_offers(entries: DataFrame, per_day: bool = False) -> DataFrame:
    """Deduplicate entries by granule (and by day if ``per_day``), keeping the first by day, page and position."""
    keys = ["uuid", "query_day"] if per_day else ["uuid"]
    first_entry = F.min(
        F.struct("query_day", "page_id", "entry_index", "title", "ingestion_date")
    )
    offers = entries.groupBy(*keys).agg(first_entry.alias("first"))
    return offers.select(
        "uuid", "first.query_day", "first.title", "first.ingestion_date"
    )


def decision(stored_status: Column, allow_repeat: bool = False) -> Column:
    """Return INSERT for new granules, RETRY for failed ones (all existing ones if ``allow_repeat``), else SKIP."""
    should_retry = (
        F.lit(True) if allow_repeat else stored_status.isin(*RETRYABLE_STATUSES)
    )
    return (
        F.when(stored_status.isNull(), "INSERT")
        .when(should_retry, "RETRY")
        .otherwise("SKIP")
    )


def with_admission_decision(
    offers: DataFrame, granules: DataFrame, allow_repeat: bool = False
) -> DataFrame:
    """Add ``stored_status`` and ``decision`` to each offer, using a single join instead of per-granule lookups."""
    stored_statuses = granules.select(
        "uuid", F.col("download_status").alias("stored_status")
    )
    return offers.join(stored_statuses, "uuid", "left").withColumn(
        "decision", decision(F.col("stored_status"), allow_repeat)
    )


def dry_run_admission(offers: DataFrame, granules: DataFrame) -> DataFrame:
    """Preview each offer's decision with and without repeats, and flag granules left pending by a stopped job."""
    stored_status = F.col("stored_status")
    return with_admission_decision(offers, granules).select(
        "uuid",
        "query_day",
        "stored_status",
        "decision",
        decision(stored_status, allow_repeat=True).alias("repeat_decision"),
        stored_status.isin(*PENDING_STATUSES).eqNullSafe(True).alias("stuck"),
    )


def is_admitted() -> Column:
    """Return a predicate for rows whose ``decision`` is to download the granule."""
    return F.col("decision") != "SKIP"


def admitted(decisions: DataFrame) -> DataFrame:
    """Return the offers admitted for download."""
    return decisions.where(is_admitted())


def limit_to_daily_budget(decisions: DataFrame, budget: int) -> DataFrame:
    """Keep each day's first ``budget`` admitted offers in feed order and add ``fetch_rank``. Skips do not count."""
    if budget < 0:
        raise ValueError(f"the budget cannot be negative: {budget}")
    within_budget = first_per_group(
        admitted(decisions),
        ["query_day"],
        ["ingestion_date", "uuid"],
        budget,
        "fetch_rank",
    )
    return within_budget.withColumn("fetch_rank", F.col("fetch_rank").cast("int"))


def build_fetch_plan(
    offers: DataFrame,
    granules: DataFrame,
    allow_repeat: bool = False,
    budget: int | None = None,
    jobs_overlap: bool = False,
) -> DataFrame:
    """Add the admission decision and the existing or new granule record to each offer. Offers must have a ``job_id``.

    The granule record's title and ingestion time are in ``stored_title`` and ``stored_ingestion_date``. If multiple
    jobs may be offered the same granule (``jobs_overlap``), ``is_first`` marks the job that attempts it first. Admitted
    offers that exceed the daily ``budget`` are dropped.
    """
    column_renames = {
        "title": "stored_title",
        "ingestion_date": "stored_ingestion_date",
    }
    status = F.col("download_status")
    job_id = F.col("job_id")

    def default_if_new(default: Column, stored_column: str) -> Column:
        return F.when(status.isNull(), default).otherwise(F.col(stored_column))

    plan = offers.join(
        granules.withColumnsRenamed(column_renames), "uuid", "left"
    ).withColumns(
        {
            "is_first": is_first_offer() if jobs_overlap else F.lit(True),
            "decision": decision(status, allow_repeat),
            "previous_status": status,
            "previous_checksum": F.col("checksum"),
            "validated": default_if_new(F.lit(False), "validated"),
            "downloader_job_id": default_if_new(job_id, "downloader_job_id"),
            **{
                target: default_if_new(F.col(source), target)
                for source, target in column_renames.items()
            },
        }
    )
    if budget is None:
        return plan.withColumn("fetch_rank", F.lit(None).cast("int"))
    return limit_to_daily_budget(plan, budget).unionByName(
        plan.where(~is_admitted()), allowMissingColumns=True
    )


def is_first_offer() -> Column:
    """Flag the earliest job's offer for each granule. Window partitions are small: at most one offer per job."""
    return F.col("job_id") == F.min("job_id").over(Window.partitionBy("uuid"))


def run_days(spark: SparkSession, days: Sequence[date]) -> DataFrame:
    """Create a DataFrame with one ``plan_day`` per day of the run and its zero-based ``run_order``."""
    return create_local_df(
        spark,
        _RUN_DAY,
        ({"plan_day": day, "run_order": order} for order, day in enumerate(days)),
    )


def build_backfill_plan(
    days: Sequence[date], jobs: DataFrame, granules: DataFrame
) -> DataFrame:
    """Count previous jobs and failed and stuck granules for each run day, and flag days with no successful job."""
    plan = run_days(jobs.sparkSession, days)
    status = F.col("download_status")
    ingestion_day = day_of(F.col("ingestion_date"))
    job_counts = jobs.groupBy(F.col("date_handled").alias("plan_day")).agg(
        F.count("*").alias("job_count"),
        (F.count_if(F.col("status") == "SUCCESS") == 0).alias("lacks_success"),
    )
    granule_counts = (
        granules.where(
            ingestion_day.between(min(days), max(days))
            & status.isin(*RETRYABLE_STATUSES, *PENDING_STATUSES)
        )
        .groupBy(ingestion_day.alias("plan_day"))
        .agg(
            F.count_if(status.isin(*RETRYABLE_STATUSES)).alias("retry_granules"),
            F.count_if(status.isin(*PENDING_STATUSES)).alias("stuck_granules"),
        )
    )
    plan_with_counts = plan.join(job_counts, "plan_day", "left").join(
        granule_counts, "plan_day", "left"
    )
    return plan_with_counts.fillna(0).fillna(True)
