"""Plans that append to the job log and analyse it for failures and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scenelake.jobs.logbook import append_calls
from scenelake.operators import logs
from scenelake.operators.error_causes import cluster_errors_by_cause
from scenelake.operators.journeys import (
    compute_disk_usage,
    build_stage_timelines,
    track_local_copies,
)
from scenelake.plans.workspace import Workspace
from scenelake.schemas import (
    CATALOGUE_PRODUCT,
    DOWNLOAD_EVENT,
    FEED_PAGE,
    GRANULE,
    JOB_LOG,
    LOG_CALL,
)
from scenelake.sources.feed import explode_page_entries, parse_pages
from scenelake.sources.tables import read_repartitioned, read_table


def append_job_log(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Convert raw logger calls to log rows with new ids, and append them to the day-partitioned job log."""
    ledger = Workspace(spark, data_dir, work_dir).ledger(JOB_LOG, copy=True)
    return append_calls(ledger, read_table(spark, data_dir, LOG_CALL))


def download_error_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged download failures, and the granules that have since recovered, by day and error code."""
    return logs.count_failures_by_code(
        _read_log(spark, data_dir), read_table(spark, data_dir, GRANULE)
    )


def events_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct download events from the log, to analyse attempts in archives that do not store events."""
    return logs.parse_log_events(_read_log(spark, data_dir))


def lost_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged download starts and ends with no matching notification, so that they can be resent."""
    return logs.find_missing_notifications(
        _read_log(spark, data_dir), read_table(spark, data_dir, DOWNLOAD_EVENT)
    )


def error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each job's error lines into bursts, to distinguish outages from isolated failures."""
    return logs.find_error_bursts(_read_log(spark, data_dir))


def approx_frequent_errors(
    spark: SparkSession, data_dir: str, *, min_support: float = 0.01
) -> DataFrame:
    """Estimate the most frequent error message templates, with ids and numbers masked."""
    return logs.estimate_frequent_errors(_read_log(spark, data_dir), min_support)


def error_cause_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster logged exceptions and stack traces by likely root cause, with one example per cluster."""
    return cluster_errors_by_cause(_read_log(spark, data_dir))


def upload_worker_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute upload counts and durations per job and worker."""
    return logs.compute_worker_load(_read_log(spark, data_dir))


def unconfirmed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find granules marked SUCCESS whose latest upload started but was never confirmed in the log."""
    return logs.find_unconfirmed_uploads(
        _read_log(spark, data_dir), read_table(spark, data_dir, GRANULE)
    )


def granule_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each granule's stage timestamps and furthest stage from the feed, events, log and granule table."""
    entries_df = explode_page_entries(
        parse_pages(read_repartitioned(spark, data_dir, FEED_PAGE), with_dates=False)
    )
    return build_stage_timelines(
        entries_df,
        *(
            read_table(spark, data_dir, table)
            for table in (DOWNLOAD_EVENT, JOB_LOG, GRANULE)
        ),
    )


def download_disk_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily download disk usage. Files are deleted only after upload, so failed uploads remain on disk."""
    return compute_disk_usage(
        track_local_copies(_read_log(spark, data_dir)),
        read_table(spark, data_dir, CATALOGUE_PRODUCT),
    )


def _read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, JOB_LOG)
