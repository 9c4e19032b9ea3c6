"""Streaming plans that run until all available input has been processed.

Each plan returns its stream's output table. Rerunning with the same ``work_dir`` resumes the stream and processes
only new files. ``files_per_batch`` overrides the micro-batch size.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.functions.times import timestamp_lit
from scenelake.jobs.feed_ingest import FEED_ENTRY
from scenelake.jobs.maintenance import validate_granules
from scenelake.plans.defaults import VALIDATION_TIME
from scenelake.plans.workspace import Workspace
from scenelake.schemas import CATALOGUE_PRODUCT, DOWNLOAD_EVENT, GRANULE, JOB, JOB_LOG
from scenelake.sources.filesystem import SharedPath
from scenelake.sources.tables import read_table, stream_table, table_path
from scenelake.streaming import feed, granules, monitors


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest feed pages as they arrive and append the matching entries to a table."""
    workspace = Workspace(spark, data_dir, work_dir)
    return (
        feed.ingest_feed(workspace.ledger(), workspace.page_stream(files_per_batch))
        .catch_up()
        .read(FEED_ENTRY)
    )


def stream_admit_once(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Enqueue each granule for download exactly once, deduplicating across incoming feed pages."""
    workspace = Workspace(spark, data_dir, work_dir)
    return (
        feed.admit_once(
            workspace.ledger(GRANULE), workspace.page_stream(files_per_batch)
        )
        .catch_up()
        .read(feed.DOWNLOAD_QUEUE)
    )


def stream_granule_state(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the granule table up to date from the stream of download events."""
    ledger = Workspace(spark, data_dir, work_dir).ledger(GRANULE)
    events = stream_table(spark, data_dir, DOWNLOAD_EVENT, files_per_batch)
    return granules.track_granule_state(ledger, events).catch_up().read(GRANULE)


def stream_shared_granule_table(
    spark: SparkSession,
    data_dir: str,
    *,
    validate_at: date | datetime = VALIDATION_TIME,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Replay download events into the granule table and run a batch validation on it while the stream is active.

    Events before ``validate_at`` are delivered before the validation runs, and the rest afterwards.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    events = read_table(spark, data_dir, DOWNLOAD_EVENT)
    inbox = f"{workspace.folder}/inbox"
    is_early = F.col("event_time") < timestamp_lit(validate_at)
    early_path, late_path = (
        table_path(f"{inbox}/{phase}", DOWNLOAD_EVENT) for phase in ("early", "late")
    )

    # An interrupted write is retried in full, which is safe because event processing is idempotent.
    if not SharedPath(spark, f"{early_path}/_SUCCESS").exists():
        events.where(is_early).write.parquet(early_path, mode="append")
    event_stream = stream_table(spark, f"{inbox}/*", DOWNLOAD_EVENT, files_per_batch)
    with granules.track_granule_state(
        workspace.ledger(GRANULE), event_stream
    ).running() as process_available:
        process_available()
        if not SharedPath(spark, late_path).exists():
            validate_granules(
                workspace.ledger(), read_table(spark, data_dir, CATALOGUE_PRODUCT)
            )
        if not SharedPath(spark, f"{late_path}/_SUCCESS").exists():
            events.where(~is_early).write.parquet(late_path, mode="append")
        process_available()
    return workspace.ledger().read(GRANULE)


def stream_upload_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upload files as their completion events arrive, once per granule even if events are duplicated."""
    workspace = Workspace(spark, data_dir, work_dir)
    events = stream_table(spark, data_dir, DOWNLOAD_EVENT, files_per_batch)
    return (
        granules.upload_on_completion(workspace.ledger(), events, workspace.transfer())
        .catch_up()
        .read(granules.UPLOAD_RESULT)
    )


def stream_csv_upsert(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert CSV files into the granule table as they land in a directory, processing each file exactly once."""
    workspace = Workspace(spark, data_dir, work_dir)
    return (
        granules.upsert_csv_files(workspace.ledger(GRANULE), workspace.upload_stream())
        .catch_up()
        .read(GRANULE)
    )


def stream_job_completion(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Signal that a job is complete once its feed has ended and all downloads it triggered have finished."""
    ledger = Workspace(spark, data_dir, work_dir).ledger()
    events = stream_table(spark, data_dir, DOWNLOAD_EVENT, files_per_batch)
    return (
        monitors.signal_job_completion(ledger, events)
        .catch_up()
        .read(monitors.JOB_SIGNAL)
    )


def stream_job_cutoff(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Fail jobs that are still unfinished when the stream's event time reaches the cutoff."""
    ledger = Workspace(spark, data_dir, work_dir).ledger()
    read_jobs = partial(read_table, spark, data_dir, JOB)
    events = stream_table(spark, data_dir, DOWNLOAD_EVENT, files_per_batch)
    return (
        monitors.enforce_cutoff(ledger, events, read_jobs)
        .catch_up()
        .read(monitors.JOB_VERDICT)
    )


def stream_stalled_downloads(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Alert on downloads that have not finished within ten minutes of starting."""
    ledger = Workspace(spark, data_dir, work_dir).ledger()
    events = stream_table(spark, data_dir, DOWNLOAD_EVENT, files_per_batch)
    return monitors.get_active_alerts(
        monitors.alert_on_stalls(ledger, events).catch_up()
    )


def stream_log_error_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor the job log's error rate over sliding one-hour windows."""
    ledger = Workspace(spark, data_dir, work_dir).ledger()
    log_stream = stream_table(spark, data_dir, JOB_LOG, files_per_batch)
    return (
        monitors.watch_error_rate(ledger, log_stream)
        .catch_up()
        .read(monitors.LOG_WINDOW)
    )
