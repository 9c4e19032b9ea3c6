"""Plans that download and store granules, plus the related recovery and cleanup jobs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scenelake.functions.files import checksums_match
from scenelake.jobs import uploads
from scenelake.jobs.acquisition import Acquisition, RunStopped, day_totals, job_name
from scenelake.jobs.logbook import logging_failures
from scenelake.jobs.restore import restore_objects
from scenelake.jobs.supervisor import finalize_jobs
from scenelake.jobs.transfer import transfer_missing
from scenelake.operators.admission import admitted, run_days, build_backfill_plan
from scenelake.operators.joins import broadcast_if_small
from scenelake.plans.defaults import (
    COLLECTIONS,
    RUN_START,
    SUPERVISION_TIME,
    TODAY,
    YESTERDAY,
)
from scenelake.plans.workspace import Workspace
from scenelake.schemas import (
    LEDGER_TABLES,
    BUCKET_OBJECT,
    CATALOGUE_PRODUCT,
    DOWNLOAD_EVENT,
    GRANULE,
    JOB,
    JOB_LOG,
    Table,
)
from scenelake.settings import (
    DAYS_GAP,
    DEFAULT_BUCKET,
    LEVEL,
    PLATFORM,
    COMMIT_BATCH_SIZE,
    Collection,
    RunClock,
    RunSettings,
)
from scenelake.sources.downloads import Spool
from scenelake.sources.ledger import DayFilter
from scenelake.sources.literals import create_local_df
from scenelake.sources.tables import read_table

TRIAL_BUCKET = "trial-store"
TRIAL_DAYS_GAP = 10

_OUTCOME_COLUMNS = ("download_status", "checksum", "s3_location")
_JOB_COLLECTION = Table.of(
    "job_collection",
    job_name="string",
    platform_name="string",
    processing_level="string",
)


def acquire_default_day(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    days_gap: int = DAYS_GAP,
    bucket: str = DEFAULT_BUCKET,
    budget: int | None = None,
    allow_repeat: bool = False,
    main_only: bool = True,
    platform: str = PLATFORM,
    level: str = LEVEL,
    save_every: int = COMMIT_BATCH_SIZE,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the main daily job: admit one day's new and failed granules, store their files and update the ledger."""
    extra_settings = {
        "collections": (Collection(platform, level),),
        "save_every": save_every,
    }
    settings = RunSettings(
        today, days_gap, bucket, budget, allow_repeat, main_only, **extra_settings
    )
    results = _run_nightly(spark, data_dir, settings, work_dir)
    return results.select(
        "uuid", "title", "ingestion_date", "decision", *_OUTCOME_COLUMNS
    )


def acquire_with_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    days_gap: int = DAYS_GAP,
    platform: str = PLATFORM,
    level: str = LEVEL,
    save_every: int = COMMIT_BATCH_SIZE,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the full nightly job: process the default day, then backfill the preceding days. Return daily totals."""
    settings = RunSettings(
        today,
        days_gap,
        collections=(Collection(platform, level),),
        save_every=save_every,
    )
    totals = day_totals(_run_nightly(spark, data_dir, settings, work_dir)).drop(
        "admitted", "fetched_bytes"
    )
    days = run_days(spark, settings.days).withColumnRenamed("plan_day", "query_day")
    return (
        days.join(totals, "query_day", "left")
        .fillna(0)
        .withColumn("any_failure", F.col("failed") > 0)
    )


def acquire_trial_budget(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    budget: int = 100,
    bucket: str = TRIAL_BUCKET,
    work_dir: str | None = None,
) -> DataFrame:
    """Run a trial that downloads at most ``budget`` granules from ten days ago into ``bucket``."""
    results = _run_nightly(
        spark,
        data_dir,
        RunSettings(today, TRIAL_DAYS_GAP, bucket, budget, main_only=True),
        work_dir,
    )
    return admitted(results).select("uuid", "fetch_rank", "decision", *_OUTCOME_COLUMNS)


def acquire_with_repeat(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    bucket: str = TRIAL_BUCKET,
    work_dir: str | None = None,
) -> DataFrame:
    """Re-download the granules from ten days ago, including those already stored, and flag content changes."""
    settings = RunSettings(
        today, TRIAL_DAYS_GAP, bucket, allow_repeat=True, main_only=True
    )
    checksum_differs = ~checksums_match(F.col("checksum"), F.col("previous_checksum"))
    content_changed = F.when(
        F.col("download_status") == "SUCCESS", checksum_differs
    ).alias("content_changed")
    return _run_nightly(spark, data_dir, settings, work_dir).select(
        "uuid", "previous_status", *_OUTCOME_COLUMNS, content_changed
    )


def acquire_all_days(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    save_every: int = COMMIT_BATCH_SIZE,
    work_dir: str | None = None,
) -> DataFrame:
    """Backfill the entire stored feed in one run, then compact and return the full granule table."""
    workspace = Workspace(spark, data_dir, work_dir)
    with _open_acquisition(
        workspace, RunSettings(today, save_every=save_every)
    ) as run, workspace.page_files() as pages:
        run.catch_up(pages)
    run.ledger.compact(GRANULE)
    return run.ledger.read(GRANULE)


def acquire_collections_journal(
    spark: SparkSession,
    data_dir: str,
    *,
    collections: Sequence[Sequence[str]] = COLLECTIONS,
    today: date = TODAY,
    save_every: int = COMMIT_BATCH_SIZE,
    work_dir: str | None = None,
) -> DataFrame:
    """Acquire catalogue products for multiple platforms and levels, and return the published notifications.

    ``step`` numbers each granule's notifications. To monitor them, pass ``work_dir`` as the monitors' data directory.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    unique_collections = tuple(
        dict.fromkeys(Collection(*collection) for collection in collections)
    )
    with _open_acquisition(
        workspace,
        RunSettings(today, collections=unique_collections, save_every=save_every),
    ) as run:
        run.mirror(read_table(spark, data_dir, CATALOGUE_PRODUCT))
    collection_rows = (
        dict(zip(_JOB_COLLECTION.columns, (job_name(collection), *collection)))
        for collection in unique_collections
    )
    jobs = run.ledger.read(JOB).join(
        create_local_df(spark, _JOB_COLLECTION, collection_rows), "job_name"
    )
    job_columns = ["platform_name", "processing_level", "date_handled"]
    jobs = broadcast_if_small(jobs.select(F.col("id").alias("job_id"), *job_columns))
    step = F.row_number().over(Window.partitionBy("uuid").orderBy("event_id"))
    notifications = (
        workspace.notifier().read().where(F.isnotnull("uuid")).join(jobs, "job_id")
    )
    return notifications.select(
        "uuid",
        step.alias("step"),
        "status",
        *job_columns,
        "job_id",
        "event_time",
        "checksum",
    )


def acquire_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    waves: int = 2,
    stop_at_save: int = 2,
    work_dir: str | None = None,
) -> DataFrame:
    """Simulate crash recovery: interrupt a backfill while some files are stored but uncommitted, then restart it.

    The restart relies only on state committed to the ledger. Return daily totals from the committed results.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    settings = RunSettings(today)
    commit_counter = count(1)
    interruptible_run = _open_acquisition(
        workspace, settings, stop_requested=lambda: next(commit_counter) == stop_at_save
    )
    with interruptible_run as run, workspace.page_files() as pages:
        try:
            results = run.catch_up(pages, waves)
        except RunStopped:
            with _open_acquisition(workspace, settings) as restarted_run:
                results = restarted_run.catch_up(pages, waves)
    totals = day_totals(results).where(F.col("admitted") > 0)
    return totals.select(
        "query_day", "admitted", "succeeded", "failed", "fetched_bytes"
    )


def backfill_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    days_gap: int = DAYS_GAP,
    only_missing: bool = False,
) -> DataFrame:
    """List the nightly run's days in order, flagging those with no successful job or with unfinished granules."""
    days = RunSettings(today, days_gap).days
    granules = read_table(spark, data_dir, GRANULE, DayFilter("ingestion_date", days))
    plan = build_backfill_plan(days, read_table(spark, data_dir, JOB), granules)
    return plan.where("lacks_success") if only_missing else plan


def transfer_verified(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket: str = DEFAULT_BUCKET,
    work_dir: str | None = None,
) -> DataFrame:
    """Transfer all catalogue products not yet stored, keeping only files that match the published checksum."""
    products, granules = (
        read_table(spark, data_dir, table) for table in (CATALOGUE_PRODUCT, GRANULE)
    )
    return transfer_missing(
        products, granules, Workspace(spark, data_dir, work_dir).transfer(bucket)
    )


def upload_finished_downloads(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = RUN_START,
    bucket: str = DEFAULT_BUCKET,
    work_dir: str | None = None,
) -> DataFrame:
    """Upload the spooled downloads to the object store and update their granule records."""
    workspace = Workspace(spark, data_dir, work_dir)
    spool = Spool(workspace.downloads())
    return uploads.upload_spool(
        workspace.ledger(GRANULE, JOB_LOG),
        spool,
        workspace.store,
        RunClock(now),
        bucket,
    )


def resume_stuck_granules(
    spark: SparkSession,
    data_dir: str,
    *,
    quiet_since: date = YESTERDAY,
    now: datetime = RUN_START,
    bucket: str = DEFAULT_BUCKET,
    work_dir: str | None = None,
) -> DataFrame:
    """Recover granules left incomplete by interrupted jobs, downloading only files not already in the bucket."""
    workspace = Workspace(spark, data_dir, work_dir)
    source_tables = (
        read_table(spark, data_dir, table)
        for table in (DOWNLOAD_EVENT, CATALOGUE_PRODUCT, BUCKET_OBJECT)
    )
    results = uploads.resume_stuck(
        workspace.ledger(GRANULE),
        workspace.transfer(bucket),
        *source_tables,
        quiet_since,
        RunClock(now),
    )
    return results.select("uuid", "recovery", *_OUTCOME_COLUMNS)


def restore_lost_objects(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = RUN_START,
    work_dir: str | None = None,
) -> DataFrame:
    """Re-download successful granules whose object is missing or corrupt, and update the ledger."""
    workspace = Workspace(spark, data_dir, work_dir)
    products = read_table(spark, data_dir, CATALOGUE_PRODUCT)
    results = restore_objects(
        workspace.ledger(GRANULE, BUCKET_OBJECT),
        workspace.transfer(),
        products,
        RunClock(now),
    )
    return results.select("uuid", "finding", *_OUTCOME_COLUMNS)


def close_open_jobs(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SUPERVISION_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Resolve jobs still marked STARTED as succeeded, failed at the cut-off, or still running."""
    ledger = Workspace(spark, data_dir, work_dir).ledger(JOB, JOB_LOG)
    jobs = finalize_jobs(ledger, read_table(spark, data_dir, DOWNLOAD_EVENT), now)
    return jobs.select("id", "previous_status", "status", "end_time")


def _run_nightly(
    spark: SparkSession, data_dir: str, settings: RunSettings, work_dir: str | None
) -> DataFrame:
    workspace = Workspace(spark, data_dir, work_dir)
    with _open_acquisition(workspace, settings) as run, workspace.page_files(
        settings.days
    ) as pages:
        return run.nightly(pages)


@contextmanager
def _open_acquisition(
    work: Workspace, settings: RunSettings, **options
) -> Iterator[Acquisition]:
    """Yield an acquisition run for the workspace. Errors opening or reading its inputs are logged as run failures."""
    ledger = work.ledger(*LEDGER_TABLES)
    clock = RunClock(datetime.combine(settings.today, settings.start_time))
    with logging_failures(ledger, clock):
        yield Acquisition(
            ledger,
            work.transfer(),
            settings,
            clock=clock,
            notifier=work.notifier(),
            **options,
        )
