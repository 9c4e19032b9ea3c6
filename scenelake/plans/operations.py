"""Operational queries and reports by day or job."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.operators import job_reports
from scenelake.operators.logs import get_lines_for_jobs
from scenelake.plans.defaults import BULK_RUN_DAY, FIRST_BULK_DAY
from scenelake.schemas import (
    LEDGER_TABLES,
    DOWNLOAD_EVENT,
    GRANULE,
    JOB,
    JOB_LOG,
    Table,
)
from scenelake.sources.ledger import DayFilter
from scenelake.sources.tables import read_table


def logs_on_day(
    spark: SparkSession, data_dir: str, *, day: date = BULK_RUN_DAY
) -> DataFrame:
    """Return all log lines for the given calendar day."""
    return _query_rows_for_day(spark, data_dir, JOB_LOG, "logged_at", day)


def jobs_for_day(
    spark: SparkSession, data_dir: str, *, day: date = FIRST_BULK_DAY
) -> DataFrame:
    """Return the jobs that processed the given ingestion day."""
    return _query_rows_for_day(spark, data_dir, JOB, "date_handled", day)


def granules_downloaded_on_day(
    spark: SparkSession, data_dir: str, *, day: date = BULK_RUN_DAY
) -> DataFrame:
    """Return the granules downloaded on the given calendar day."""
    return _query_rows_for_day(spark, data_dir, GRANULE, "downloaded_at", day)


def logs_for_jobs(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = FIRST_BULK_DAY,
    job_ids: Sequence[int] = (),
) -> DataFrame:
    """Return log lines for ``job_ids`` (default: the jobs that processed ``day``), numbered per job in time order."""
    return get_lines_for_jobs(
        read_table(spark, data_dir, JOB_LOG),
        _read_selected_jobs(spark, data_dir, day, job_ids),
    )


def granules_for_jobs(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = FIRST_BULK_DAY,
    job_ids: Sequence[int] = (),
) -> DataFrame:
    """Return the granules first seen by ``job_ids`` (default: the jobs that processed ``day``)."""
    jobs_df = _read_selected_jobs(spark, data_dir, day, job_ids)
    return job_reports.get_granules_for_jobs(
        read_table(spark, data_dir, GRANULE), jobs_df
    ).drop("date_handled")


def job_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per job with granule and log line counts, to help identify runs with errors."""
    granules_df, jobs_df, log_df = (
        read_table(spark, data_dir, table) for table in LEDGER_TABLES
    )
    return job_reports.build_job_overview(jobs_df, granules_df, log_df)


def job_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs whose stored status is inconsistent with their events, such as SUCCESS with failed downloads."""
    return job_reports.audit_job_statuses(
        read_table(spark, data_dir, JOB), read_table(spark, data_dir, DOWNLOAD_EVENT)
    )


def sweep_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and recovered granules by the age of the processed day, to tune the sweep's lookback window."""
    return job_reports.compute_yield_by_age(
        read_table(spark, data_dir, JOB), read_table(spark, data_dir, DOWNLOAD_EVENT)
    )


def _query_rows_for_day(
    spark: SparkSession, data_dir: str, table: Table, column: str, day: date
) -> DataFrame:
    """Query one day's rows with Spark SQL. A CTE shadows the table name with only that day's partitions."""
    pruned_df = read_table(spark, data_dir, table, DayFilter(column, [day]))
    statement = f"WITH {table.name} AS (TABLE {{folders}}) SELECT * FROM {table.name} WHERE date({column}) = :day"
    return spark.sql(statement, {"day": day}, folders=pruned_df)


def _read_selected_jobs(
    spark: SparkSession, data_dir: str, day: date, job_ids: Sequence[int]
) -> DataFrame:
    job_filter = F.col("id").isin(*job_ids) if job_ids else F.col("date_handled") == day
    return read_table(spark, data_dir, JOB).where(job_filter)
