"""Reports that join jobs with their granules, log lines and notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions.predicates import first_matching_label
from scenelake.functions.times import day_of
from scenelake.operators.attempts import (
    build_attempt_history,
    build_attempts,
    compute_job_progress,
    aggregate_attempt_states,
)
from scenelake.operators.joins import broadcast_if_small, filter_by_values
from scenelake.operators.logs import error_lines


def build_job_overview(
    jobs: DataFrame, granules: DataFrame, log: DataFrame
) -> DataFrame:
    """Return one row per job with its granule counts, log line counts and last error.

    Both large tables are aggregated to one row per job before joining, and summaries are read only for ERROR lines.
    """
    status = F.col("download_status")
    granule_counts = granules.groupBy(F.col("downloader_job_id").alias("job_id")).agg(
        F.count("*").alias("granules"),
        F.count_if(status == "SUCCESS").alias("succeeded"),
        F.count_if(status == "ERROR").alias("failed"),
    )
    line_counts = log.groupBy("job_id").agg(
        F.count("*").alias("log_lines"),
        F.count_if(F.col("log_level") == "ERROR").alias("error_lines"),
        F.max("logged_at").alias("last_logged_at"),
    )
    last_error = F.max_by("summary", F.struct("logged_at", "id")).alias("last_error")
    return (
        jobs.select(F.col("id").alias("job_id"), "date_handled", "status")
        .join(granule_counts, "job_id", "left")
        .join(line_counts, "job_id", "left")
        .join(error_lines(log).groupBy("job_id").agg(last_error), "job_id", "left")
        .fillna(0)
    )


def with_first_job(granules: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add ``job_status``, ``job_start_time`` and ``date_handled`` from the job that discovered each granule."""
    job_details = jobs.select(
        F.col("id").alias("downloader_job_id"),
        F.col("status").alias("job_status"),
        F.col("start_time").alias("job_start_time"),
        "date_handled",
    )
    enriched = granules.join(
        broadcast_if_small(job_details), "downloader_job_id", "left"
    )
    return enriched.select(*granules.columns, *job_details.columns[1:])


def get_granules_for_jobs(granules: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the granules discovered by ``jobs``, with the columns added by ``with_first_job``."""
    return with_first_job(
        filter_by_values(granules, "downloader_job_id", jobs.select("id")), jobs
    )


def audit_job_statuses(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Find jobs whose status is inconsistent with their events, with the most severe finding and counts for each."""
    status = F.col("status")
    findings = {
        "UNKNOWN_JOB": status.isNull(),
        "SUCCESS_BUT_NOT_DONE": (status == "SUCCESS") & ~F.col("done"),
        "SUCCESS_WITH_FAILURES": (status == "SUCCESS") & F.col("any_failure"),
        "DONE_BUT_NOT_SUCCESS": (status != "SUCCESS") & F.col("done"),
    }
    return (
        compute_job_progress(aggregate_attempt_states(events))
        .join(jobs.select(F.col("id").alias("job_id"), status), "job_id", "left")
        .select(
            "job_id",
            first_matching_label(findings).alias("finding"),
            status,
            "triggered",
            "errors",
            "in_flight",
        )
        .where(F.col("finding").isNotNull())
    )


def compute_yield_by_age(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Count jobs, jobs without attempts, and first-attempt and retry successes by the age of ``date_handled``."""
    is_success = F.col("outcome") == "SUCCESS"
    is_first_attempt = F.col("attempt_number") == 1
    counts = {
        "attempts": F.count("*"),
        "new_granules": F.count_if(is_success & is_first_attempt),
        "recovered_granules": F.count_if(is_success & ~is_first_attempt),
    }
    per_job = build_attempt_history(build_attempts(events)).groupBy(
        F.col("job_id").alias("id")
    )
    return (
        jobs.where(F.col("date_handled").isNotNull())
        .join(
            per_job.agg(*(count.alias(name) for name, count in counts.items())),
            "id",
            "left",
        )
        .groupBy(
            F.datediff(day_of(F.col("start_time")), "date_handled").alias("age_days")
        )
        .agg(
            F.count("*").alias("jobs"),
            F.count_if(F.isnull("attempts")).alias("idle_jobs"),
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts),
        )
    )
