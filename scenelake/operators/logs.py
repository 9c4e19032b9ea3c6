"""Reports derived from the job log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scenelake.functions import log_lines
from scenelake.functions.times import day_of, floor_time, seconds_between, span
from scenelake.operators.joins import filter_by_values
from scenelake.operators.skew import find_hot_keys
from scenelake.operators.windows import with_group_values, with_rank
from scenelake.schemas import STORED_STATUSES

BURST_GAP = timedelta(minutes=5)

# Log message template for each notification status.
_LOG_MESSAGE_BY_STATUS = {
    "DOWNLOADING": log_lines.FETCH_STARTED,
    "SUCCESS": log_lines.FETCH_FINISHED,
    "ERROR": log_lines.FETCH_FAILED,
    "FEED_END": log_lines.JOB_FINISHED,
}


def error_lines(log: DataFrame) -> DataFrame:
    """Filter the log to ERROR-level lines."""
    return log.where(F.col("log_level") == "ERROR")


def get_lines_for_jobs(log: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the log lines of the given jobs, with a chronological ``line_number`` within each job."""
    return with_rank(
        filter_by_values(log, "job_id", jobs.select("id")),
        ["job_id"],
        ["logged_at", "id"],
        "line_number",
    )


def find_error_bursts(log: DataFrame, max_gap: timedelta = BURST_GAP) -> DataFrame:
    """Sessionize each job's error lines into bursts in which consecutive lines are at most ``max_gap`` apart.

    Lines in the same ``max_gap``-wide time bucket always belong to the same burst, so they are pre-aggregated. The
    window then processes one row per bucket, regardless of how many errors an outage logs.
    """
    logged_at = F.col("logged_at")
    time_buckets = (
        error_lines(log)
        .where(F.col("job_id").isNotNull())
        .groupBy("job_id", floor_time(logged_at, max_gap))
        .agg(
            F.min(logged_at).alias("first_at"),
            F.max(logged_at).alias("last_at"),
            F.count("*").alias("lines"),
            F.count_if(
                log_lines.matches_template(F.col("summary"), log_lines.FETCH_FAILED)
            ).alias("failures"),
        )
    )
    job_window = Window.partitionBy("job_id").orderBy("first_at")
    is_new_burst = F.col("first_at") > F.lag("last_at").over(job_window) + span(max_gap)
    return (
        time_buckets.withColumn("after_silence", is_new_burst)
        .withColumn("burst", F.count_if("after_silence").over(job_window))
        .groupBy("job_id", "burst")
        .agg(
            F.min("first_at").alias("burst_start"),
            F.max("last_at").alias("burst_end"),
            F.sum("lines").alias("error_lines"),
            F.sum("failures").alias("fetch_failures"),
        )
        .drop("burst")
    )


def compute_windowed_error_rates(
    log: DataFrame, window_duration: str = "1 hour", slide_duration: str = "15 minutes"
) -> DataFrame:
    """Compute line, warning and error counts and the error rate per sliding window. ``log`` may be a stream."""
    level = F.col("log_level")
    window_counts = log.groupBy(
        F.window("logged_at", window_duration, slide_duration)
    ).agg(
        F.count("*").alias("log_lines"),
        F.count_if(level == "WARNING").alias("warning_lines"),
        F.count_if(level == "ERROR").alias("error_lines"),
    )
    error_rate = F.col("error_lines") / F.col("log_lines")
    return window_counts.select(
        F.col("window.start").alias("window_start"),
        *window_counts.columns[1:],
        error_rate.alias("error_rate"),
    )


def count_failures_by_code(log: DataFrame, granules: DataFrame) -> DataFrame:
    """Count logged download failures, affected granules and those now stored, per day and error code."""
    summary = F.col("summary")
    failures = log.where(
        log_lines.matches_template(summary, log_lines.FETCH_FAILED)
    ).groupBy(
        day_of(F.col("logged_at")).alias("log_day"),
        F.coalesce(log_lines.error_code(F.col("details")), F.lit("unknown")).alias(
            "error_code"
        ),
        log_lines.extract_fetch_uuid(summary).alias("uuid"),
    )
    stored_granules = granules.where(
        F.col("download_status").isin(*STORED_STATUSES)
    ).select("uuid", F.lit(True).alias("held"))
    return (
        failures.count()
        .join(stored_granules, "uuid", "left")
        .groupBy("log_day", "error_code")
        .agg(
            F.sum("count").alias("log_lines"),
            F.count("*").alias("granules"),
            F.count("held").alias("recovered"),
        )
    )


def parse_log_events(log: DataFrame) -> DataFrame:
    """Parse download and job completion log lines into the notification schema, with null checksums."""
    summary = F.col("summary")
    status = log_lines.classify_summary(summary, _LOG_MESSAGE_BY_STATUS)
    return log.where(
        F.col("job_id").isNotNull()
        & log_lines.matches_template(summary, *_LOG_MESSAGE_BY_STATUS.values())
    ).select(
        F.col("id").alias("event_id"),
        F.when(status != "FEED_END", log_lines.extract_fetch_uuid(summary)).alias(
            "uuid"
        ),
        "job_id",
        status.alias("status"),
        F.col("logged_at").alias("event_time"),
        F.lit(None).cast("string").alias("checksum"),
        F.when(
            status == "ERROR", log_lines.error_code(F.col("details")).cast("int")
        ).alias("error_code"),
    )


def find_missing_notifications(log: DataFrame, events: DataFrame) -> DataFrame:
    """Find logged download starts and ends that have no matching notification, each with its earliest log time."""
    event_key = ["uuid", "job_id", "status"]
    logged_events = (
        parse_log_events(log)
        .dropna(subset="uuid")
        .select(*event_key, F.col("event_time").alias("logged_at"))
    )
    notifications = events.where(F.col("status").isin(*_LOG_MESSAGE_BY_STATUS)).select(
        event_key
    )
    # Union and aggregate instead of joining, so partial aggregation collapses a granule's duplicates before the shuffle.
    return (
        logged_events.unionByName(notifications, allowMissingColumns=True)
        .groupBy(event_key)
        .agg(
            F.min("logged_at").alias("logged_at"),
            F.bool_or(F.isnull("logged_at")).alias("notified"),
        )
        .where(~F.col("notified"))
        .select("job_id", "uuid", "status", "logged_at")
    )


def estimate_frequent_errors(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Estimate counts for the message patterns that account for roughly ``min_share`` or more of all errors.

    A single-pass frequent-items sketch avoids shuffling the long tail of rare patterns. Its error is below a tenth of
    ``min_share`` and the reporting threshold is 75% of ``min_share``, so there are no false negatives.
    """
    patterns = error_lines(log).select(
        log_lines.message_form(F.col("summary")).alias("form")
    )
    candidates = F.call_function(
        "approx_top_k",
        F.col("form"),
        F.lit(int(2 / min_share)),
        F.lit(int(40 / min_share)),
    )
    return (
        patterns.where(F.col("summary").isNotNull())
        .agg(F.count("*").alias("all_lines"), candidates.alias("candidates"))
        .select("all_lines", F.inline("candidates").alias("message_form", "log_lines"))
        .where(F.col("log_lines") >= 0.75 * min_share * F.col("all_lines"))
        .drop("all_lines")
    )


def upload_lines(log: DataFrame) -> DataFrame:
    """Parse ``uuid`` and ``worker`` from upload start and confirmation lines. ``confirms`` flags the confirmations."""
    summary = F.col("summary")
    return log.where(
        log_lines.matches_template(summary, log_lines.STORING, log_lines.STORED)
    ).select(
        "id",
        "logged_at",
        "job_id",
        log_lines.extract_upload_uuid(summary).alias("uuid"),
        log_lines.extract_upload_worker(summary).alias("worker"),
        summary.startswith(log_lines.STORED.partition("%")[0]).alias("confirms"),
    )


def compute_worker_load(log: DataFrame) -> DataFrame:
    """Compute started and confirmed upload counts and confirmed upload durations, per job and worker."""
    upload_key = ["uuid", "job_id", "worker"]
    logged_at = F.col("logged_at")
    began_at = F.col("began_at")
    lines = upload_lines(log).where(F.col("job_id").isNotNull())
    hot_keys = find_hot_keys(log, upload_key, derive=upload_lines)
    lines_with_start = with_group_values(
        lines,
        upload_key,
        {"began_at": F.min(F.when(~F.col("confirms"), logged_at))},
        hot_keys,
    )
    duration_seconds = F.when(
        F.col("confirms") & (logged_at >= began_at),
        seconds_between(began_at, logged_at),
    )
    uploads = (
        lines_with_start.where(began_at.isNotNull())
        .groupBy(*upload_key)
        .agg(F.min(duration_seconds).alias("seconds"))
    )
    return uploads.groupBy("job_id", "worker").agg(
        F.count("*").alias("uploads"),
        F.count("seconds").alias("confirmed"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def find_unconfirmed_uploads(log: DataFrame, granules: DataFrame) -> DataFrame:
    """Find granules marked SUCCESS whose latest upload has no confirmation at or after its start time."""
    is_confirmation = F.col("confirms")
    upload_start = F.struct(
        F.col("logged_at").alias("began_at"), "id", "job_id", "worker"
    )
    by_granule = upload_lines(log).groupBy("uuid")
    return (
        by_granule.agg(
            F.max(F.when(~is_confirmation, upload_start)).alias("upload"),
            F.max(F.when(is_confirmation, F.col("logged_at"))).alias("confirmed_at"),
        )
        .where(
            F.coalesce(
                F.col("confirmed_at") < F.col("upload.began_at"),
                F.col("upload").isNotNull(),
            )
        )
        .join(granules.where(F.col("download_status") == "SUCCESS"), "uuid")
        .select(
            "uuid", "upload.job_id", "upload.worker", "upload.began_at", "s3_location"
        )
    )
