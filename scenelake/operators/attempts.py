"""Download attempts and the job statuses and metrics derived from them.

An attempt is identified by a (job, granule) pair. It starts at the pair's earliest DOWNLOADING event and ends at its
earliest SUCCESS or ERROR event. Events are first aggregated by job and granule, which distributes large jobs across
all tasks. This leaves at most one row per job for each granule, so windows partitioned by granule stay small.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scenelake.functions.times import (
    floor_time,
    timestamp_lit,
    same_day_at,
    seconds_between,
    span,
)
from scenelake.operators.joins import Batch, broadcast_if_small
from scenelake.operators.lifecycle import TERMINAL_STATES
from scenelake.schemas import RETRYABLE_STATUSES
from scenelake.settings import CUTOFF, IN_FLIGHT_LIMIT

ATTEMPT_KEY = ("job_id", "uuid")

_HOUR = timedelta(hours=1)


def aggregate_attempt_states(events: DataFrame) -> DataFrame:
    """Aggregate events by job and uuid into an outcome and the start, end, feed end and last event times.

    Job-level events are aggregated into the row with a null uuid.
    """
    status = F.col("status")
    event_time = F.col("event_time")
    is_granule_event = F.col("uuid").isNotNull()
    is_terminal = is_granule_event & status.isin(*TERMINAL_STATES)
    # Only the outcome needs a struct. It forces a sort aggregate, which is faster with the high-cardinality key first.
    states = events.groupBy("uuid", "job_id").agg(
        F.min(F.when(is_granule_event & (status == "DOWNLOADING"), event_time)).alias(
            "started_at"
        ),
        F.min(F.when(is_terminal, event_time)).alias("ended_at"),
        F.min(
            F.when(is_terminal, F.struct(event_time, "event_id", status, "error_code"))
        ).alias("end"),
        F.max(F.when(status == "FEED_END", event_time)).alias("feed_end_at"),
        F.max(event_time).alias("last_event_at"),
    )
    return states.select(
        *ATTEMPT_KEY,
        "started_at",
        "ended_at",
        F.col("end.status").alias("outcome"),
        "end.error_code",
        "feed_end_at",
        "last_event_at",
    )


def build_attempts(events: DataFrame) -> DataFrame:
    """Return one row per attempt. ``ended_at``, ``outcome`` and ``error_code`` are null for unfinished attempts."""
    attempt_events = events.where(
        F.col("uuid").isNotNull()
        & F.col("status").isin("DOWNLOADING", *TERMINAL_STATES)
    )
    return (
        aggregate_attempt_states(attempt_events)
        .where(F.col("started_at").isNotNull())
        .drop("feed_end_at", "last_event_at")
    )


def compute_job_progress(states: DataFrame) -> DataFrame:
    """Aggregate attempt states into per-job attempt counts, a completion flag and the latest event times."""
    has_started = F.col("started_at").isNotNull()
    job_stats = states.groupBy("job_id").agg(
        F.count_if(has_started).alias("triggered"),
        F.count_if(has_started & F.col("outcome").isNotNull()).alias("finished"),
        F.count_if(has_started & (F.col("outcome") == "ERROR")).alias("errors"),
        F.max("feed_end_at").alias("feed_end_at"),
        F.max(F.when(has_started, F.col("ended_at"))).alias("last_end_at"),
        F.max("last_event_at").alias("last_event_at"),
    )
    in_flight = F.col("triggered") - F.col("finished")
    return job_stats.withColumns(
        {
            "in_flight": in_flight,
            "any_failure": F.col("errors") > 0,
            "done": F.col("feed_end_at").isNotNull() & (in_flight == 0),
        }
    )


def resolve_job_statuses(
    jobs: DataFrame, events: DataFrame, now: datetime, cutoff: time = CUTOFF
) -> DataFrame:
    """Return the job table with the status of STARTED jobs resolved and a ``previous_status`` column added.

    A job that completed by its cutoff is marked SUCCESS, even if some downloads failed. Otherwise it is marked FAILED
    once the cutoff has passed.
    """
    is_running = F.col("status") == "STARTED"
    cutoff_at = same_day_at(F.col("start_time"), cutoff)
    event_cutoffs = jobs.where(is_running).select(
        F.col("id").alias("job_id"),
        F.least(cutoff_at, timestamp_lit(now)).alias("horizon"),
    )
    on_time_events = events.join(broadcast_if_small(event_cutoffs), "job_id").where(
        F.col("event_time") <= F.col("horizon")
    )
    completed_jobs = (
        compute_job_progress(aggregate_attempt_states(on_time_events))
        .where("done")
        .select(F.col("job_id").alias("id"), "last_event_at")
    )
    new_status = F.when(F.col("last_event_at").isNotNull(), "SUCCESS").when(
        is_running & (cutoff_at <= timestamp_lit(now)), "FAILED"
    )
    updates = {
        "previous_status": F.col("status"),
        "status": F.coalesce(new_status, "status"),
        "end_time": F.coalesce("last_event_at", "end_time"),
    }
    return (
        jobs.join(completed_jobs, "id", "left")
        .withColumns(updates)
        .select(*jobs.columns, "previous_status")
    )


def build_attempt_history(attempts: DataFrame) -> DataFrame:
    """Number each granule's attempts chronologically and compute their durations."""
    started_at = F.col("started_at")
    ended_at = F.col("ended_at")
    return attempts.select(
        *ATTEMPT_KEY,
        F.row_number().over(_granule_attempt_window()).alias("attempt_number"),
        started_at,
        ended_at,
        F.coalesce("outcome", F.lit("UNFINISHED")).alias("outcome"),
        "error_code",
        F.when(ended_at < started_at, 0.0)
        .otherwise(seconds_between(started_at, ended_at))
        .alias("duration_seconds"),
    )


def compute_retry_rates(attempts: DataFrame) -> DataFrame:
    """Compute outcome counts, success rate and mean time since the previous attempt started, per attempt number."""
    outcome = F.col("outcome")
    attempt_window = _granule_attempt_window()
    numbered_attempts = attempts.select(
        outcome,
        F.row_number().over(attempt_window).alias("attempt_number"),
        seconds_between(
            F.lag("started_at").over(attempt_window), F.col("started_at")
        ).alias("wait_seconds"),
    )
    return numbered_attempts.groupBy("attempt_number").agg(
        F.count("*").alias("attempts"),
        F.count_if(outcome == "SUCCESS").alias("succeeded"),
        F.count_if(outcome == "ERROR").alias("failed"),
        F.count_if(outcome.isNull()).alias("unfinished"),
        F.try_divide(F.count_if(outcome == "SUCCESS"), F.count(outcome)).alias(
            "success_rate"
        ),
        (F.avg("wait_seconds") / 3600).alias("mean_wait_hours"),
    )


def find_failing_granules(
    attempts: DataFrame, granules: DataFrame, products: DataFrame, min_failures: int
) -> DataFrame:
    """Find retryable granules with at least ``min_failures`` consecutive failed attempts.

    Failures are counted from the start of the granule's last successful attempt, if there is one.
    """
    started_at = F.col("started_at")
    outcome = F.col("outcome")
    last_success = F.max(F.when(outcome == "SUCCESS", started_at)).over(
        Window.partitionBy("uuid")
    )
    failure_streaks = (
        attempts.withColumn("last_success", last_success)
        .where(
            (outcome == "ERROR")
            & F.coalesce(started_at > F.col("last_success"), F.lit(True))
        )
        .groupBy("uuid")
        .agg(
            F.count("*").alias("failures"),
            F.min(started_at).alias("failing_since"),
            F.max(started_at).alias("last_tried_at"),
            F.mode("error_code", deterministic=True).alias("usual_error_code"),
        )
    )
    failing = Batch.of(failure_streaks.where(F.col("failures") >= min_failures))
    retryable = failing.narrow(
        granules.where(F.col("download_status").isin(*RETRYABLE_STATUSES)), ["uuid"]
    )
    published = failing.narrow(
        products.select("uuid", F.lit(False).alias("withdrawn")), ["uuid"]
    )
    return (
        failing.rows.join(retryable, "uuid", "left_semi")
        .join(published, "uuid", "left")
        .fillna({"withdrawn": True})
    )


def compute_peak_concurrency(
    attempts: DataFrame, limit: int = IN_FLIGHT_LIMIT
) -> DataFrame:
    """Compute each job's peak number of concurrent attempts, when it first occurred, and whether it exceeds ``limit``.

    Concurrency is a running sum of starts (+1) and ends (-1). It is computed within each minute first, then across
    the job's minutes, so that no single task has to sort all attempts of a large job.
    """
    started_at = F.col("started_at")
    ended_at = F.col("ended_at")
    event_time = F.col("at")
    increment = F.coalesce(ended_at > started_at, F.lit(True)).cast("int")
    deltas = (
        attempts.select(
            "job_id",
            F.stack(F.lit(2), started_at, increment, ended_at, -increment).alias(
                "at", "move"
            ),
        )
        .where(event_time.isNotNull())
        .groupBy("job_id", "at")
        .agg(F.sum("move").alias("move"))
        .withColumn("minute", floor_time(event_time, timedelta(minutes=1)))
    )
    running_delta = F.sum("move").over(
        Window.partitionBy("job_id", "minute").orderBy("at")
    )
    minute_stats = (
        deltas.withColumn("rise", running_delta)
        .groupBy("job_id", "minute")
        .agg(F.sum("move").alias("move"), *_peak_aggregates("rise", "rise", "at"))
    )
    minute_peak = (
        F.sum("move").over(Window.partitionBy("job_id").orderBy("minute"))
        - F.col("move")
        + F.col("rise")
    )
    job_peaks = (
        minute_stats.withColumn("level", minute_peak)
        .groupBy("job_id")
        .agg(*_peak_aggregates("level", "peak", "at"))
    )
    peak = F.col("peak")
    return job_peaks.select(
        "job_id",
        peak,
        F.when(peak > 0, event_time).alias("peak_at"),
        (peak > limit).alias("over_limit"),
    )


def compute_hourly_throughput(attempts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute finished attempt counts, downloaded bytes and a rolling 24-hour byte total per clock hour."""
    succeeded = F.col("outcome") == "SUCCESS"
    size = F.col("size_bytes")
    hourly_stats = (
        attempts.where(F.col("ended_at").isNotNull())
        .join(products.select("uuid", "size_bytes"), "uuid", "left")
        .groupBy(floor_time(F.col("ended_at"), _HOUR).alias("hour"))
        .agg(
            F.struct(
                F.count_if(succeeded).alias("succeeded"),
                F.count_if(~succeeded).alias("failed"),
                F.count_if(succeeded & size.isNull()).alias("unsized"),
                F.coalesce(F.sum(F.when(succeeded, size)), F.lit(0)).alias(
                    "total_bytes"
                ),
            ).alias("own")
        )
    )
    # Explode each hour into itself and the next 23 to compute the rolling sum without an unpartitioned window.
    return (
        hourly_stats.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .groupBy((F.col("hour") + span(_HOUR) * F.col("ahead")).alias("hour_start"))
        .agg(
            F.max(F.when(F.col("ahead") == 0, F.col("own"))).alias("own"),
            F.sum("own.total_bytes").alias("bytes_24h"),
        )
        .where(F.col("own").isNotNull())
        .select("hour_start", "own.*", "bytes_24h")
    )


def _granule_attempt_window() -> Window:
    return Window.partitionBy("uuid").orderBy("started_at", "job_id")


def _peak_aggregates(
    value_column: str, alias: str, time_column: str
) -> tuple[Column, Column]:
    """Return aggregates for the maximum of ``value_column`` and the earliest ``time_column`` at which it occurs."""
    return F.max(value_column).alias(alias), F.min_by(
        time_column, F.struct(-F.col(value_column), time_column)
    ).alias(time_column)
