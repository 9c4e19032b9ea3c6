"""Streams that monitor jobs, downloads and the log.

None of them sets a watermark: an event may arrive days late and must still correct an earlier result. Stream time,
the maximum event time seen so far, is stored in the ledger instead. State is keyed by job and granule, never by job
alone, to avoid skew from busy jobs. Each batch adds its deltas to small per-job aggregates.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.functions.times import timestamp_lit, same_day_at, span
from scenelake.operators.attempts import ATTEMPT_KEY
from scenelake.operators.joins import Batch, filter_by_values
from scenelake.operators.logs import compute_windowed_error_rates
from scenelake.schemas import Table
from scenelake.scratch import materialize
from scenelake.settings import CUTOFF
from scenelake.sources.ledger import Append, Change, Ledger, Note, Replace, Upsert
from scenelake.streaming.news import (
    ATTEMPT,
    to_weighted_deltas,
    track_attempt_updates,
    resolve_corrections,
)
from scenelake.streaming.sink import LedgerStream

STALL_TIMEOUT = timedelta(minutes=10)

JOB_SIGNAL = Table.of(
    "job_signal",
    job_id="bigint",
    processed="bigint",
    errors="bigint",
    done_at="timestamp_ntz",
)
JOB_VERDICT = Table.of(
    "job_verdict",
    job_id="bigint",
    cutoff_at="timestamp_ntz",
    triggered="bigint",
    unfinished="bigint",
    status="string",
)
STALL_ALERT = ATTEMPT.extended("stall_alert", withdrawn="boolean")
LOG_WINDOW = Table.of(
    "log_window",
    window_start="timestamp_ntz",
    log_lines="bigint",
    warning_lines="bigint",
    error_lines="bigint",
    error_rate="double",
)

_JOB_COUNTS = Table.of(
    "job_tally",
    job_id="bigint",
    processed="bigint",
    in_flight="bigint",
    errors="bigint",
    feed_end_at="timestamp_ntz",
    last_end_at="timestamp_ntz",
)
# Changelog of end times added (weight 1) or retracted (-1). Read only when a job's latest end time is retracted.
_END_TIME_COUNTS = Table.of(
    "counted_end", job_id="bigint", ended_at="timestamp_ntz", weight="bigint"
)
# Attempt counts with start and end times rounded up to the next cutoff, enough to derive a job's state at any cutoff.
_CUTOFF_COUNTS = Table.of(
    "night_tally",
    key_size=3,
    job_id="bigint",
    started_at="timestamp_ntz",
    ended_at="timestamp_ntz",
    weight="bigint",
    first_feed_end_at="timestamp_ntz",
)
_WATCHED_DOWNLOAD = ATTEMPT.extended("watched_download")


def signal_job_completion(ledger: Ledger, events: DataFrame) -> LedgerStream:
    """Maintain ``job_signal``, with one row per job whose feed and attempts have all ended."""
    stream_name = "job_completion"
    weight = F.col("weight")
    ended_at = F.col("ended_at")

    def build_changes(batch: Batch) -> list[Change]:
        updates = resolve_corrections(ledger, stream_name, batch)
        deltas_df = to_weighted_deltas(updates.rows)
        count_deltas_df = deltas_df.select(
            "job_id",
            weight.alias("processed"),
            F.when(ended_at.isNull(), weight).otherwise(0).alias("in_flight"),
            F.when(F.col("outcome") == "ERROR", weight).otherwise(0).alias("errors"),
            "feed_end_at",
            F.when(weight > 0, ended_at).alias("last_end_at"),
        )
        counts_df = (
            count_deltas_df.unionByName(ledger.read(_JOB_COUNTS))
            .groupBy("job_id")
            .agg(
                *(
                    F.sum(count_col).alias(count_col)
                    for count_col in ("processed", "in_flight", "errors")
                ),
                *(
                    F.max(time_col).alias(time_col)
                    for time_col in ("feed_end_at", "last_end_at")
                ),
            )
        )
        end_deltas_df = to_weighted_deltas(updates.rows.where("before != after")).where(
            (weight != 0) & ended_at.isNotNull()
        )
        counts_df = (
            materialize(_recompute_last_end_times(ledger, counts_df, end_deltas_df))
            if updates.corrections
            else counts_df
        )
        completed_df = counts_df.where(
            F.isnotnull("feed_end_at") & (F.col("in_flight") == 0)
        )
        signals_df = completed_df.withColumn(
            "done_at", F.greatest("last_end_at", "feed_end_at")
        )
        return [
            *updates.corrections,
            Append(_END_TIME_COUNTS, end_deltas_df),
            Replace(_JOB_COUNTS, counts_df),
            Replace(JOB_SIGNAL, signals_df),
        ]

    return LedgerStream(
        stream_name, ledger, track_attempt_updates(events), build_changes
    )


def enforce_cutoff(
    ledger: Ledger,
    events: DataFrame,
    read_jobs: Callable[[], DataFrame],
    cutoff: time = CUTOFF,
) -> LedgerStream:
    """Maintain ``job_verdict``: SUCCESS if a job completed by its cutoff, else FAILED once stream time reaches it.

    ``read_jobs`` returns the job table. It is called for every batch to pick up jobs created after the stream started.
    """
    stream_name = "job_cutoff"
    cutoff_at = F.col("cutoff_at")

    def round_up_to_cutoff(timestamp: Column) -> Column:
        same_day_cutoff = same_day_at(timestamp, cutoff)
        return F.when(timestamp <= same_day_cutoff, same_day_cutoff).otherwise(
            same_day_cutoff + span(timedelta(days=1))
        )

    def is_within_cutoff(time_col: str) -> Column:
        return (F.col(time_col) <= cutoff_at).eqNullSafe(True)

    def count_attempts(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("weight")).otherwise(0))

    def build_changes(batch: Batch) -> list[Change]:
        updates, (_, stream_time, time_property) = resolve_corrections(
            ledger, stream_name, batch
        ), _advance_stream_time(ledger, stream_name, batch)
        deltas_df = to_weighted_deltas(updates.rows).withColumns(
            {
                time_col: round_up_to_cutoff(F.col(time_col))
                for time_col in ("started_at", "ended_at")
            }
        )
        counts_df = materialize(
            deltas_df.select(_CUTOFF_COUNTS.columns)
            .unionByName(ledger.read(_CUTOFF_COUNTS))
            .groupBy(_CUTOFF_COUNTS.key)
            .agg(
                F.sum("weight").alias("weight"),
                F.min("first_feed_end_at").alias("first_feed_end_at"),
            )
        )
        jobs_df = (
            read_jobs()
            .select(F.col("id"), same_day_at(F.col("start_time"), cutoff))
            .toDF("job_id", "cutoff_at")
        )
        unfinished_count = count_attempts(
            is_within_cutoff("started_at") & ~is_within_cutoff("ended_at")
        )
        is_complete = F.bool_or(is_within_cutoff("first_feed_end_at")) & (
            unfinished_count == 0
        )
        status = (
            F.when(is_complete, "SUCCESS")
            .when(cutoff_at <= timestamp_lit(stream_time), "FAILED")
            .otherwise("STARTED")
        )
        job_statuses = counts_df.join(jobs_df, "job_id").groupBy("job_id", "cutoff_at")
        job_statuses = job_statuses.agg(
            count_attempts(is_within_cutoff("started_at")), unfinished_count, status
        ).toDF(*JOB_VERDICT.columns)
        return [
            *updates.corrections,
            time_property,
            Replace(_CUTOFF_COUNTS, counts_df),
            Replace(JOB_VERDICT, job_statuses),
        ]

    return LedgerStream(
        stream_name, ledger, track_attempt_updates(events), build_changes
    )


def alert_on_stalls(
    ledger: Ledger, events: DataFrame, stall_after: timedelta = STALL_TIMEOUT
) -> LedgerStream:
    """Maintain ``stall_alert``: attempts that did not end within ``stall_after``, measured in stream time.

    Only attempts that may still time out are tracked across batches, and only changed alerts are written.
    """
    stream_name = "stalled_downloads"

    def is_late_or_unfinished(attempt: Column) -> Column:
        deadline = attempt["started_at"] + span(stall_after)
        return F.coalesce(attempt["ended_at"] > deadline, deadline.isNotNull())

    def has_stalled(attempt: Column, as_of: datetime) -> Column:
        return is_late_or_unfinished(attempt) & (
            attempt["started_at"] + span(stall_after) < timestamp_lit(as_of)
        )

    def build_changes(batch: Batch) -> list[Change]:
        updates, (previous_time, stream_time, time_property) = resolve_corrections(
            ledger, stream_name, batch
        ), _advance_stream_time(ledger, stream_name, batch)
        before, after = F.col("before"), F.col("after")
        stored_attempt = F.struct(*(field.name for field in ATTEMPT.value_fields))
        unchanged_df = ledger.read(_WATCHED_DOWNLOAD).join(
            batch.select(*ATTEMPT_KEY).join_side(), list(ATTEMPT_KEY), "left_anti"
        )
        attempts_df = updates.rows.select(*ATTEMPT_KEY, before, after).union(
            unchanged_df.select(*ATTEMPT_KEY, stored_attempt, stored_attempt)
        )
        was_stalled = has_stalled(before, previous_time)
        is_stalled = has_stalled(after, stream_time)
        changed_df = attempts_df.where(
            (was_stalled != is_stalled) | (is_stalled & (before != after))
        )
        watched_df = attempts_df.where(
            is_late_or_unfinished(after) & ~is_stalled
        ).select(*ATTEMPT_KEY, "after.*")
        alerts_df = changed_df.select(
            *ATTEMPT_KEY, "after.*", (~is_stalled).alias("withdrawn")
        )
        return [
            *updates.corrections,
            time_property,
            Replace(_WATCHED_DOWNLOAD, watched_df),
            Upsert(STALL_ALERT, alerts_df),
        ]

    return LedgerStream(
        stream_name, ledger, track_attempt_updates(events), build_changes
    )


def get_active_alerts(ledger: Ledger) -> DataFrame:
    """Return the stall alerts that have not been withdrawn by a late event."""
    return ledger.read(STALL_ALERT).where(~F.col("withdrawn")).drop("withdrawn")


def watch_error_rate(ledger: Ledger, log_df: DataFrame) -> LedgerStream:
    """Maintain ``log_window``: the log's error rate in sliding one-hour windows."""

    def build_changes(updated_windows: Batch) -> list[Change]:
        return [Upsert(LOG_WINDOW, updated_windows.rows)]

    return LedgerStream(
        "log_error_windows", ledger, compute_windowed_error_rates(log_df), build_changes
    )


def _recompute_last_end_times(
    ledger: Ledger, counts_df: DataFrame, end_deltas_df: DataFrame
) -> DataFrame:
    """Recompute each retracted ``last_end_at`` from all the job's end times, since a running max cannot be undone."""
    retracted_df = end_deltas_df.where(F.col("weight") < 0).select(
        "job_id", F.col("ended_at").alias("last_end_at")
    )
    affected_jobs_df = counts_df.join(
        retracted_df, ["job_id", "last_end_at"], "left_semi"
    ).select("job_id")
    changelog_df = filter_by_values(
        ledger.read(_END_TIME_COUNTS).unionByName(
            end_deltas_df.select(_END_TIME_COUNTS.columns)
        ),
        "job_id",
        affected_jobs_df,
    )
    valid_end_times_df = (
        changelog_df.groupBy("job_id", "ended_at")
        .agg(F.sum("weight").alias("weight"))
        .where(F.col("weight") > 0)
    )
    recomputed_df = counts_df.join(
        valid_end_times_df.groupBy("job_id").agg(F.max("ended_at").alias("redone")),
        "job_id",
        "left",
    )
    return recomputed_df.withColumn(
        "last_end_at", F.coalesce("redone", "last_end_at")
    ).drop("redone")


def _advance_stream_time(
    ledger: Ledger, stream_name: str, batch: Batch
) -> tuple[datetime, datetime, Change]:
    """Return the stream time before and after this batch, and the change that persists the new value."""
    property_key = f"stream.{stream_name}.time"
    previous_time = datetime.fromisoformat(
        ledger.notes.get(property_key, datetime.min.isoformat())
    )
    stream_time = max(
        previous_time,
        batch.rows.agg(F.max("last_event_at")).first()[0] or previous_time,
    )
    return previous_time, stream_time, Note(property_key, stream_time.isoformat())
