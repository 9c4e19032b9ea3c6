"""Incremental updates from each micro-batch of events, so that per-batch work does not grow with stream history.

Spark's state store holds the events that determine each granule or attempt, tagged with the batch they first arrived
in. Superseded and duplicate events leave the state unchanged; only events tagged with the current batch are updates.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.operators.attempts import ATTEMPT_KEY
from scenelake.operators.joins import Batch
from scenelake.operators.lifecycle import TERMINAL_STATES, state_events
from scenelake.operators.patches import GIVEN_COLUMNS
from scenelake.schemas import GRANULE, Table
from scenelake.sources.ledger import Change, Ledger, Upsert

ATTEMPT = Table.of(
    "attempt",
    key_size=len(ATTEMPT_KEY),
    job_id="bigint",
    uuid="string",
    started_at="timestamp_ntz",
    ended_at="timestamp_ntz",
    outcome="string",
)


class ResolvedUpdates(NamedTuple):
    """A ``track_attempt_updates`` batch with exact ``before`` values, plus the corrections to commit, if any."""

    rows: DataFrame
    corrections: list[Change]


def track_granule_updates(events: DataFrame) -> DataFrame:
    """Return partial granule updates: the status from the latest event and download details from the latest success."""
    status = F.col("status")
    event_time = F.col("event_time")
    batch_priority = (-F.col("batch")).alias("seniority")
    latest_event = F.max(
        F.struct(
            event_time,
            status.isin(*TERMINAL_STATES),
            "event_id",
            batch_priority,
            status,
        )
    )
    latest_success = F.max(
        F.when(
            status == "SUCCESS",
            F.struct(event_time, "event_id", batch_priority, "checksum"),
        )
    )
    tagged_df = state_events(events).withColumn("batch", _batch_timestamp())
    state_df = tagged_df.groupBy("uuid").agg(
        latest_event.alias("latest"), latest_success.alias("success")
    )

    def get_updated_columns(event_col: str, columns: list[str]) -> Column:
        return F.when(
            F.col(event_col)["seniority"] == -_batch_timestamp(), F.lit(columns)
        ).otherwise(F.array())

    update_exprs = {
        field.name: F.lit(None).cast(field.type) for field in GRANULE.value_fields
    } | {
        "download_status": F.col("latest.status"),
        "downloaded_at": F.col("success.event_time"),
        "checksum": F.col("success.checksum"),
        "validated": F.lit(False),
        GIVEN_COLUMNS: F.concat(
            get_updated_columns("latest", ["download_status"]),
            get_updated_columns("success", ["downloaded_at", "checksum", "validated"]),
        ),
    }
    return (
        state_df.withColumns(update_exprs)
        .select("uuid", *update_exprs)
        .where(F.size(GIVEN_COLUMNS) > 0)
    )


def track_attempt_updates(events: DataFrame) -> DataFrame:
    """Return the attempt state ``before`` and ``after`` the batch for each job and uuid with an event in it.

    The row with a null uuid carries the job's feed end time. For both the start and the end of an attempt, the state
    holds the earliest event overall and the earliest from the first batch that had one. If a later batch contains an
    earlier event, the row is flagged ``corrected``, and its ``before`` is exact only after ``resolve_corrections``.
    """
    status = F.col("status")
    event_time = F.col("event_time")
    batch_time = F.col("batch")
    event_filters = {
        "start": status == "DOWNLOADING",
        "end": status.isin(*TERMINAL_STATES),
    }
    sort_keys = {
        "": F.struct(event_time, "event_id", batch_time, status),
        "first_": F.struct(batch_time, event_time, "event_id", status),
    }
    tagged_df = events.withColumn("batch", _batch_timestamp())
    state_df = tagged_df.groupBy("uuid", "job_id").agg(
        *(
            F.min(F.when(F.isnotnull("uuid") & event_filter, sort_key)).alias(
                prefix + event_col
            )
            for event_col, event_filter in event_filters.items()
            for prefix, sort_key in sort_keys.items()
        ),
        F.min(F.when(status == "FEED_END", event_time)).alias("first_feed_end_at"),
        F.max(F.when(status == "FEED_END", event_time)).alias("feed_end_at"),
        F.max(event_time).alias("last_event_at"),
    )

    def is_new(event_col: str) -> Column:
        return F.col(event_col)["batch"] == _batch_timestamp()

    def get_previous_value(event_col: str, field_name: str) -> Column:
        return F.coalesce(
            *(
                F.when(~is_new(state_col), F.col(state_col)[field_name])
                for state_col in (event_col, f"first_{event_col}")
            )
        )

    field_sources = {
        "started_at": ("start", "event_time"),
        "ended_at": ("end", "event_time"),
        "outcome": ("end", "status"),
    }
    is_corrected = (is_new("start") & ~is_new("first_start")) | (
        is_new("end") & ~is_new("first_end")
    )
    return state_df.select(
        *ATTEMPT_KEY,
        F.struct(
            *(
                get_previous_value(*source).alias(name)
                for name, source in field_sources.items()
            )
        ).alias("before"),
        F.struct(
            *(
                F.col(event_col)[field_name].alias(name)
                for name, (event_col, field_name) in field_sources.items()
            )
        ).alias("after"),
        is_corrected.eqNullSafe(True).alias("corrected"),
        "first_feed_end_at",
        "feed_end_at",
        "last_event_at",
    )


def resolve_corrections(
    ledger: Ledger, stream_name: str, updates: Batch
) -> ResolvedUpdates:
    """Look up ``before`` for attempts corrected more than once. Only corrected attempts, which are rare, are stored."""
    corrected_batch = updates.where(F.col("corrected"))
    correction_table = ATTEMPT.extended(f"{stream_name}_correction")
    if not corrected_batch.rows.count():
        return ResolvedUpdates(updates.rows, [])
    value_columns = [field.name for field in ATTEMPT.value_fields]
    stored_df = ledger.read(correction_table, near=corrected_batch).select(
        *ATTEMPT_KEY, F.struct(*value_columns).alias("known")
    )
    before = F.struct(
        *(
            F.coalesce(F.col("known")[name], F.col("before")[name]).alias(name)
            for name in value_columns
        )
    )
    resolved_df = (
        corrected_batch.rows.join(stored_df, list(ATTEMPT_KEY), "left")
        .withColumn("before", before)
        .drop("known")
    )
    upsert = Upsert(
        correction_table, corrected_batch.rows.select(*ATTEMPT_KEY, "after.*")
    )
    return ResolvedUpdates(
        updates.rows.where(~F.col("corrected")).unionByName(resolved_df), [upsert]
    )


def to_weighted_deltas(updates_df: DataFrame) -> DataFrame:
    """Split each update into a ``before`` row (``weight`` -1) and an ``after`` row (1). Rows without a start get 0."""
    deltas_df = updates_df.select(
        "*",
        F.stack(F.lit(2), "before", F.lit(-1), "after", F.lit(1)).alias(
            "attempt", "sign"
        ),
    )
    weight = (
        F.when(F.isnotnull("attempt.started_at"), F.col("sign"))
        .otherwise(0)
        .cast("bigint")
    )
    return deltas_df.select(
        "job_id",
        "attempt.*",
        weight.alias("weight"),
        "first_feed_end_at",
        "feed_end_at",
    )


def _batch_timestamp() -> Column:
    """Return the batch timestamp in microseconds. Spark fixes the current time per micro-batch, even on replay."""
    return F.unix_micros(F.current_timestamp())
