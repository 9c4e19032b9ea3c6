"""The state of granules, rebuilt from notifications that may arrive late, twice or out of order.

Everything is a minimum or maximum over the events. Order and repeats therefore do not matter, and each task reduces its
own events before the shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scenelake.functions.predicates import first_matching_label
from scenelake.functions.times import day_of

EVENT_STATES = ("NOT_STARTED", "DOWNLOADING", "SUCCESS", "ERROR")
TERMINAL_STATES = ("SUCCESS", "ERROR")


def state_events(events: DataFrame) -> DataFrame:
    """The notifications that report a granule's state, as opposed to a job's."""
    return events.where(F.col("uuid").isNotNull() & F.col("status").isin(*EVENT_STATES))


def get_latest_states(events: DataFrame) -> DataFrame:
    """Per granule: its latest state, the first and last job that reported on it, and its latest success."""
    success = F.when(
        F.col("status") == "SUCCESS", F.struct("event_time", "event_id", "checksum")
    )
    states = state_events(events).groupBy("uuid")
    return states.agg(
        _latest_event().alias("latest"),
        F.min(F.struct("event_time", "event_id", "job_id")).alias("earliest"),
        F.max(success).alias("success"),
    ).select(
        "uuid",
        "latest.status",
        F.col("latest.event_time").alias("state_time"),
        F.col("earliest.job_id").alias("first_job_id"),
        F.col("latest.job_id").alias("last_job_id"),
        F.col("success.event_time").alias("downloaded_at"),
        "success.checksum",
    )


def find_state_drift(granules: DataFrame, events: DataFrame) -> DataFrame:
    """Granules whose stored status disagrees with their notifications. No event can set INVALID or ARCHIVED."""
    stored = F.col("stored_status")
    notified = F.col("event_status")
    findings = {
        "NO_ROW": stored.isNull(),
        "NO_EVENTS": notified.isNull(),
        "STATUS_DIFFERS": (stored != notified) & ~stored.isin("INVALID", "ARCHIVED"),
    }
    return (
        granules.select("uuid", F.col("download_status").alias("stored_status"))
        .join(
            get_latest_states(events).select(
                "uuid", F.col("status").alias("event_status")
            ),
            "uuid",
            "full",
        )
        .select(
            "uuid", first_matching_label(findings).alias("finding"), stored, notified
        )
        .where(F.col("finding").isNotNull())
    )


def compute_daily_backlog(
    events: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """How many granules stood in each state at the end of each day.

    A granule's change of state is one more in the new state and one fewer in the old. Running sums of these moves
    give the counts, so no granule is repeated for the days on which nothing happens to it.
    """
    day = day_of(F.col("event_time"))
    day_ends = (
        state_events(events)
        .where(day <= last_day)
        .groupBy("uuid", F.greatest(day, F.lit(first_day)).alias("report_day"))
        .agg(_latest_event()["status"].alias("entered"))
        .withColumn(
            "left",
            F.lag("entered").over(Window.partitionBy("uuid").orderBy("report_day")),
        )
    )
    moves = day_ends.select(
        "report_day",
        F.stack(F.lit(2), "entered", F.lit(1), "left", F.lit(-1)).alias(
            "status", "move"
        ),
    ).where(F.col("status").isNotNull())
    statuses = events.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit([*EVENT_STATES])).alias("status")
    )
    calendar = F.sequence(F.lit(first_day), F.lit(last_day), F.expr("INTERVAL 1 DAY"))
    quiet = statuses.select(
        F.explode(calendar).alias("report_day"), "status", F.lit(0).alias("move")
    )
    net = (
        moves.unionByName(quiet)
        .groupBy("report_day", "status")
        .agg(F.sum("move").alias("move"))
    )
    so_far = F.sum("move").over(Window.partitionBy("status").orderBy("report_day"))
    return net.select("report_day", "status", so_far.alias("granules"))


def _latest_event() -> Column:
    """The latest event by time. At equal times an end outranks a start, which may have been written after it."""
    is_end = F.col("status").isin(*TERMINAL_STATES).alias("is_end")
    return F.max(F.struct("event_time", is_end, "event_id", "status", "job_id"))
