"""Track scenes through the pipeline stages from feed to object store, including their local copies."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scenelake.functions import log_lines
from scenelake.functions.predicates import first_matching_label
from scenelake.functions.times import day_of, start_of_day
from scenelake.operators.logs import upload_lines
from scenelake.operators.skew import find_hot_keys
from scenelake.operators.windows import with_group_values

_STAGES = ("listed", "started", "finished", "storing", "stored")
_LOCAL_COPY_KEY = ["uuid", "job_id"]


def build_stage_timelines(
    entries: DataFrame, events: DataFrame, log: DataFrame, granules: DataFrame
) -> DataFrame:
    """Return each scene's earliest timestamp per stage, furthest stage reached and ledger status.

    The four sources are unioned instead of joined, which allows partial aggregation and needs only one shuffle.
    """
    status = F.col("status")
    event_time = F.col("event_time")
    logged_at = F.col("logged_at")
    sources = [
        entries.select("uuid", F.col("fetched_at").alias("listed_at")),
        events.where(
            F.isnotnull("uuid") & status.isin("DOWNLOADING", "SUCCESS")
        ).select(
            "uuid",
            F.when(status == "DOWNLOADING", event_time).alias("started_at"),
            F.when(status == "SUCCESS", event_time).alias("finished_at"),
        ),
        upload_lines(log).select(
            "uuid",
            F.when(~F.col("confirms"), logged_at).alias("storing_at"),
            F.when(F.col("confirms"), logged_at).alias("stored_at"),
        ),
        granules.select("uuid", "download_status"),
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
    time_columns = [f"{stage}_at" for stage in _STAGES]
    timelines = combined.groupBy("uuid").agg(
        *(F.min(name).alias(name) for name in (*time_columns, "download_status"))
    )
    furthest_stage = first_matching_label(
        {stage.upper(): F.isnotnull(f"{stage}_at") for stage in reversed(_STAGES)}
    )
    return timelines.select(
        "uuid",
        *time_columns,
        F.coalesce(furthest_stage, F.lit("NONE")).alias("furthest_stage"),
        "download_status",
    )


def track_local_copies(log: DataFrame) -> DataFrame:
    """Return when each job's copy of a granule was downloaded (``appeared_at``) and removed after upload (``removed_at``)."""
    logged_at = F.col("logged_at")
    appeared_at = F.col("appeared_at")
    hot_keys = find_hot_keys(log, _LOCAL_COPY_KEY, derive=_parse_local_copy_lines)
    lines = with_group_values(
        _parse_local_copy_lines(log),
        _LOCAL_COPY_KEY,
        {"appeared_at": F.min(F.when(F.col("fetched"), logged_at))},
        hot_keys,
    )
    removal_time = F.when(~F.col("fetched") & (logged_at >= appeared_at), logged_at)
    return (
        lines.where(appeared_at.isNotNull())
        .groupBy(*_LOCAL_COPY_KEY, appeared_at)
        .agg(F.min(removal_time).alias("removed_at"))
    )


def compute_disk_usage(copies: DataFrame, products: DataFrame) -> DataFrame:
    """Return the number of copies added and removed, peak disk usage and end-of-day usage for each day with activity.

    Disk usage is a running sum over all timestamps. It is computed within each minute, then across each day's minutes
    and finally across days, so the single-partition window only receives one row per day.
    """
    size = F.coalesce("size_bytes", F.lit(0))
    is_orphaned = F.isnull("removed_at").cast("int")
    copies_with_size = copies.join(
        products.select("uuid", "size_bytes"), "uuid", "left"
    )
    deltas = copies_with_size.select(
        "*",
        F.stack(F.lit(2), "appeared_at", F.lit(1), "removed_at", F.lit(-1)).alias(
            "at", "sign"
        ),
    )
    timestamp = F.col("at")
    net_change = F.col("change")
    by_timestamp = deltas.where(timestamp.isNotNull()).groupBy(timestamp)
    by_timestamp = by_timestamp.agg(
        F.count_if(F.col("sign") > 0).alias("appeared"),
        F.count_if(F.col("sign") < 0).alias("removed"),
        F.sum(size * is_orphaned).alias("stranded"),
        F.sum(size * F.col("sign")).alias("change"),
    ).withColumns(
        {
            "rise": net_change,
            "log_day": day_of(timestamp),
            "minute": F.hour(timestamp) * 60 + F.minute(timestamp),
        }
    )
    by_day = _roll_up_periods(
        _roll_up_periods(by_timestamp, ["log_day", "minute"]), ["log_day"]
    )

    running_window = Window.orderBy("log_day")
    end_bytes = F.sum(net_change).over(running_window)
    # Usage carried over from earlier days counts towards the peak, unless the day's first change is exactly at midnight.
    peak_increase = F.greatest(
        "rise", F.when(timestamp > start_of_day(F.col("log_day")), 0)
    )
    return by_day.select(
        "log_day",
        "appeared",
        "removed",
        (end_bytes - net_change + peak_increase).alias("peak_bytes"),
        F.sum(F.col("appeared") - F.col("removed"))
        .over(running_window)
        .alias("end_files"),
        end_bytes.alias("end_bytes"),
        F.sum("stranded").over(running_window).alias("stranded_bytes"),
    )


def _parse_local_copy_lines(log: DataFrame) -> DataFrame:
    summary = F.col("summary")
    lines = log.where(
        F.isnotnull("job_id")
        & log_lines.matches_template(
            summary, log_lines.FETCH_FINISHED, log_lines.STORED
        )
    )
    is_fetch = F.isnotnull(
        log_lines.classify_summary(summary, {"fetched": log_lines.FETCH_FINISHED})
    )
    uuid = F.when(is_fetch, log_lines.extract_fetch_uuid(summary)).otherwise(
        log_lines.extract_upload_uuid(summary)
    )
    return lines.select(
        uuid.alias("uuid"), "job_id", "logged_at", is_fetch.alias("fetched")
    )


def _roll_up_periods(intervals: DataFrame, period_columns: list[str]) -> DataFrame:
    """Aggregate consecutive intervals, each with a net ``change`` and a peak increase (``rise``), into longer periods."""
    interval_peak = (
        F.sum("change").over(Window.partitionBy(*period_columns).orderBy("at"))
        - F.col("change")
        + F.col("rise")
    )
    totals = (
        F.sum(name).alias(name)
        for name in ("appeared", "removed", "stranded", "change")
    )
    grouped = intervals.withColumn("reached", interval_peak).groupBy(*period_columns)
    return grouped.agg(*totals, F.max("reached").alias("rise"), F.min("at").alias("at"))
