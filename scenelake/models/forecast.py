"""Forecast how much of the download backlog a run will complete before its cutoff."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from scenelake.functions.times import day_of
from scenelake.models.downloads import with_predicted_seconds, with_failure_risk
from scenelake.models.features import with_next_attempt_features
from scenelake.operators.admission import admitted, with_admission_decision
from scenelake.operators.catalogue import filter_eligible_products
from scenelake.schemas import Table
from scenelake.settings import IN_FLIGHT_LIMIT, RunSettings
from scenelake.sources.literals import create_local_df

_FORECAST = Table.of(
    "forecast",
    plan_day="date",
    run_order="int",
    granules="bigint",
    size_bytes="bigint",
    expected_failures="double",
    expected_seconds="double",
    expected_end="timestamp_ntz",
    in_time="boolean",
)
_HOUR = timedelta(hours=1)


def get_pending_products(
    products: DataFrame, granules: DataFrame, attempts: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return the catalogue products the run would admit, with ``plan_day`` and all features except ``hour``."""
    eligible_df = filter_eligible_products(
        products, tile_filter=settings.tile_filter
    ).select("uuid", "size_bytes", day_of(F.col("ingested_at")).alias("plan_day"))
    pending_df = admitted(
        with_admission_decision(
            eligible_df.where(F.col("plan_day").isin(settings.days)),
            granules,
            settings.allow_repeat,
        )
    )
    return with_next_attempt_features(pending_df.select(eligible_df.columns), attempts)


def forecast_run(
    pending_df: DataFrame,
    failure_model: PipelineModel,
    duration_model: PipelineModel,
    settings: RunSettings,
    concurrency: float = IN_FLIGHT_LIMIT,
) -> DataFrame:
    """Forecast the workload and completion time of each plan day from the output of ``get_pending_products``.

    Assumes days are processed sequentially in run order, with ``concurrency`` downloads in flight on average, each
    taking as long as a successful download. Spark aggregates each day's predictions for all 24 possible hours. The
    driver then uses those 24 rows per day to simulate the fraction of work completed in each hour.
    """
    hourly_df = pending_df.withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(23)))
    )
    scored_df = with_predicted_seconds(
        with_failure_risk(hourly_df, failure_model), duration_model
    )
    totals_df = scored_df.groupBy("plan_day", "hour").agg(
        F.count("*").alias("granules"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("size_bytes"),
        F.sum("risk").alias("failures"),
        (F.sum("predicted_seconds") / concurrency).alias("seconds"),
    )
    totals = sorted(totals_df.collect())
    forecasts = []
    clock, cutoff = (
        datetime.combine(settings.today, time)
        for time in (settings.start_time, settings.cutoff)
    )
    for run_order, day in enumerate(settings.days):
        hourly_totals = [row for row in totals if row["plan_day"] == day]
        seconds, failures = (
            _simulate_day(hourly_totals, clock) if hourly_totals else (0.0, 0.0)
        )
        clock += timedelta(seconds=seconds)
        workload = [
            hourly_totals[0][name] if hourly_totals else 0
            for name in ("granules", "size_bytes")
        ]
        forecasts.append(
            (
                day,
                run_order,
                *workload,
                round(failures, 3),
                round(seconds, 3),
                clock,
                clock <= cutoff,
            )
        )
    return create_local_df(
        pending_df.sparkSession,
        _FORECAST,
        (dict(zip(_FORECAST.columns, row)) for row in forecasts),
    )


def _simulate_day(hourly_totals: Sequence[Row], start: datetime) -> tuple[float, float]:
    """Simulate a day's workload hour by hour from ``start`` and return the elapsed seconds and expected failures."""
    clock, remaining, failures = start, 1.0, 0.0
    while remaining > 0:
        totals = hourly_totals[clock.hour]
        next_hour = clock.replace(minute=0, second=0, microsecond=0) + _HOUR
        fraction = min(
            remaining, (next_hour - clock).total_seconds() / totals["seconds"]
        )
        clock = (
            next_hour
            if fraction < remaining
            else clock + timedelta(seconds=fraction * totals["seconds"])
        )
        remaining = remaining - fraction
        failures = failures + fraction * totals["failures"]
    return (clock - start).total_seconds(), failures
