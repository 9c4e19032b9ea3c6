"""Point-in-time features for download attempts, as of each attempt's start time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["hour", "earlier_failures", "log_size"]


def with_attempt_features(attempts: DataFrame, products: DataFrame) -> DataFrame:
    """Add the start ``hour``, the granule's ``earlier_failures`` and the product's ``log_size`` to each attempt.

    A failure is counted only if it both started and ended before the attempt's start, which prevents leakage from the
    attempt's own outcome or later events. ``log_size`` is null if the size is missing from the catalogue.
    """
    started_at = F.col("started_at")
    failure_known_at = F.when(
        F.col("outcome") == "ERROR", F.greatest(started_at, "ended_at")
    )
    events = F.stack(F.lit(2), started_at, F.lit(0), failure_known_at, F.lit(1)).alias(
        "at", "failure"
    )
    # Start events sort before failure events on timestamp ties. Each granule has at most two events per job.
    cumulative_failures = F.sum("failure").over(
        Window.partitionBy("uuid").orderBy("at", "failure")
    )
    return (
        attempts.select("*", events)
        .where(F.col("at").isNotNull())
        .withColumn("earlier_failures", cumulative_failures)
        .where(F.col("failure") == 0)
        .join(products.select("uuid", "size_bytes"), "uuid", "left")
        .select(
            *attempts.columns,
            F.hour(started_at).alias("hour"),
            "earlier_failures",
            _log_size(),
        )
    )


def with_next_attempt_features(products: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add all features except ``hour`` for each product's next attempt, given the history in ``attempts``."""
    failures = (
        attempts.where(F.col("outcome") == "ERROR")
        .groupBy("uuid")
        .agg(F.count("*").alias("earlier_failures"))
    )
    joined_df = products.join(failures, "uuid", "left").fillna({"earlier_failures": 0})
    return joined_df.select("*", _log_size())


def _log_size() -> Column:
    return F.when(F.col("size_bytes") >= 0, F.log1p("size_bytes")).alias("log_size")
