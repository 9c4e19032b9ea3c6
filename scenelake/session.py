"""Spark session configuration. The library works with any session; ``build_session`` creates a preconfigured one."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and micro-batches repeat the same query plans, so cache and share the generated code.
    "spark.sql.codegen.cache.maxEntries": "4096",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("scenelake").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_task_count(df: DataFrame) -> int:
    """Return the partition count for stages dominated by per-row processing cost, which Spark cannot estimate."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Apply ``settings`` within a ``with`` block, skipping any that are already set on the session."""
    return session_settings(
        spark,
        {
            name: value
            for name, value in settings.items()
            if not spark.conf.get(name, None)
        },
    )
