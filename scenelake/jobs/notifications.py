"""Publish a run's download events to a folder that the monitors consume."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.schemas import DOWNLOAD_EVENT
from scenelake.sources.filesystem import SharedPath
from scenelake.sources.literals import create_local_df

_STATUS_ORDER = ["NOT_STARTED", "DOWNLOADING", "SUCCESS", "ERROR", "FEED_END"]
_EVENT_WITHOUT_ID = DOWNLOAD_EVENT.without("event_id")


class Notifier:
    """Appends ``download_event`` rows to a Parquet folder. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self.folder = spark, folder

    def publish(self, events: DataFrame, max_rows: int) -> None:
        """Assign ids in event-time order to one commit's events (at most ``max_rows``) and write them as one file."""
        status_rank = F.array_position(F.lit(_STATUS_ORDER), F.col("status"))
        sorted_events = events.coalesce(1).sortWithinPartitions(
            "event_time", status_rank, "job_id", "uuid"
        )
        with_ids = sorted_events.withColumn(
            "event_id", F.monotonically_increasing_id() + self._next_id
        )
        cast_columns = (
            F.col(field.name).cast(field.type) for field in DOWNLOAD_EVENT.fields
        )
        with_ids.select(*cast_columns).write.parquet(self.folder, mode="append")
        self._next_id += max_rows

    def read(self) -> DataFrame:
        """Return all published events."""
        if not SharedPath(self._spark, self.folder).exists():
            return create_local_df(self._spark, DOWNLOAD_EVENT)
        return self._spark.read.schema(DOWNLOAD_EVENT.ddl).parquet(self.folder)

    @cached_property
    def _next_id(self) -> int:
        published = self.read()
        return (
            1
            if published.isLocal()
            else (published.agg(F.max("event_id")).first()[0] or 0) + 1
        )


def build_feed_end_events(
    spark: SparkSession, job_ids: Sequence[int], event_time: datetime
) -> DataFrame:
    """Build a FEED_END event for each job, signalling that it will start no more downloads."""
    return create_local_df(
        spark,
        _EVENT_WITHOUT_ID,
        (
            {"job_id": job_id, "status": "FEED_END", "event_time": event_time}
            for job_id in job_ids
        ),
    )
