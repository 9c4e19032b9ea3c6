"""Scratch space and checkpoints on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Thread
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from scenelake.sources.filesystem import SharedPath

_REPORT_WAIT_SECONDS = 10
_ABSURD_SIZE = re.compile(r"E\+\d{3}")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all machines of the cluster share"
            )
        root = tempfile.mkdtemp(prefix="scenelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/scenelake/{label}-{uuid4().hex}"


@contextmanager
def working_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from ``new_scratch_path`` and delete it when the ``with`` block exits."""
    folder = new_scratch_path(spark, label)
    try:
        yield folder
    finally:
        SharedPath(spark, folder).remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate ``rows`` once and return a DataFrame backed by a reliable checkpoint."""
    spark = rows.sparkSession
    get_scratch_root(spark)
    checkpointed = rows.checkpoint()
    # A checkpoint inherits its plan's size estimate, which every join multiplies. In a loop the estimate would grow
    # until computing it stalls the planner, so rebuild the DataFrame from its RDD to discard an inflated estimate.
    if _ABSURD_SIZE.search(
        checkpointed._jdf.queryExecution().analyzed().stats().simpleString()
    ):
        return DataFrame(
            spark._jsparkSession.createDataFrame(
                checkpointed._jdf.javaRDD(), checkpointed._jdf.schema()
            ),
            spark,
        )
    return checkpointed


def materialize_with_metric(
    rows: DataFrame, metric: Column
) -> tuple[DataFrame, object]:
    """Checkpoint ``rows`` and compute the aggregate ``metric`` in the same pass."""
    checkpointed, [value] = materialize_with_metrics(rows, metric)
    return checkpointed, value


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, list]:
    """Checkpoint ``rows`` and compute the aggregate ``metrics`` in the same pass.

    Spark reports observed metrics through its listener bus, which drops events when overloaded. If the metrics do
    not arrive before the timeout, they are computed from the checkpoint instead.
    """
    observation, observed = Observation(), {}
    named_metrics = {f"measure_{index}": metric for index, metric in enumerate(metrics)}
    checkpointed = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in named_metrics.items())
        )
    )
    observer_thread = Thread(
        target=lambda: observed.update(observation.get), daemon=True
    )
    observer_thread.start()
    observer_thread.join(_REPORT_WAIT_SECONDS)
    return checkpointed, (
        [observed[name] for name in named_metrics]
        if observed
        else list(checkpointed.agg(*metrics).first())
    )
