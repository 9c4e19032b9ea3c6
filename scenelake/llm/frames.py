"""DataFrame helpers for passing rows to Python in bounded chunks and staging intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.llm.arrays import sizes_to_offsets, run_offsets
from scenelake.scratch import new_scratch_path
from scenelake.session import session_defaults, get_task_count

# Chunk limits keep a task's arrays small enough for the CPU cache. An oversized text gets its own chunk.
_CHUNK_BYTES = 1 << 20
_CHUNK_ROWS = 1024

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitized_text(name: str = "text") -> Column:
    """Return the column as a string, replacing nulls with empty strings and malformed UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def document_key() -> Column:
    """Return a join key that distinguishes documents even when their ids are null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def quoted(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so the result survives executor loss.

    Unlike a checkpoint, the staged table is compressed and columnar. Upstream shuffle files are cleaned up.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with session_defaults(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def portions(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that divide non-null texts into chunks of bounded size, never splitting an individual text."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + _CHUNK_BYTES, "right")) - 1
        )
        end = max(start + 1, min(max_end, start + _CHUNK_ROWS))
        yield slice(start, end)
        start = end


def make_text_udf(
    name: str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of non-null texts. It must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in portions(texts)])

    apply.__name__ = name
    return F.arrow_udf(apply, return_type)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing each batch and its group offsets.

    This avoids the per-group call overhead of ``applyInArrow``, which dominates with millions of tiny groups. ``key``
    must be a non-null integer column, and the caller is responsible for bounding group sizes.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for input_batch in batches:
            batch = pa.concat_batches([*pending, input_batch])
            bounds = run_offsets(batch[key].to_numpy())[:-1]
            pending = [batch.slice(bounds[-1])]
            if len(bounds) > 1:
                yield from func(batch.slice(0, bounds[-1]), bounds)
        for batch in pending:
            yield from func(batch, np.array([0, len(batch)]))

    return (
        df.repartition(get_task_count(df), key)
        .sortWithinPartitions(key)
        .mapInArrow(apply, schema)
    )
