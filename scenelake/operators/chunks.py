"""Sequential processing of a table in bounded chunks."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.operators.joins import Batch
from scenelake.operators.windows import with_sequence
from scenelake.scratch import new_scratch_path

_CHUNK_COLUMN = "chunk_number"


def iter_chunks(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], chunk_size: int
) -> Iterator[Batch]:
    """Yield the matching rows for ``chunk_size`` keys at a time, in the current order of the distinct ``keys``.

    The other columns of ``keys`` are joined onto the rows. The result is written once, partitioned by chunk, so
    reading a chunk scans only its own data. At least one chunk is always yielded.
    """
    spark = rows.sparkSession
    numbered_keys, key_count = with_sequence(keys, _CHUNK_COLUMN, first=0)
    chunked = rows.join(
        numbered_keys.withColumn(
            _CHUNK_COLUMN, F.floor(F.col(_CHUNK_COLUMN) / chunk_size)
        ),
        list(on),
    )
    if key_count <= chunk_size:
        yield Batch.of(chunked.drop(_CHUNK_COLUMN))
        return
    path = new_scratch_path(spark, "chunks")
    schema = chunked.drop(_CHUNK_COLUMN).schema
    chunked.hint("rebalance", _CHUNK_COLUMN).write.parquet(
        path, partitionBy=_CHUNK_COLUMN
    )
    for chunk_number in range(math.ceil(key_count / chunk_size)):
        yield Batch.of(
            spark.read.schema(schema).parquet(f"{path}/{_CHUNK_COLUMN}={chunk_number}")
        )


def materialize_union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames, writing each as it arrives so the query plan does not grow with their number."""
    dfs = iter(dfs)
    first, second = next(dfs), next(dfs, None)
    if second is None:
        return first
    path = new_scratch_path(first.sparkSession, "gathered")
    for df in chain([first, second], dfs):
        df.write.parquet(path, mode="append")
    return first.sparkSession.read.schema(first.schema).parquet(path)
