"""Joins between a batch and a much larger table, such as one day's feed entries and all granules.

The batch is materialized and measured first. Its size determines the join strategy: a broadcast join, a broadcast
prefilter before the shuffle, or a plain shuffle join. Data of unknown size is never broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from scenelake.operators.membership import BlockedBloomFilter, required_block_count
from scenelake.operators.skew import get_broadcast_threshold, find_hot_keys, salted_join
from scenelake.scratch import materialize_with_metrics

# Sizes in a broadcast table: per-row overhead, one key hash, and one Bloom filter block.
_ROW_BYTES = 16
_HASH_BYTES = _ROW_BYTES + 8
_BLOCK_BYTES = _ROW_BYTES + 40
# At this multiple of its intended capacity, a Bloom filter still rejects two thirds of non-matching keys.
_MAX_OVERFILL = 4
_MAX_LISTED_VALUES = 100


@dataclass(frozen=True)
class Batch:
    """Materialized ``rows``, with upper bounds on the row count and each column's size in bytes."""

    rows: DataFrame
    max_rows: int
    max_bytes: Mapping[str, float]

    @classmethod
    def of(cls, rows: DataFrame) -> Batch:
        """Materialize and measure the rows in one pass. Arrays and maps are treated as too large to broadcast."""
        return cls.measured(rows, F.count("*"))[0]

    @classmethod
    def measured(cls, rows: DataFrame, metric: Column) -> tuple[Batch, object]:
        """Build a batch as ``of`` does, also computing the aggregate ``metric`` in the same pass."""
        size_exprs = {
            field.name: _byte_size_sql(f"`{field.name}`", field.dataType)
            for field in rows.schema
        }
        known_size_exprs = {name: expr for name, expr in size_exprs.items() if expr}
        totals_sql = ", ".join(
            [
                "count(*)",
                *(f"coalesce(sum({expr}), 0)" for expr in known_size_exprs.values()),
            ]
        )
        materialized, ((row_count, *size_bytes), metric_value) = (
            materialize_with_metrics(rows, F.expr(f"array({totals_sql})"), metric)
        )
        batch = cls(
            materialized,
            row_count,
            dict.fromkeys(size_exprs, math.inf)
            | dict(zip(known_size_exprs, size_bytes)),
        )
        # Coalesce small batches: filtering can leave many tiny partitions, each costing a task on every read.
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        return (
            replace(batch, rows=materialized.coalesce(parallelism))
            if batch.is_small
            else batch
        ), metric_value

    def select(self, *columns: str) -> Batch:
        """Select a subset of columns, reducing the size estimate accordingly."""
        return Batch(
            self.rows.select(*columns),
            self.max_rows,
            {name: self.max_bytes[name] for name in columns},
        )

    def where(self, condition: Column) -> Batch:
        """Filter the rows. The existing upper bounds remain valid."""
        return replace(self, rows=self.rows.where(condition))

    @property
    def is_small(self) -> bool:
        """Whether the batch fits within the broadcast threshold."""
        return self._bytes <= self._limit

    @property
    def broadcast_rows(self) -> int:
        """The number of average-sized rows that fit within the broadcast threshold."""
        return int(self._limit * self.max_rows / max(1, self._bytes))

    def join_side(self) -> DataFrame:
        """Return the rows with a broadcast hint if the batch is small, otherwise unchanged for a shuffle join."""
        return F.broadcast(self.rows) if self.is_small else self.rows

    def narrow(self, table: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Prefilter ``table`` to the batch's keys, including nulls, without shuffling it. False positives may remain.

        Uses the set of key hashes if it can be broadcast, otherwise a Bloom filter capped at the broadcast threshold.
        If even that would let most rows through, the table is returned unchanged.
        """
        types = dict(table.dtypes)
        batch_keys = self.rows.select(*(F.col(key).cast(types[key]) for key in keys))
        if self.max_rows * _HASH_BYTES <= self._limit:
            hashes = batch_keys.select(F.xxhash64(*keys).alias("_key_hash"))
            return table.join(
                F.broadcast(hashes),
                F.xxhash64(*keys) == F.col("_key_hash"),
                "left_semi",
            )
        required_blocks = required_block_count(self.max_rows)
        max_blocks = self._limit // _BLOCK_BYTES
        if required_blocks > max_blocks * _MAX_OVERFILL:
            return table
        bloom_filter = BlockedBloomFilter.of(
            batch_keys, keys, min(required_blocks, max_blocks)
        )
        bloom_filter = replace(bloom_filter, blocks=F.broadcast(bloom_filter.blocks))
        return bloom_filter.probe(table, keys, "_maybe").where("_maybe").drop("_maybe")

    def look_up(self, table: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Left join the batch to ``table``, which has at most one row per key. Batch keys may repeat or be skewed."""
        hot = find_hot_keys(self.rows, keys, max_rows=self.max_rows)
        return salted_join(self.rows, self.narrow(table, keys), keys, hot=hot)

    def join_to(self, table: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Inner join ``table`` to a batch with unique keys, shuffling as little of the table as possible."""
        # Spark pushes a semi join down to the scan, below any upstream shuffle of the table.
        join_type = "left_semi" if set(self.rows.columns) == set(keys) else "inner"
        return (table if self.is_small else self.narrow(table, keys)).join(
            self.join_side(), list(keys), join_type
        )

    @property
    def _bytes(self) -> float:
        return self.max_rows * _ROW_BYTES + sum(self.max_bytes.values())

    @property
    def _limit(self) -> int:
        return get_broadcast_threshold(self.rows.sparkSession)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize the rows and add a broadcast hint if they fit within the broadcast threshold."""
    return Batch.of(rows).join_side()


def filter_by_values(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` value appears in the single-column DataFrame ``values``.

    Short lists become an IN predicate, which lets the scan skip files and row groups. Longer lists use a semi join.
    """
    first_values = values.take(_MAX_LISTED_VALUES + 1)
    if len(first_values) <= _MAX_LISTED_VALUES:
        return rows.where(F.col(column).isin([value for (value,) in first_values]))
    return rows.join(
        broadcast_if_small(values.toDF(column)), column, "left_semi"
    ).select(rows.columns)


def anti_join_null_safe(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``keys``. Unlike a plain anti join, null keys match each other."""
    renamed_keys = keys.toDF(*(f"_other_{name}" for name in keys.columns))
    return rows.join(
        renamed_keys,
        [F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in keys.columns],
        "left_anti",
    )


def _byte_size_sql(column_sql: str, data_type: DataType) -> str | None:
    """Return a SQL expression for a value's size in bytes within a row, or None if it contains an array or map."""
    match data_type:
        case ArrayType() | MapType():
            return None
        case StringType() | BinaryType():
            return f"16L + coalesce(octet_length({column_sql}), 0)"
        case StructType():
            field_sizes = [
                _byte_size_sql(f"{column_sql}.`{field.name}`", field.dataType)
                for field in data_type
            ]
            return " + ".join(["16L", *field_sizes]) if all(field_sizes) else None
        case _:
            return "8L"
