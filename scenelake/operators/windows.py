"""Skew-tolerant ranks, running aggregates and group totals.

A plain window processes each group in one task, which fails when the group is a job, a day or the whole table. Ranks
and running aggregates therefore range-partition the rows evenly, compute within each partition, and combine
per-partition summaries. The partitions are materialized because their boundaries could change on recomputation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scenelake.functions.predicates import all_of
from scenelake.operators.joins import Batch, broadcast_if_small
from scenelake.operators.skew import HotKeys, find_hot_keys
from scenelake.scratch import materialize
from scenelake.session import get_task_count

Order = Sequence[str | Column]

_SLICE, _PLACE = "_slice", "_place"


def with_sequence(
    df: DataFrame, output_column: str, first: int = 1
) -> tuple[DataFrame, int]:
    """Number the rows consecutively from ``first`` in their current order. Return the result and the row count."""
    indexed = _with_partition_position(df)
    partition_stats = sorted(
        indexed.groupBy(_SLICE).agg(F.min(_PLACE), F.count("*")).collect()
    )
    starts = list(
        accumulate((row_count for _, _, row_count in partition_stats), initial=first)
    )
    offsets = {
        index: start - first_position
        for (index, first_position, _), start in zip(partition_stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    sequence_number = F.col(_PLACE) + F.get(
        F.expr(f"array({offsets_sql})"), F.col(_SLICE)
    )
    return (
        indexed.withColumn(output_column, sequence_number).drop(_SLICE, _PLACE),
        starts[-1] - first,
    )


def with_rank(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    rank_column: str,
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order_by``, which must not produce ties.

    ``size`` optionally names an additional column for the group's row count.
    """
    indexed = _with_partition_position(df.orderBy(*group_by, *order_by))
    group_window = Window.partitionBy(*group_by)
    partition_stats = indexed.groupBy(*group_by, _SLICE).agg(
        F.min(_PLACE).alias("_first"), F.count("*").alias("_rows")
    )
    preceding_rows = F.sum("_rows").over(group_window.orderBy(_SLICE)) - F.col("_rows")
    offsets = partition_stats.select(
        *group_by,
        _SLICE,
        (preceding_rows - F.col("_first") + 1).alias("_shift"),
        F.sum("_rows").over(group_window).alias("_size"),
    )
    new_columns = {rank_column: F.col(_PLACE) + F.col("_shift")} | (
        {size: F.col("_size")} if size else {}
    )
    return (
        _join_on_group_and_partition(indexed, offsets, group_by, "inner")
        .withColumns(new_columns)
        .select(*df.columns, *new_columns)
    )


def first_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, sorted by ``order_by`` and ranked from 1."""
    if limit < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Below this threshold Spark applies the group limit within each task before the shuffle.
        ranked = df.withColumn(
            rank_column,
            F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
        )
    else:
        ranked = with_rank(df, group_by, order_by, rank_column)
    return ranked.where(F.col(rank_column) <= limit)


def with_group_values(
    df: DataFrame,
    group_by: Sequence[str],
    aggregates: Mapping[str, Column],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the named group-level aggregates to each row.

    Non-hot groups use a window. Hot groups use ``groupBy`` to benefit from partial aggregation. Their results are
    joined back with a broadcast join if small enough, and with a salted join otherwise.
    """
    hot_keys = find_hot_keys(df, group_by) if hot_keys is None else hot_keys
    window_columns = {
        name: aggregate.over(Window.partitionBy(*group_by))
        for name, aggregate in aggregates.items()
    }
    if not hot_keys:
        return df.withColumns(window_columns)
    with_salt_count = hot_keys.with_ways(df, group_by, "_ways")
    non_hot_rows, hot_rows = (
        with_salt_count.where(condition).drop("_ways")
        for condition in ("_ways = 1", "_ways > 1")
    )
    hot_aggregates = Batch.of(
        hot_rows.groupBy(*group_by).agg(
            *(value.alias(name) for name, value in aggregates.items())
        )
    )
    if hot_aggregates.is_small:
        join_keys = group_by
        lookup = hot_aggregates.join_side()
    else:
        join_keys = [*group_by, "_salt"]
        lookup = hot_keys.with_every_salt(hot_aggregates.rows, group_by, "_salt")
        hot_rows = hot_keys.with_salt(hot_rows, group_by, "_salt")
    lookup = lookup.select(F.struct(*join_keys).alias("_group"), *aggregates)
    joined = hot_rows.join(lookup, F.struct(*join_keys) == F.col("_group")).drop(
        "_group", "_salt"
    )
    return non_hot_rows.withColumns(window_columns).unionByName(joined)


def with_earlier_max(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    values: Mapping[str, Column],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the running maximum of each named value over the group's preceding rows, or null if there are none."""

    def preceding_window(partition_by: Sequence[str], sort_columns: Order) -> Window:
        return (
            Window.partitionBy(*partition_by)
            .orderBy(*sort_columns)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    if not (find_hot_keys(df, group_by) if hot_keys is None else hot_keys):
        return df.withColumns(
            {
                name: F.max(value).over(preceding_window(group_by, order_by))
                for name, value in values.items()
            }
        )

    indexed = _with_partition_position(df.repartitionByRange(*group_by, *order_by))
    partition_maxima = indexed.groupBy(*group_by, _SLICE).agg(
        *(F.max(value).alias(name) for name, value in values.items())
    )
    preceding_maxima = partition_maxima.select(
        *group_by,
        _SLICE,
        F.count("*").over(preceding_window(group_by, [_SLICE])).alias("_pieces_before"),
        *(
            F.max(name)
            .over(preceding_window(group_by, [_SLICE]))
            .alias(f"_carried_{name}")
            for name in values
        ),
    ).where(F.col("_pieces_before") > 0)
    partition_window = preceding_window([*group_by, _SLICE], order_by)
    new_columns = {
        name: F.greatest(f"_carried_{name}", F.max(value).over(partition_window))
        for name, value in values.items()
    }
    # Repartition by partition ID, since hash partitioning could send several of a hot group's partitions to one task.
    repartitioned = _join_on_group_and_partition(
        indexed, preceding_maxima, group_by, "left"
    ).repartitionById(get_task_count(df), F.col(_SLICE))
    return repartitioned.withColumns(new_columns).select(*df.columns, *new_columns)


def _with_partition_position(df: DataFrame) -> DataFrame:
    """Materialize the rows with their partition ID and a position that is consecutive within each partition."""
    return materialize(
        df.withColumns(
            {_SLICE: F.spark_partition_id(), _PLACE: F.monotonically_increasing_id()}
        )
    )


def _join_on_group_and_partition(
    indexed: DataFrame, partition_stats: DataFrame, group_by: Sequence[str], how: str
) -> DataFrame:
    """Join null-safely on the group columns and partition ID. Rows per join key are bounded by the partition size."""
    join_keys = [*group_by, _SLICE]
    partition_stats = broadcast_if_small(
        partition_stats.withColumnsRenamed({key: f"_piece_{key}" for key in join_keys})
    )
    return indexed.join(
        partition_stats,
        all_of(F.col(key).eqNullSafe(F.col(f"_piece_{key}")) for key in join_keys),
        how,
    )
