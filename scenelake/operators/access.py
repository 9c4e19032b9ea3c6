"""Generic query helpers for filtering, sorting, key lookups and pagination."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.functions.predicates import (
    OrderBy,
    PredicateMap,
    all_matching_labels,
    build_predicate,
    require_columns,
    sort_keys,
)
from scenelake.operators.joins import Batch
from scenelake.operators.windows import with_sequence

# Pages that end within this many rows use a top-k sort, whose final step runs in a single task.
_MAX_SHALLOW_PAGE_ROWS = 10_000


def find_all(
    rows: DataFrame,
    where: PredicateMap | None = None,
    order_by: OrderBy = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Filter ``rows`` by ``where``, sort by ``order_by`` and select ``columns``."""
    require_columns(columns or (), rows.columns)
    matched_df = rows.where(build_predicate(where or {}, rows.columns))
    sorted_df = (
        matched_df.orderBy(sort_keys(order_by, rows.columns))
        if order_by
        else matched_df
    )
    return sorted_df.select(*(columns or rows.columns))


def find_ranked(
    rows: DataFrame,
    where: PredicateMap,
    order_by: OrderBy,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Like ``find_all``, but add a ``list_rank`` row number so the sort order can be recovered after a write."""
    matched_df = find_all(rows, where, order_by, columns)
    ranked_df, _ = with_sequence(matched_df, "list_rank")
    return ranked_df.select("list_rank", *matched_df.columns)


def find_first(
    rows: DataFrame, where: PredicateMap | None = None, order_by: OrderBy = ()
) -> DataFrame:
    """Return the first matching row, or an empty DataFrame if none match."""
    return find_all(rows, where, order_by).limit(1)


def exists(rows: DataFrame, where: PredicateMap) -> bool:
    """Return whether any row matches. The scan stops at the first match."""
    return not find_all(rows, where).isEmpty()


def find_first_matches(
    rows: DataFrame,
    requests: Mapping[str, tuple[PredicateMap, OrderBy]],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per named request with ``has_match`` and the first match's ``columns``, or nulls if unmatched."""
    first_row = F.first(F.struct(*(columns or rows.columns))).alias("row")
    result_dfs = (
        find_first(rows, where, order_by).agg(
            F.lit(name).alias("request_name"), first_row
        )
        for name, (where, order_by) in requests.items()
    )
    combined_df = reduce(DataFrame.unionByName, result_dfs)
    return combined_df.select(
        "request_name", F.col("row").isNotNull().alias("has_match"), "row.*"
    )


def label_matches(rows: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Emit each row once per matching condition, labelled with ``filter_name``, in a single scan."""
    return rows.select(
        F.explode(all_matching_labels(conditions)).alias("filter_name"), "*"
    )


def find_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row per distinct non-null key in ``keys`` with ``is_known`` and the stored row, or nulls if absent."""
    key_batch = Batch.of(keys.dropna().distinct())
    stored_df = key_batch.narrow(rows, keys.columns).withColumn("is_known", F.lit(True))
    return key_batch.rows.join(stored_df, keys.columns, "left").fillna(
        {"is_known": False}
    )


def paginate(rows: DataFrame, order_by: OrderBy, start: int, size: int) -> DataFrame:
    """Return up to ``size`` rows from offset ``start``, with a zero-based ``result_index`` and ``total_results``."""
    if start < 0 or size < 0:
        raise ValueError(f"start and size cannot be negative: {start}, {size}")
    sorted_df = find_all(rows, order_by=order_by)
    end = start + size
    indexed_df, _ = with_sequence(
        sorted_df.limit(end) if end <= _MAX_SHALLOW_PAGE_ROWS else sorted_df,
        "result_index",
        first=0,
    )
    page_df = indexed_df.where(F.col("result_index").between(start, end - 1))
    return page_df.select(
        "result_index",
        *rows.columns,
        rows.agg(F.count("*")).scalar().alias("total_results"),
    )
