"""Apply upserts and partial updates to a keyed table.

A patch row has the table's columns plus ``GIVEN_COLUMNS``. If that column is null, the row is a full-row upsert.
Otherwise the row is a partial update of the listed columns, and is ignored if its key does not exist in the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.operators.joins import anti_join_null_safe
from scenelake.schemas import Table

GIVEN_COLUMNS = "given_columns"


def merge_patches(patches: DataFrame, table: Table, order_column: str) -> DataFrame:
    """Merge patches into one row per key, equivalent to applying them in ``order_column`` order."""
    value_columns = table.columns[table.key_size :]
    is_full_row = F.isnull(GIVEN_COLUMNS)
    latest_values = (
        F.max_by(
            name,
            F.when(
                is_full_row | _is_column_given(GIVEN_COLUMNS, name), F.col(order_column)
            ),
        ).alias(name)
        for name in value_columns
    )
    given_columns = F.array_compact(
        F.array(
            *(
                F.when(F.bool_or(_is_column_given(GIVEN_COLUMNS, name)), name)
                for name in value_columns
            )
        )
    )
    return patches.groupBy(*table.key).agg(
        *latest_values,
        F.when(~F.bool_or(is_full_row), given_columns).alias(GIVEN_COLUMNS),
    )


def apply_patch(
    target: DataFrame, patch: DataFrame, table: Table, all_whole: bool
) -> DataFrame:
    """Apply a patch with one row per key to ``target``. Set ``all_whole`` to skip a join if it has only full rows."""
    upserts = patch.where(F.isnull(GIVEN_COLUMNS)).select(table.columns)
    if not all_whole:
        partial_updates = patch.where(F.isnotnull(GIVEN_COLUMNS)).select(
            *table.key, F.struct(*patch.columns).alias("new")
        )
        updated_values = {
            name: F.when(
                _is_column_given(f"new.{GIVEN_COLUMNS}", name), F.col("new")[name]
            ).otherwise(F.col(name))
            for name in table.columns[table.key_size :]
        }
        target = (
            target.join(partial_updates, table.key, "left")
            .withColumns(updated_values)
            .select(table.columns)
        )
    return anti_join_null_safe(target, upserts.select(table.key)).unionByName(upserts)


def _is_column_given(array_column: str, column_name: str) -> Column:
    return F.array_contains(array_column, column_name)
