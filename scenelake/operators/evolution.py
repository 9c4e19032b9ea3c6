"""Schema migrations for the tracking tables, used to upgrade dumps from any earlier version."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.functions.predicates import first_matching_label
from scenelake.functions.rules import named_violations
from scenelake.functions.text import (
    allow_duplicate_json_keys,
    parse_as_type,
    parse_json_strict,
    once,
)
from scenelake.schemas import GRANULE, JOB_LOG, Table


@dataclass(frozen=True)
class AddColumn:
    """Migration adding a column in ``version``. The SQL ``default`` backfills older rows and may use the ``as_of`` time."""

    version: int
    table: Table
    column: str
    default: str | None = None

    def __post_init__(self) -> None:
        if self.default is None and self.table.field(self.column).required:
            raise ValueError(
                f"{self.table.name}.{self.column} is required, so the step that adds it needs a default"
            )

    @property
    def filling(self) -> Column:
        """The backfill value for rows that predate this migration."""
        return F.expr(self.default or "NULL").cast(self.table.field(self.column).type)


# Version 1 has no tables and version 2 creates them.
FIRST_VERSION = 1
TABLES_VERSION = 2
STEPS = (
    AddColumn(3, JOB_LOG, "logged_at", default="as_of"),
    AddColumn(4, GRANULE, "checksum"),
)
CURRENT_VERSION = STEPS[-1].version


def get_table_at_version(table: Table, version: int) -> Table:
    """Return the table definition at schema ``version``."""
    return table.without(
        *(
            step.column
            for step in STEPS
            if step.table == table and step.version > version
        )
    )


def upgrade_dump(
    dump: DataFrame, table: Table, steps: Sequence[AddColumn] = STEPS
) -> DataFrame:
    """Upgrade the dump's rows for ``table`` to the current schema, adding a rejection ``reason`` for invalid rows."""
    version = F.col("schema_version")
    allow_duplicate_json_keys(dump.sparkSession)
    raw_fields = parse_json_strict(F.col("body")).try_cast(
        f"struct<{','.join(f'{name}:string' for name in table.columns)}>"
    )
    rows = (
        dump.where(F.col("source_table") == table.name)
        .withColumn("texts", once(raw_fields))
        .withColumns(
            {
                field.name: parse_as_type(F.col("texts")[field.name], field.type)
                for field in table.fields
            }
        )
        .withColumn("as_of", F.col("exported_at"))
    )
    for step in sorted(
        (step for step in steps if step.table == table), key=lambda step: step.version
    ):
        rows = rows.withColumn(
            step.column,
            F.when(version < step.version, step.filling).otherwise(F.col(step.column)),
        )
    latest_version = max((step.version for step in steps), default=TABLES_VERSION)
    reasons = {
        "version_unknown": ~version.between(TABLES_VERSION, latest_version),
        "body_torn": F.isnull("texts"),
        **named_violations(table.fields),
    }
    return rows.select(
        *dump.columns, *table.columns, first_matching_label(reasons).alias("reason")
    )


def get_latest_rows(upgraded: DataFrame, table: Table) -> DataFrame:
    """Return the most recently exported valid row per key, with its original schema version as ``from_version``."""
    row = F.struct(
        *(field.name for field in table.value_fields),
        F.col("schema_version").alias("from_version"),
    )
    valid_by_key = upgraded.where(F.isnull("reason")).groupBy(*table.key)
    return valid_by_key.agg(
        F.max_by(row, F.struct("exported_at", "row_id")).alias("row")
    ).select(*table.key, "row.*")
