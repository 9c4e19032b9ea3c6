"""Migrate ledger tables between schema versions and load legacy dumps into them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions.times import timestamp_lit
from scenelake.jobs.books import SCHEMA_VERSION
from scenelake.operators import evolution
from scenelake.operators.evolution import (
    CURRENT_VERSION,
    FIRST_VERSION,
    STEPS,
    TABLES_VERSION,
    get_table_at_version,
)
from scenelake.schemas import LEDGER_TABLES, LEGACY_ROW, Table
from scenelake.scratch import materialize
from scenelake.sources.ledger import Append, Change, DropTable, Ledger, Note, Replace
from scenelake.sources.literals import create_local_df

REJECTED_DUMP_ROW = LEGACY_ROW.extended("rejected_dump_row", reason="string")


def schema_version(ledger: Ledger) -> int:
    """Return the recorded schema version. Defaults to the current one if any ledger table exists, else the first."""
    has_tables = any(table in ledger for table in LEDGER_TABLES)
    return ledger.notes.get(
        SCHEMA_VERSION, CURRENT_VERSION if has_tables else FIRST_VERSION
    )


def migrate(ledger: Ledger, target: int, now: datetime) -> dict[int, int]:
    """Upgrade or downgrade the ledger to the ``target`` schema version.

    Each step is one commit, so an interrupted migration leaves a consistent, readable version. ``now`` backfills
    timestamp columns that a step adds. Returns a mapping from each schema version reached to its ledger version.
    """
    if not FIRST_VERSION <= target <= CURRENT_VERSION:
        raise ValueError(
            f"no schema version {target}; they go from {FIRST_VERSION} to {CURRENT_VERSION}"
        )
    ledger_versions = {}
    while (version := schema_version(ledger)) != target:
        next_version = version + 1 if version < target else version - 1
        ledger.commit(
            *_build_step_changes(ledger, version, next_version, now),
            Note(SCHEMA_VERSION, next_version),
        )
        ledger_versions[next_version] = ledger.version
    return ledger_versions


def load_dump(ledger: Ledger, dump: DataFrame, table: Table) -> DataFrame:
    """Upgrade a dump's rows for ``table`` and append those with new keys. Returns them with ``from_version``.

    Truncated, invalid and unknown-version rows go to ``rejected_dump_row``. Reloading a dump changes no rows.
    """
    if schema_version(ledger) not in (FIRST_VERSION, CURRENT_VERSION):
        raise ValueError(
            "migrate the ledger to the current schema version before loading dumps into it"
        )
    upgraded = evolution.upgrade_dump(dump, table)
    validated = materialize(
        upgraded.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
    )
    new_rows = materialize(
        ledger.unrecorded(evolution.get_latest_rows(validated, table), table)
    )
    rejected = ledger.unrecorded(
        validated.where(F.col("reason").isNotNull()), REJECTED_DUMP_ROW
    )
    ledger.commit(
        Append(table, new_rows),
        Append(REJECTED_DUMP_ROW, rejected),
        Note(SCHEMA_VERSION, CURRENT_VERSION),
    )
    return new_rows


def _build_step_changes(
    ledger: Ledger, version: int, next_version: int, now: datetime
) -> list[Change]:
    if next_version < TABLES_VERSION:
        return [DropTable(table) for table in LEDGER_TABLES]
    if version < TABLES_VERSION:
        new_tables = [
            get_table_at_version(table, next_version) for table in LEDGER_TABLES
        ]
        return [
            Replace(table, create_local_df(ledger.spark, table)) for table in new_tables
        ]
    [step] = [step for step in STEPS if step.version == max(version, next_version)]
    df = ledger.read(get_table_at_version(step.table, version))
    if next_version > version:
        df = df.withColumn("as_of", timestamp_lit(now)).withColumn(
            step.column, step.filling
        )
    return [Replace(get_table_at_version(step.table, next_version), df)]
