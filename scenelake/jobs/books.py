"""Initialize a ledger's granule, job and log tables and track their id high-water marks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F

from scenelake.operators.evolution import CURRENT_VERSION
from scenelake.schemas import LEDGER_TABLES, Table
from scenelake.sources.ledger import Attach, Change, Ledger, Note, Replace
from scenelake.sources.tables import open_ledger, read_table, table_path

SCHEMA_VERSION = "schema_version"


def bootstrap_ledger(
    ledger: Ledger,
    data_dir: str,
    tables: Sequence[Table] = LEDGER_TABLES,
    copy: bool = False,
) -> Ledger:
    """Initialize any of ``tables`` missing from the ledger using the tables in ``data_dir``.

    By default the source files are attached in place (zero-copy). With ``copy`` they are rewritten in the ledger's own
    layout. Tables from another ledger are always copied.
    """
    source = open_ledger(ledger.spark, data_dir)

    def build_initial_change(table: Table) -> Change:
        if copy or table in source:
            return Replace(table, read_table(ledger.spark, data_dir, table))
        return Attach(table, table_path(data_dir, table))

    changes = [build_initial_change(table) for table in tables if table not in ledger]
    if changes:
        ledger.commit(
            *changes,
            Note(SCHEMA_VERSION, ledger.notes.get(SCHEMA_VERSION, CURRENT_VERSION)),
        )
    return ledger


def last_id(ledger: Ledger, table: Table) -> int:
    """Return the maximum ``id`` in use, or 0. The table is scanned only if its last change did not record the value."""
    recorded_id = ledger.notes.get(f"{table.name}.last_id")
    return (
        recorded_id
        if recorded_id is not None
        else ledger.read(table).agg(F.max("id")).first()[0] or 0
    )


def record_last_id(table: Table, value: int) -> Note:
    """Build the change that records the maximum ``id`` in use, for a commit that adds rows."""
    return Note(f"{table.name}.last_id", value)
