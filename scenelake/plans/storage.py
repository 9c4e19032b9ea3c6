"""Plans for schema migration and table partitioning."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.jobs.migration import load_dump, migrate
from scenelake.operators.audits import summarize_by_day, count_non_null_values
from scenelake.operators.evolution import TABLES_VERSION
from scenelake.plans.defaults import RUN_START
from scenelake.plans.workspace import Workspace
from scenelake.schemas import LEDGER_TABLES, GRANULE, JOB_LOG, LEGACY_ROW
from scenelake.sources.ledger import Ledger, OverwriteDayPartitions
from scenelake.sources.tables import read_repartitioned, read_table

_DAY_PARTITIONED_TABLES = (replace(GRANULE, day_of="ingestion_date"), JOB_LOG)


def schema_upgrade_granules(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upgrade granule dumps of mixed schema versions to the current schema, deduplicated by key."""
    return load_dump(
        Workspace(spark, data_dir, work_dir).ledger(),
        read_repartitioned(spark, data_dir, LEGACY_ROW),
        GRANULE,
    )


def schema_upgrade_logs(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upgrade log dumps to the current schema. Rows of the oldest version use their export time as ``logged_at``."""
    return load_dump(
        Workspace(spark, data_dir, work_dir).ledger(),
        read_repartitioned(spark, data_dir, LEGACY_ROW),
        JOB_LOG,
    )


def schema_rollback(
    spark: SparkSession,
    data_dir: str,
    *,
    target: int = TABLES_VERSION,
    work_dir: str | None = None,
) -> DataFrame:
    """Downgrade the ledger tables one version at a time and count the non-null values per column at each version."""
    if target < TABLES_VERSION:
        raise ValueError(f"schema version {target} has no tables to count")
    ledger = Workspace(spark, data_dir, work_dir).ledger(*LEDGER_TABLES)
    commits_by_version = migrate(ledger, target, RUN_START) or {target: ledger.version}
    snapshots = {
        version: Ledger(spark, ledger.root, commit)
        for version, commit in commits_by_version.items()
    }
    profiles = (
        count_non_null_values(snapshot.read(table)).select(
            F.lit(version).alias("schema_version"),
            F.lit(table.name).alias("source_table"),
            "*",
        )
        for version, snapshot in snapshots.items()
        for table in LEDGER_TABLES
        if table in snapshot
    )
    return reduce(DataFrame.unionByName, profiles)


def write_day_partitions(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write the granule and log tables partitioned by day, then read them back and summarise each partition.

    Existing partitions in ``work_dir`` are overwritten if their day is in the input, and kept otherwise. Plans that
    use that directory as input and filter by day read only the matching partitions.
    """
    ledger = Workspace(spark, data_dir, work_dir).ledger()
    ledger.commit(
        *(
            OverwriteDayPartitions(table, read_table(spark, data_dir, table))
            for table in _DAY_PARTITIONED_TABLES
        )
    )
    summaries = (
        summarize_by_day(ledger.read(table), table.day_of).select(
            F.lit(table.name).alias("source_table"), "*"
        )
        for table in _DAY_PARTITIONED_TABLES
    )
    return reduce(DataFrame.unionByName, summaries)
