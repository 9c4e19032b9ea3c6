"""Plans that reconcile the ledger, downloaded files and bucket, and repair inconsistencies where possible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scenelake.jobs import maintenance
from scenelake.operators import audits
from scenelake.operators.archive import find_reclaimable_objects
from scenelake.operators.lifecycle import find_state_drift
from scenelake.plans.workspace import Workspace
from scenelake.schemas import (
    BUCKET_OBJECT,
    CATALOGUE_PRODUCT,
    DOWNLOAD_EVENT,
    GRANULE,
    JOB,
    JOB_LOG,
    PRODUCT_FILE,
    Table,
)
from scenelake.settings import DEFAULT_BUCKET
from scenelake.sources.tables import read_table


def stored_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count constraint and consistency violations in the granule, job and job log tables."""
    return audits.audit_tables(*_read(spark, data_dir, GRANULE, JOB, JOB_LOG))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count granules and log entries that reference nonexistent jobs."""
    return audits.count_orphan_rows(*_read(spark, data_dir, GRANULE, JOB_LOG, JOB))


def state_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find granules whose stored status disagrees with their events, e.g. due to lost updates or race conditions."""
    return find_state_drift(*_read(spark, data_dir, GRANULE, DOWNLOAD_EVENT))


def checksum_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each downloaded file against the checksum published by the hub."""
    return audits.verify_files(*_read(spark, data_dir, PRODUCT_FILE, CATALOGUE_PRODUCT))


def bucket_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the granule table with the bucket listing to find missing, corrupt and unreferenced objects."""
    return audits.reconcile_bucket(*_read(spark, data_dir, GRANULE, BUCKET_OBJECT))


def store_key_collisions(
    spark: SparkSession, data_dir: str, *, bucket: str = DEFAULT_BUCKET
) -> DataFrame:
    """Find object key collisions, where stored granules with different content overwrite each other."""
    return audits.find_key_collisions(
        *_read(spark, data_dir, GRANULE, PRODUCT_FILE, BUCKET_OBJECT), bucket
    )


def reclaimable_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List superseded objects and unreferenced duplicates that can be deleted without losing a scene."""
    return find_reclaimable_objects(
        *_read(spark, data_dir, GRANULE, PRODUCT_FILE, BUCKET_OBJECT)
    )


def validate_stored_granules(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Mark downloaded granules as validated, or as INVALID so that the next backfill downloads them again."""
    ledger = Workspace(spark, data_dir, work_dir).ledger(GRANULE)
    return maintenance.validate_granules(
        ledger, read_table(spark, data_dir, CATALOGUE_PRODUCT)
    )


def repair_store_locations(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Repair granule locations that contain the literal 'filename' instead of the actual object key."""
    ledger = Workspace(spark, data_dir, work_dir).ledger(GRANULE)
    return maintenance.repair_locations(
        ledger, *_read(spark, data_dir, PRODUCT_FILE, BUCKET_OBJECT)
    )


def _read(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]
