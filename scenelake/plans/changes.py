"""Plans that validate change requests and CSV uploads and apply them to the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.jobs import maintenance
from scenelake.jobs.csv_load import load_uploads
from scenelake.operators.changes import find_granule_rule_violations
from scenelake.plans.workspace import Workspace
from scenelake.schemas import (
    LEDGER_TABLES,
    CSV_UPLOAD,
    GRANULE,
    GRANULE_CHANGE,
    JOB,
    JOB_CHANGE,
)
from scenelake.sources import csv_files
from scenelake.sources.tables import read_repartitioned, read_table


def change_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all rule violations for each change request without applying any changes."""
    return find_granule_rule_violations(
        *(
            read_table(spark, data_dir, table)
            for table in (GRANULE_CHANGE, GRANULE, JOB)
        )
    )


def apply_granule_changes(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Merge an ordered batch of insert, update and delete requests into the granule table, and return the table."""
    ledger = Workspace(spark, data_dir, work_dir).ledger(GRANULE)
    return maintenance.apply_changes(
        ledger, read_table(spark, data_dir, GRANULE_CHANGE)
    )


def apply_job_changes(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Merge an ordered batch of requests into the job table, assigning IDs to new jobs, and return the table."""
    ledger = Workspace(spark, data_dir, work_dir).ledger(*LEDGER_TABLES)
    return maintenance.change_jobs(ledger, read_table(spark, data_dir, JOB_CHANGE))


def granule_insert_defaults(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Bulk insert granules with schema defaults, rejecting duplicate keys and invalid rows."""
    ledger = Workspace(spark, data_dir, work_dir).ledger(GRANULE)
    return maintenance.insert_rows(ledger, _read_requests(spark, data_dir, "post"))


def granule_update_by_key(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Bulk update granules, changing only the specified columns. Values can be explicitly set to null."""
    ledger = Workspace(spark, data_dir, work_dir).ledger(GRANULE)
    return maintenance.update_rows(ledger, _read_requests(spark, data_dir, "put"))


def granule_delete_by_key(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Bulk delete granules and return the remaining rows."""
    ledger = Workspace(spark, data_dir, work_dir).ledger(GRANULE)
    return maintenance.delete_rows(ledger, _read_requests(spark, data_dir, "delete"))


def csv_upload_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records read, malformed records and distinct UUIDs in each CSV upload without loading it."""
    records = csv_files.split_fields(
        csv_files.split_lines(read_repartitioned(spark, data_dir, CSV_UPLOAD), GRANULE)
    )
    upload_summaries = csv_files.summarize_uploads(
        records, csv_files.get_key_text("uuid")
    )
    return upload_summaries.withColumnRenamed("distinct_keys", "distinct_uuids")


def csv_upsert_granules(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert CSV records into the granule table. For existing keys, update only the columns in the file's header."""
    workspace = Workspace(spark, data_dir, work_dir)
    with workspace.upload_files() as uploads:
        return load_uploads(workspace.ledger(GRANULE), uploads)


def _read_requests(spark: SparkSession, data_dir: str, op: str) -> DataFrame:
    return read_table(spark, data_dir, GRANULE_CHANGE).where(F.col("op") == op)
