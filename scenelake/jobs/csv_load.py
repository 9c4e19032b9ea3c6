"""Upsert CSV files into a table: insert new keys, and update only the file's columns for existing keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions.text import parse_as_type
from scenelake.jobs.maintenance import split_by_request_keys
from scenelake.operators import changes
from scenelake.operators.joins import Batch
from scenelake.schemas import GRANULE, Table
from scenelake.scratch import materialize
from scenelake.sources.csv_files import (
    UPLOAD_ORDER,
    get_field_text,
    get_key_text,
    split_fields,
    split_lines,
    summarize_uploads,
)
from scenelake.sources.ledger import (
    Append,
    Change,
    Ledger,
    Replace,
    Upsert,
    retry_on_conflict,
)

CSV_RECEIPT = Table.of(
    "csv_receipt",
    key_size=2,
    target_table="string",
    file_name="string",
    upload_id="bigint",
    status="string",
    updated_rows="bigint",
    malformed_records="bigint",
    distinct_keys="bigint",
)
# A record_number of 0 means that the entire file was skipped.
REJECTED_RECORD = Table.of(
    "rejected_record",
    key_size=3,
    target_table="string",
    file_name="string",
    record_number="int",
    upload_id="bigint",
    line="string",
    reason="string",
)

_ORDER = [*UPLOAD_ORDER, "record_number"]


@retry_on_conflict
def load_uploads(
    ledger: Ledger, uploads: DataFrame, table: Table = GRANULE
) -> DataFrame:
    """Load the files that have no receipt yet, rewrite the table and return it."""
    records = Batch.of(
        parse_typed_records(get_pending_uploads(ledger, uploads, table), table)
    )
    ledger.commit(*build_record_changes(ledger, records, table, rewrite=True))
    return ledger.read(table)


def get_pending_uploads(ledger: Ledger, uploads: DataFrame, table: Table) -> DataFrame:
    """Return the uploads that have not been loaded into ``table`` yet."""
    return ledger.unrecorded(
        uploads.withColumn("target_table", F.lit(table.name)), CSV_RECEIPT
    ).drop("target_table")


def parse_typed_records(uploads: DataFrame, table: Table) -> DataFrame:
    """Parse each line of the uploads into typed values matching the schema of ``table``."""
    [key] = table.key
    raw_cols = {
        field.name: get_field_text(field.name) for field in table.value_fields
    } | {key: get_key_text(key)}
    typed_cols = (
        parse_as_type(text, table.field(name).type).alias(name)
        for name, text in raw_cols.items()
    )
    return split_fields(split_lines(uploads, table)).select(
        *_ORDER, "line", "problem", "header", *typed_cols
    )


def build_record_changes(
    ledger: Ledger, records: Batch, table: Table, rewrite: bool = False
) -> list[Change]:
    """Build the changes that upsert records in order, quarantine invalid ones and add a receipt for each file.

    ``records`` holds the output of ``parse_typed_records``. Only the rows with matching keys are written, unless
    ``rewrite`` is set, in which case the whole table is overwritten.
    """
    is_well_formed = F.isnull("problem")
    requests = records.rows.where(is_well_formed & (F.col("record_number") > 0)).select(
        *_ORDER,
        "line",
        F.lit("upsert").alias("op"),
        F.col("header").alias("given_fields"),
        *table.columns,
    )
    matched, unmatched, hot_keys = split_by_request_keys(ledger, table, requests)
    validated = materialize(
        changes.validate_requests_in_order(
            requests, matched, table, _ORDER, ["upsert"], hot_keys
        )
    )
    merged = changes.merge(matched, changes.filter_accepted(validated), table, _ORDER)
    malformed = records.rows.where(~is_well_formed).select(
        *_ORDER, "line", F.col("problem").alias("reason")
    )
    rejected = malformed.unionByName(
        changes.refused(validated).select(malformed.columns)
    )
    receipts = summarize_uploads(records.rows, F.col(*table.key), UPLOAD_ORDER)
    audit_cols = {"target_table": F.lit(table.name)}
    return [
        (
            Replace(table, unmatched.unionByName(merged))
            if rewrite
            else Upsert(table, merged)
        ),
        Append(REJECTED_RECORD, rejected.withColumns(audit_cols)),
        Append(CSV_RECEIPT, receipts.withColumns(audit_cols)),
    ]
