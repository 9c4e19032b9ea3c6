"""Streams that keep the granule table and the object store up to date."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.jobs.csv_load import (
    build_record_changes,
    parse_typed_records,
    get_pending_uploads,
)
from scenelake.jobs.transfer import Transfer
from scenelake.jobs.uploads import upload_summary
from scenelake.operators.joins import Batch
from scenelake.schemas import GRANULE, Table
from scenelake.sources.csv_files import iter_upload_batches
from scenelake.sources.ledger import Append, Change, Ledger, Update
from scenelake.streaming.news import track_granule_updates
from scenelake.streaming.sink import LedgerStream

UPLOAD_RESULT = Table.of(
    "upload_result",
    uuid="string",
    outcome="string",
    checksum="string",
    size_bytes="bigint",
    s3_location="string",
)

_CSV_BYTES_PER_CORE = 32 << 20


def track_granule_state(ledger: Ledger, events: DataFrame) -> LedgerStream:
    """Merge events into the granule table without reading it. Other jobs' values persist until an event updates them."""
    return LedgerStream(
        "granule_state",
        ledger,
        track_granule_updates(events),
        lambda updates: [Update(GRANULE, updates.rows)],
    )


def upload_on_completion(
    ledger: Ledger, events: DataFrame, transfer: Transfer
) -> LedgerStream:
    """Upload each product's file on its first SUCCESS event, and record each chunk's outcomes in ``upload_result``.

    Events are deduplicated against that table, so the stream is stateless.
    """

    def split_batch(batch: Batch) -> Iterator[Batch]:
        if UPLOAD_RESULT in ledger:
            batch = Batch.of(ledger.unrecorded(batch, UPLOAD_RESULT))
        return transfer.chunks(batch)

    def build_changes(chunk: Batch) -> list[Change]:
        return [
            Append(
                UPLOAD_RESULT,
                transfer.fetch_chunk(chunk).select("uuid", *upload_summary()),
            )
        ]

    succeeded_df = events.where(
        (F.col("status") == "SUCCESS") & F.col("uuid").isNotNull()
    ).select("uuid")
    return LedgerStream(
        "upload_queue",
        ledger,
        succeeded_df,
        build_changes,
        lambda df: df.distinct(),
        split_batch,
    )


def upsert_csv_files(
    ledger: Ledger,
    uploads_df: DataFrame,
    table: Table = GRANULE,
    range_bytes: int | None = None,
) -> LedgerStream:
    """Upsert each incoming CSV file exactly once, writing only the rows it references.

    A backlog is processed in order, in ranges of about ``range_bytes`` that are committed separately.
    """
    range_bytes = (
        range_bytes
        or _CSV_BYTES_PER_CORE * ledger.spark.sparkContext.defaultParallelism
    )

    def split_batch(batch: Batch) -> Iterator[Batch]:
        for chunk in iter_upload_batches(batch, range_bytes):
            yield Batch.of(
                parse_typed_records(
                    get_pending_uploads(ledger, chunk.rows, table), table
                )
            )

    def build_changes(records: Batch) -> list[Change]:
        return build_record_changes(ledger, records, table)

    return LedgerStream(
        f"csv_upsert_{table.name}",
        ledger,
        uploads_df,
        build_changes,
        portions=split_batch,
    )
