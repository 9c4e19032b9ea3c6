"""Run the upload stage standalone and recover granules left pending by interrupted jobs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.functions.files import checksums_match, store_location
from scenelake.functions.times import timestamp_lit
from scenelake.jobs.logbook import log_rows
from scenelake.jobs.transfer import (
    Transfer,
    granule_updates,
    is_stored,
    build_transfer_log,
)
from scenelake.operators.changes import update_columns
from scenelake.operators.joins import Batch
from scenelake.schemas import GRANULE, PENDING_STATUSES
from scenelake.settings import DEFAULT_BUCKET, RunClock
from scenelake.sources.downloads import Spool
from scenelake.sources.ledger import Ledger, Replace
from scenelake.sources.object_store import ObjectStore


def upload_summary() -> list[Column]:
    """Return columns for a receipt's ``outcome`` (STORED or FAILED) and the object's size, checksum and location."""
    metadata = [
        F.when(is_stored(), F.col("receipt")[name]).alias(name)
        for name in ("size_bytes", "checksum")
    ]
    return [
        F.when(is_stored(), "STORED").otherwise("FAILED").alias("outcome"),
        *metadata,
        F.col("receipt.s3_location"),
    ]


def upload_downloads(
    ledger: Ledger, transfer: Transfer, clock: RunClock, job_id: int | None = None
) -> DataFrame:
    """Store every download, then record and log the results.

    Returns each download's ``upload_summary`` and its granule's new status. Unknown granules are not inserted.
    """
    return _with_status(ledger, _upload_and_commit(ledger, transfer, clock, job_id))


def upload_spool(
    ledger: Ledger,
    spool: Spool,
    store: ObjectStore,
    clock: RunClock,
    bucket: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Upload spooled files like ``upload_downloads``. Each is deleted only after it is both stored and recorded."""
    receipts = _upload_and_commit(
        ledger,
        Transfer(spool.downloads, store, bucket, spool.fetcher),
        clock,
        job_id=None,
    )
    spool.release(receipts.where(is_stored()))
    return _with_status(ledger, receipts)


def resume_stuck(
    ledger: Ledger,
    transfer: Transfer,
    events: DataFrame,
    products: DataFrame,
    objects: DataFrame,
    inactive_since: date | datetime,
    clock: RunClock,
) -> DataFrame:
    """Recover pending granules with no events since ``inactive_since`` and return their updated rows.

    ``recovery`` is ADOPTED if the bucket listing ``objects`` already shows the file with its published checksum, in
    which case it is not fetched. Otherwise it is FETCHED, or FAILED with status ERROR so that later sweeps retry it.
    """
    granules = ledger.read(GRANULE)
    pending = Batch.of(granules.where(F.col("download_status").isin(*PENDING_STATUSES)))
    active = (
        events.where(F.col("event_time") >= timestamp_lit(inactive_since))
        .select("uuid")
        .distinct()
    )
    object_path = store_location(transfer.bucket, F.col("file_path")).alias(
        "object_path"
    )
    stuck = Batch.of(
        pending.rows.join(active, "uuid", "left_anti")
        .join(
            pending.narrow(transfer.downloads, ["uuid"]).select("uuid", object_path),
            "uuid",
            "left",
        )
        .join(
            pending.narrow(products, ["uuid"]).select(
                "uuid", F.col("checksum").alias("published")
            ),
            "uuid",
            "left",
        )
    )
    listing = objects.select(
        "object_path", "modified_at", F.col("checksum").alias("listed")
    )
    joined = Batch.of(stuck.look_up(listing, ["object_path"]))
    in_bucket = checksums_match(F.col("listed"), F.col("published")).eqNullSafe(True)

    adopt_updates = {
        "recovery": F.lit("ADOPTED"),
        "download_status": F.lit("SUCCESS"),
        "downloaded_at": F.col("modified_at"),
        "checksum": F.upper("published"),
        "s3_location": F.col("object_path"),
    }
    fetch_updates = granule_updates(clock) | {
        "recovery": F.when(is_stored(), "FETCHED").otherwise("FAILED")
    }
    adopted = (
        joined.rows.where(in_bucket)
        .withColumns(adopt_updates)
        .select(*GRANULE.columns, "recovery")
    )
    fetched = (
        transfer.fetch(joined.where(~in_bucket))
        .withColumns(fetch_updates)
        .select(adopted.columns)
    )
    updated = Batch.of(adopted.unionByName(fetched))
    ledger.commit(
        Replace(
            GRANULE, update_columns(granules, updated.select(*GRANULE.columns), GRANULE)
        )
    )
    return updated.rows


def _upload_and_commit(
    ledger: Ledger, transfer: Transfer, clock: RunClock, job_id: int | None
) -> DataFrame:
    """Store every download, commit the granule table and the log, and return the receipts."""
    receipts = transfer.everything()
    has_receipt = F.col("receipt").isNotNull()
    updates = {
        name: F.when(has_receipt, new).otherwise(F.col(name))
        for name, new in granule_updates(clock).items()
    }
    granules = ledger.read(GRANULE).join(receipts, "uuid", "left").withColumns(updates)
    log_lines = build_transfer_log(
        receipts.withColumn("job_id", F.lit(job_id).cast("bigint")), clock
    )
    ledger.commit(Replace(GRANULE, granules), *log_rows(ledger, log_lines))
    return receipts


def _with_status(ledger: Ledger, receipts: DataFrame) -> DataFrame:
    statuses = ledger.read(GRANULE).select("uuid", "download_status")
    return receipts.select("uuid", *upload_summary()).join(statuses, "uuid", "left")
