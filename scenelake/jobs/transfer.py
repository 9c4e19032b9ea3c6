"""Transfer product files to the object store, in parallel on the executors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.functions import log_lines
from scenelake.functions.files import store_location
from scenelake.functions.times import from_unix_seconds, timestamp_lit
from scenelake.operators.audits import reconcile_bucket
from scenelake.operators.chunks import materialize_union, iter_chunks
from scenelake.operators.joins import Batch
from scenelake.schemas import STORED_STATUSES
from scenelake.scratch import materialize
from scenelake.settings import DEFAULT_BUCKET, COMMIT_BATCH_SIZE, RunClock
from scenelake.sources.downloads import (
    TABLE_FILE,
    Fetcher,
    order_by_source_file,
    join_requested_downloads,
)
from scenelake.sources.object_store import ObjectStore

_NO_FILE_RECEIPT = {"outcome": "UNREADABLE", "error_message": "the product has no file"}
_REQUEST_COLUMNS = ("uuid", "published_checksum", "location", "turn", TABLE_FILE)
# This many requests take under a megabyte, so they are broadcast regardless of the session's threshold.
_MIN_REQUESTS = 500


@dataclass(frozen=True)
class Transfer:
    """Copies ``downloads`` (one row per ``uuid``, with ``file_path`` and ``content``) to a bucket in ``store``.

    With a ``fetcher``, ``content`` is not required: it is fetched for the requested products only.

    Each file gets the ``receipt`` from ``ObjectStore.put``, extended with its ``file_path``, the ``worker`` that
    handled it, and its ``s3_location`` once stored. Each task materializes its own receipts, so losing an executor
    only affects the files of its running tasks, never those of its completed ones.

    Requested products are transferred in chunks of at most ``chunk_files``. Each chunk's requests are broadcast, so
    file content is never shuffled, however much is requested. All other joins are hinted to shuffle: broadcasts pass
    through the driver, which would end up collecting every receipt across all chunks.
    """

    downloads: DataFrame
    store: ObjectStore
    bucket: str = DEFAULT_BUCKET
    fetcher: Fetcher | None = None
    chunk_files: int = COMMIT_BATCH_SIZE

    def everything(self) -> DataFrame:
        """Store all downloads and return the ``uuid`` and ``receipt`` of each."""
        return self._put(self.downloads, None)

    def fetch(self, requests: Batch, deadline: float | None = None) -> DataFrame:
        """Store the requested products, chunk by chunk, and add a ``receipt`` to each row."""
        return materialize_union(
            self.fetch_chunk(chunk, deadline) for chunk in self.chunks(requests)
        ).drop(TABLE_FILE)

    def chunks(self, requests: Batch) -> Iterator[Batch]:
        """Split ``requests`` into one or more chunks small enough to broadcast. Rows of one product share a chunk."""
        size = min(
            self.chunk_files,
            max(_MIN_REQUESTS, _select_requests(requests).broadcast_rows),
        )
        if requests.max_rows <= size:
            return iter([requests])
        return iter_chunks(
            requests.rows.hint("merge"),
            order_by_source_file(requests, self.downloads),
            ["uuid"],
            size,
        )

    def fetch_chunk(
        self,
        chunk: Batch,
        deadline: float | None = None,
        is_primary: Column | None = None,
    ) -> DataFrame:
        """Store the products in one chunk from ``chunks`` and add a ``receipt`` to each row.

        Three columns are optional: files that fail their ``published_checksum`` are not stored, ``location`` overrides
        the default destination, and ``turn`` orders the files within each task. If several rows share a ``uuid``,
        ``is_primary`` must select exactly one of them: the file is fetched once and all of them get its receipt.
        """
        files = join_requested_downloads(
            self.downloads,
            _select_requests(
                chunk if is_primary is None else chunk.where(is_primary)
            ).rows,
        )
        receipts = self._put(files, deadline).hint("merge")
        schema = receipts.schema["receipt"].dataType
        no_file = F.struct(
            *(F.lit(_NO_FILE_RECEIPT.get(name)) for name in schema.names)
        ).cast(schema.simpleString())
        return chunk.rows.join(receipts, "uuid", "left").withColumn(
            "receipt", F.coalesce("receipt", no_file)
        )

    def _put(self, files: DataFrame, deadline: float | None) -> DataFrame:
        defaults = (
            {}
            if "location" in files.columns
            else {"location": store_location(self.bucket, F.col("file_path"))}
        )
        uploads = files.withColumns(defaults)
        results = (
            self.fetcher.put(uploads, self.store, deadline)
            if self.fetcher
            else self.store.put(uploads, deadline)
        )
        location = F.when(is_stored(), F.col("location")).alias("s3_location")
        receipt = F.struct(
            "receipt.*", "file_path", F.spark_partition_id().alias("worker"), location
        )
        return materialize(results.select("uuid", receipt.alias("receipt")))


def is_stored() -> Column:
    """Return a condition that is true when the row's receipt has outcome STORED."""
    return F.col("receipt.outcome") == "STORED"


def granule_updates(clock: RunClock) -> dict[str, Column]:
    """Return the granule column updates derived from a row's receipt. A failure updates only the status."""
    on_success = {
        "downloaded_at": _receipt_timestamp("ended", clock),
        "checksum": F.col("receipt.checksum"),
        "validated": F.lit(False),
        "s3_location": F.col("receipt.s3_location"),
    }
    updates = {
        name: F.when(is_stored(), value).otherwise(F.col(name))
        for name, value in on_success.items()
    }
    return updates | {
        "download_status": F.when(is_stored(), "SUCCESS").otherwise("ERROR")
    }


def build_transfer_log(
    receipts: DataFrame, clock: RunClock, with_fetches: bool = False
) -> DataFrame:
    """Build log lines for uploads, failures and optionally fetches from ``job_id``, ``uuid`` and ``receipt``."""
    uuid = F.col("uuid")
    worker = F.col("receipt.worker")
    now = timestamp_lit(clock.now())
    began = F.col("began")
    fetched = F.col("fetched")
    ended = F.col("ended")
    file_details = F.concat(F.lit("File: "), "receipt.file_path")
    error = log_lines.with_error_code(
        F.col("receipt.error_message"), F.col("receipt.error_code")
    )

    def build_line(
        logged_at: Column, summary: Column, details: Column, level: str = "INFO"
    ) -> Column:
        columns = {
            "logged_at": logged_at,
            "log_level": F.lit(level),
            "summary": summary,
            "details": details,
        }
        return F.when(
            logged_at.isNotNull(),
            F.struct(*(column.alias(name) for name, column in columns.items())),
        )

    lines = []
    failure = log_lines.format_summary(log_lines.STORE_FAILED, uuid)
    if with_fetches:
        is_unreadable = F.col("receipt.outcome") == "UNREADABLE"
        failure = F.when(
            is_unreadable, log_lines.format_summary(log_lines.FETCH_FAILED, uuid)
        ).otherwise(failure)
        lines += [
            build_line(
                F.coalesce(began, now),
                log_lines.format_summary(log_lines.FETCH_STARTED, uuid),
                F.lit(""),
            ),
            build_line(
                fetched,
                log_lines.format_summary(log_lines.FETCH_FINISHED, uuid),
                F.lit(""),
            ),
        ]
    lines += [
        build_line(
            fetched,
            log_lines.format_summary(log_lines.STORING, uuid, worker),
            file_details,
        ),
        build_line(
            F.when(is_stored(), ended),
            log_lines.format_summary(log_lines.STORED, uuid, worker),
            file_details,
        ),
        build_line(
            F.when(~is_stored(), F.coalesce(ended, now)), failure, error, "ERROR"
        ),
    ]
    timestamped = receipts.withColumns(
        {
            name: _receipt_timestamp(name, clock)
            for name in ("began", "fetched", "ended")
        }
    )
    return timestamped.select("job_id", F.inline(F.array(*lines))).where(
        F.col("logged_at").isNotNull()
    )


def build_transfer_events(receipts: DataFrame, clock: RunClock) -> DataFrame:
    """Build up to three events, without ids, for each row of ``job_id``, ``uuid``, ``decision`` and ``receipt``."""
    began, ended = (
        F.coalesce(_receipt_timestamp(name, clock), timestamp_lit(clock.now()))
        for name in ("began", "ended")
    )

    def build_event(status: Column, event_time: Column) -> Column:
        return F.struct(status.alias("status"), event_time.alias("event_time"))

    events = F.array(
        build_event(F.when(F.col("decision") == "INSERT", "NOT_STARTED"), began),
        build_event(F.lit("DOWNLOADING"), began),
        build_event(
            F.when(is_stored(), "SUCCESS").otherwise("ERROR"), F.greatest(began, ended)
        ),
    )
    detail_columns = {
        "checksum": F.when(F.col("status") == "SUCCESS", F.col("receipt.checksum")),
        "error_code": F.when(F.col("status") == "ERROR", F.col("receipt.error_code")),
    }
    exploded = receipts.select("uuid", "job_id", "receipt", F.inline(events)).where(
        F.isnotnull("status")
    )
    return exploded.withColumns(detail_columns).drop("receipt")


def verified_outcome() -> Column:
    """Map the row's receipt to a granule status, for files verified against the published checksum."""
    return (
        F.when(is_stored(), "SUCCESS")
        .when(F.col("receipt.outcome") == "MISMATCH", "INVALID")
        .otherwise("ERROR")
    )


def transfer_missing(
    products: DataFrame, granules: DataFrame, transfer: Transfer
) -> DataFrame:
    """Transfer every product that is not yet stored, rejecting files that fail the published checksum."""
    stored = granules.where(F.col("download_status").isin(*STORED_STATUSES))
    missing = products.join(stored, "uuid", "left_anti").select(
        "uuid", F.col("checksum").alias("published_checksum")
    )
    return transfer.fetch(Batch.of(missing)).select(
        "uuid",
        verified_outcome().alias("outcome"),
        "receipt.size_bytes",
        "receipt.checksum",
        F.col("receipt.verified").eqNullSafe(True).alias("validated"),
        "receipt.s3_location",
        "receipt.error_message",
    )


def verify_store(granules: DataFrame, store: ObjectStore) -> DataFrame:
    """Read back the object of every successful granule and report those that are missing or whose content differs."""
    stored = granules.where(F.col("download_status") == "SUCCESS")
    return reconcile_bucket(
        stored,
        materialize(
            store.inspect(stored.select(F.col("s3_location").alias("object_path")))
        ),
    )


def _select_requests(batch: Batch) -> Batch:
    return batch.select(
        *(name for name in _REQUEST_COLUMNS if name in batch.rows.columns)
    )


def _receipt_timestamp(unix_time_field: str, clock: RunClock) -> Column:
    return from_unix_seconds(F.col("receipt")[unix_time_field] + clock.offset_seconds)
