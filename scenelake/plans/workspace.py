"""Input and output locations for a plan."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.jobs.books import bootstrap_ledger
from scenelake.jobs.notifications import Notifier
from scenelake.jobs.transfer import Transfer
from scenelake.schemas import CSV_UPLOAD, DOWNLOAD_EVENT, FEED_PAGE, PRODUCT_FILE, Table
from scenelake.scratch import new_scratch_path, working_folder
from scenelake.settings import DEFAULT_BUCKET
from scenelake.sources.csv_files import (
    uploads_from_archive,
    read_upload_files,
    stream_upload_files,
    export_and_read_uploads,
)
from scenelake.sources.downloads import read_downloads
from scenelake.sources.feed import read_page_files, stream_page_files, write_page_files
from scenelake.sources.filesystem import SharedPath
from scenelake.sources.ledger import Ledger
from scenelake.sources.object_store import ObjectStore
from scenelake.sources.tables import (
    open_ledger,
    read_repartitioned,
    repartition_if_needed,
    stream_table,
    table_path,
)

_ALL_FILES = 2**31 - 1


class Workspace:
    """A working directory with an object store and a ledger bootstrapped from the tables in ``data_dir``.

    Feed pages and CSV uploads land as files in the ``feed_page.json`` and ``csv_upload.csv`` directories under
    ``data_dir``. If a landing directory is missing, its files are read from the archive table of the same name.
    """

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None):
        self.spark, self.data_dir = spark, data_dir
        self.folder = work_dir or new_scratch_path(spark, "work")
        self.store = ObjectStore(f"{self.folder}/store")

    def ledger(self, *tables: Table, copy: bool = False) -> Ledger:
        """Open the ledger and ensure that it contains ``tables``. See ``bootstrap_ledger`` for ``copy``."""
        return bootstrap_ledger(
            open_ledger(self.spark, self.folder), self.data_dir, tables, copy
        )

    @contextmanager
    def page_files(self, days: Sequence[date] | None = None) -> Iterator[DataFrame]:
        """Yield feed pages from JSON files. Archived pages for ``days`` are extracted for the ``with`` block only."""
        if folder := self._delivered(FEED_PAGE, "json"):
            yield read_page_files(self.spark, folder)
            return
        pages = read_repartitioned(self.spark, self.data_dir, FEED_PAGE)
        with working_folder(self.spark, "pages") as folder:
            write_page_files(
                pages if days is None else pages.where(F.col("query_day").isin(days)),
                folder,
            )
            yield read_page_files(self.spark, folder)

    def page_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream feed pages from the JSON landing directory, falling back to the archive table."""
        if folder := self._delivered(FEED_PAGE, "json"):
            return stream_page_files(self.spark, folder, files_per_batch)
        return repartition_if_needed(
            stream_table(self.spark, self.data_dir, FEED_PAGE, files_per_batch),
            self.data_dir,
            FEED_PAGE,
        )

    @contextmanager
    def upload_files(self) -> Iterator[DataFrame]:
        """Yield uploads from CSV files. Archived uploads are extracted for the ``with`` block only."""
        if folder := self._delivered(CSV_UPLOAD, "csv"):
            yield read_upload_files(self.spark, folder)
            return
        with working_folder(self.spark, "uploads") as folder:
            yield export_and_read_uploads(
                read_repartitioned(self.spark, self.data_dir, CSV_UPLOAD), folder
            )

    def upload_stream(self) -> DataFrame:
        """Stream CSV uploads from the landing directory or archive table. Each micro-batch reads all pending files."""
        if folder := self._delivered(CSV_UPLOAD, "csv"):
            return stream_upload_files(self.spark, folder)
        archive = stream_table(
            self.spark, self.data_dir, CSV_UPLOAD, files_per_batch=_ALL_FILES
        )
        return uploads_from_archive(
            repartition_if_needed(archive, self.data_dir, CSV_UPLOAD)
        )

    def downloads(self) -> DataFrame:
        """Read the product files."""
        return read_downloads(self.spark, table_path(self.data_dir, PRODUCT_FILE))

    def transfer(self, bucket: str = DEFAULT_BUCKET) -> Transfer:
        """Create a transfer of the product files to ``bucket`` in the workspace's object store."""
        return Transfer(self.downloads(), self.store, bucket)

    def notifier(self) -> Notifier:
        """Create a notifier for a run's events. Monitors consume them by using this workspace as their ``data_dir``."""
        return Notifier(self.spark, table_path(self.folder, DOWNLOAD_EVENT))

    def _delivered(self, table: Table, extension: str) -> str | None:
        folder = f"{self.data_dir.rstrip('/')}/{table.name}.{extension}"
        return folder if SharedPath(self.spark, folder).exists() else None
