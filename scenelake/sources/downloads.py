"""Sources of product file content: a Parquet table, a directory, or a custom reader function."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass, replace
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.functions.files import base_name
from scenelake.operators.joins import Batch
from scenelake.schemas import PRODUCT_FILE
from scenelake.scratch import new_scratch_path, materialize, materialize_with_metric
from scenelake.session import get_task_count
from scenelake.sources.filesystem import SharedPath
from scenelake.sources.object_store import (
    FolderReader,
    ObjectStore,
    Reader,
    resolve_filesystem,
)
from scenelake.sources.tables import has_low_scan_parallelism

TABLE_FILE = "table_file"

_COPIES_PER_FOLDER = 1000


def read_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of product files. Repartition a small table; otherwise add each row's source file path."""
    downloads = spark.read.schema(PRODUCT_FILE.ddl).parquet(path)
    if has_low_scan_parallelism(spark, path):
        return downloads.repartition(spark.sparkContext.defaultParallelism, "uuid")
    return downloads.withColumn(TABLE_FILE, F.col("_metadata.file_path"))


def order_by_source_file(requested: Batch, downloads: DataFrame) -> DataFrame:
    """Return each distinct requested ``uuid`` with its source file, if known, sorted so adjacent rows span few files.

    Files are grouped into buckets of about one file per core, so a contiguous range of products still uses all cores.
    """
    products = requested.rows.select("uuid").distinct()
    uuid_hash = F.xxhash64("uuid")
    if TABLE_FILE not in downloads.columns:
        return products.orderBy(uuid_hash)
    file_lookup = requested.narrow(downloads.select("uuid", TABLE_FILE), ["uuid"]).hint(
        "merge"
    )
    joined_df, file_count = materialize_with_metric(
        products.join(file_lookup, "uuid", "left"), F.approx_count_distinct(TABLE_FILE)
    )
    num_buckets = max(
        1, file_count // downloads.sparkSession.sparkContext.defaultParallelism
    )
    return joined_df.orderBy(
        F.pmod(F.xxhash64(TABLE_FILE), F.lit(num_buckets)), uuid_hash
    )


def join_requested_downloads(downloads: DataFrame, requests: DataFrame) -> DataFrame:
    """Join downloads to one chunk of ``requests`` on ``uuid``, keeping the request columns.

    The chunk is small enough to broadcast, which avoids shuffling file content, and content is read only from source
    files that contain a requested product. Those files are looked up by uuid hash unless the requests include them.
    If a full transfer spans too few files to use all cores, the result is repartitioned.
    """
    broadcast_df = F.broadcast(requests.drop(TABLE_FILE))
    # Spark pushes a semi join down to the scan, below any earlier shuffle of the table.
    join_type = "left_semi" if broadcast_df.columns == ["uuid"] else "inner"
    if TABLE_FILE not in downloads.columns:
        return downloads.join(broadcast_df, "uuid", join_type)
    is_full_transfer = TABLE_FILE not in requests.columns
    hashes = F.broadcast(requests.select(F.xxhash64("uuid").alias("_key_hash")))
    file_lookup = (
        downloads.join(hashes, F.xxhash64("uuid") == F.col("_key_hash"), "left_semi")
        if is_full_transfer
        else requests
    )
    files = [
        name for (name,) in file_lookup.select(TABLE_FILE).dropna().distinct().collect()
    ]
    matched_df = (
        downloads.where(F.col(TABLE_FILE).isin(files))
        .drop(TABLE_FILE)
        .join(broadcast_df, "uuid", join_type)
    )
    if (
        is_full_transfer
        and len(files) < downloads.sparkSession.sparkContext.defaultParallelism
    ):
        return matched_df.repartition(get_task_count(matched_df), "uuid")
    return matched_df


@dataclass(frozen=True)
class Fetcher:
    """Streams files into an object store by calling ``read`` with each product's ``address`` on the executors.

    The address is an expression over ``uuid`` and ``file_path``. ``in_flight`` caps concurrent transfers across the
    cluster, for sources with a concurrency limit. With ``in_order``, each task reads a sorted, contiguous range of
    addresses, for sources that benefit from locality.
    """

    address: Column
    read: Reader
    in_flight: int | None = None
    in_order: bool = False

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Fetcher:
        """Read completed downloads from a shared directory by base name, without listing or modifying it."""
        return cls(
            base_name(F.col("file_path")), FolderReader(str(SharedPath(spark, folder)))
        )

    def put(
        self, files: DataFrame, store: ObjectStore, deadline: float | None = None
    ) -> DataFrame:
        """Like ``ObjectStore.put``, for rows without content. They are cheap to shuffle, so repartition them evenly."""
        if self.in_flight:
            store = replace(store, files_per_task=1)
        addresses_df = files.withColumn("content", self.address)
        num_partitions = self.in_flight or get_task_count(files)
        if self.in_order:
            partitioned_df = addresses_df.repartitionByRange(
                num_partitions, "content"
            ).sortWithinPartitions("content")
        else:
            partitioned_df = addresses_df.repartition(num_partitions, "uuid")
        return store.put(partitioned_df, deadline, self.read)


class Spool:
    """Stages downloads as temporary binary files until they are uploaded.

    A spool creates its own directory in shared scratch storage and generates the file names, so cleanup can never
    delete a file that it did not write. Executors open staged files by path, so no node has to list them all or load
    an entire file into memory. Files are read and deleted one directory at a time, matching how they were written.
    """

    def __init__(self, downloads: DataFrame):
        spark = downloads.sparkSession
        self.folder = str(SharedPath(spark, new_scratch_path(spark, "spool")))
        self.downloads = materialize(_write_copies(downloads, self.folder))
        self.fetcher = Fetcher(
            F.col("copy"),
            FolderReader(self.folder, nested=True, immutable=True),
            in_order=True,
        )

    def release(self, stored_df: DataFrame) -> None:
        """Delete the staged files of successfully stored products, matched by ``uuid``."""
        folder = self.folder

        def delete_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, base_path = resolve_filesystem(folder)
            for batch in batches:
                for path in batch["copy"].to_pylist():
                    with suppress(FileNotFoundError):
                        fs.delete_file(f"{base_path}/{path}")
                yield batch

        copies = (
            self.downloads.join(
                stored_df.select("uuid").hint("merge"), "uuid", "left_semi"
            )
            .select("copy")
            .dropna()
        )
        paths = copies.repartition(
            get_task_count(copies), F.substring_index("copy", "/", 1)
        ).sortWithinPartitions("copy")
        paths.mapInArrow(delete_files, paths.schema).write.format("noop").mode(
            "append"
        ).save()


def _write_copies(downloads: DataFrame, folder: str) -> DataFrame:
    """Stage downloads in ``folder``. Return ``uuid``, ``file_path`` and the relative ``copy`` path (null if not staged).

    Each task attempt writes to its own small subdirectories, whose names are exposed only through its output. Files
    can therefore be written directly to their final paths, and tasks never contend on a directory or a rename.
    """

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_filesystem(folder)

        def write_file(content: pa.BinaryScalar, path: str) -> str | None:
            try:
                with fs.open_output_stream(
                    f"{base_path}/{path}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            except (OSError, pa.ArrowException):
                with suppress(OSError):
                    fs.delete_file(f"{base_path}/{path}")
                return None
            return path

        for batch in batches:
            for start in range(0, len(batch), _COPIES_PER_FOLDER):
                files, subfolder = batch.slice(start, _COPIES_PER_FOLDER), uuid4().hex
                fs.create_dir(f"{base_path}/{subfolder}")
                paths = [
                    (
                        write_file(content, f"{subfolder}/{index:03d}")
                        if content.is_valid
                        else None
                    )
                    for index, content in enumerate(files["content"])
                ]
                yield files.drop_columns(["content"]).append_column(
                    "copy", pa.array(paths, pa.string())
                )

    return downloads.select(*PRODUCT_FILE.columns).mapInArrow(
        write_batches, "uuid string, file_path string, copy string"
    )
