"""Executor-side file uploads and checksums for any file system or object store that Arrow supports."""

from __future__ import annotations

import errno
import hashlib
import os
import sys
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, suppress
from dataclasses import dataclass
from functools import partial
from itertools import count
from urllib.error import HTTPError
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructField, StructType

from scenelake.session import get_task_count
from scenelake.sources.filesystem import SharedPath

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a source address and yields the file's content in chunks.
Reader = Callable[[str], Iterable[bytes]]

CHUNK_BYTES = 8 << 20

# Per-file upload result. The three Unix timestamps mark the start of processing, the last byte read, and the end.
_PUT_RESULT_TYPE = pa.struct(
    {
        "outcome": pa.string(),
        "error_message": pa.string(),
        "error_code": pa.int32(),
        "size_bytes": pa.int64(),
        "checksum": pa.string(),
        "verified": pa.bool_(),
        "began": pa.float64(),
        "fetched": pa.float64(),
        "ended": pa.float64(),
    }
)
_LISTING_SCHEMA = pa.schema(
    {"object_path": pa.string(), "size_bytes": pa.int64(), "checksum": pa.string()}
)
_PUT_INPUT_COLUMNS = ["location", "content", "published_checksum"]


@dataclass(frozen=True)
class ObjectStore:
    """An object store under ``root``, where the location ``bucket/key`` maps to the file ``root/bucket/key``.

    Each task processes up to ``files_per_task`` files concurrently. Purely local uploads run sequentially.
    """

    root: str
    files_per_task: int = 8

    def put(
        self,
        files_df: DataFrame,
        deadline: float | None = None,
        read: Reader | None = None,
    ) -> DataFrame:
        """Write each row's ``content`` to its ``location``, overwriting any existing object.

        If ``read`` is given, ``content`` holds a source address instead, and files of any size are streamed in chunks.
        Each row is returned without its content and with a ``receipt`` struct, whose ``outcome`` is one of:

        * STORED;
        * UNREADABLE: the content is null or ``read`` raised; for HTTP errors, ``error_code`` holds the status code;
        * MISMATCH: the MD5 differs from the optional ``published_checksum`` column, so the file is not stored;
        * REFUSED: the store raised (e.g. the key is too long), or the key would escape its bucket;
        * POSTPONED: processing had not started by ``deadline``, a Unix timestamp.

        A failed file never fails the task. Writes are atomic, so task retries are safe.
        Each partition is sorted by the optional ``turn`` column. The result is lazy: materialize it before reuse.
        """
        root = str(SharedPath(files_df.sparkSession, self.root))
        if "published_checksum" not in files_df.columns:
            files_df = files_df.withColumn(
                "published_checksum", F.lit(None).cast("string")
            )
        if "turn" in files_df.columns:
            files_df = files_df.sortWithinPartitions("turn")
        passthrough_schema = files_df.drop("content", "published_checksum").schema
        put_partition = partial(_put_batches, root, self.files_per_task, deadline, read)
        return files_df.mapInArrow(
            put_partition,
            StructType(
                [
                    *passthrough_schema,
                    StructField("receipt", from_arrow_type(_PUT_RESULT_TYPE)),
                ]
            ),
        )

    def inspect(self, locations_df: DataFrame) -> DataFrame:
        """Read the object at each ``object_path`` and return ``size_bytes`` and ``checksum`` for those that exist."""
        read = FolderReader(
            str(SharedPath(locations_df.sparkSession, self.root)), nested=True
        )
        paths_df = (
            locations_df.select("object_path")
            .dropna()
            .distinct()
            .repartition(get_task_count(locations_df), "object_path")
        )
        return paths_df.mapInArrow(
            partial(_inspect_batches, read, self.files_per_task),
            from_arrow_schema(_LISTING_SCHEMA),
        )


class FolderReader:
    """A ``Reader`` for the files in a folder. With ``nested``, it also accepts ``subfolder/name`` addresses.

    Set ``immutable`` only if files are never modified; it lets a local store hard-link them instead of copying.
    """

    def __init__(self, folder: str, nested: bool = False, immutable: bool = False):
        self._folder = folder
        self._nested = nested
        self._opened = None
        self.is_linkable = immutable and folder.startswith("file:")

    def __call__(self, address: str) -> Iterator[bytes]:
        filesystem, path = self.locate(address)
        with filesystem.open_input_file(path) as file:
            for remaining_bytes in range(file.size(), 0, -CHUNK_BYTES):
                yield file.read(min(remaining_bytes, CHUNK_BYTES))

    def locate(self, address: str) -> tuple[arrow_fs.FileSystem, str]:
        """Resolve a source address to an Arrow file system and path."""
        filesystem, base_path = self._opened = self._opened or resolve_filesystem(
            self._folder
        )
        return (
            filesystem,
            f"{base_path}/{object_path(address) if self._nested else file_name(address)}",
        )


def resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop-style directory URI to an Arrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + path.lstrip("/")
    return arrow_fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def file_name(key: str) -> str:
    """Return ``key`` if it is a single valid path segment; otherwise raise ``OSError`` to prevent path traversal."""
    if key in ("", ".", "..") or "/" in key or "\0" in key:
        raise _UnsafeKeyError(f"no object can be named {key!r}")
    return key


def object_path(location: str) -> str:
    """Return the validated path of ``bucket/key`` relative to the store root. The key may include directories."""
    bucket, _, key = location.partition("/")
    return "/".join(map(file_name, [bucket, *key.split("/")]))


class _UnsafeKeyError(OSError):
    """Raised when a key is not a valid object name inside its bucket."""


class _SourceReadError(Exception):
    """Raised when reading from the source fails, as opposed to writing to the store."""


class _StoreWriter:
    """Per-task store access. Temporary files go to a task-specific staging directory outside the buckets."""

    def __init__(self, root: str):
        self.system, self.home = resolve_filesystem(root)
        self.is_object_store = self.system.type_name in ("s3", "gcs")
        self._drafts = f".drafts/{uuid4().hex}"
        self._numbers = count()
        self._made = set()

    def prepared(self, path: str) -> str:
        """Return the full path of a file under the root, creating its parent directory if needed."""
        parent_dir = path.rpartition("/")[0]
        if not self.is_object_store and parent_dir not in self._made:
            self.system.create_dir(f"{self.home}/{parent_dir}")
            self._made.add(parent_dir)
        return f"{self.home}/{path}"

    def new_draft(self) -> str:
        return self.prepared(f"{self._drafts}/{next(self._numbers)}")

    def close(self) -> None:
        """Delete the staging directory, if this task created one."""
        if self._drafts in self._made:
            with suppress(OSError):
                self.system.delete_dir(f"{self.home}/{self._drafts}")


class _Upload:
    """An in-progress upload that is not visible to readers until it is published.

    The latest chunk is buffered, so a single-chunk file is written to an object store in one atomic request.
    Any other file is written to a staging path and then moved into place.
    """

    def __init__(self, writer: _StoreWriter):
        self._destination = writer
        self._system = writer.system
        self._held = b""
        self._draft = None
        self._stream = None

    def write(self, chunk: bytes) -> None:
        if self._held:
            self._flush()
        self._held = chunk

    def publish(self, location: str) -> None:
        target_path = self._destination.prepared(object_path(location))
        if self._draft is None and self._destination.is_object_store:
            with self._system.open_output_stream(
                target_path, compression=None
            ) as stream:
                stream.write(self._held)
            return
        self._flush()
        self._stream.close()
        self._system.move(self._draft, target_path)
        self._draft = None

    def close(self) -> None:
        """Delete the staging file if the upload was not published."""
        if self._draft is not None:
            with suppress(OSError):
                self._stream.close()
            with suppress(OSError):
                self._system.delete_file(self._draft)

    def _flush(self) -> None:
        if self._draft is None:
            staging_path = self._destination.new_draft()
            self._stream, self._draft = (
                self._system.open_output_stream(staging_path, compression=None),
                staging_path,
            )
        self._stream.write(self._held)


class _LinkedUpload(_Upload):
    """An upload of an immutable local file to a local store, published atomically by hard link without staging."""

    def __init__(self, writer: _StoreWriter, read: FolderReader, address: str):
        super().__init__(writer)
        self._read, self._address = read, address

    def write(self, chunk: bytes) -> None:
        """Do nothing, because the source file already contains the chunk."""

    def publish(self, location: str) -> None:
        _, source_path = self._read.locate(self._address)
        target_path = self._destination.prepared(object_path(location))
        try:
            os.link(source_path.encode(), target_path.encode())
        except OSError:
            # Fall back to copying: hard links cannot overwrite or cross devices, and some file systems lack them.
            for chunk in self._read(self._address):
                super().write(chunk)
            super().publish(location)


def _put_batches(
    root: str,
    threads: int,
    deadline: float | None,
    read: Reader | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    writer = _StoreWriter(root)
    is_local = writer.system.type_name == "local" and (
        read is None or isinstance(read, FolderReader)
    )
    can_hard_link = is_local and read is not None and read.is_linkable

    def put(
        location: str, content: bytes | str | None, expected_checksum: str | None
    ) -> dict:
        if deadline is not None and time.time() >= deadline:
            return {"outcome": "POSTPONED"}
        upload = (
            _LinkedUpload(writer, read, content) if can_hard_link else _Upload(writer)
        )
        return _put_file(
            upload, _read_chunks(content, read), location, expected_checksum
        )

    with closing(writer), ThreadPoolExecutor(threads) as pool:
        map_fn = map if is_local else pool.map
        for batch in batches:
            results = pa.array(
                list(
                    map_fn(
                        put, *(batch[name].to_pylist() for name in _PUT_INPUT_COLUMNS)
                    )
                ),
                _PUT_RESULT_TYPE,
            )
            yield batch.drop_columns(["content", "published_checksum"]).append_column(
                "receipt", results
            )


def _put_file(
    upload: _Upload,
    chunks: Iterator[bytes],
    location: str,
    expected_checksum: str | None,
) -> dict:
    result = {"began": time.time()}
    digest = hashlib.md5(usedforsecurity=False)
    size = 0
    try:
        with closing(upload):
            for chunk in chunks:
                digest.update(chunk)
                size += len(chunk)
                upload.write(chunk)
            verified = (
                None
                if expected_checksum is None
                else expected_checksum.lower() == digest.hexdigest()
            )
            result.update(
                size_bytes=size,
                checksum=digest.hexdigest().upper(),
                verified=verified,
                fetched=time.time(),
            )
            if verified is False:
                result.update(
                    outcome="MISMATCH",
                    error_message="the file fails the published checksum",
                )
            else:
                upload.publish(location)
                result.update(outcome="STORED")
    except _SourceReadError as error:
        http_status = (
            error.__cause__.code if isinstance(error.__cause__, HTTPError) else None
        )
        result.update(
            outcome="UNREADABLE", error_message=str(error), error_code=http_status
        )
    except (OSError, pa.ArrowException) as error:
        result.update(
            outcome="REFUSED", error_message=f"{type(error).__name__}: {error}"
        )
    return result | {"ended": time.time()}


def _read_chunks(content: bytes | str | None, read: Reader | None) -> Iterator[bytes]:
    if content is None:
        raise _SourceReadError("the file cannot be read")
    try:
        yield from [content] if read is None else read(content)
    except Exception as error:
        raise _SourceReadError(f"{type(error).__name__}: {error}") from error


def _inspect_batches(
    read: Reader, threads: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def inspect(location: str) -> dict | None:
        digest = hashlib.md5(usedforsecurity=False)
        size = 0
        try:
            for chunk in read(location):
                digest.update(chunk)
                size += len(chunk)
        except (FileNotFoundError, _UnsafeKeyError):
            return None
        except OSError as error:
            if error.errno != errno.ENAMETOOLONG:
                raise
            return None
        return {
            "object_path": location,
            "size_bytes": size,
            "checksum": digest.hexdigest(),
        }

    with ThreadPoolExecutor(threads) as pool:
        for batch in batches:
            existing_objects = filter(
                None, pool.map(inspect, batch["object_path"].to_pylist())
            )
            yield pa.RecordBatch.from_pylist(list(existing_objects), _LISTING_SCHEMA)
