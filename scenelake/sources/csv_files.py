"""Read, write and parse CSV uploads, where each file has its own header.

Spark's CSV reader applies one header to all files and tolerates malformed quoting, so each file is read whole and
split with regular expressions in the JVM instead. The patterns use possessive quantifiers to run in linear time and
constant stack depth for files of any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from scenelake.functions.predicates import first_matching_label
from scenelake.functions.text import regexp_extract_or_null, once
from scenelake.operators.chunks import materialize_union, iter_chunks
from scenelake.operators.joins import Batch
from scenelake.schemas import Table
from scenelake.session import get_task_count
from scenelake.sources.filesystem import SharedPath
from scenelake.sources.object_store import ObjectStore
from scenelake.sources.tables import ANY_FILE_AGE_OPTIONS, SMALL_FILE_OPEN_COST_BYTES

_FIELD = r'(?:(?:"[^"]*+")++|(?:[^",\r\n]++|\r(?!\n))*+)'
_WELL_QUOTED = rf"^{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z"
_LINE = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'
_LINES_PER_BLOCK = 5000
_BYTES_PER_TASK = 32 << 20

# Uploads are applied in order of folder, numeric file name suffix, and then file name.
UPLOAD_ORDER = ["folder", "upload_id", "file_name"]
FILES_PER_FOLDER = 100_000


def uploads_from_archive(archive: DataFrame) -> DataFrame:
    """Convert archived uploads to the ``read_upload_files`` schema, naming each ``upload-<upload_id>.csv``."""
    file_name = F.format_string("upload-%d.csv", "upload_id")
    return archive.select(
        F.lit("").alias("folder"), "upload_id", file_name.alias("file_name"), "body"
    )


def write_upload_files(archive: DataFrame, folder: str) -> None:
    """Export archived uploads to ``folder``, one file per upload."""
    SharedPath(archive.sparkSession, folder).make_folder()
    parent, _, name = folder.rstrip("/").rpartition("/")
    _export_uploads(archive, parent, F.lit(name))


def export_and_read_uploads(archive: DataFrame, root: str) -> DataFrame:
    """Export archived uploads to the new directory ``root`` and read the files back.

    Files are hash-partitioned into subdirectories that are read sequentially, which bounds the size of each listing.
    """
    spark = archive.sparkSession
    num_folders = max(1, math.ceil(archive.count() / FILES_PER_FOLDER))
    for index in range(num_folders):
        SharedPath(spark, f"{root}/{index}").make_folder()
    _export_uploads(archive, root, F.pmod(F.xxhash64("upload_id"), F.lit(num_folders)))
    return materialize_union(
        read_upload_files(spark, f"{root}/{index}") for index in range(num_folders)
    )


def read_upload_files(spark: SparkSession, inbox: str) -> DataFrame:
    """Recursively read the CSV files under ``inbox`` as ``folder``, ``upload_id``, ``file_name`` and ``body``.

    ``file_name`` is the path relative to ``inbox`` and identifies the file. ``upload_id`` is its numeric suffix.
    """
    num_files, size_bytes = SharedPath(spark, inbox).usage()
    # Spark assumes an open cost of megabytes per file, which would create thousands of tiny tasks for small files.
    num_tasks = math.ceil(
        (size_bytes + num_files * SMALL_FILE_OPEN_COST_BYTES) / _BYTES_PER_TASK
    )
    return _load_uploads(spark.read, SharedPath(spark, inbox)).coalesce(
        max(num_tasks, spark.sparkContext.defaultParallelism)
    )


def stream_upload_files(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream the CSV files under ``inbox``. Each micro-batch reads all pending files to preserve upload order."""
    return _load_uploads(
        spark.readStream.options(**ANY_FILE_AGE_OPTIONS), SharedPath(spark, inbox)
    )


def iter_upload_batches(uploads: Batch, range_bytes: int) -> Iterator[Batch]:
    """Iterate over the uploads in order, in consecutive batches of about ``range_bytes``."""
    if uploads.max_bytes["body"] <= range_bytes:
        return iter([uploads])
    file_names = (
        uploads.rows.select(UPLOAD_ORDER).orderBy(UPLOAD_ORDER).select("file_name")
    )
    chunk_size = max(1, int(uploads.max_rows * range_bytes / uploads.max_bytes["body"]))
    return iter_chunks(uploads.rows, file_names, ["file_name"], chunk_size)


def split_lines(uploads: DataFrame, table: Table) -> DataFrame:
    """Explode each upload's ``body`` into one row per line and validate its header against ``table``.

    Every upload produces a header row with ``record_number`` 0. For a rejected upload this is the only row:
    ``problem`` holds the reason and ``line`` holds the whole body. Otherwise records follow from 1, each with the
    ``header`` as an array. One task splits each file, then its lines are repartitioned in blocks for parallel parsing.
    """
    passthrough_cols = [column for column in uploads.columns if column != "body"] + [
        "header",
        "problem",
    ]
    body = F.col("body")
    header = F.col("header")
    lines = F.col("lines")
    rejection_rules = {
        "broken_quoting": lines.isNull(),
        "no_header": header.isNull(),
        "header_lacks_key": F.size(F.array_except(F.lit(table.key), header)) > 0,
        "header_unknown_column": F.size(F.array_except(header, F.lit(table.columns)))
        > 0,
        "header_repeats_column": F.size(F.array_distinct(header)) < F.size(header),
    }
    block_starts = F.sequence(F.lit(1), F.size(lines), F.lit(_LINES_PER_BLOCK))
    blocks = F.transform(
        block_starts, lambda start: F.slice(lines, start, _LINES_PER_BLOCK)
    )
    blocks = F.when(F.col("problem").isNull(), blocks).otherwise(F.array(F.array(body)))
    record_number = F.col("block_number") * _LINES_PER_BLOCK + F.col("place")
    return (
        uploads.withColumn(
            "lines",
            once(
                F.when(
                    body.rlike(_WELL_QUOTED),
                    F.regexp_extract_all(body, F.lit(_LINE), 0),
                )
            ),
        )
        .withColumn("header", once(_parse_csv_fields(F.get(lines, 0))))
        .withColumn("problem", first_matching_label(rejection_rules))
        .select(
            *passthrough_cols, F.posexplode_outer(blocks).alias("block_number", "block")
        )
        .repartition(get_task_count(uploads), *passthrough_cols, "block_number")
        .select(
            *passthrough_cols,
            "block_number",
            F.posexplode_outer("block").alias("place", "line"),
        )
        .select(*passthrough_cols, record_number.alias("record_number"), "line")
    )


def split_fields(lines: DataFrame) -> DataFrame:
    """Parse each line into ``fields``, setting ``problem`` to ``field_count`` if the header has a different length."""
    parsed_df = lines.withColumn(
        "fields",
        once(F.when(F.col("problem").isNull(), _parse_csv_fields(F.col("line")))),
    )
    field_count_error = F.when(F.size("fields") != F.size("header"), "field_count")
    return parsed_df.withColumn("problem", F.coalesce("problem", field_count_error))


def get_field_text(name: str) -> Column:
    """Return a record's string value for the column ``name``, or null if the column is not in its header."""
    return F.get("fields", (F.array_position("header", name) - 1).cast("int"))


def get_key_text(name: str) -> Column:
    """Return a record's string value for the key column ``name``, or null if it is empty."""
    return F.nullif(get_field_text(name), F.lit(""))


def summarize_uploads(
    records: DataFrame, key: Column, group_cols: Sequence[str] = ("upload_id",)
) -> DataFrame:
    """Return each upload's status and its counts of records, malformed records and distinct keys in valid records."""
    is_record = F.col("record_number") > 0
    is_valid = F.col("problem").isNull()
    keyed_df = records.withColumn("record_key", F.when(is_record & is_valid, key))
    return keyed_df.groupBy(*group_cols).agg(
        F.when(F.bool_or(~is_record & is_valid), "success")
        .otherwise("rejected")
        .alias("status"),
        F.count_if(is_record).alias("updated_rows"),
        F.count_if(is_record & ~is_valid).alias("malformed_records"),
        F.count_distinct("record_key").alias("distinct_keys"),
    )


def _parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(line.contains('"'), F.transform(quoted_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def _export_uploads(archive: DataFrame, root: str, folder: Column) -> None:
    files = uploads_from_archive(archive).select(
        F.concat_ws("/", folder, "file_name").alias("location"),
        # Spark skips zero-byte files, so write an empty body as a blank line, which parses the same way.
        F.when(F.col("body") == "", "\n")
        .otherwise(F.col("body"))
        .cast("binary")
        .alias("content"),
    )
    [(error,)] = (
        ObjectStore(root).put(files).agg(F.max("receipt.error_message")).collect()
    )
    if error is not None:
        raise OSError(f"could not write all uploads to {root}: {error}")


def _load_uploads(
    reader: DataFrameReader | DataStreamReader, inbox: SharedPath
) -> DataFrame:
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files = reader.load(
        str(inbox),
        "binaryFile",
        schema,
        pathGlobFilter="*.csv",
        recursiveFileLookup=True,
    )
    relative_path = F.substr("path", F.lit(len(str(inbox).rstrip("/")) + 2))
    return files.select(
        F.regexp_replace(relative_path, r"[^/]*\z", "").alias("folder"),
        regexp_extract_or_null(relative_path, r"((?:(?<=-)-)?\d+)\.csv\z")
        .try_cast("bigint")
        .alias("upload_id"),
        relative_path.alias("file_name"),
        F.col("content").cast("string").alias("body"),
    )
