"""Batch and streaming readers for the declared tables in a data directory.

Each table is a Parquet file or directory named ``NAME.parquet``. The data directory may also contain a ledger under
``ledger``, whose tables take precedence over Parquet tables of the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scenelake.schemas import Table
from scenelake.sources.filesystem import SharedPath
from scenelake.sources.ledger import DayFilter, Ledger

# By default, a file stream ignores new files whose timestamp is more than a week older than the latest file's.
ANY_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
# Estimated cost of opening a file, in bytes scanned, for inputs with many small files.
SMALL_FILE_OPEN_COST_BYTES = 64 << 10

_ROW_GROUP_BYTES = 128 << 20


def table_path(data_dir: str, table: Table) -> str:
    """Return a table's Parquet path in a data directory."""
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def open_ledger(spark: SparkSession, base_dir: str) -> Ledger:
    """Open the ledger under ``base_dir``, or return an empty one if none exists."""
    return Ledger(spark, f"{base_dir.rstrip('/')}/ledger")


def read_table(
    spark: SparkSession, data_dir: str, table: Table, days: DayFilter | None = None
) -> DataFrame:
    """Read a table with its declared schema. If given, ``days`` filters the rows and prunes any day partitions."""
    ledger = open_ledger(spark, data_dir)
    if table in ledger:
        return ledger.read(table, days)
    df = spark.read.schema(table.ddl).parquet(table_path(data_dir, table))
    return days.select(df) if days else df


def register_views(spark: SparkSession, data_dir: str, *tables: Table) -> None:
    """Register each table as a temporary view of the same name."""
    for table in tables:
        read_table(spark, data_dir, table).createOrReplaceTempView(table.name)


def read_repartitioned(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table, repartitioning if needed, for expensive per-row work such as parsing pages or uploading files."""
    return repartition_if_needed(read_table(spark, data_dir, table), data_dir, table)


def repartition_if_needed(df: DataFrame, data_dir: str, table: Table) -> DataFrame:
    """Repartition a table scan or stream by the table's key if it would otherwise leave cores idle."""
    spark = df.sparkSession
    if has_low_scan_parallelism(spark, table_path(data_dir, table)):
        return df.repartition(spark.sparkContext.defaultParallelism, *table.key)
    return df


def has_low_scan_parallelism(spark: SparkSession, path: str) -> bool:
    """Return whether a Parquet table has both fewer files and fewer full row groups than there are cores."""
    shared_path = SharedPath(spark, path)
    num_cores = spark.sparkContext.defaultParallelism
    if not shared_path.exists():
        return False
    num_files, size_bytes = shared_path.usage()
    return num_files < num_cores and size_bytes < num_cores * _ROW_GROUP_BYTES


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``NAME.parquet`` as a file stream."""
    reader = spark.readStream.schema(table.ddl).options(
        **stream_options(spark, files_per_batch)
    )
    # A file stream accepts a single file only through a glob, hence the braces.
    return reader.parquet(f"{data_dir.rstrip('/')}/{{{table.name}.parquet}}")


def stream_options(
    spark: SparkSession, files_per_batch: int | None
) -> dict[str, object]:
    """Return file stream options. By default, each micro-batch reads about one row group per core."""
    if files_per_batch is None:
        return ANY_FILE_AGE_OPTIONS | {
            "maxBytesPerTrigger": spark.sparkContext.defaultParallelism
            * _ROW_GROUP_BYTES
        }
    return ANY_FILE_AGE_OPTIONS | {"maxFilesPerTrigger": files_per_batch}
