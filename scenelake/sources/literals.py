"""Build small DataFrames from driver-side data, such as a run's jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scenelake.schemas import Table


def create_local_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping[str, object]] = ()
) -> DataFrame:
    """Create a DataFrame with the schema of ``table`` from mappings, filling missing columns with their defaults.

    The rows are passed through Arrow, so Spark knows their size and does not start a Python worker to read them.
    """
    schema = StructType.fromDDL(table.ddl)
    records = [
        {field.name: row.get(field.name, field.default) for field in table.fields}
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
