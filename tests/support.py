"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from scenelake.operators.skew import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF
from scenelake.schemas import Table

# Settings that force small tables through the large-data code paths: salted joins, many partitions and no broadcasts.
LARGE_DATA_SETTINGS = {
    HOT_KEY_ROWS_CONF: "3",
    BROADCAST_BYTES_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.optimizer.windowGroupLimitThreshold": "-1",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def write_table(data_dir: Path, table: Table, rows: Iterable[Mapping]) -> None:
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    rows_with_defaults = [
        {field.name: row.get(field.name, field.default) for field in table.fields}
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(rows_with_defaults, schema),
        data_dir / f"{table.name}.parquet",
    )


def run_duckdb_query(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = conn.execute(query)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def collect_dicts(frame: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in frame.collect()]


def collect_by_key(frame: DataFrame, key: str = "uuid") -> dict[object, dict]:
    rows = collect_dicts(frame)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is repeated"
    return rows_by_key


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows are equal regardless of order, with a tolerance for floating-point values only."""

    def sort_rows(rows: DataFrame | list[dict]) -> list[dict]:
        rows = collect_dicts(rows) if isinstance(rows, DataFrame) else rows
        return sorted(
            rows,
            key=lambda row: [
                repr(row[name]) for name in sorted(row) if type(row[name]) is not float
            ],
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == {
            name: pytest.approx(v, rel=1e-9) if type(v) is float else v
            for name, v in expected_row.items()
        }
    assert len(actual) == len(expected)


def physical_plan(frame: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return frame.sparkSession._jvm.PythonSQLUtils.explainString(
        frame._jdf.queryExecution(), "formatted"
    )


@contextmanager
def watching_pins(spark: SparkSession, watch: Callable[[str], None]) -> Iterator[None]:
    """Call ``watch`` with the physical plan of every DataFrame checkpointed within the block."""
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        watch(physical_plan(df))
        return original_checkpoint(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_class, "checkpoint", checkpoint_spy)
        yield


def find_exchanges(plan: str) -> list[str]:
    """Return the description of each shuffle or broadcast exchange in a physical plan, including its input columns."""
    return [
        node
        for node in plan.split("\n\n")[1:]
        if "Exchange" in node.strip().partition("\n")[0]
    ]


def find_broadcast_columns(plans: Iterable[str]) -> set[str]:
    """Return the names of the columns broadcast in any of the physical plans."""
    broadcasts = (
        exchange
        for plan in plans
        for exchange in find_exchanges(plan)
        if "BroadcastExchange" in exchange
    )
    return {
        name for exchange in broadcasts for name in re.findall(r"(\w+)#\d", exchange)
    }


def md5(content: bytes) -> str:
    return hashlib.md5(content).hexdigest().upper()


def title(
    tile: str = "33XWG",
    sensed: str = "20210301T094512",
    produced: str = "20210301T120300",
) -> str:
    return f"S2A_MSIL1C_{sensed}_N0209_R061_T{tile}_{produced}"


def entry(uuid: str, ingested_at: datetime, tile: str = "33XWG") -> dict:
    timestamp = ingested_at.isoformat(timespec="milliseconds") + "Z"
    return {
        "id": uuid,
        "title": title(tile),
        "date": [{"name": "ingestiondate", "content": timestamp}],
    }


def make_feed_body(items: object, total: object) -> str:
    return json.dumps({"feed": {"opensearch:totalResults": total, "entry": items}})


def page(
    page_id: int,
    day: date,
    items: list,
    total: int | None = None,
    offset: int = 0,
    read_id: int = 1,
) -> dict:
    return {
        "page_id": page_id,
        "read_id": read_id,
        "query_day": day,
        "start_offset": offset,
        "fetched_at": datetime(2021, 4, 12),
        "http_status": 200,
        "body": make_feed_body(items, str(len(items) if total is None else total)),
    }
