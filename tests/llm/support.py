"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The operators' output and intermediate column names, plus two names that need quoting.
CLASHING_NAMES = (
    *(
        "score",
        "predicted",
        "n_words",
        "kept",
        "secrets",
        "class_id",
        "n_links",
        "lang_pred",
        "host",
        "verdict",
    ),
    *(
        "document",
        "leader",
        "node",
        "summary",
        "digest",
        "ranges",
        "found",
        "start",
        "ids",
        "segment",
        "offset",
    ),
    *("label", "draw", "shard", "_salt", "_slot", "a.b", "back`tick"),
)


def words(count: int, seed: int) -> list[str]:
    """Generate a deterministic sequence of random words that is distinct for each seed."""
    rng = Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def replace_words(text: str, count: int, seed: int) -> str:
    """Return ``text`` with ``count`` randomly chosen words replaced."""
    result = text.split()
    for index, word in zip(
        Random(seed).sample(range(len(result)), count), words(count, seed)
    ):
        result[index] = word.upper() + "0"
    return " ".join(result)


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "one",
    "🛰 Ünï\u00a0cödé İ ǅ\n\n漢字 \x00 \x1c",
    "a" * 3000,
    "ab " * 700,
)
# Longer than the chunk that a task processes at a time.
LONG_TEXT = generate_text(200_000, seed=99)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with at most three partitions, numbered from 0 unless ``ids`` are given."""
    texts = list(texts)
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_NAMES))


def collect_sorted_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> list:
    """Collect ``columns`` sorted by ``key`` with nulls last, as tuples or, for a single column, as scalars."""
    rows = sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))
    return [
        tuple(row[name] for name in columns) if len(columns) > 1 else row[columns[0]]
        for row in rows
    ]


def read_sample_column(
    data_dir: str, table: str, column: str, key: str = "doc_id"
) -> Sequence:
    """Read one column of a sample table, sorted by ``key``, without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").sort_by(key)[column].to_pylist()
