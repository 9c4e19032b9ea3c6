"""Strict parsing of string values. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Accepted string format for each type. Spark's built-in casts are far more lenient.
_TYPE_PATTERNS = {
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{6})?",
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
    "boolean": r"true|false",
    "bigint": r"-?\d+",
    "int": r"-?\d+",
}

# The key is random so that input cannot forge it to close the JSON envelope early.
SENTINEL_KEY = f"seal_{uuid4().hex}"


def once(value: Column) -> Column:
    """Wrap ``value`` as a top-level column that is evaluated only once per row.

    Predicate pushdown inlines a column's expression into every filter pushed below it. Spark does not push a filter
    below the generator that produces the column, so a single-row generator avoids repeating an expensive parse.
    """
    return F.explode_outer(F.array(value))


def regexp_extract_or_null(text: Column, pattern: str) -> Column:
    """Return the first capture group of the first match of ``pattern``, or null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def parse_as_type(text: Column, data_type: str) -> Column:
    """Parse ``text`` as the Spark SQL type ``data_type``."""
    if data_type == "string":
        return text
    return regexp_extract_or_null(text, rf"^({_TYPE_PATTERNS[data_type]})\z").try_cast(
        data_type
    )


def wrap_json(text: Column) -> Column:
    """Wrap ``text`` in the envelope ``{SENTINEL_KEY: [..., {SENTINEL_KEY: true}]}``.

    Spark's JSON parsers stop after the first value and ignore trailing content. Once wrapped, the input is a single
    valid JSON value only if the array's second element is the sentinel.
    """
    return F.concat(
        F.lit(f'{{"{SENTINEL_KEY}":['), text, F.lit(f',{{"{SENTINEL_KEY}":true}}]}}')
    )


def parse_json_strict(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless the entire string is a single valid JSON value.

    See ``allow_duplicate_json_keys`` for duplicate key handling.
    """
    values = F.try_variant_get(
        F.try_parse_json(wrap_json(text)), f"$.{SENTINEL_KEY}", "array<variant>"
    )
    validated = F.filter(
        F.array(values),
        lambda arr: F.try_variant_get(F.get(arr, 1), f"$.{SENTINEL_KEY}", "boolean"),
    )
    return F.get(F.get(validated, 0), 0)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys when parsing variants, as JSON does. The last value for each key is kept.

    Spark exposes this only as a session config and reads it at execution time, so the setting is not restored.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
