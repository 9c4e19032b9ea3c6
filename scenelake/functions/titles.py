"""Parse metadata from product titles.

A standard title, such as ``S2A_MSIL1C_20210301T094512_N0209_R061_T33XWG_20210301T120300``, encodes the satellite,
level, sensing time, processing baseline, orbit, tile and production time at fixed positions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from scenelake.functions.text import regexp_extract_or_null

_TILE = r"\d\d[A-Z]{3}"
_TIME = r"(?!0000)\d{8}T\d{6}"
_STANDARD = rf"^S2[A-Z]_MSIL\d[A-Z]_{_TIME}_N\d{{4}}_R\d{{3}}_T{_TILE}_{_TIME}\z"


def starts_like(title: Column, pattern: str) -> Column:
    """Check whether the title starts with ``pattern``, where ``?`` matches any single character."""
    return title.rlike(
        "(?s)^" + ".".join(re.escape(part) for part in pattern.split("?"))
    )


def tile_of(title: Column) -> Column:
    """Extract the first tile code between ``_T`` and ``_``. Also works on non-standard titles."""
    return regexp_extract_or_null(title, f"_T({_TILE})_")


def standard_parts(title: Column) -> Column:
    """Parse a standard title into a struct. Return null for non-standard titles or invalid timestamps."""
    sensed_at = _parse_timestamp_at(title, 12)
    produced_at = _parse_timestamp_at(title, 46)
    parts = F.struct(
        _substring_at(title, 1, 3).alias("satellite"),
        _substring_at(title, 9, 2).alias("level_code"),
        sensed_at.alias("sensed_at"),
        _substring_at(title, 29, 4).try_cast("int").alias("baseline"),
        _substring_at(title, 35, 3).try_cast("int").alias("orbit"),
        _substring_at(title, 40, 5).alias("tile"),
        produced_at.alias("produced_at"),
    )
    return F.when(
        title.rlike(_STANDARD) & sensed_at.isNotNull() & produced_at.isNotNull(), parts
    )


def _substring_at(title: Column, start: int, length: int) -> Column:
    """Extract a substring by byte offset to avoid counting characters. Safe because standard titles are ASCII."""
    return title.cast("binary").substr(start, length).cast("string")


def _parse_timestamp_at(title: Column, start: int) -> Column:
    """Parse the ``YYYYMMDDTHHMMSS`` timestamp at position ``start``, returning null if it is invalid."""
    year, month, day_and_hour, minute, second = (
        _substring_at(title, start + offset, length)
        for offset, length in [(0, 4), (4, 2), (6, 5), (11, 2), (13, 2)]
    )
    return F.concat_ws(
        ":", F.concat_ws("-", year, month, day_and_hour), minute, second
    ).try_cast("timestamp_ntz")
