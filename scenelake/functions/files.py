"""Checksums and object store locations for product files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def checksum_of(content: Column) -> Column:
    """Return the MD5 digest as uppercase hex, the format used for granule checksums."""
    return F.hex(F.unhex(F.md5(content)))


def checksums_match(left: Column, right: Column) -> Column:
    """Compare checksums case-insensitively, without trimming whitespace. Return null if either is null."""
    return F.lower(left) == F.lower(right)


def base_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def store_location(bucket: str, path: Column) -> Column:
    """Return the object store location for a downloaded file: ``bucket/basename``."""
    return F.concat(F.lit(f"{bucket}/"), base_name(path))
