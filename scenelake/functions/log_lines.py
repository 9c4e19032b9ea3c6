"""Log message templates and helpers, shared by the jobs that write logs and the reports that parse them."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from scenelake.functions.predicates import any_of, first_matching_label
from scenelake.functions.text import regexp_extract_or_null

# Job-level summaries.
JOB_STARTED = "Job started"
JOB_FINISHED = "Job finished"
JOB_CUT_OFF = "Job cut off"
JOB_INCOMPLETE = "Feed read left incomplete"

# Granule-level summary templates, formatted with the UUID and, for uploads, a worker number.
FETCH_STARTED = "Fetch started %s"
FETCH_FINISHED = "Fetch finished %s"
FETCH_FAILED = "Fetch failed %s"
STORING = "Storing %s at #%d"
STORED = "Stored %s at #%d"
STORE_FAILED = "Storing failed for %s"

_UUID = r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


def format_summary(template: str, *values: Column) -> Column:
    """Build a summary by substituting ``values`` into ``template``."""
    prefix, *literals = re.split("%[sd]", template)
    parts = (
        part
        for value, text in zip(values, literals, strict=True)
        for part in (value.cast("string"), F.lit(text))
    )
    return F.concat(F.lit(prefix), *parts)


def matches_template(summary: Column, *templates: str) -> Column:
    """Check whether the summary fully matches any template. The prefix check is pushed down to the scan."""
    has_prefix = any_of(
        summary.startswith(template.partition("%")[0]) for template in templates
    )
    pattern = "|".join(templates).replace("%s", r"\S+").replace("%d", r"\d{1,9}")
    return has_prefix & summary.rlike(rf"^(?:{pattern})\z")


def classify_summary(summary: Column, templates: Mapping[str, str]) -> Column:
    """Return the name of the summary's template. Assumes the summary matches one of ``templates``."""
    return first_matching_label(
        {
            name: summary.startswith(template.partition("%")[0])
            for name, template in templates.items()
        }
    )


def extract_fetch_uuid(summary: Column) -> Column:
    """Extract the UUID from a ``FETCH_STARTED``, ``FETCH_FINISHED`` or ``FETCH_FAILED`` summary."""
    return F.substring_index(summary, " ", -1)


def extract_upload_uuid(summary: Column) -> Column:
    """Extract the UUID from a ``STORING`` or ``STORED`` summary."""
    return F.split_part(summary, F.lit(" "), F.lit(2))


def extract_upload_worker(summary: Column) -> Column:
    """Extract the worker number from a ``STORING`` or ``STORED`` summary."""
    return F.substring_index(summary, "#", -1).try_cast("int")


def error_code(details: Column) -> Column:
    """Extract the error code as a string from a leading ``Code: N`` line, or return null if there is none."""
    return regexp_extract_or_null(details, r"^Code: (\d{1,9})(?:\n|\z)")


def with_error_code(details: Column, code: Column) -> Column:
    """Prepend a ``Code: N`` line to the details unless the code is null."""
    return F.concat_ws("\n", F.concat(F.lit("Code: "), code.cast("string")), details)


def message_form(summary: Column) -> Column:
    """Normalize the summary by masking UUIDs as ``<id>`` and numbers as ``#``."""
    return F.regexp_replace(F.regexp_replace(summary, _UUID, "<id>"), r"\d+", "#")
