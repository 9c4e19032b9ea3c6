"""Clustering of logged exceptions by likely cause, so operators only need to review one example of each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.functions import log_lines
from scenelake.operators.components import find_connected_components
from scenelake.operators.logs import error_lines
from scenelake.operators.skew import salted_join
from scenelake.operators.windows import with_group_values
from scenelake.schemas import JOB_LOG
from scenelake.scratch import materialize

NO_MESSAGE = "(no message)"

# Patterns for the variable parts of a message, mapped to their placeholders and applied in order.
_VARIABLE_PARTS = {
    r"(?<!\w)(?:'[^']*+'|\"[^\"]*+\")": "<text>",
    r"(?<![^\s(=])(?:\w++:/)?+/[^\s,;]++": "<path>",
    r"(?<![\w-])(?=[\w-]*?\d)[\w-]++": "#",
    r"\s++": " ",
    r"(?<=# )(?:[kKMGT]i?B|bytes?|m?s|seconds?|minutes?|hours?)\b": "<unit>",
}
# Capture a frame's function name in stack traces that list the failing frame first, or last as Python does.
_INNERMOST_FIRST_FRAME_PATTERN = r"(?m)^[ \t]*+at ([^\s,(]++)"
_OUTERMOST_FIRST_FRAME_PATTERN = r"(?m)^[ \t]*+File .*?, in (\S++)"
_CLAUSE_SEPARATOR = "; "
_MAX_SUMMARY_LENGTH = JOB_LOG.field("summary").max_length


def cluster_errors_by_cause(log: DataFrame) -> DataFrame:
    """Return one row per likely cause of ERROR lines, excluding download failures, which have their own codes.

    Two lines share a cause if their messages have the same template and the failing function of one appears anywhere
    in the other's stack trace. Lines without a trace are assigned to their template's most frequent failing function.
    Each cause is reported with its most frequent failing function and its earliest line that has a trace.
    """
    summary = F.col("summary")
    logged_at = F.col("logged_at")
    frames = F.col("frames")
    exceptions = error_lines(log).where(
        ~log_lines.matches_template(summary, log_lines.FETCH_FAILED).eqNullSafe(True)
    )
    message_template = F.coalesce(
        F.nullif(template(summary), F.lit("")), F.lit(NO_MESSAGE)
    )
    parsed = exceptions.withColumns(
        {
            "template": message_template,
            "frames": _extract_stack_frames(F.col("details")),
        }
    )
    example = F.struct(
        (F.size(frames) == 0).alias("lacks_trace"), logged_at, "id", summary, "details"
    )
    signatures = materialize(
        parsed.groupBy("template", frames)
        .agg(
            F.count("*").alias("lines"),
            F.min(logged_at).alias("first"),
            F.max(logged_at).alias("last"),
            F.min(example).alias("example"),
        )
        .withColumns(
            {"frame": F.get(frames, 0), "node": _failure_site_key(F.get(frames, 0))}
        )
    )
    aggregates = [
        F.sum("lines").alias("lines"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ]
    aggregates.append(F.min("example").alias("example"))
    failure_sites = materialize(
        signatures.groupBy("node", "template", "frame").agg(*aggregates)
    )

    trace_frames = signatures.select(
        "node", "template", F.explode(frames).alias("passed")
    )
    trace_frames = trace_frames.select(
        F.col("node").alias("other"), _failure_site_key(F.col("passed")).alias("node")
    ).distinct()
    site_edges = salted_join(
        trace_frames, failure_sites.select("node"), ["node"], "left_semi"
    )
    frequency_order = F.struct(F.isnull("frame"), -F.col("lines"), "frame")
    untraced_sites = with_group_values(
        failure_sites, ["template"], {"other": F.min_by("node", frequency_order)}
    ).where(F.isnull("frame"))
    roots = find_connected_components(
        site_edges.unionByName(untraced_sites.select("node", "other"))
    )

    causes = failure_sites.join(roots, "node", "left").groupBy(
        "template", F.coalesce("root", "node")
    )
    return causes.agg(
        F.min_by("frame", frequency_order).alias("usual_frame"), *aggregates
    ).select(
        F.col("template").alias("cause"),
        "usual_frame",
        F.col("lines").alias("log_lines"),
        F.col("first").alias("first_seen"),
        F.col("last").alias("last_seen"),
        F.col("example.id").alias("example_id"),
        F.col("example.summary").alias("example_summary"),
        F.col("example.details").alias("example_details"),
    )


def template(summary: Column) -> Column:
    """Build a message template by replacing variable parts with placeholders and deduplicating clauses.

    Chained exceptions repeat their clauses until the log truncates the summary. The truncated final clause counts as
    a duplicate if it is a prefix of an earlier clause.
    """
    last_clause = F.concat(
        F.lit(_CLAUSE_SEPARATOR), F.substring_index(summary, _CLAUSE_SEPARATOR, -1)
    )
    earlier_clauses = F.left(summary, F.length(summary) - F.length(last_clause))
    is_repeated = F.concat(
        F.lit(_CLAUSE_SEPARATOR), earlier_clauses, F.lit(_CLAUSE_SEPARATOR)
    ).contains(last_clause)
    message = F.when(
        (F.length(summary) >= _MAX_SUMMARY_LENGTH) & is_repeated, earlier_clauses
    ).otherwise(summary)
    for pattern, placeholder in _VARIABLE_PARTS.items():
        message = F.regexp_replace(message, pattern, placeholder)
    return F.array_join(
        F.array_distinct(F.split(F.trim(message), _CLAUSE_SEPARATOR)), _CLAUSE_SEPARATOR
    )


def _extract_stack_frames(details: Column) -> Column:
    """Extract the distinct function names from a stack trace, innermost first."""
    text = F.coalesce(details, F.lit(""))
    innermost_first, outermost_first = (
        F.regexp_extract_all(text, F.lit(pattern))
        for pattern in (_INNERMOST_FIRST_FRAME_PATTERN, _OUTERMOST_FIRST_FRAME_PATTERN)
    )
    return F.array_distinct(F.concat(innermost_first, F.reverse(outermost_first)))


def _failure_site_key(function: Column) -> Column:
    """Build a key from the row's template and failing ``function``. Neither can contain the newline separator."""
    return F.concat_ws("\n", "template", function)
