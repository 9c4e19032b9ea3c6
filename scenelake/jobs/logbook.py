"""Write the job log. Log lines are committed atomically with the changes they describe."""

from __future__ import annotations

import traceback
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.jobs.books import last_id, record_last_id
from scenelake.operators.windows import with_sequence
from scenelake.schemas import JOB_LOG, LOG_CALL, LOG_LEVELS, Table
from scenelake.settings import RunClock
from scenelake.sources.ledger import Append, Change, Ledger, retry_on_conflict
from scenelake.sources.literals import create_local_df

LOGGED_CALL = Table.of("logged_call", call_id="bigint", id="bigint")
REJECTED_CALL = LOG_CALL.extended("rejected_call", reason="string")

_MAX_SUMMARY = JOB_LOG.field("summary").max_length
_LOGGED_NOTE = "This error is in the log."


@dataclass(frozen=True)
class LogLine:
    """A log line that has not been assigned an id yet."""

    logged_at: datetime
    job_id: int | None
    summary: str
    details: str = ""
    log_level: str = "INFO"

    @classmethod
    def of_exception(
        cls, logged_at: datetime, job_id: int | None, error: BaseException
    ) -> LogLine:
        """Create an ERROR line with the exception's message and full traceback."""
        return cls(
            logged_at,
            job_id,
            str(error) or repr(error),
            "".join(traceback.format_exception(error)),
            "ERROR",
        )


def lines_to_df(spark: SparkSession, lines: Sequence[LogLine]) -> DataFrame:
    """Convert a small list of log lines to a DataFrame suitable for ``log_rows``."""
    return create_local_df(spark, JOB_LOG.without("id"), map(asdict, lines))


def log_lines(
    ledger: Ledger, lines: Sequence[LogLine], after: int | None = None
) -> list[Change]:
    """Build the changes that append a small list of log lines. ``after`` is the log's maximum id, if already known."""
    last_log_id = last_id(ledger, JOB_LOG) if after is None else after
    rows = (
        asdict(line) | {"id": line_id, "summary": line.summary[:_MAX_SUMMARY]}
        for line_id, line in enumerate(lines, last_log_id + 1)
    )
    return [
        Append(JOB_LOG, create_local_df(ledger.spark, JOB_LOG, rows)),
        record_last_id(JOB_LOG, last_log_id + len(lines)),
    ]


def log_rows(ledger: Ledger, lines: DataFrame) -> list[Change]:
    """Build the changes that append any number of log lines, assigning the next consecutive ids in row order."""
    last_log_id = last_id(ledger, JOB_LOG)
    rows, count = with_sequence(
        lines.withColumn("summary", F.left("summary", F.lit(_MAX_SUMMARY))),
        "id",
        last_log_id + 1,
    )
    return [Append(JOB_LOG, rows), record_last_id(JOB_LOG, last_log_id + count)]


@contextmanager
def logging_failures(ledger: Ledger, clock: RunClock) -> Iterator[None]:
    """Log any exception from the block without a job id, unless it is already logged. It is always re-raised."""
    try:
        yield
    except Exception as error:
        if _LOGGED_NOTE not in getattr(error, "__notes__", ()):
            line = LogLine.of_exception(clock.now(), None, error)
            retry_on_conflict(lambda: ledger.commit(*log_lines(ledger, [line])))()
            mark_logged(error)
        raise


def mark_logged(error: BaseException) -> None:
    """Mark the error as logged with a note that ``logging_failures`` checks and that appears in the traceback."""
    error.add_note(_LOGGED_NOTE)


def append_calls(ledger: Ledger, calls: DataFrame) -> DataFrame:
    """Append raw logger calls in ``call_id`` order and return the new rows, each with its ``call_id``.

    Calls with an unknown log level go to ``rejected_call``. Calls processed by an earlier run are skipped.
    """
    new_calls = ledger.unrecorded(calls, LOGGED_CALL, REJECTED_CALL)
    level = F.coalesce("log_level", F.lit(JOB_LOG.field("log_level").default))
    lines = new_calls.where(level.isin(*LOG_LEVELS)).select(
        "call_id",
        F.col("called_at").alias("logged_at"),
        "job_id",
        level.alias("log_level"),
        F.col("message").alias("summary"),
        F.concat_ws("\n", "detail_lines").alias("details"),
    )
    log_change, last_id_change = log_rows(ledger, lines.orderBy("call_id"))
    rejected = new_calls.where(~level.isin(*LOG_LEVELS)).withColumn(
        "reason", F.lit("log_level_invalid")
    )
    ledger.commit(
        log_change,
        last_id_change,
        Append(LOGGED_CALL, log_change.rows),
        Append(REJECTED_CALL, rejected),
    )
    return log_change.rows.select("id", *lines.columns)
