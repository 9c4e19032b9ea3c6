"""Resolve the final status of jobs that are still marked STARTED."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions.log_lines import JOB_CUT_OFF
from scenelake.functions.times import timestamp_lit
from scenelake.jobs.logbook import log_rows
from scenelake.operators.attempts import resolve_job_statuses
from scenelake.schemas import JOB
from scenelake.scratch import materialize
from scenelake.settings import CUTOFF
from scenelake.sources.ledger import Ledger, Replace


def finalize_jobs(
    ledger: Ledger, events: DataFrame, now: datetime, cutoff: time = CUTOFF
) -> DataFrame:
    """Resolve STARTED jobs from their events and log each failure. Returns all jobs with ``previous_status``."""
    jobs = materialize(resolve_job_statuses(ledger.read(JOB), events, now, cutoff))
    failure_logs = jobs.where(
        (F.col("previous_status") == "STARTED") & (F.col("status") == "FAILED")
    ).select(
        timestamp_lit(now).alias("logged_at"),
        F.col("id").alias("job_id"),
        F.lit("ERROR").alias("log_level"),
        F.lit(JOB_CUT_OFF).alias("summary"),
        F.lit(f"Still unfinished at {cutoff:%H:%M} on the day that it started").alias(
            "details"
        ),
    )
    ledger.commit(Replace(JOB, jobs), *log_rows(ledger, failure_logs))
    return jobs
