"""Tests for job logging, the job supervisor and schema migrations."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from scenelake.jobs.books import bootstrap_ledger
from scenelake.jobs.logbook import REJECTED_CALL, LogLine, append_calls, log_lines
from scenelake.jobs.migration import (
    REJECTED_DUMP_ROW,
    load_dump,
    migrate,
    schema_version,
)
from scenelake.jobs.supervisor import finalize_jobs
from scenelake.operators.evolution import AddColumn
from scenelake.schemas import (
    LEDGER_TABLES,
    DOWNLOAD_EVENT,
    GRANULE,
    JOB,
    JOB_LOG,
    LEGACY_ROW,
    LOG_CALL,
)
from scenelake.sources.ledger import Ledger
from scenelake.sources.literals import create_local_df
from scenelake.sources.tables import read_table
from tests.support import assert_same_rows, collect_by_key, collect_dicts

NOW = datetime(2021, 4, 11, 22)


def test_rerun_does_not_duplicate_log_calls(spark, ledger):
    def create_calls_df(levels):
        rows = (
            {"call_id": call_id, "called_at": NOW, "log_level": level}
            for call_id, level in levels.items()
        )
        return create_local_df(spark, LOG_CALL, rows)

    first_batch = {30: None, 10: "ERROR", 20: "TRACE"}
    assert sorted(
        append_calls(ledger, create_calls_df(first_batch))
        .select("id", "call_id")
        .collect()
    ) == [(1, 10), (2, 30)]
    assert append_calls(ledger, create_calls_df(first_batch | {5: "WARNING"})).select(
        "id", "call_id"
    ).collect() == [(3, 5)]
    log_df = ledger.read(JOB_LOG).select("id", "log_level")
    assert sorted(log_df.collect()) == [(1, "ERROR"), (2, "INFO"), (3, "WARNING")]
    assert ledger.read(REJECTED_CALL).select("call_id", "reason").collect() == [
        (20, "log_level_invalid")
    ]


def test_exception_is_logged_with_truncated_summary_and_full_traceback(ledger):
    with pytest.raises(ValueError) as exc_info:
        raise ValueError("🛰" * 600)
    ledger.commit(*log_lines(ledger, [LogLine.of_exception(NOW, 3, exc_info.value)]))
    [line] = collect_dicts(ledger.read(JOB_LOG))
    assert (line["log_level"], line["summary"]) == ("ERROR", "🛰" * 512)
    assert line["details"].startswith("Traceback") and "🛰" * 600 in line["details"]


def test_each_failed_job_is_saved_and_logged_once(spark, odd_dir, ledger):
    events_df = read_table(spark, odd_dir, DOWNLOAD_EVENT)
    finalized_df = finalize_jobs(bootstrap_ledger(ledger, odd_dir), events_df, NOW)
    finalize_jobs(ledger, events_df, NOW)
    assert_same_rows(ledger.read(JOB), finalized_df.drop("previous_status"))
    failed_jobs = collect_by_key(
        finalized_df.where("previous_status = 'STARTED' AND status = 'FAILED'"), "id"
    )
    new_lines = collect_by_key(
        ledger.read(JOB_LOG).join(
            read_table(spark, odd_dir, JOB_LOG), "id", "left_anti"
        ),
        "job_id",
    )
    assert failed_jobs and new_lines.keys() == failed_jobs.keys()
    assert {line["log_level"] for line in new_lines.values()} == {"ERROR"}


def test_adding_required_column_without_default_raises():
    with pytest.raises(ValueError, match="needs a default"):
        AddColumn(3, JOB_LOG, "logged_at")


def test_downgrade_then_upgrade_loses_only_dropped_columns(spark, odd_dir, ledger):
    assert list(migrate(bootstrap_ledger(ledger, odd_dir), 2, NOW)) == [3, 2]
    assert (
        "logged_at"
        not in spark.read.parquet(*ledger.read(JOB_LOG).inputFiles()).columns
    )
    assert list(migrate(ledger, 4, NOW)) == [3, 4]
    assert migrate(ledger, 4, NOW) == {}
    granule_rows, job_rows, log_rows = (
        collect_dicts(read_table(spark, odd_dir, table)) for table in LEDGER_TABLES
    )
    assert_same_rows(
        ledger.read(GRANULE), [row | {"checksum": None} for row in granule_rows]
    )
    assert_same_rows(
        ledger.read(JOB_LOG), [row | {"logged_at": NOW} for row in log_rows]
    )
    assert_same_rows(ledger.read(JOB), job_rows)


def test_interrupted_migration_keeps_last_committed_version(
    spark, odd_dir, ledger, monkeypatch
):
    original_commit = bootstrap_ledger(ledger, odd_dir).commit

    def commit_until_version_3(*changes):
        if schema_version(ledger) == 3:
            raise OSError("made-up outage")
        original_commit(*changes)

    monkeypatch.setattr(ledger, "commit", commit_until_version_3)
    with pytest.raises(OSError):
        migrate(ledger, 2, NOW)
    reopened_ledger = Ledger(spark, ledger.root)
    assert schema_version(reopened_ledger) == 3
    assert_same_rows(
        reopened_ledger.read(GRANULE),
        read_table(spark, odd_dir, GRANULE).drop("checksum"),
    )
    assert reopened_ledger.read(JOB_LOG).columns == JOB_LOG.columns


def test_migrate_initializes_empty_ledger_and_rejects_unknown_versions(ledger):
    migrate(ledger, 4, NOW)
    for table in LEDGER_TABLES:
        assert (ledger.read(table).columns, ledger.read(table).count()) == (
            table.columns,
            0,
        )
    migrate(ledger, 1, NOW)
    assert ledger.tables == []
    with pytest.raises(ValueError, match="no schema version 9"):
        migrate(ledger, 9, NOW)


def test_load_dump_quarantines_invalid_rows_and_is_idempotent(spark, odd_dir, ledger):
    dump_df = read_table(spark, odd_dir, LEGACY_ROW)
    loaded_df = load_dump(ledger, dump_df, GRANULE)
    assert load_dump(ledger, dump_df, GRANULE).isEmpty()
    assert schema_version(ledger) == 4
    assert_same_rows(ledger.read(GRANULE), loaded_df.drop("from_version"))
    rejected = collect_by_key(ledger.read(REJECTED_DUMP_ROW), "row_id")
    assert {row["reason"] for row in rejected.values()} >= {
        "version_unknown",
        "body_torn",
        "download_status_invalid",
    }
    assert_same_rows(
        ledger.read(REJECTED_DUMP_ROW).drop("reason"),
        dump_df.where(F.col("row_id").isin(*rejected)),
    )
