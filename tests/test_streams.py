"""Test that streaming output is independent of arrival order, micro-batch boundaries, restarts and crashes."""

import os
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from shutil import copytree, ignore_patterns

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from scenelake.jobs.books import bootstrap_ledger
from scenelake.jobs.csv_load import CSV_RECEIPT
from scenelake.jobs.maintenance import validate_granules
from scenelake.plans import streams
from scenelake.plans.feed import feed_parse
from scenelake.plans.feed_sql import ADMISSION_DECISIONS
from scenelake.plans.index import all_statements
from scenelake.schemas import (
    CATALOGUE_PRODUCT,
    CSV_UPLOAD,
    DOWNLOAD_EVENT,
    FEED_PAGE,
    GRANULE,
    JOB,
    JOB_LOG,
)
from scenelake.session import session_settings
from scenelake.sources.csv_files import stream_upload_files, write_upload_files
from scenelake.sources.feed import write_page_files
from scenelake.sources.ledger import Ledger, Note, Replace
from scenelake.sources.literals import create_local_df
from scenelake.sources.tables import read_table, stream_table
from scenelake.streaming import monitors
from scenelake.streaming.granules import track_granule_state, upsert_csv_files
from tests.support import assert_same_rows, collect_by_key, run_duckdb_query

STATEMENTS = all_statements()


def run_until_crash(run_stream, saved: bool):
    """Crash the next micro-batch before its ledger commit or, if `saved`, after it but before Spark checkpoints it."""
    original_commit = Ledger.commit

    def failing_commit(ledger, *changes):
        is_batch = any(
            isinstance(change, Note) and change.name.endswith("last_batch")
            for change in changes
        )
        if saved or not is_batch:
            original_commit(ledger, *changes)
        if is_batch:
            raise OSError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(Ledger, "commit", failing_commit)
        run_stream()


def run_with_crashes(spark, plan, table, odd_dir, tmp_path):
    """Stream randomly ordered rows as three files (the last backdated), crashing once after a commit, once before."""
    data_dir = copytree(
        odd_dir, tmp_path / "data", ignore=ignore_patterns(f"{table.name}.parquet")
    )
    (source_dir := data_dir / f"{table.name}.parquet").mkdir()
    rows = pq.read_table(Path(odd_dir, source_dir.name))
    shuffled_indices = Random(4).sample(range(len(rows)), len(rows))

    def run_stream():
        return plan(spark, str(data_dir), work_dir=str(tmp_path), files_per_batch=1)

    pq.write_table(rows.take(shuffled_indices[0::3]), source_dir / "0.parquet")
    run_until_crash(run_stream, saved=True)
    for part in (1, 2):
        pq.write_table(
            rows.take(shuffled_indices[part::3]), source_dir / f"{part}.parquet"
        )
    os.utime(source_dir / "2.parquet", (0, datetime(2021, 3, 1).timestamp()))
    run_until_crash(run_stream, saved=False)
    return run_stream()


@pytest.mark.parametrize(
    ("plan", "table"),
    [
        (streams.stream_feed_ingest, FEED_PAGE),
        (streams.stream_granule_state, DOWNLOAD_EVENT),
        (streams.stream_upload_queue, DOWNLOAD_EVENT),
        (streams.stream_job_completion, DOWNLOAD_EVENT),
        (streams.stream_job_cutoff, DOWNLOAD_EVENT),
        (streams.stream_stalled_downloads, DOWNLOAD_EVENT),
        (streams.stream_log_error_windows, JOB_LOG),
    ],
)
def test_exactly_once_processing_across_crashes(spark, odd_dir, tmp_path, plan, table):
    result_df = run_with_crashes(spark, plan, table, odd_dir, tmp_path)
    assert_same_rows(result_df, run_duckdb_query(odd_dir, STATEMENTS[plan.__name__]))


def test_each_granule_is_admitted_once(spark, odd_dir, tmp_path):
    queue = collect_by_key(
        run_with_crashes(spark, streams.stream_admit_once, FEED_PAGE, odd_dir, tmp_path)
    )
    decisions = {
        row["uuid"]: row["decision"]
        for row in run_duckdb_query(odd_dir, ADMISSION_DECISIONS)
    }
    assert {uuid: row["decision"] for uuid, row in queue.items()} == {
        u: d for u, d in decisions.items() if d != "SKIP"
    }

    def to_entry_set(rows):
        return {
            (row["uuid"], row["query_day"], row["title"], row["ingestion_date"])
            for row in rows
        }

    assert to_entry_set(queue.values()) <= to_entry_set(
        run_duckdb_query(odd_dir, STATEMENTS["stream_feed_ingest"])
    )
    inserted = {
        uuid: {
            field.name: row.get(field.name, field.default) for field in GRANULE.fields
        }
        for uuid, row in queue.items()
        if row["decision"] == "INSERT"
    }
    granules = collect_by_key(Ledger(spark, str(tmp_path / "ledger")).read(GRANULE))
    assert granules == collect_by_key(read_table(spark, odd_dir, GRANULE)) | inserted


def test_raw_files_are_read_instead_of_parquet_archives(spark, odd_dir, tmp_path):
    data_dir = copytree(
        odd_dir,
        tmp_path / "data",
        ignore=ignore_patterns("feed_page.*", "csv_upload.*"),
    )
    write_page_files(
        read_table(spark, odd_dir, FEED_PAGE), str(data_dir / "feed_page.json")
    )
    write_upload_files(
        read_table(spark, odd_dir, CSV_UPLOAD), str(data_dir / "csv_upload.csv")
    )
    for plan in (streams.stream_feed_ingest, streams.stream_csv_upsert, feed_parse):
        assert_same_rows(
            plan(spark, str(data_dir)),
            run_duckdb_query(odd_dir, STATEMENTS[plan.__name__]),
        )


def test_each_csv_file_is_applied_once(spark, odd_dir, ledger, tmp_path):
    (landing_dir := tmp_path / "inbox").mkdir()
    uploads = (
        pq.read_table(f"{odd_dir}/csv_upload.parquet").sort_by("upload_id").to_pylist()
    )
    bootstrap_ledger(ledger, odd_dir)

    def write_uploads(batch):
        for upload in batch:
            (landing_dir / f"upload-{upload['upload_id']}.csv").write_bytes(
                upload["body"].encode() or b"\n"
            )

    def run_stream():
        files = stream_upload_files(spark, str(landing_dir))
        range_bytes = sum(len(upload["body"]) for upload in uploads) // 5
        return upsert_csv_files(
            Ledger(spark, ledger.root), files, range_bytes=range_bytes
        ).catch_up()

    write_uploads(uploads[:20])
    run_until_crash(run_stream, saved=True)
    assert 0 < Ledger(spark, ledger.root).read(CSV_RECEIPT).count() < 20
    write_uploads(uploads[20:40])
    run_until_crash(run_stream, saved=False)
    write_uploads(uploads[40:])
    final_ledger = run_stream()
    assert_same_rows(
        final_ledger.read(GRANULE),
        run_duckdb_query(odd_dir, STATEMENTS["stream_csv_upsert"]),
    )
    assert len(collect_by_key(final_ledger.read(CSV_RECEIPT), "upload_id")) == len(
        uploads
    )


@pytest.fixture
def notify(spark, tmp_path):
    """Append (job_id, uuid, status, minutes after 23:00) events as a new file and return a stream over all files."""

    def append_events(*events):
        rows = [
            {
                "event_id": 0,
                "job_id": job_id,
                "uuid": uuid,
                "status": status,
                "event_time": at(minutes),
            }
            for job_id, uuid, status, minutes in events
        ]
        events_df = create_local_df(spark, DOWNLOAD_EVENT, rows).coalesce(1)
        events_df.write.parquet(f"{tmp_path}/download_event.parquet", mode="append")
        return stream_table(spark, str(tmp_path), DOWNLOAD_EVENT, files_per_batch=1)

    return append_events


def at(minutes):
    return datetime(2021, 3, 4, 23) + timedelta(minutes=minutes)


def test_completion_signal_is_emitted_immediately_then_retracted_and_corrected(
    ledger, notify
):
    def run_monitor(*events):
        return (
            monitors.signal_job_completion(ledger, notify(*events))
            .catch_up()
            .read(monitors.JOB_SIGNAL)
            .collect()
        )

    assert run_monitor(
        (1, "a", "DOWNLOADING", 0), (1, "a", "SUCCESS", 2), (1, None, "FEED_END", 1)
    ) == [(1, 1, 0, at(2))]
    assert run_monitor((1, "late", "DOWNLOADING", 0)) == []
    assert run_monitor((1, "late", "ERROR", 3)) == [(1, 2, 1, at(3))]
    assert run_monitor((1, "late", "SUCCESS", 1)) == [(1, 2, 0, at(2))]
    assert run_monitor((1, "late", "ERROR", 0.5), (1, "a", "SUCCESS", 1.5)) == [
        (1, 2, 1, at(1.5))
    ]


def test_idle_job_fails_when_other_jobs_advance_event_time_to_its_cutoff(
    spark, ledger, notify
):
    jobs_df = create_local_df(spark, JOB, [{"id": 1, "start_time": at(-60)}])

    def run_monitor(*events):
        df = (
            monitors.enforce_cutoff(ledger, notify(*events), lambda: jobs_df)
            .catch_up()
            .read(monitors.JOB_VERDICT)
        )
        return df.select("unfinished", "status").collect()

    assert run_monitor((1, "a", "DOWNLOADING", 0), (1, None, "FEED_END", 29)) == [
        (1, "STARTED")
    ]
    assert run_monitor((99, "other", "NOT_STARTED", 30)) == [(1, "FAILED")]
    assert run_monitor((1, "a", "SUCCESS", 31)) == [(1, "FAILED")]
    assert run_monitor((1, "a", "ERROR", 30)) == [(0, "SUCCESS")]


def test_running_cutoff_stream_evaluates_newly_started_jobs(spark, ledger, notify):
    jobs = [{"id": 1, "start_time": at(-60)}]
    stream = monitors.enforce_cutoff(
        ledger,
        notify((1, None, "FEED_END", 0)),
        lambda: create_local_df(spark, JOB, jobs),
    )
    query = stream.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        jobs.append({"id": 2, "start_time": at(1)})
        notify((2, "a", "DOWNLOADING", 2))
        query.processAllAvailable()
    finally:
        query.stop()
    assert dict(
        ledger.read(monitors.JOB_VERDICT).select("job_id", "status").collect()
    ) == {1: "SUCCESS", 2: "STARTED"}


def test_stall_alert_is_raised_after_deadline_and_retracted_by_late_arriving_end_event(
    ledger, notify
):
    def run_monitor(*events):
        alerts_df = monitors.get_active_alerts(
            monitors.alert_on_stalls(ledger, notify(*events)).catch_up()
        )
        return alerts_df.select("uuid", "outcome").collect()

    assert run_monitor((1, "a", "DOWNLOADING", 0), (2, None, "FEED_END", 10)) == []
    assert run_monitor((2, None, "FEED_END", 10.1)) == [("a", None)]
    assert run_monitor((1, "a", "ERROR", 11)) == [("a", "ERROR")]
    assert run_monitor((1, "a", "SUCCESS", 10)) == []


@pytest.mark.parametrize("monitor", ["completion", "cutoff", "stalls", "state"])
def test_rows_read_and_written_per_batch_do_not_grow_with_history(
    spark, ledger, notify, monkeypatch, monitor
):
    rows_read, original_read = Counter(), Ledger.read

    def counting_read(self, *args, **kwargs):
        df = original_read(self, *args, **kwargs)
        rows_read[self.version] += sum(
            pq.read_metadata(path).num_rows for path in df.inputFiles()
        )
        return df

    for batch in range(20):
        starts = [(1, f"{batch}-{n}", "DOWNLOADING", batch * 20) for n in range(100)]
        events_df = notify(
            *starts,
            *((1, f"{batch}-{n}", "SUCCESS", batch * 20 + 1) for n in range(50)),
        )
    jobs_df = create_local_df(spark, JOB, [{"id": 1, "start_time": at(0)}])
    build_stream = {
        "completion": monitors.signal_job_completion,
        "cutoff": lambda *args: monitors.enforce_cutoff(*args, lambda: jobs_df),
        "stalls": monitors.alert_on_stalls,
        "state": track_granule_state,
    }[monitor]
    monkeypatch.setattr(Ledger, "read", counting_read)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        build_stream(ledger, events_df).catch_up()

    part_files = [
        Path(ledger.root.removeprefix("file:")).glob(f"*/part=v{n + 1:010d}*/*.parquet")
        for n in range(20)
    ]
    rows_written = sorted(
        sum(pq.read_metadata(path).num_rows for path in paths) for paths in part_files
    )
    assert ledger.version == 20 and max(rows_read.values(), default=0) <= 100
    # Skip the largest write: one commit in sixteen also compacts the earlier small parts.
    assert rows_written[-2] <= 110


def test_running_stream_tolerates_concurrent_commit_and_duplicates_do_not_revert_it(
    spark, ledger, notify
):
    rows = (
        {"uuid": uuid, "title": "t", "download_status": "SUCCESS", "checksum": "A"}
        for uuid in "ab"
    )
    ledger.commit(Replace(GRANULE, create_local_df(spark, GRANULE, rows)))
    products_df = create_local_df(
        spark, CATALOGUE_PRODUCT, [{"uuid": "b", "checksum": "a"}]
    )
    with track_granule_state(
        Ledger(spark, ledger.root), notify((1, "a", "SUCCESS", 1))
    ).running() as wait:
        wait()
        archived_df = validate_granules(ledger, products_df).withColumn(
            "download_status", F.lit("ARCHIVED")
        )
        ledger.commit(Replace(GRANULE, archived_df))
        notify(
            (1, "a", "SUCCESS", 1),
            (1, "a", "DOWNLOADING", 0),
            (2, "b", "DOWNLOADING", 5),
        )
        wait()
    ledger.refresh()
    result_df = ledger.read(GRANULE).select(
        "uuid", "download_status", "downloaded_at", "validated"
    )
    assert sorted(result_df.collect()) == [
        ("a", "ARCHIVED", at(1), False),
        ("b", "DOWNLOADING", None, True),
    ]
