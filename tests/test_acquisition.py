import time as wall
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, time, timedelta
from itertools import count
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from scenelake.jobs.acquisition import Acquisition, RunStopped
from scenelake.jobs.feed_ingest import UNUSABLE_PAGE
from scenelake.jobs.notifications import Notifier
from scenelake.jobs.transfer import Transfer
from scenelake.operators.admission import build_backfill_plan
from scenelake.operators.audits import audit_tables, count_orphan_rows
from scenelake.operators.logs import find_unconfirmed_uploads
from scenelake.plans import acquisition as plans
from scenelake.plans.acquisition_sql import (
    COLLECTION_NOTIFICATIONS,
    GRANULES_AFTER_CATCH_UP,
)
from scenelake.plans.streams import stream_job_completion
from scenelake.schemas import (
    LEDGER_TABLES,
    FEED_PAGE,
    GRANULE,
    JOB,
    JOB_LOG,
    PRODUCT_FILE,
)
from scenelake.settings import Collection, RunClock, RunSettings
from scenelake.sources.downloads import Fetcher
from scenelake.sources.ledger import Ledger, Replace
from scenelake.sources.literals import create_local_df
from scenelake.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    find_broadcast_columns,
    collect_by_key,
    entry,
    md5,
    page,
    collect_dicts,
    run_duckdb_query,
    title,
)

SETTINGS = RunSettings(today=date(2021, 4, 12), sweep_days=2)
MAIN, OLDEST, MIDDLE = SETTINGS.days


def at(day: date, hours: float) -> datetime:
    return datetime.combine(day, time()) + timedelta(hours=hours)


class AcquisitionHarness:
    """Set up feed pages, product files and a ledger for acquisition tests.

    ``listings`` holds (day, uuid, ingestion time) tuples; ``initial_statuses`` maps existing granule UUIDs to statuses.
    """

    def __init__(self, ledger, store, listings, initial_statuses=None, unreadable=()):
        self.spark = ledger.spark
        self.root = ledger.root
        self.store = store
        pages = [
            page(page_id, day, [entry(uuid, ingested_at)])
            for page_id, (day, uuid, ingested_at) in enumerate(listings)
        ]
        self.pages = create_local_df(
            self.spark, FEED_PAGE, [*pages, page(-1, MAIN, []) | {"http_status": 503}]
        )
        files = [
            {
                "uuid": uuid,
                "file_path": f"/in/{uuid}.zip",
                "content": None if uuid in unreadable else uuid.encode(),
            }
            for uuid in {uuid for _, uuid, _ in listings}
        ]
        self.files = create_local_df(self.spark, PRODUCT_FILE, files)
        if initial_statuses:
            base_row = {
                "title": "stored",
                "checksum": "OLD",
                "downloader_job_id": 7,
                "s3_location": "old/key",
            }
            rows = [
                base_row | {"uuid": uuid, "download_status": status}
                for uuid, status in initial_statuses.items()
            ]
            job = {
                "id": 7,
                "job_name": "earlier",
                "start_time": at(MAIN, 0),
                "status": "FAILED",
            }
            ledger.commit(
                Replace(GRANULE, create_local_df(self.spark, GRANULE, rows)),
                Replace(JOB, create_local_df(self.spark, JOB, [job])),
            )

    def run(self, settings=SETTINGS, read=None, **options) -> Acquisition:
        """Build an acquisition run. If ``read`` is given, files are fetched one at a time via ``read(uuid)``."""
        transfer = Transfer(
            self.files,
            self.store,
            fetcher=read and Fetcher(F.col("uuid"), read, in_flight=1),
        )
        return Acquisition(Ledger(self.spark, self.root), transfer, settings, **options)

    def read(self, table):
        return Ledger(self.spark, self.root).read(table)

    def jobs(self):
        return [
            (row["date_handled"], row["status"])
            for row in self.read(JOB).orderBy("id").collect()
        ]

    def objects(self, bucket="scene-store"):
        return {path.stem: path for path in Path(self.store.root, bucket).glob("*")}


def test_days_list_default_day_then_sweep_days_oldest_first():
    days = RunSettings(date(2021, 4, 12)).days
    assert days == [date(2021, 4, 9)] + [
        date(2021, 3, 25) + timedelta(n) for n in range(15)
    ]
    assert RunSettings(date(2021, 4, 12), days_gap=10, main_only=True).days == [
        date(2021, 4, 2)
    ]


@pytest.mark.parametrize("bad", [{"budget": -1}, {"bucket": ""}, {"bucket": "a/b"}])
def test_rejects_invalid_settings(bad):
    with pytest.raises(ValueError):
        replace(SETTINGS, **bad)


def test_main_job_stores_files_and_updates_ledger(ledger, store):
    uuids = ["new", "broken", "failed", "held", "stuck"]
    statuses = {"failed": "ERROR", "held": "ARCHIVED", "stuck": "DOWNLOADING"}
    harness = AcquisitionHarness(
        ledger,
        store,
        [(MAIN, uuid, at(MAIN, 1)) for uuid in uuids],
        statuses,
        unreadable={"broken"},
    )
    settings = replace(SETTINGS, main_only=True)
    harness.run(settings).nightly(harness.pages)

    columns = (
        "title",
        "download_status",
        "checksum",
        "downloader_job_id",
        "s3_location",
    )
    expected = {
        "new": (title(), "SUCCESS", md5(b"new"), 8, "scene-store/new.zip"),
        "broken": (title(), "ERROR", None, 8, None),
        "failed": ("stored", "SUCCESS", md5(b"failed"), 7, "scene-store/failed.zip"),
        "held": ("stored", "ARCHIVED", "OLD", 7, "old/key"),
        "stuck": ("stored", "DOWNLOADING", "OLD", 7, "old/key"),
    }
    assert {
        row[0]: row[1:]
        for row in harness.read(GRANULE).select("uuid", *columns).collect()
    } == expected
    assert {name: path.read_bytes() for name, path in harness.objects().items()} == {
        "new": b"new",
        "failed": b"failed",
    }
    assert harness.jobs()[1:] == [(MAIN, "SUCCESS")]
    assert harness.read(UNUSABLE_PAGE).count() == 1

    summaries = [
        row["summary"] for row in harness.read(JOB_LOG).orderBy("id").collect()
    ]
    assert (summaries[0], summaries[-1]) == ("Job started", "Job finished")
    assert [summary.split(" new")[0] for summary in summaries if " new" in summary] == [
        "Fetch started",
        "Fetch finished",
        "Storing",
        "Stored",
    ]
    assert "Fetch failed broken" in summaries

    rerun_results = collect_by_key(harness.run(settings).nightly(harness.pages))
    assert {
        uuid for uuid, row in rerun_results.items() if row["decision"] != "SKIP"
    } == {"broken"}
    assert {
        row[0]: row[1:]
        for row in harness.read(GRANULE).select("uuid", *columns).collect()
    } == expected

    granules_df, jobs_df, log_df = map(harness.read, LEDGER_TABLES)
    assert (
        audit_tables(granules_df, jobs_df, log_df).where("violations > 0").collect()
        == []
    )
    assert (
        count_orphan_rows(granules_df, log_df, jobs_df).isEmpty()
        and find_unconfirmed_uploads(log_df, granules_df).isEmpty()
    )
    assert sorted(row["id"] for row in log_df.collect()) == list(
        range(1, log_df.count() + 1)
    )


@pytest.mark.parametrize(
    ("budget", "allow_repeat"), [(None, False), (None, True), (4, False)]
)
def test_batched_run_matches_processing_days_sequentially(
    ledger, store, budget, allow_repeat
):
    rng = Random(11)
    uuids = [f"u{n}" for n in range(30)]
    listings = [
        (day, uuid, at(day, rng.choice([0, 5, 24])))
        for day in SETTINGS.days
        for uuid in rng.sample(uuids, 18)
    ]
    statuses = {
        uuid: rng.choice(["ERROR", "INVALID", "SUCCESS", "NOT_STARTED"])
        for uuid in uuids[:12]
    }
    unreadable = set(rng.sample(uuids, 10))
    harness = AcquisitionHarness(ledger, store, listings, statuses, unreadable)
    results_df = harness.run(
        replace(SETTINGS, budget=budget, allow_repeat=allow_repeat)
    ).nightly(harness.pages)

    expected = []
    for day in SETTINGS.days:
        fetch_count = 0
        for _, uuid in sorted(
            (ingested_at, uuid)
            for query_day, uuid, ingested_at in listings
            if query_day == day
        ):
            if (
                uuid in statuses
                and not allow_repeat
                and statuses[uuid] not in ("ERROR", "INVALID")
            ):
                expected.append((day, uuid, "SKIP", statuses[uuid]))
            elif budget is None or fetch_count < budget:
                decision, fetch_count = (
                    "RETRY" if uuid in statuses else "INSERT"
                ), fetch_count + 1
                statuses[uuid] = "ERROR" if uuid in unreadable else "SUCCESS"
                expected.append((day, uuid, decision, statuses[uuid]))
    assert sorted(
        results_df.select("query_day", "uuid", "decision", "download_status").collect()
    ) == sorted(expected)
    assert sorted(
        harness.read(GRANULE).select("uuid", "download_status").collect()
    ) == sorted(statuses.items())
    stored_uuids = {
        uuid
        for _, uuid, decision, status in expected
        if decision != "SKIP" and status == "SUCCESS"
    }
    assert harness.objects().keys() == stored_uuids


def test_failed_midnight_granule_is_refetched_by_next_day_job(ledger, store, tmp_path):
    harness = AcquisitionHarness(
        ledger, store, [(day, "a", at(MIDDLE, 0)) for day in (OLDEST, MIDDLE)]
    )
    failure_marker = tmp_path / "failed-once"

    def flaky_read(uuid):
        if not failure_marker.exists():
            failure_marker.touch()
            raise TimeoutError("made-up timeout")
        yield b"second try"

    notifier = Notifier(ledger.spark, str(tmp_path / "events"))
    results_df = (
        harness.run(read=flaky_read, notifier=notifier)
        .nightly(harness.pages)
        .orderBy("job_id")
    )
    assert results_df.select("decision", "download_status").collect() == [
        ("INSERT", "ERROR"),
        ("RETRY", "SUCCESS"),
    ]
    granules_df = harness.read(GRANULE).select(
        "download_status", "checksum", "downloader_job_id"
    )
    assert granules_df.collect() == [("SUCCESS", md5(b"second try"), 2)]
    assert sorted(
        harness.read(JOB_LOG)
        .where("summary = 'Fetch started a'")
        .select("job_id")
        .collect()
    ) == [(2,), (3,)]
    assert [
        f"{row['job_id']} {row['status']}"
        for row in notifier.read().orderBy("event_id").collect()
    ] == [
        *("1 FEED_END", "2 NOT_STARTED", "2 DOWNLOADING", "2 ERROR"),
        *("3 DOWNLOADING", "3 SUCCESS", "2 FEED_END", "3 FEED_END"),
    ]


def test_day_with_missing_feed_pages_needs_backfill(ledger, store):
    harness = AcquisitionHarness(
        ledger, store, [(day, f"of{day.day}", at(day, 1)) for day in SETTINGS.days]
    )
    harness.run().nightly(harness.pages, missing_pages={OLDEST: 2})
    assert len(harness.objects()) == 3
    failed_jobs_df = (
        harness.read(JOB)
        .where("status = 'FAILED'")
        .select("date_handled", "error_summary")
    )
    assert failed_jobs_df.collect() == [
        (OLDEST, "Feed read left incomplete. Missing pages: 2")
    ]
    backfill_df = build_backfill_plan(
        SETTINGS.days, harness.read(JOB), harness.read(GRANULE)
    ).where("lacks_success")
    assert backfill_df.select("plan_day").collect() == [(OLDEST,)]


def test_failure_before_job_creation_is_logged_once_with_traceback(
    spark, odd_dir, tmp_path
):
    for table in (*LEDGER_TABLES, PRODUCT_FILE):
        (tmp_path / f"{table.name}.parquet").symlink_to(
            f"{odd_dir}/{table.name}.parquet"
        )
    (tmp_path / "catalogue_product.parquet").write_text(
        "a damaged file, made up for the test"
    )
    for plan in (plans.acquire_default_day, plans.acquire_collections_journal):
        with pytest.raises(Exception) as exc_info:
            plan(spark, str(tmp_path), work_dir=str(tmp_path / plan.__name__))
        log_df = read_table(spark, str(tmp_path / plan.__name__), JOB_LOG)
        [line] = log_df.exceptAll(read_table(spark, odd_dir, JOB_LOG)).collect()
        assert (line["job_id"], line["log_level"]) == (None, "ERROR") and str(
            exc_info.value
        ).startswith(line["summary"])
        assert "Traceback" in line["details"]


def test_filters_feed_entries_by_platform_and_level(ledger, store):
    harness = AcquisitionHarness(ledger, store, [(MAIN, "a", at(MAIN, 1))])
    for level, expected_count in (("Level-2A", 0), ("Level-1C", 1)):
        settings = replace(
            SETTINGS,
            main_only=True,
            collections=(Collection("S1", "Level-1"), Collection("S2", level)),
        )
        assert harness.run(settings).nightly(harness.pages).count() == expected_count


def test_collections_commit_incrementally_and_publish_progress_events(
    spark, sample_dir, tmp_path
):
    events_df = plans.acquire_collections_journal(
        spark, sample_dir, work_dir=str(tmp_path)
    )
    assert_same_rows(
        events_df.drop("job_id", "event_time"),
        run_duckdb_query(sample_dir, COLLECTION_NOTIFICATIONS),
    )
    steps = events_df.select("uuid", "step", "event_time").collect()
    assert sorted(steps) == sorted(
        steps, key=lambda row: (row["uuid"], row["event_time"], row["step"])
    )

    ledger = Ledger(spark, str(tmp_path / "ledger"))
    snapshots = (
        Ledger(spark, ledger.root, version + 1).read(GRANULE)
        for version in range(ledger.version)
    )
    success_counts = {
        granules_df.where("download_status = 'SUCCESS'").count()
        for granules_df in snapshots
    }
    collections_df = (
        events_df.where("status = 'SUCCESS'")
        .select("platform_name", "processing_level")
        .distinct()
    )
    assert len(success_counts) == 1 + collections_df.count() > 2
    new_jobs = collect_by_key(
        ledger.read(JOB).join(read_table(spark, sample_dir, JOB), "id", "anti"), "id"
    )
    assert {job["status"] for job in new_jobs.values()} == {"SUCCESS"}
    assert (
        collect_by_key(stream_job_completion(spark, str(tmp_path)), "job_id").keys()
        == new_jobs.keys()
    )


def test_batch_broadcasts_only_join_keys(ledger, store, pinned_plans):
    listings = [(MAIN, uuid, at(MAIN, 1)) for uuid in ("new", "failed", "held")]
    harness = AcquisitionHarness(
        ledger, store, listings, {"failed": "ERROR", "held": "SUCCESS"}
    )
    results_df = harness.run(replace(SETTINGS, main_only=True)).nightly(harness.pages)
    assert find_broadcast_columns(pinned_plans) == {"uuid", "_key_hash"}
    assert dict(results_df.select("uuid", "decision").collect()) == {
        "new": "INSERT",
        "failed": "RETRY",
        "held": "SKIP",
    }


def test_zero_budget_fetches_nothing(ledger, store):
    harness = AcquisitionHarness(ledger, store, [(MAIN, "a", at(MAIN, 1))])
    assert (
        harness.run(replace(SETTINGS, budget=0, main_only=True))
        .nightly(harness.pages)
        .isEmpty()
    )
    assert (harness.objects(), harness.read(GRANULE).count(), harness.jobs()) == (
        {},
        0,
        [(MAIN, "SUCCESS")],
    )


class PastCutoffClock(RunClock):
    """Fake clock that advances past the cutoff just before the first files are stored."""

    def unix_time_at(self, timestamp):
        self.offset_seconds = RunClock(timestamp + timedelta(seconds=1)).offset_seconds
        return super().unix_time_at(timestamp)


def test_cutoff_fails_running_job_and_skips_remaining_days(ledger, store):
    harness = AcquisitionHarness(
        ledger, store, [(day, f"of{day.day}", at(day, 1)) for day in SETTINGS.days]
    )
    assert (
        harness.run(clock=PastCutoffClock(at(SETTINGS.today, 23)))
        .nightly(harness.pages)
        .isEmpty()
    )
    assert (harness.jobs(), harness.objects(), harness.read(GRANULE).count()) == (
        [(MAIN, "FAILED")],
        {},
        0,
    )

    harness.run(replace(SETTINGS, start_time=time(23, 30))).nightly(harness.pages)
    assert len(harness.jobs()) == 1


def test_cutoff_mid_sweep_keeps_completed_days_and_creates_no_later_jobs(ledger, store):
    settings = replace(SETTINGS, sweep_days=4)
    deadlines = []
    harness = AcquisitionHarness(
        ledger,
        store,
        [
            (day, f"{n}-{k}", at(day, 1))
            for n, day in enumerate(settings.days)
            for k in "ab"
        ],
    )

    class ShortDeadlineClock(RunClock):
        """Fake clock that gives each transfer five seconds before the cutoff."""

        def unix_time_at(self, timestamp):
            deadlines.append(wall.time() + 5)
            return deadlines[-1]

    def slow_read(uuid):
        wall.sleep(max(0, deadlines[-1] - wall.time()) if uuid.startswith("2") else 0)
        yield b"content"

    results_df = harness.run(
        settings, slow_read, clock=ShortDeadlineClock(at(SETTINGS.today, 23))
    ).nightly(harness.pages)
    assert harness.jobs() == list(zip(settings.days, ["SUCCESS", "SUCCESS", "FAILED"]))
    assert (
        sorted(name[0] for name in harness.objects()) == ["0", "0", "1", "1", "2"]
        and results_df.count() == 5
    )
    granules_df, jobs_df, log_df = map(harness.read, LEDGER_TABLES)
    assert (
        count_orphan_rows(granules_df, log_df, jobs_df).isEmpty()
        and log_df.where("summary = 'Job started'").count() == 3
    )


@pytest.mark.parametrize("killed", [False, True], ids=["asked to stop", "killed"])
def test_restart_fetches_only_uncommitted_granules(ledger, store, monkeypatch, killed):
    listings = [(OLDEST, "early", at(OLDEST, 1)), (MAIN, "late", at(MAIN, 1))]
    listings += [(OLDEST, "broken", at(OLDEST, 1)), (MAIN, "broken", at(MAIN, 1))]
    harness = AcquisitionHarness(ledger, store, listings, unreadable={"broken"})
    batch_counter = count(1)

    def simulate_crash(*_):
        raise RunStopped

    def stop_requested():
        if (should_stop := next(batch_counter) == 2) and killed:
            monkeypatch.setattr(first_run.ledger, "commit", simulate_crash)
        return should_stop

    first_run = harness.run(stop_requested=stop_requested)
    with pytest.raises(RunStopped):
        first_run.catch_up(harness.pages, waves=2)
    assert harness.jobs() == [
        (OLDEST, "SUCCESS"),
        (MAIN, "STARTED" if killed else "FAILED"),
    ]
    assert (harness.objects().keys(), collect_by_key(harness.read(GRANULE)).keys()) == (
        {"early", "late"},
        {"early", "broken"},
    )
    original_mtime = harness.objects()["early"].stat().st_mtime_ns

    results = collect_by_key(harness.run().catch_up(harness.pages, waves=2))
    decisions = {uuid: row["decision"] for uuid, row in results.items()}
    assert decisions == dict.fromkeys(["early", "broken", "late"], "INSERT")
    assert harness.jobs() == [(OLDEST, "SUCCESS"), (MAIN, "FAILED"), (MAIN, "SUCCESS")]
    assert harness.objects()["early"].stat().st_mtime_ns == original_mtime
    summaries = [row["summary"] for row in collect_dicts(harness.read(JOB_LOG))]
    fetch_counts = Counter(
        summary for summary in summaries if summary.startswith("Fetch started")
    )
    assert set(fetch_counts.values()) == {1}


def test_chunked_day_resumes_after_last_committed_chunk(ledger, store):
    uuids = [f"u{n}" for n in range(24)]
    listings = [
        (day, uuid, at(MIDDLE, 0)) for day in (OLDEST, MIDDLE) for uuid in uuids
    ]
    harness = AcquisitionHarness(ledger, store, listings, unreadable=set(uuids[:12]))
    commit_counter = count(1)
    with pytest.raises(RunStopped):
        harness.run(
            replace(SETTINGS, save_every=20),
            stop_requested=lambda: next(commit_counter) == 3,
        ).nightly(harness.pages)
    committed = collect_by_key(harness.read(GRANULE))
    original_mtimes = {
        uuid: path.stat().st_mtime_ns
        for uuid, path in harness.objects().items()
        if uuid in committed
    }
    assert 0 < len(original_mtimes) < len(committed) == 20

    results_df = (
        harness.run().nightly(harness.pages).select("query_day", "uuid", "decision")
    )
    next_day_decisions = [
        (MIDDLE, uuid, "RETRY" if uuid in uuids[:12] else "SKIP") for uuid in uuids
    ]
    assert sorted(results_df.collect()) == sorted(
        [(OLDEST, uuid, "INSERT") for uuid in uuids] + next_day_decisions
    )
    assert [status for _, status in harness.jobs()] == [
        "SUCCESS",
        "FAILED",
        "SUCCESS",
        "SUCCESS",
    ]
    assert {
        uuid: harness.objects()[uuid].stat().st_mtime_ns for uuid in original_mtimes
    } == original_mtimes
    assert harness.read(JOB_LOG).where("summary LIKE 'Fetch started %'").count() == len(
        uuids
    ) + len(uuids[:12])


def test_backfill_assigns_new_granules_to_job_for_their_ingestion_day(
    spark, odd_dir, tmp_path
):
    granules_df = plans.acquire_all_days(spark, odd_dir, work_dir=str(tmp_path))
    assert_same_rows(
        granules_df.drop("downloaded_at", "downloader_job_id"),
        run_duckdb_query(odd_dir, GRANULES_AFTER_CATCH_UP),
    )

    old_granules = collect_by_key(read_table(spark, odd_dir, GRANULE))
    old_jobs = collect_by_key(read_table(spark, odd_dir, JOB), "id")
    jobs = collect_by_key(Ledger(spark, str(tmp_path / "ledger")).read(JOB), "id")
    for uuid, row in collect_by_key(granules_df).items():
        old_row = old_granules.get(uuid, {})
        if old_row:
            assert row["downloader_job_id"] == old_row["downloader_job_id"]
        else:
            job = jobs[row["downloader_job_id"]]
            assert job["id"] > max(old_jobs) and job["status"] == "SUCCESS"
            assert (
                at(job["date_handled"], 0)
                <= row["ingestion_date"]
                <= at(job["date_handled"], 24)
            )
        if row["download_status"] == "SUCCESS" != old_row.get("download_status"):
            assert row["downloaded_at"].date() == SETTINGS.today
        else:
            assert row["downloaded_at"] == old_row.get("downloaded_at")
