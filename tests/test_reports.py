"""Test reports on small hand-written inputs against manually calculated results."""

from datetime import date, datetime, timedelta

import pytest

from scenelake.plans import (
    audits,
    catalogue,
    changes,
    downloads,
    feed,
    granules,
    logs,
    operations,
)
from scenelake.schemas import INPUT_TABLES
from tests.support import entry, page, title, write_table

DAY = date(2021, 3, 4)
NEXT_DAY = date(2021, 3, 5)
HOUR, WHOLE_DAY = 60, 24 * 60


def at(minutes: float) -> datetime:
    return datetime(2021, 3, 4) + timedelta(minutes=minutes)


def events(*rows):
    """Build download events from (job_id, uuid, status, minutes) tuples."""
    return [
        {
            "event_id": id,
            "job_id": job_id,
            "uuid": uuid,
            "status": status,
            "event_time": at(minutes),
            "error_code": 3,
        }
        for id, (job_id, uuid, status, minutes) in enumerate(rows)
    ]


def attempts(*rows):
    """Build download events from (job_id, uuid, start, end, outcome) tuples, duplicating each event."""
    starts = [
        (job_id, uuid, "DOWNLOADING", start) for job_id, uuid, start, _, _ in rows
    ]
    return (
        events(
            *starts,
            *(
                (job_id, uuid, outcome, end)
                for job_id, uuid, _, end, outcome in rows
                if outcome
            ),
        )
        * 2
    )


def lines(*rows, level="INFO", details=None):
    """Build job log rows from (job_id, minutes, summary) tuples."""
    return [
        {
            "id": id,
            "job_id": job_id,
            "logged_at": at(minutes),
            "summary": text,
            "log_level": level,
            "details": details,
        }
        for id, (job_id, minutes, text) in enumerate(rows)
    ]


def granule(uuid, status="SUCCESS", **overrides):
    return {"uuid": uuid, "title": "plain", "download_status": status} | overrides


def product(uuid, **overrides):
    defaults = {"platform_name": "S2", "processing_level": "Level-1C"}
    return defaults | {"uuid": uuid, "title": title(), "ingested_at": at(1)} | overrides


def job(id, status="SUCCESS", age=3):
    return {
        "id": id,
        "job_name": "run",
        "start_time": at(0),
        "date_handled": DAY - timedelta(age),
        "status": status,
    }


def make_bucket_object(path, checksum):
    return {
        "object_path": path,
        "checksum": checksum,
        "size_bytes": 1,
        "modified_at": at(0),
    }


@pytest.fixture
def report(spark, tmp_path):
    """Run a plan on the given tables (all others are empty) and return the selected columns as sorted tuples."""

    def run_report(plan, columns, settings=None, **tables):
        for table in INPUT_TABLES:
            write_table(tmp_path, table, tables.get(table.name, []))
        rows = (
            plan(spark, str(tmp_path), **settings or {})
            .select(columns.split())
            .collect()
        )
        return sorted(
            map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
        )

    return run_report


def test_gap_of_exactly_five_minutes_continues_error_burst(report):
    log = lines(
        (1, -3, "Fetch failed a"),
        (1, 2, "x"),
        (1, 7.001, "x"),
        (2, 3, "x"),
        (None, 4, "x"),
        level="ERROR",
    )
    assert report(
        logs.error_bursts,
        "job_id burst_start burst_end error_lines fetch_failures",
        job_log=log,
    ) == [
        (1, at(-3), at(2), 2, 1),
        (1, at(7.001), at(7.001), 1, 0),
        (2, at(3), at(3), 1, 0),
    ]


def test_back_to_back_downloads_do_not_overlap(report):
    sequential = [(1, "a", 0, 5, "SUCCESS"), (1, "b", 5, 9, "ERROR")]
    zero_duration = [(2, "a", 5, 5, "SUCCESS"), (2, "b", 5, 4, "ERROR")]
    unfinished = [(3, f"u{n}", n, None, None) for n in range(31)]
    event_rows = attempts(*sequential, *zero_duration, *unfinished)
    assert report(
        downloads.in_flight_peak,
        "job_id peak peak_at over_limit",
        download_event=event_rows,
    ) == [
        (1, 1, at(0), False),
        (2, 0, None, False),
        (3, 31, at(30), True),
    ]


def test_rolling_throughput_window_includes_23_preceding_hours(report):
    end_minutes = {"a": 59.99, "b": 23 * HOUR, "c": 24 * HOUR, "unsized": 24 * HOUR}
    event_rows = attempts(
        *((1, uuid, 0, end, "SUCCESS") for uuid, end in end_minutes.items()),
        (2, "a", 0, 1, "ERROR"),
    )
    products = [
        product(uuid, size_bytes=size) for uuid, size in zip("abc", (1, 20, 300))
    ]
    columns = "hour_start succeeded failed unsized total_bytes bytes_24h"
    assert report(
        downloads.hourly_throughput,
        columns,
        download_event=event_rows,
        catalogue_product=products,
    ) == [
        (at(0), 1, 1, 0, 1, 1),
        (at(23 * HOUR), 1, 0, 0, 20, 21),
        (at(24 * HOUR), 2, 0, 1, 300, 320),
    ]


def test_backlog_forward_fills_status_and_assigns_midnight_to_next_day(report):
    event_rows = events(
        (1, "early", "NOT_STARTED", -5 * WHOLE_DAY),
        (1, "early", "SUCCESS", WHOLE_DAY),
        (1, "tied", "ERROR", 9),
        (1, "tied", "DOWNLOADING", 9),
    )
    date_range = {"first_day": DAY, "last_day": NEXT_DAY}
    rows = report(
        downloads.status_backlog_by_day,
        "report_day status granules",
        date_range,
        download_event=event_rows,
    )
    assert len(rows) == 8 and [row for row in rows if row[2]] == [
        (DAY, "ERROR", 1),
        (DAY, "NOT_STARTED", 1),
        (NEXT_DAY, "ERROR", 1),
        (NEXT_DAY, "SUCCESS", 1),
    ]


RETRIED_ATTEMPTS = attempts(
    (1, "a", 0, 1, "ERROR"),
    (2, "a", 90, 89, "SUCCESS"),
    (1, "b", 0, 2, "SUCCESS"),
    (1, "c", 0, None, None),
    (2, "c", 30, None, None),
    (3, "c", 60, None, None),
)


def test_retry_success_rate_excludes_unfinished_attempts(report):
    columns = "attempt_number attempts succeeded failed unfinished success_rate mean_wait_hours"
    assert report(
        downloads.retry_success_rates, columns, download_event=RETRIED_ATTEMPTS
    ) == [
        (1, 3, 1, 1, 1, 0.5, None),
        (2, 2, 1, 0, 1, 1.0, 1.0),
        (3, 1, 0, 0, 1, None, 0.5),
    ]


def test_negative_attempt_duration_is_clamped_to_zero(report):
    rows = report(
        downloads.download_attempts,
        "uuid attempt_number outcome duration_seconds",
        download_event=RETRIED_ATTEMPTS,
    )
    assert rows[:3] == [
        ("a", 1, "ERROR", 60),
        ("a", 2, "SUCCESS", 0),
        ("b", 1, "SUCCESS", 120),
    ]
    assert rows[3:] == [("c", number, "UNFINISHED", None) for number in (1, 2, 3)]


def test_sweep_yield_counts_new_and_recovered_granules(report):
    jobs = [job(1), job(2, age=4), job(4, age=4)]
    columns = "age_days jobs idle_jobs attempts new_granules recovered_granules"
    assert report(
        operations.sweep_yield, columns, download_event=RETRIED_ATTEMPTS, job=jobs
    ) == [
        (3, 1, 0, 3, 1, 0),
        (4, 2, 1, 2, 0, 1),
    ]


def test_audit_flags_job_statuses_inconsistent_with_events(report):
    event_rows = events(
        *((job_id, None, "FEED_END", 9) for job_id in range(1, 6)),
        *((job_id, "a", "DOWNLOADING", 0) for job_id in (2, 3)),
        (3, "a", "ERROR", 1),
        (1, "never started", "ERROR", 1),
    )
    jobs = [job(1), job(2), job(3), job(4, "FAILED")]
    assert report(
        operations.job_status_audit,
        "job_id finding",
        download_event=event_rows,
        job=jobs,
    ) == [
        (2, "SUCCESS_BUT_NOT_DONE"),
        (3, "SUCCESS_WITH_FAILURES"),
        (4, "DONE_BUT_NOT_SUCCESS"),
        (5, "UNKNOWN_JOB"),
    ]


def test_chronic_failures_counts_only_failures_since_last_success(report):
    outcomes = {"hopeless": "ESEEE", "relapsed": "EEESE", "mended by hand": "EEE"}
    event_rows = attempts(
        *(
            (n, uuid, n, n + 0.5, "ERROR" if code == "E" else "SUCCESS")
            for uuid, outcome_codes in outcomes.items()
            for n, code in enumerate(outcome_codes)
        )
    )
    granule_rows = [
        granule("hopeless", "ERROR"),
        granule("relapsed", "ERROR"),
        granule("mended by hand"),
    ]
    columns = "uuid failures failing_since usual_error_code withdrawn"
    rows = report(
        downloads.chronic_failures,
        columns,
        download_event=event_rows,
        granule=granule_rows,
    )
    assert rows == [("hopeless", 3, at(2), 3, True)]


UPLOAD_LOG_LINES = lines(
    (1, 0, "Stored a at #1"),
    (1, 1, "Storing a at #1"),
    (1, 2, "Storing a at #1"),
    (1, 4, "Stored a at #1"),
    (1, 5, "Storing b at #1"),
    (1, 5, "Stored b at #1"),
    (1, 6, "Storing c at #2"),
    (2, 7, "Stored c at #2"),
    (1, 8, "Storing d at #2"),
)


def test_upload_is_confirmed_by_same_job_and_worker_at_or_after_start(report):
    columns = "job_id worker uploads confirmed mean_seconds max_seconds"
    rows = report(logs.upload_worker_load, columns, job_log=UPLOAD_LOG_LINES)
    assert rows == [(1, 1, 2, 2, 90, 180), (1, 2, 2, 0, None, None)]


def test_furthest_stage_is_last_stage_with_timestamp(report):
    pages = [page(1, DAY, [entry("a", at(0)), entry("listed", at(0))])]
    event_rows = events(
        (1, "a", "DOWNLOADING", 9),
        (2, "a", "DOWNLOADING", 3),
        (1, "failed only", "ERROR", 1),
    )
    tables = {
        "feed_page": pages,
        "download_event": event_rows,
        "job_log": UPLOAD_LOG_LINES,
        "granule": [granule("booked")],
    }
    assert report(
        logs.granule_journey,
        "uuid furthest_stage started_at stored_at download_status",
        **tables,
    ) == [
        ("a", "STORED", at(3), at(0), None),
        ("b", "STORED", None, at(5), None),
        ("booked", "NONE", None, None, "SUCCESS"),
        ("c", "STORED", None, at(7), None),
        ("d", "STORING", None, None, None),
        ("listed", "LISTED", None, None, None),
    ]


def test_file_removed_at_midnight_is_excluded_from_next_day_disk_usage(report):
    log = lines(
        *(
            (1, minutes, f"Fetch finished {uuid}")
            for uuid, minutes in (("a", 1), ("b", 2), ("stranded", 2), ("a", 3))
        ),
        (1, 2, "Stored a at #1"),
        (1, WHOLE_DAY, "Stored b at #1"),
        (1, 1, "Stored stranded at #1"),
        (2, 5, "Stored stranded at #1"),
    )
    products = [
        product("a", size_bytes=100),
        product("b", size_bytes=20),
        product("stranded", size_bytes=3),
    ]
    columns = "log_day appeared removed peak_bytes end_files end_bytes stranded_bytes"
    assert report(
        logs.download_disk_usage, columns, job_log=log, catalogue_product=products
    ) == [
        (DAY, 3, 1, 100, 2, 23, 3),
        (NEXT_DAY, 0, 1, 3, 1, 3, 3),
    ]


FETCH_LOG_LINES = lines(
    (1, 0, "Fetch started a"),
    (1, 1, "Fetch failed a"),
    (1, 2, "Fetch failed a"),
    (1, 3, "Fetch finished b"),
    (1, 4, "Fetch finished two words"),
    (None, 5, "Fetch failed c"),
    (1, 6, "Job finished"),
    details="Code: 07\nmore",
)


def test_events_from_log_requires_full_summary_match_and_job_id(report):
    assert report(
        logs.events_from_log, "event_id uuid status error_code", job_log=FETCH_LOG_LINES
    ) == [
        (0, "a", "DOWNLOADING", None),
        (1, "a", "ERROR", 7),
        (2, "a", "ERROR", 7),
        (3, "b", "SUCCESS", None),
        (6, None, "FEED_END", None),
    ]


def test_lost_notifications_reports_logged_steps_without_event_from_same_job(report):
    event_rows = events((1, "a", "DOWNLOADING", 0), (2, "b", "SUCCESS", 3))
    rows = report(
        logs.lost_notifications,
        "uuid status logged_at",
        job_log=FETCH_LOG_LINES,
        download_event=event_rows,
    )
    assert rows == [("a", "ERROR", at(1)), ("b", "SUCCESS", at(3))]


def test_error_code_report_preserves_raw_codes_and_counts_distinct_granules(report):
    columns = "log_day error_code log_lines granules recovered"
    rows = report(
        logs.download_error_codes,
        columns,
        job_log=FETCH_LOG_LINES,
        granule=[granule("a", "ARCHIVED")],
    )
    assert rows == [(DAY, "07", 3, 2, 1)]


def test_longest_revisit_gap_breaks_ties_by_earliest_start(report):
    granule_rows = [
        granule(f"u{n}", title=title(sensed=f"202103{day:02}T094512"))
        for n, day in enumerate((1, 1, 4, 5, 8))
    ]
    granule_rows += [
        granule("failed", "ERROR", title=title(sensed="20210320T094512")),
        granule("lone", title=title("34XAA")),
    ]
    columns = "tile granules sensing_days longest_gap_days gap_start"
    assert report(granules.tile_revisit_gaps, columns, granule=granule_rows) == [
        ("33XWG", 5, 4, 3, date(2021, 3, 1)),
        ("34XAA", 1, 1, None, None),
    ]


def test_current_version_is_latest_by_production_time_then_ingestion_date_then_uuid(
    report,
):
    newer_title = title(produced="20210305T000000")
    granule_rows = [
        granule("old", "ARCHIVED", title=title(), ingestion_date=at(9)),
        granule("undated", title=newer_title),
        *(granule(uuid, title=newer_title, ingestion_date=at(1)) for uuid in "ab"),
        granule("failed", "ERROR", title=title(produced="20210309T000000")),
    ]
    rows = report(
        granules.superseded_granules,
        "uuid current_uuid version_count",
        granule=granule_rows,
    )
    assert rows == [("a", "b", 4), ("old", "b", 4), ("undated", "b", 4)]


def test_change_validation_reports_every_violated_rule(report):
    requests = [
        {
            "op": "post",
            "uuid": "new",
            "given_fields": ["title"],
            "title": "🛰" * 512,
            "download_status": "unmeant",
        },
        {"op": "post", "uuid": "new", "given_fields": None},
        {
            "op": "post",
            "uuid": "taken",
            "given_fields": ["title", "validated"],
            "title": "t" * 513,
        },
        {
            "op": "put",
            "uuid": "absent",
            "given_fields": ["downloader_job_id"],
            "downloader_job_id": 2,
        },
        {"op": "PUT", "uuid": None, "given_fields": ["title"]},
        {"op": "delete", "uuid": "x" * 257, "given_fields": ["title"]},
    ]
    change_rows = [
        request | {"change_id": id} for id, request in enumerate(requests)
    ] * 2
    tables = {
        "granule_change": change_rows,
        "granule": [granule("taken")],
        "job": [job(1)],
    }
    assert report(
        changes.change_validation_report, "change_id rule_name", **tables
    ) == [
        *(
            (1, "key_repeated"),
            (1, "title_missing"),
            (2, "key_taken"),
            (2, "title_long"),
            (2, "validated_null"),
        ),
        *((3, "job_unknown"), (4, "op_unknown"), (4, "uuid_null"), (5, "uuid_long")),
    ]


def test_location_is_repaired_unless_object_is_missing_or_checksum_differs(report):
    object_checksums = {"same": "a", "unsummed": None, "differs": "b"}
    uuids = [*object_checksums, "absent"]
    tables = {
        "granule": [
            granule(uuid, checksum="A", s3_location="trial/filename") for uuid in uuids
        ],
        "product_file": [{"uuid": uuid, "file_path": f"/in/{uuid}"} for uuid in uuids],
        "bucket_object": [
            make_bucket_object(f"trial/{key}", checksum)
            for key, checksum in object_checksums.items()
        ],
    }
    assert report(
        audits.repair_store_locations, "uuid s3_location repaired", **tables
    ) == [
        ("absent", "trial/filename", False),
        ("differs", "trial/filename", False),
        ("same", "trial/same", True),
        ("unsummed", "trial/unsummed", True),
    ]


def test_key_collision_overwritten_count_is_null_without_object_checksum(report):
    checksums = {
        f"{key}{n}": checksum
        for key in ("known", "unknown", "gone")
        for n, checksum in enumerate("AAB")
    }
    tables = {
        "granule": [
            granule(uuid, checksum=checksum) for uuid, checksum in checksums.items()
        ],
        "product_file": [{"uuid": uuid, "file_path": uuid[:-1]} for uuid in checksums],
        "bucket_object": [
            make_bucket_object("scene-store/known", "a"),
            make_bucket_object("scene-store/unknown", None),
        ],
    }
    assert report(
        audits.store_key_collisions,
        "object_path granules contents overwritten_granules",
        **tables,
    ) == [
        ("scene-store/gone", 3, 2, 3),
        ("scene-store/known", 3, 2, 1),
        ("scene-store/unknown", 3, 2, None),
    ]


def test_object_is_reclaimable_only_if_no_scene_could_need_it(report):
    granule_rows, objects = [], []
    for tile, successor_checksum in {
        "01XAA": "new-01xaa",
        "02XAA": "damaged",
        "03XAA": None,
    }.items():
        for version, produced in (
            ("old", "20210302T000000"),
            ("new", "20210303T000000"),
        ):
            name = f"{version}-{tile}"
            granule_rows.append(
                granule(
                    name,
                    title=title(tile, produced=produced),
                    checksum=name,
                    s3_location=f"b/{name}",
                )
            )
            objects.append(
                make_bucket_object(
                    f"b/{name}", name if version == "old" else successor_checksum
                )
            )
    granule_rows += [
        granule("to repair", s3_location="b/filename"),
        granule("to adopt", "DOWNLOADING"),
    ]
    objects += [
        make_bucket_object(f"b/{key}", "new-01xaa")
        for key in ("stray", "to repair", "to adopt")
    ]
    objects += [
        make_bucket_object("b/only copy", "unheard of"),
        make_bucket_object("b/copy of a superseded one", "old-01xaa"),
    ]
    files = [
        {"uuid": row["uuid"], "file_path": f"/in/{row['uuid']}"} for row in granule_rows
    ]
    tables = {"granule": granule_rows, "product_file": files, "bucket_object": objects}
    rows = report(audits.reclaimable_objects, "object_path reason", **tables)
    assert rows == [("b/old-01XAA", "SUPERSEDED"), ("b/stray", "STRAY_COPY")]


def test_sample_objects_needed_for_repair_or_by_damaged_successor_are_not_reclaimable(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.1"
    reclaimable_df = (
        audits.reclaimable_objects(spark, data_dir)
        .selectExpr("object_path AS s3_location")
        .cache()
    )
    mismatches_df = audits.bucket_reconcile(spark, data_dir).selectExpr(
        "subject AS current_uuid"
    )
    required_df = granules.superseded_granules(spark, data_dir).join(
        mismatches_df, "current_uuid"
    )
    required_df = required_df.join(
        spark.read.parquet(f"{data_dir}/granule.parquet"), "uuid"
    )
    assert (
        reclaimable_df.count()
        and required_df.count()
        and reclaimable_df.join(required_df, "s3_location").isEmpty()
    )
    assert reclaimable_df.join(
        audits.repair_store_locations(spark, data_dir), "s3_location"
    ).isEmpty()


def test_catalogue_drift_uses_latest_feed_entry_per_product(report):
    initial_entries = [
        entry("corrected", at(2)),
        entry("withdrawn", at(1)),
        entry("renamed", at(2), "34XAA"),
    ]
    pages = [
        page(1, DAY, initial_entries),
        page(2, DAY, [entry("corrected", at(1)), entry("retimed", at(2))]),
    ]
    products = [
        product(uuid) for uuid in ("corrected", "renamed", "retimed", "unlisted")
    ]
    assert report(
        feed.feed_catalogue_drift,
        "uuid finding",
        feed_page=pages,
        catalogue_product=products,
    ) == [
        ("renamed", "TITLE_DIFFERS"),
        ("retimed", "TIME_DIFFERS"),
        ("unlisted", "NEVER_LISTED"),
        ("withdrawn", "WITHDRAWN"),
    ]


def test_first_seen_lag_uses_earliest_listing_per_granule_and_day(report):
    uuids_by_lag = {3: "ab", 5: "abcd"}
    pages = [
        page(lag, DAY, [entry(uuid, at(1)) for uuid in uuids])
        | {"fetched_at": at(lag * WHOLE_DAY)}
        for lag, uuids in uuids_by_lag.items()
    ]
    assert report(
        feed.feed_first_seen_lag, "lag_days granules seen_share", feed_page=pages
    ) == [(3, 2, 0.5), (5, 2, 1)]


def test_daily_coverage_counts_eligible_products_by_status(report):
    granule_rows = [
        granule("held", "ARCHIVED"),
        granule("failed", "INVALID"),
        granule("pending", "DOWNLOADING"),
    ]
    products = [product(uuid) for uuid in ("held", "failed", "pending", "unseen")]
    products += [
        product("south", title=title("24EAB")),
        product("undated", ingested_at=None),
    ]
    columns = "ingestion_day offered held failed pending unseen coverage"
    rows = report(
        catalogue.daily_coverage,
        columns,
        granule=granule_rows,
        catalogue_product=products,
    )
    assert rows == [(DAY, 4, 1, 1, 1, 1, 0.25)]


@pytest.mark.parametrize(
    "plan",
    [catalogue.catalogue_search, catalogue.catalogue_page, catalogue.download_manifest],
)
def test_searches_filter_by_custom_platform_and_level(report, plan):
    products = [
        product("usual"),
        product("radar", platform_name="S1", processing_level="Level-1"),
    ]
    settings = {"platform": "S1", "level": "Level-1"} | (
        {"start": 0} if plan is catalogue.catalogue_page else {}
    )
    assert report(plan, "uuid", settings, catalogue_product=products) == [("radar",)]


def test_job_overview_uses_latest_error_even_with_null_summary(report):
    granule_rows = [
        granule("a", downloader_job_id=1),
        granule("b", "ERROR", downloader_job_id=1),
        granule("c"),
    ]
    log = lines(
        (1, 5, "earlier id"),
        (1, 5, None),
        (1, 1, "earlier time"),
        (9, 6, "orphan"),
        level="ERROR",
    )
    columns = "job_id granules succeeded failed error_lines last_logged_at last_error"
    assert report(
        operations.job_overview,
        columns,
        job=[job(1), job(2)],
        granule=granule_rows,
        job_log=log,
    ) == [
        (1, 2, 1, 1, 3, at(5), None),
        (2, 0, 0, 0, 0, None, None),
    ]
