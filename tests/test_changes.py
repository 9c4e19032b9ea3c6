import csv
from collections import Counter
from datetime import datetime
from io import StringIO
from random import Random

import pytest
from pyspark.sql import functions as F

from scenelake.jobs import maintenance
from scenelake.jobs.books import bootstrap_ledger
from scenelake.jobs.csv_load import CSV_RECEIPT, REJECTED_RECORD, load_uploads
from scenelake.jobs.logbook import LogLine, log_lines
from scenelake.plans.changes import csv_upsert_granules, granule_update_by_key
from scenelake.plans.changes_sql import CSV_UPSERT_GRANULES, GRANULE_UPDATE_BY_KEY
from scenelake.schemas import (
    LEDGER_TABLES,
    CATALOGUE_PRODUCT,
    CSV_UPLOAD,
    GRANULE,
    GRANULE_CHANGE,
    JOB,
    JOB_CHANGE,
    JOB_LOG,
    build_change_table,
)
from scenelake.sources import csv_files
from scenelake.sources.csv_files import (
    read_upload_files,
    split_fields,
    split_lines,
    write_upload_files,
)
from scenelake.sources.literals import create_local_df
from scenelake.sources.tables import read_table
from scenelake.streaming.granules import upsert_csv_files
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_dicts,
    run_duckdb_query,
    write_table,
)

NEW_ROW = {field.name: field.default for field in GRANULE.fields}


def is_valid_granule(row):
    return all(
        (
            not field.required
            if (value := row[field.name]) is None
            else (field.max_length is None or len(value) <= field.max_length)
            and value in (field.allowed or [value])
        )
        for field in GRANULE.fields
    )


def test_change_batch_matches_sequential_replay(spark, odd_dir, ledger):
    changes_df = read_table(spark, odd_dir, GRANULE_CHANGE)
    expected = collect_by_key(read_table(spark, odd_dir, GRANULE))
    rejected_ids = set()
    for change_id, change in sorted(
        {row["change_id"]: row for row in collect_dicts(changes_df)}.items()
    ):
        uuid, op = change["uuid"], change["op"]
        updates = {
            name: change[name]
            for name in GRANULE.columns
            if name in ["uuid", *(change["given_fields"] or [])]
        }
        row = expected.get(uuid, NEW_ROW) | updates
        if op == "delete" and uuid in expected:
            del expected[uuid]
        elif op == ("put" if uuid in expected else "post") and is_valid_granule(row):
            expected[uuid] = row
        else:
            rejected_ids.add(change_id)

    assert (
        collect_by_key(
            maintenance.apply_changes(bootstrap_ledger(ledger, odd_dir), changes_df)
        )
        == expected
    )
    quarantined = collect_by_key(
        ledger.read(maintenance.rejected_changes_table()), "change_id"
    )
    assert quarantined.keys() == rejected_ids
    reasons = {row["reason"] for row in quarantined.values()}
    assert reasons >= {
        "op_unknown",
        "uuid_null",
        "key_taken",
        "key_unknown",
        "title_missing",
        "stored_row_invalid",
    }


@pytest.mark.parametrize(
    ("job", "op"),
    [
        (maintenance.insert_rows, "post"),
        (maintenance.update_rows, "put"),
        (maintenance.delete_rows, "delete"),
    ],
)
def test_single_operation_batch_is_committed_and_idempotent(
    spark, odd_dir, ledger, job, op
):
    changes_df = read_table(spark, odd_dir, GRANULE_CHANGE).where(F.col("op") == op)
    base_rows = (
        {} if op == "delete" else collect_by_key(read_table(spark, odd_dir, GRANULE))
    )
    expected = base_rows | collect_by_key(
        job(bootstrap_ledger(ledger, odd_dir), changes_df).select(GRANULE.columns)
    )
    assert collect_by_key(ledger.read(GRANULE)) == expected
    job(ledger, changes_df)
    assert collect_by_key(ledger.read(GRANULE)) == expected
    collect_by_key(ledger.read(maintenance.rejected_changes_table()), "change_id")


def test_bulk_update_validates_only_provided_fields(spark, tmp_path):
    oversized_row = {"uuid": "x" * 257, "title": "t" * 513}
    write_table(tmp_path, GRANULE, [oversized_row])
    change = {
        "change_id": 1,
        "op": "put",
        "given_fields": ["checksum"],
        "checksum": "NEW",
    }
    write_table(tmp_path, GRANULE_CHANGE, [oversized_row | change])
    expected = [NEW_ROW | oversized_row | {"checksum": "NEW", "requests": 1}]
    assert (
        collect_dicts(granule_update_by_key(spark, str(tmp_path)))
        == expected
        == run_duckdb_query(tmp_path, GRANULE_UPDATE_BY_KEY)
    )


def test_jobs_get_sequential_ids_and_support_change_requests(spark, ledger):
    start_time = datetime(2021, 3, 4)
    input_df = create_local_df(
        spark, JOB, ({"job_name": name, "start_time": start_time} for name in "abc")
    )
    for expected_ids in ([1, 2, 3], [4, 5, 6]):
        jobs_df = maintenance.insert_numbered(
            ledger, input_df.select("job_name", "start_time"), JOB
        )
        assert sorted(jobs_df.select("id", "job_name", "status").collect()) == list(
            zip(expected_ids, "abc", ["STARTED"] * 3)
        )
    with pytest.raises(ValueError, match="start_time_null"):
        maintenance.insert_numbered(ledger, input_df.select("job_name"), JOB)

    changes = [
        {
            "change_id": 1,
            "op": "put",
            "id": 1,
            "given_fields": ["status"],
            "status": "FAILED",
        },
        {
            "change_id": 2,
            "op": "put",
            "id": 2,
            "given_fields": ["status"],
            "status": "LOST",
        },
        *(
            {"change_id": job_id, "op": "delete", "id": job_id}
            for job_id in range(3, 7)
        ),
    ]
    updated_df = maintenance.apply_changes(
        ledger, create_local_df(spark, build_change_table(JOB), changes), JOB
    )
    assert sorted(updated_df.select("id", "job_name", "status").collect()) == [
        (1, "a", "FAILED"),
        (2, "b", "STARTED"),
    ]
    assert ledger.read(maintenance.rejected_changes_table(JOB)).select(
        "id", "reason"
    ).collect() == [(2, "status_invalid")]


def test_validate_granules_is_idempotent(spark, odd_dir, ledger):
    products_df = read_table(spark, odd_dir, CATALOGUE_PRODUCT)
    first_run_rows = collect_dicts(
        maintenance.validate_granules(bootstrap_ledger(ledger, odd_dir), products_df)
    )
    assert_same_rows(maintenance.validate_granules(ledger, products_df), first_run_rows)


def parse_csv_bodies(spark, bodies):
    uploads_df = create_local_df(
        spark,
        CSV_UPLOAD,
        ({"upload_id": i, "body": body} for i, body in enumerate(bodies)),
    )
    return split_fields(split_lines(uploads_df, GRANULE)).orderBy(
        "upload_id", "record_number"
    )


def test_csv_round_trip_preserves_arbitrary_text(spark):
    rng, bodies, expected = Random(2), [], []
    for _ in range(60):
        records = [["uuid", "title"]]
        records += [
            ["".join(rng.choices('ab,"\n\r\\ 🛰', k=rng.randint(0, 5))) for _ in "12"]
            for _ in range(8)
        ]
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        buffer = StringIO()
        line_terminator = "\n" if quoting == csv.QUOTE_ALL else "\r\n"
        csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerows(
            records
        )
        bodies.append(buffer.getvalue())
        expected += records
    assert [
        row["fields"] for row in parse_csv_bodies(spark, bodies).collect()
    ] == expected


def test_malformed_files_report_specific_error_codes(spark):
    # Synthetic malformed files, mapped to their expected error codes.
    errors = {
        "": "no_header",
        "\r\n\n": "no_header",
        "title\nt": "header_lacks_key",
        "uuid,remark\na,b": "header_unknown_column",
        "uuid,uuid\na,a": "header_repeats_column",
        'uuid\n"open': "broken_quoting",
        'uuid\n"a"b': "broken_quoting",
    }
    assert [
        (row["line"], row["problem"])
        for row in parse_csv_bodies(spark, errors).collect()
    ] == list(errors.items())


def test_parses_large_file_with_long_quoted_field_without_truncation(spark):
    body = "uuid,title\n" + 'a,"b"\n' * 100_000 + 'last,"' + '""\n' * 200_000 + '"'
    stats_df = parse_csv_bodies(spark, [body]).agg(
        F.count("*"), F.count("problem"), F.max(F.length(F.col("fields")[1]))
    )
    assert stats_df.first() == (100_002, 0, 400_000)


def test_uploads_load_once_in_order_with_receipts_and_rejection_reasons(
    spark, ledger, tmp_path
):
    (input_dir := tmp_path / "inbox").mkdir()
    (input_dir / "upload-9.csv").write_text(
        "uuid,title,downloader_job_id\na,first,1\nb,,2\na,second,3\nshort\n"
    )
    (input_dir / "upload-10.csv").write_text(
        "downloader_job_id,uuid\nn/a,a\n4,untitled\n5,\n"
    )
    (input_dir / "upload-11.csv").write_text("title\nkeyless\n")
    for _ in range(2):
        granules_df = load_uploads(ledger, read_upload_files(spark, str(input_dir)))
        assert collect_by_key(granules_df) == {
            "a": NEW_ROW | {"uuid": "a", "title": "second"},
            "b": NEW_ROW | {"uuid": "b", "title": "", "downloader_job_id": 2},
        }
    receipts_df = ledger.read(CSV_RECEIPT).select("upload_id", "status", "updated_rows")
    assert sorted(receipts_df.collect()) == [
        (9, "success", 4),
        (10, "success", 3),
        (11, "rejected", 0),
    ]
    reason_counts = Counter(
        row["reason"] for row in ledger.read(REJECTED_RECORD).collect()
    )
    assert reason_counts == {
        "field_count": 1,
        "title_missing": 1,
        "uuid_null": 1,
        "header_lacks_key": 1,
    }


def test_reads_archived_uploads_across_multiple_directories(
    spark, odd_dir, monkeypatch
):
    read_calls = []
    monkeypatch.setattr(csv_files, "FILES_PER_FOLDER", 20)
    monkeypatch.setattr(
        csv_files,
        "read_upload_files",
        lambda *args: read_calls.append(args) or read_upload_files(*args),
    )
    assert_same_rows(
        csv_upsert_granules(spark, odd_dir),
        run_duckdb_query(odd_dir, CSV_UPSERT_GRANULES),
    )
    assert len(read_calls) > 1


@pytest.mark.parametrize("streamed", [False, True], ids=["batch", "stream"])
def test_same_named_files_in_different_directories_load_in_path_order(
    spark, ledger, tmp_path, streamed
):
    input_dir = tmp_path / "in box %20é"

    def write_and_load(files):
        for path, records in files.items():
            (input_dir / path).parent.mkdir(parents=True, exist_ok=True)
            (input_dir / path).write_text(f"uuid,title\n{records}\n")
        if streamed:
            upsert_csv_files(
                ledger, csv_files.stream_upload_files(spark, str(input_dir))
            ).catch_up()
        else:
            load_uploads(ledger, read_upload_files(spark, str(input_dir)))
        return dict(ledger.read(GRANULE).select("uuid", "title").collect())

    assert write_and_load({"mon/granules.csv": "a,mon"}) == {"a": "mon"}
    second_batch = {
        "tue/granules.csv": "a,tue",
        "tue/part-2.csv": "b,tue",
        "wed/part-1.csv": "b,wed",
    }
    assert write_and_load(second_batch) == {"a": "tue", "b": "wed"}
    assert collect_by_key(ledger.read(CSV_RECEIPT), "file_name").keys() == {
        "mon/granules.csv",
        *second_batch,
    }


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_job_changes_match_sequential_replay(spark, ledger, request, tables):
    data_dir = request.getfixturevalue(tables)
    granules_df, jobs_df, log_df, changes_df = (
        read_table(spark, data_dir, table) for table in (*LEDGER_TABLES, JOB_CHANGE)
    )
    referenced_ids = {row["downloader_job_id"] for row in granules_df.collect()} | {
        row["job_id"] for row in log_df.collect()
    }
    expected = collect_by_key(jobs_df, "id")
    inserted_ids = {}
    rejected_ids = set()
    next_id = max(expected) + 1
    for change_id, change in sorted(
        collect_by_key(changes_df.distinct(), "change_id").items()
    ):
        op = change["op"]
        target = expected.get(change["job_id"])
        base = (
            {field.name: field.default for field in JOB.fields} | {"id": next_id}
            if op == "post"
            else target
        )
        row = base and base | {
            name: change[name]
            for name in JOB.columns[1:]
            if name in (change["given_fields"] or ())
        }
        if op == "delete" and target and target["id"] not in referenced_ids:
            del expected[target["id"]]
        elif op in ("post", "put") and row and is_valid_job(row):
            expected[row["id"]] = row
            if op == "post":
                inserted_ids[change_id], next_id = next_id, next_id + 1
        else:
            rejected_ids.add(change_id)

    for _ in range(2):
        assert (
            collect_by_key(
                maintenance.change_jobs(bootstrap_ledger(ledger, data_dir), changes_df),
                "id",
            )
            == expected
        )
    assert dict(ledger.read(maintenance.POSTED_JOB).collect()) == inserted_ids != {}
    assert (
        collect_by_key(
            ledger.read(maintenance.rejected_changes_table(JOB)), "change_id"
        ).keys()
        == rejected_ids
    )


def is_valid_job(row):
    has_required_fields = all(
        row[field.name] is not None for field in JOB.fields if field.required
    )
    within_length_limits = (
        len(row["job_name"] or "") <= 128 and len(row["error_summary"] or "") <= 1024
    )
    return (
        has_required_fields
        and within_length_limits
        and row["status"] in ("STARTED", "SUCCESS", "FAILED")
    )


def test_table_is_unchanged_without_uploads(spark, odd_dir, ledger, tmp_path):
    write_upload_files(
        create_local_df(spark, CSV_UPLOAD), input_dir := str(tmp_path / "inbox")
    )
    granules_df = load_uploads(
        bootstrap_ledger(ledger, odd_dir), read_upload_files(spark, input_dir)
    )
    assert_same_rows(granules_df, read_table(spark, odd_dir, GRANULE))


def test_loads_jobs_and_log_lines_from_csv(spark, ledger, tmp_path):
    bodies = {
        JOB: "id,job_name,start_time,date_handled\n5,by hand,2021-03-04 10:00:00,2021-03-01\n",
        JOB_LOG: "id,logged_at\n2,2021-03-04 10:00:00\n",
    }
    ledger.commit(*log_lines(ledger, [LogLine(datetime(2021, 3, 4), None, "before")]))
    for table, body in bodies.items():
        (input_dir := tmp_path / table.name).mkdir()
        (input_dir / "upload-1.csv").write_text(body)
        load_uploads(ledger, read_upload_files(spark, str(input_dir)), table)
    ledger.commit(*log_lines(ledger, [LogLine(datetime(2021, 3, 5), None, "after")]))
    jobs_df = ledger.read(JOB).select("id", "needs_review", "review_number", "status")
    assert jobs_df.collect() == [(5, True, 0, "STARTED")]
    assert sorted(ledger.read(JOB_LOG).select("id", "log_level").collect()) == [
        (1, "INFO"),
        (2, "INFO"),
        (3, "INFO"),
    ]
