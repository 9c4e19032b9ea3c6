import os
import signal
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scenelake.jobs.restore import restore_objects
from scenelake.jobs.transfer import Transfer, transfer_missing, verify_store
from scenelake.jobs.uploads import resume_stuck, upload_downloads, upload_spool
from scenelake.operators.joins import Batch
from scenelake.schemas import (
    BUCKET_OBJECT,
    CATALOGUE_PRODUCT,
    DOWNLOAD_EVENT,
    GRANULE,
    JOB_LOG,
    PRODUCT_FILE,
)
from scenelake.settings import RunClock
from scenelake.sources.downloads import Fetcher, Spool, read_downloads
from scenelake.sources.ledger import Replace
from scenelake.sources.literals import create_local_df
from scenelake.sources.object_store import CHUNK_BYTES
from tests.support import (
    find_broadcast_columns,
    collect_by_key,
    find_exchanges,
    md5,
    physical_plan,
)

NOW = datetime(2021, 4, 12)


@pytest.fixture
def downloads(spark):
    def build(contents):
        rows = (
            {"uuid": name, "file_path": f"/in/{name}", "content": content}
            for name, content in contents.items()
        )
        return create_local_df(spark, PRODUCT_FILE, rows)

    return build


def bucket(store):
    return Path(store.root, "scene-store")


def read_all_files(store):
    return {
        path: path.read_bytes()
        for path in Path(store.root).rglob("*")
        if path.is_file()
    }


def seed_granules(ledger, statuses):
    rows = [
        {"uuid": uuid, "title": "t", "validated": True, "download_status": s}
        for uuid, s in statuses.items()
    ]
    ledger.commit(Replace(GRANULE, create_local_df(ledger.spark, GRANULE, rows)))


def test_transfer_stores_valid_names_rejects_invalid_names_and_is_idempotent(
    downloads, store
):
    valid = ["plain.zip", "é 再.zip", "packed.gz", "n" * 255]
    invalid = ["", "..", "n" * 300, "a\0b"]
    for _ in range(2):
        receipts = Transfer(
            downloads({name: name.encode() for name in valid + invalid}), store
        ).everything()
        results = collect_by_key(receipts.select("uuid", "receipt.*"))
        assert {
            (results[name]["outcome"], results[name]["s3_location"]) for name in invalid
        } == {("REFUSED", None)}
        assert read_all_files(store) == {
            Path(store.root, results[name]["s3_location"]): name.encode()
            for name in valid
        }
    objects = store.inspect(
        receipts.select(F.concat(F.lit("scene-store/"), "uuid").alias("object_path"))
    )
    assert objects.count() == len(valid)


def test_only_files_that_pass_checksum_validation_are_stored(spark, downloads, store):
    checksums = {
        "good": md5(b"x").lower(),
        "unsummed": None,
        "wrong": md5(b"y"),
        "unreadable": None,
        "blocked": None,
    }
    products = [
        {"uuid": uuid, "checksum": checksum}
        for uuid, checksum in (checksums | {"absent": None}).items()
    ]
    (bucket(store) / "blocked" / "by a folder").mkdir(parents=True)
    transfer = Transfer(
        downloads(dict.fromkeys(checksums, b"x") | {"unreadable": None}), store
    )
    catalogue = create_local_df(spark, CATALOGUE_PRODUCT, products)
    results = collect_by_key(
        transfer_missing(catalogue, create_local_df(spark, GRANULE), transfer)
    )
    assert {uuid: row["outcome"] for uuid, row in results.items()} == {
        "good": "SUCCESS",
        "unsummed": "SUCCESS",
        "wrong": "INVALID",
        "unreadable": "ERROR",
        "blocked": "ERROR",
        "absent": "ERROR",
    }
    assert all(
        bool(row["error_message"]) != bool(row["s3_location"])
        for row in results.values()
    )
    assert {path.name for path in read_all_files(store)} == {"good", "unsummed"}


def test_transfer_does_not_shuffle_content(spark, sample_dir, store, pinned_plans):
    files = spark.read.parquet(f"{sample_dir}/product_file.parquet")
    Transfer(files, store).fetch(Batch.of(files.select("uuid")))
    [transfer_plan] = [plan for plan in pinned_plans if "MapInArrow" in plan]
    exchanges = find_exchanges(transfer_plan)
    assert exchanges and not any("content#" in exchange for exchange in exchanges)


def test_transfer_too_large_to_broadcast_is_chunked_without_shuffling_content(
    spark, store, tmp_path, as_if_large, pinned_plans
):
    uuid = F.col("id").cast("string")
    files = (
        spark.range(1500, numPartitions=40)
        .select(uuid, uuid, uuid.cast("binary"))
        .toDF(*PRODUCT_FILE.columns)
    )
    files.write.parquet(table := str(tmp_path / "files"))
    requested = Batch.of(spark.range(200, 1600).select(uuid.alias("uuid")))
    receipts = Transfer(read_downloads(spark, table), store).fetch(requested)

    assert dict(receipts.groupBy("receipt.outcome").count().collect()) == {
        "STORED": 1300,
        "UNREADABLE": 100,
    }
    assert read_all_files(store) == {
        bucket(store) / str(n): str(n).encode() for n in range(200, 1500)
    }
    assert sum("MapInArrow" in plan for plan in pinned_plans) == 3
    assert not any(
        "content#" in exchange
        for plan in pinned_plans
        for exchange in find_exchanges(plan)
    )


def test_chunked_transfer_broadcasts_only_join_keys(
    spark, store, tmp_path, pinned_plans
):
    uuid = F.col("id").cast("string")
    files = (
        spark.range(80, numPartitions=40)
        .select(uuid, uuid, uuid.cast("binary"))
        .toDF(*PRODUCT_FILE.columns)
    )
    files.write.parquet(table := str(tmp_path / "files"))
    transfer = Transfer(read_downloads(spark, table), store, chunk_files=50)
    receipt_dfs = [
        transfer.fetch_chunk(chunk)
        for chunk in transfer.chunks(Batch.of(files.select("uuid")))
    ]

    assert find_broadcast_columns(
        [*pinned_plans, *map(physical_plan, receipt_dfs)]
    ) <= {"uuid", "_key_hash"}
    assert [df.where("receipt.outcome = 'STORED'").count() for df in receipt_dfs] == [
        50,
        30,
    ]


@pytest.mark.parametrize(
    "few", [True, False], ids=["fewer files than cores", "more files than cores"]
)
def test_reads_content_only_from_parquet_files_with_requested_products(
    spark, downloads, store, tmp_path, few
):
    days = [
        {f"{day}-{n}": b"content" for n in range(20)}
        for day in range(spark.sparkContext.defaultParallelism + 3)
    ]
    (table := tmp_path / "files é").mkdir()
    for day, contents in enumerate(days):
        pq.write_table(downloads(contents).toArrow(), table / f"{day}.parquet")
    # Corrupt the content column of one unrequested day, so that reading it would fail the job.
    column = pq.read_metadata(table / "0.parquet").row_group(0).column(2)
    with (table / "0.parquet").open("r+b") as file:
        file.seek(column.dictionary_page_offset)
        file.write(b"\xff" * column.total_compressed_size)

    requested = {
        uuid: None for contents in (days[1:2] if few else days[1:]) for uuid in contents
    }
    receipts = Transfer(read_downloads(spark, str(table)), store).fetch(
        Batch.of(downloads(requested).select("uuid"))
    )
    assert {path.name for path in read_all_files(store)} == requested.keys()
    assert receipts.select("receipt.worker").distinct().count() > 1


def test_multi_chunk_file_is_stored_only_if_checksum_matches(
    spark, downloads, store, tmp_path
):
    content = bytes(range(256)) * (CHUNK_BYTES // 100)
    for name in ("sound", "damaged"):
        (tmp_path / name).write_bytes(content)
    products = [
        {"uuid": "sound", "checksum": md5(content)},
        {"uuid": "damaged", "checksum": md5(content[:-1])},
    ]
    fetcher = Fetcher.from_folder(spark, str(tmp_path))
    transfer = Transfer(
        downloads(dict.fromkeys(["sound", "damaged"])), store, fetcher=fetcher
    )
    results = transfer_missing(
        create_local_df(spark, CATALOGUE_PRODUCT, products),
        create_local_df(spark, GRANULE),
        transfer,
    )
    outcomes = results.select("uuid", "outcome", "size_bytes")
    assert sorted(outcomes.collect()) == [
        ("damaged", "INVALID", len(content)),
        ("sound", "SUCCESS", len(content)),
    ]
    assert read_all_files(store) == {bucket(store) / "sound": content}


def test_worker_crash_mid_file_causes_no_data_loss(downloads, ledger, store, tmp_path):
    contents = {f"file-{n}": f"start of file-{n}".encode() for n in range(12)}
    bucket_dir = bucket(store)
    crash_marker = tmp_path / "seen-at-death"

    def read(uuid):
        yield from (b"start ", b"of ")
        if uuid == "file-7" and not crash_marker.exists():
            crash_marker.write_text(str((bucket_dir / uuid).exists()))
            os.kill(os.getpid(), signal.SIGKILL)
        yield uuid.encode()

    seed_granules(ledger, dict.fromkeys(contents, "DOWNLOADING"))
    transfer = Transfer(
        downloads(dict.fromkeys(contents)), store, fetcher=Fetcher(F.col("uuid"), read)
    )
    upload_downloads(ledger, transfer, RunClock(NOW))
    assert crash_marker.read_text() == "False"
    assert {path.name: path.read_bytes() for path in bucket_dir.iterdir()} == contents
    assert dict(ledger.read(GRANULE).select("uuid", "checksum").collect()) == {
        u: md5(c) for u, c in contents.items()
    }
    assert ledger.read(JOB_LOG).count() == 2 * len(contents)


def test_verify_store_detects_missing_objects_and_checksum_mismatches(
    downloads, ledger, store
):
    contents = {"sound": b"1", "empty": b"", "lost": b"2", "changed": b"3"}
    seed_granules(ledger, dict.fromkeys(contents, "DOWNLOADING"))
    upload_downloads(ledger, Transfer(downloads(contents), store), RunClock(NOW))
    (bucket(store) / "lost").unlink()
    (bucket(store) / "changed").write_bytes(b"4")
    findings = verify_store(ledger.read(GRANULE), store).select("subject", "finding")
    assert dict(findings.collect()) == {
        "lost": "OBJECT_MISSING",
        "changed": "CHECKSUM_DIFFERS",
    }


def test_spooled_file_is_deleted_only_after_successful_upload(downloads, ledger, store):
    seed_granules(
        ledger,
        {
            "good": "ERROR",
            "empty": "DOWNLOADING",
            "blocked": "SUCCESS",
            "unreadable": "SUCCESS",
        },
    )
    (bucket(store) / "blocked" / "by a folder").mkdir(parents=True)
    spool = Spool(
        downloads(
            {
                "good": b"g",
                "empty": b"",
                "blocked": b"b",
                "unreadable": None,
                "untracked": b"u",
            }
        )
    )
    results = collect_by_key(upload_spool(ledger, spool, store, RunClock(NOW)))

    assert {
        uuid: (row["outcome"], row["download_status"]) for uuid, row in results.items()
    } == {
        "good": ("STORED", "SUCCESS"),
        "empty": ("STORED", "SUCCESS"),
        "blocked": ("FAILED", "ERROR"),
        "unreadable": ("FAILED", "ERROR"),
        "untracked": ("STORED", None),
    }
    remaining = [
        path.read_bytes()
        for path in Path(spool.folder.removeprefix("file:")).rglob("*")
        if path.is_file()
    ]
    assert remaining == [b"b"]
    objects = {path.name: content for path, content in read_all_files(store).items()}
    assert objects == {"good": b"g", "empty": b"", "untracked": b"u"}
    granule = collect_by_key(ledger.read(GRANULE))["good"]
    assert (
        granule["checksum"],
        granule["validated"],
        granule["downloaded_at"].date(),
    ) == (md5(b"g"), False, NOW.date())
    errors = ledger.read(JOB_LOG).where("log_level = 'ERROR'").collect()
    assert {row["summary"] for row in errors} == {
        "Storing failed for blocked",
        "Storing failed for unreadable",
    }


def list_spooled_files(spool):
    return [
        path
        for path in Path(spool.folder.removeprefix("file:")).rglob("*")
        if path.is_file()
    ]


def test_spool_uses_per_task_directories_with_bounded_file_counts(spark):
    uuid = F.col("id").cast("string")
    partition_id = F.spark_partition_id().cast("string").cast("binary")
    spool = Spool(
        spark.range(2200, numPartitions=2)
        .select(uuid, uuid, partition_id)
        .toDF(*PRODUCT_FILE.columns)
    )
    file_counts = Counter(
        (path.parent, path.read_bytes()) for path in list_spooled_files(spool)
    )
    assert (
        sorted(file_counts.values()) == [100, 100, 1000, 1000]
        and len({folder for folder, _ in file_counts}) == 4
    )


def test_spooled_file_is_moved_without_copying_unless_object_exists(
    downloads, ledger, store
):
    bucket(store).mkdir(parents=True)
    (bucket(store) / "taken").write_bytes(b"older")
    contents = {"new": b"n", "taken": b"t"}
    spool = Spool(downloads(contents))
    inodes = {
        path.read_bytes(): path.stat().st_ino for path in list_spooled_files(spool)
    }
    results = upload_spool(ledger, spool, store, RunClock(NOW))

    assert dict(results.select("uuid", "checksum").collect()) == {
        "new": md5(b"n"),
        "taken": md5(b"t"),
    }
    assert {
        path.name: content for path, content in read_all_files(store).items()
    } == contents
    assert (bucket(store) / "new").stat().st_ino == inodes[b"n"] and list_spooled_files(
        spool
    ) == []


def test_upload_from_download_folder_preserves_source_files(
    downloads, ledger, store, tmp_path
):
    contents = {"a b+c%20.zip": b"1", "é.zip": b"2", "empty.zip": b""}
    (source_dir := tmp_path / "inbox").mkdir()
    for name, content in contents.items():
        (source_dir / name).write_bytes(content)
    file_metadata = downloads(contents | {"lost.zip": b""}).drop("content")
    transfer = Transfer(
        file_metadata, store, fetcher=Fetcher.from_folder(ledger.spark, str(source_dir))
    )
    results = collect_by_key(upload_downloads(ledger, transfer, RunClock(NOW)))
    outcomes = {name: row["outcome"] for name, row in results.items()}
    assert outcomes == dict.fromkeys(contents, "STORED") | {"lost.zip": "FAILED"}
    assert {
        path.name: content for path, content in read_all_files(store).items()
    } == contents
    assert {path.name for path in source_dir.iterdir()} == contents.keys()


def test_fetcher_is_called_only_for_requested_products_and_errors_are_recorded(
    downloads, store, tmp_path
):
    (call_log_dir := tmp_path / "asked").mkdir()

    def read(file_path):
        (call_log_dir / Path(file_path).name).touch()
        yield from (file_path[:2].encode(), file_path[2:].encode())
        if file_path.endswith("failing"):
            raise TimeoutError("made-up timeout")

    products = downloads(dict.fromkeys(["good", "failing", "unwanted"]))
    requested = Batch.of(products.where("uuid <> 'unwanted'").select("uuid"))
    transfer = Transfer(
        products, store, fetcher=Fetcher(F.col("file_path"), read, in_flight=2)
    )
    assert (
        transfer.fetch(requested, deadline=0).select("receipt.outcome").collect()
        == [("POSTPONED",)] * 2
    )
    assert not any(call_log_dir.iterdir())

    receipts = (
        transfer.fetch(requested)
        .select("uuid", "receipt.outcome", "receipt.error_message")
        .collect()
    )
    assert sorted(receipts) == [
        ("failing", "UNREADABLE", "TimeoutError: made-up timeout"),
        ("good", "STORED", None),
    ]
    assert {path.name for path in call_log_dir.iterdir()} == {"good", "failing"}
    assert read_all_files(store) == {bucket(store) / "good": b"/in/good"}


def test_resume_stuck_reuses_valid_existing_object_without_fetching(
    spark, downloads, ledger, store
):
    seed_granules(
        ledger, dict.fromkeys(["there", "damaged", "lost", "running"], "DOWNLOADING")
    )
    product_rows = (
        {"uuid": uuid, "checksum": md5(b"x")} for uuid in ("there", "damaged")
    )
    products = create_local_df(spark, CATALOGUE_PRODUCT, product_rows)
    listing = {"scene-store/there": md5(b"x").lower(), "scene-store/damaged": md5(b"y")}
    object_rows = (
        {"object_path": path, "checksum": checksum, "modified_at": NOW}
        for path, checksum in listing.items()
    )
    objects = create_local_df(spark, BUCKET_OBJECT, object_rows)
    events = create_local_df(
        spark,
        DOWNLOAD_EVENT,
        [{"uuid": "running", "event_time": datetime(2021, 4, 11)}],
    )
    transfer = Transfer(
        downloads(dict.fromkeys(["there", "damaged", "running"], b"x")), store
    )
    results = resume_stuck(
        ledger, transfer, events, products, objects, date(2021, 4, 11), RunClock(NOW)
    )

    recoveries = dict(results.select("uuid", "recovery").collect())
    assert recoveries == {"there": "ADOPTED", "damaged": "FETCHED", "lost": "FAILED"}
    assert [path.name for path in read_all_files(store)] == ["damaged"]
    statuses = dict(ledger.read(GRANULE).select("uuid", "download_status").collect())
    assert statuses == {
        "there": "SUCCESS",
        "damaged": "SUCCESS",
        "lost": "ERROR",
        "running": "DOWNLOADING",
    }


def test_restore_repairs_only_missing_or_corrupt_objects_in_place_and_is_idempotent(
    spark, downloads, ledger, store
):
    paths = {
        "missing": "old/2021/a",
        "damaged": "old/b",
        "winner": "old/c",
        "namesake": "old/c",
        "unsummed": "old/d",
    }
    paths |= {"changed": "old/e", "withdrawn": "old/f", "misplaced": "old/filename"}
    defaults = {"title": "t", "download_status": "SUCCESS"}
    granules = (
        defaults | {"uuid": u, "checksum": md5(u.encode()), "s3_location": path}
        for u, path in paths.items()
    )
    listing = {"old/b": md5(b"rot"), "old/c": md5(b"winner").lower(), "old/d": None}
    objects = (
        {"object_path": path, "checksum": checksum}
        for path, checksum in listing.items()
    )
    ledger.commit(
        Replace(GRANULE, create_local_df(spark, GRANULE, granules)),
        Replace(BUCKET_OBJECT, create_local_df(spark, BUCKET_OBJECT, objects)),
    )
    transfer = Transfer(
        downloads({uuid: uuid.encode() for uuid in paths if uuid != "withdrawn"}), store
    )
    products = create_local_df(
        spark, CATALOGUE_PRODUCT, [{"uuid": "changed", "checksum": md5(b"other")}]
    )

    results = restore_objects(ledger, transfer, products, RunClock(NOW))
    assert sorted(results.select("uuid", "finding", "download_status").collect()) == [
        ("changed", "MISSING", "INVALID"),
        ("damaged", "DAMAGED", "SUCCESS"),
        ("missing", "MISSING", "SUCCESS"),
        ("withdrawn", "MISSING", "ERROR"),
    ]
    assert read_all_files(store) == {
        Path(store.root, paths[uuid]): uuid.encode() for uuid in ("missing", "damaged")
    }
    assert dict(ledger.read(GRANULE).select("uuid", "s3_location").collect()) == paths
    assert restore_objects(ledger, transfer, products, RunClock(NOW)).isEmpty()
