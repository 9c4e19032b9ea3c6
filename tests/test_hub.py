"""Tests for fetching feed pages and files from a hub. The hub is stubbed, so no test opens a network connection."""

import hashlib
import json
from base64 import b64encode
from datetime import date, datetime
from io import BytesIO
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.sql import functions as F

from scenelake import cli
from scenelake.functions.links import SearchQuery
from scenelake.jobs.harvest import HARVESTED_PAGE, harvest
from scenelake.operators.attempts import compute_job_progress, aggregate_attempt_states
from scenelake.operators.feed_audit import missing_pages
from scenelake.operators.logs import parse_log_events
from scenelake.schemas import FEED_PAGE, GRANULE, JOB_LOG
from scenelake.settings import RunClock
from scenelake.sources import hub as hub_module
from scenelake.sources.feed import explode_page_entries, parse_pages
from scenelake.sources.hub import NO_ANSWER, Hub, UrlReader
from scenelake.sources.ledger import Ledger
from scenelake.sources.literals import create_local_df
from tests.support import collect_by_key, entry, make_feed_body, md5, page

BUSY = date(2021, 4, 9)
QUIET = date(2021, 4, 8)
EMPTY = date(2021, 4, 7)
PRODUCTS = {
    BUSY: [
        entry(f"busy-{n}", datetime(2021, 4, 9, 1, n), tile=f"{n + 30}XWG")
        for n in range(11)
    ],
    QUIET: [entry("quiet", datetime(2021, 4, 8, 1), tile="10XWG")],
    EMPTY: [],
}
NOW = datetime(2021, 4, 12)


def make_fake_hub(request_log_dir: Path, faults: dict[tuple[date, int], list[str]]):
    """Return a ``Reader`` that serves ``PRODUCTS``, injecting each page's ``faults`` one per request before succeeding.

    It raises HTTP 404 for the ``busy-0`` file and the ``busy-1`` checksum, and returns a wrong checksum for ``quiet``.
    """
    bodies = {
        (str(day), start, page_size): make_feed_body(
            items[start : start + page_size] or None, str(len(items))
        ).encode()
        for day, items in PRODUCTS.items()
        for start in range(len(items) + 1)
        for page_size in (1, 3, 30)
    }

    def read(url):
        if url.endswith("('busy-0')/$value") or url.endswith(
            "('busy-1')/?$format=json&$select=Checksum"
        ):
            raise HTTPError(url, 404, "made-up refusal", None, None)
        if url.endswith("/$value"):
            return [url.split("'")[1].encode()]
        if url.endswith("=Checksum"):
            content = url.split("'")[1].replace("quiet", "other").encode()
            return [
                json.dumps(
                    {"d": {"Checksum": {"Value": hashlib.md5(content).hexdigest()}}}
                ).encode()
            ]
        params = dict(parse_qsl(urlsplit(url).query))
        day = params["q"].partition("[")[2][:10]
        start = int(params["start"])
        page_size = int(params["rows"])
        with (request_log_dir / f"{day}-{start}").open("a") as request_log:
            attempt = request_log.tell()
            request_log.write("x")
        fault = dict(enumerate(faults.get((date.fromisoformat(day), start), []))).get(
            attempt
        )
        if fault == "refused":
            raise HTTPError(url, 503, "made-up refusal", None, None)
        if fault == "silent":
            raise TimeoutError("made-up timeout")
        body = bodies.get(
            (day, start, 1 if fault == "short" else page_size), b'{"feed":{}}'
        )
        return [body[:-9] if fault == "torn" else body]

    return read


def test_search_url_encodes_product_type_date_range_and_tile_filter(spark):
    search = SearchQuery("P", "L", tile_filter="!(X,!(33X,!33XWG)),U,()", page_size=7)
    [(url,)] = (
        spark.range(1)
        .select(search.link("https://hub.example/search", F.lit(BUSY), F.lit(14)))
        .collect()
    )
    assert dict(parse_qsl(urlsplit(url).query)) == {
        "format": "json",
        "orderby": "ingestiondate asc",
        "rows": "7",
        "start": "14",
        "q": "(platformname:P) AND (processinglevel:L) AND ingestiondate:[2021-04-09T00:00:00Z TO 2021-04-10T00:00:00Z]"
        " AND NOT((filename:*T??X*) AND NOT((filename:*T33X*) AND NOT(filename:*T33XWG*)))"
        " AND (filename:*T??U*) AND (filename:*)",
    }


def test_missing_pages_handles_short_and_overlapping_pages(spark):
    items = PRODUCTS[BUSY]
    pages = [
        *(
            page(start, BUSY, items[:size], 20, start)
            for start, size in [(0, 2), (2, 5), (3, 1), (14, 2), (25, 1)]
        ),
        page(100, QUIET, []) | {"http_status": 500},
        page(101, EMPTY, []) | {"body": '{"feed":{}}'},
    ]
    missing = missing_pages(
        parse_pages(create_local_df(spark, FEED_PAGE, pages)), page_size=5
    ).drop("read_id")
    assert sorted(missing.collect()) == [
        (QUIET, 0, None),
        (BUSY, 7, 5),
        (BUSY, 12, 2),
        (BUSY, 16, 4),
    ]


def test_harvest_retries_only_missing_pages(ledger, tmp_path):
    faults = {
        (BUSY, 0): ["refused"],
        (BUSY, 3): ["torn", "silent"],
        (BUSY, 6): ["short"],
    }
    hub = Hub("https://hub.example", make_fake_hub(tmp_path, faults), in_flight=3)
    pages, missing = harvest(
        ledger,
        hub,
        list(PRODUCTS),
        RunClock(NOW),
        SearchQuery(page_size=3),
        pause_seconds=0,
    )
    assert missing == {}

    harvested_uuids = {
        uuid
        for (uuid,) in explode_page_entries(parse_pages(pages)).select("uuid").collect()
    }
    assert harvested_uuids == {
        item["id"] for items in PRODUCTS.values() for item in items
    }
    request_counts = {
        path.name[8:]: len(path.read_text()) for path in tmp_path.glob("2021-*")
    }
    assert request_counts == {
        "09-0": 2,
        "09-3": 3,
        "09-6": 1,
        "09-7": 1,
        "09-9": 1,
        "08-0": 1,
        "07-0": 1,
    }
    saved_pages = collect_by_key(ledger.read(HARVESTED_PAGE), "page_id")
    assert sorted(saved_pages) == list(range(1, 11))
    assert sorted(row["http_status"] for row in saved_pages.values()) == [NO_ANSWER] + [
        200
    ] * 8 + [503]
    assert ledger.read(JOB_LOG).isEmpty()


def test_incomplete_read_is_saved_and_logs_warning(ledger, tmp_path):
    hub = Hub(
        "https://hub.example",
        make_fake_hub(tmp_path, {(QUIET, 0): ["refused"] * 2}),
        in_flight=1,
    )
    for expected_missing in ({QUIET: 1}, {}):
        assert (
            harvest(
                ledger, hub, [QUIET], RunClock(NOW), passes=2, pause_seconds=0
            ).missing_pages
            == expected_missing
        )
    saved_pages = ledger.read(HARVESTED_PAGE).select(
        "page_id", "read_id", "http_status"
    )
    assert sorted(saved_pages.collect()) == [(1, 1, 503), (2, 1, 503), (3, 2, 200)]
    warnings = ledger.read(JOB_LOG).select("log_level", "details")
    assert warnings.collect() == [("WARNING", "Day: 2021-04-08\nMissing pages: 1")]


def test_nightly_run_fetches_pages_files_and_checksums_from_hub(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        cli, "UrlReader", lambda netrc_file: make_fake_hub(tmp_path, {})
    )
    path_args = [
        "--ledger",
        str(tmp_path / "ledger"),
        "--store",
        str(tmp_path / "store"),
    ]
    time_args = ["--today", "2021-04-12", "--start-time", "01:00"]
    cli.main(
        [
            "acquire",
            "--hub",
            "https://hub.example",
            "--in-flight",
            "4",
            *path_args,
            *time_args,
        ]
    )

    items = PRODUCTS[BUSY][1:] + PRODUCTS[QUIET]
    ledger = Ledger(spark, path_args[1])
    granules = ledger.read(GRANULE).select("uuid", "checksum", "s3_location")
    expected = [
        (item["id"], md5(item["id"].encode()), f"scene-store/{item['title']}.zip")
        for item in items
    ]
    assert sorted(granules.collect()) == [("busy-0", None, None), *sorted(expected)]
    assert all(
        (tmp_path / "store" / location).read_text() == uuid
        for uuid, _, location in expected
    )
    events = parse_log_events(ledger.read(JOB_LOG))
    assert events.where("status = 'ERROR'").select("uuid", "error_code").collect() == [
        ("busy-0", 404)
    ]
    assert (
        compute_job_progress(aggregate_attempt_states(events)).where("done").count()
        == 16
    )

    cli.main(
        ["validate", "--hub", "https://hub.example", "--in-flight", "2", *path_args[:2]]
    )
    unvalidated = (
        Ledger(spark, path_args[1])
        .read(GRANULE)
        .where("NOT validated")
        .select("uuid", "download_status")
    )
    assert dict(unvalidated.collect()) == {
        "busy-0": "ERROR",
        "busy-1": "SUCCESS",
        "quiet": "INVALID",
    }


def test_url_reader_reads_all_chunks_and_raises_on_truncated_response(
    tmp_path, monkeypatch
):
    (path := tmp_path / "product").write_bytes(b"0123456789")
    monkeypatch.setattr(hub_module, "CHUNK_BYTES", 4)
    assert list(UrlReader()(path.as_uri())) == [b"0123", b"4567", b"89"]

    truncated_response = type(
        "Answer", (BytesIO,), {"headers": {"Content-Length": "10"}}
    )(b"012")
    monkeypatch.setattr(
        hub_module, "urlopen", lambda request, timeout: truncated_response
    )
    with pytest.raises(ConnectionError, match="3 of 10"):
        list(UrlReader()("https://hub.example/product"))


def test_credentials_are_sent_only_to_matching_host(tmp_path):
    # Dummy credentials for this test.
    (path := tmp_path / "netrc").write_text(
        "machine hub.example login someone password made-up"
    )
    reader = UrlReader(str(path))
    token = b64encode(b"someone:made-up").decode()
    assert reader.request("https://hub.example/search").unredirected_hdrs == {
        "Authorization": f"Basic {token}"
    }
    assert reader.request("https://elsewhere.example/search").header_items() == []
