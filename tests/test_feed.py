from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from scenelake.jobs.feed_ingest import UNUSABLE_PAGE, ingest_pages, triage_pages
from scenelake.operators.feed_audit import missing_pages, build_page_plan
from scenelake.operators.feed_walk import traverse_pagination
from scenelake.schemas import FEED_PAGE
from scenelake.sources.feed import (
    explode_page_entries,
    parse_pages,
    read_page_files,
    write_page_files,
)
from scenelake.sources.literals import create_local_df
from scenelake.sources.tables import read_table
from tests.support import assert_same_rows, collect_by_key, entry, make_feed_body, page

DAY = date(2021, 3, 1)
NOON = datetime(2021, 3, 1, 12)
VALID_BODY = make_feed_body([entry("a", NOON)], "1")

# Synthetic response bodies, including truncated and malformed ones.
EXPECTED_VERDICTS = {
    VALID_BODY: "USABLE",
    make_feed_body(entry("a", NOON), "1"): "USABLE",
    make_feed_body([], "0"): "USABLE",
    make_feed_body([entry("a", NOON)], None): "NO_RESULTS",
    make_feed_body("[]", "1"): "NO_RESULTS",
    '{"feed":{}}': "NO_RESULTS",
    VALID_BODY.replace('"id"', '"id": "said twice", "id"'): "USABLE",
    make_feed_body(entry("a", NOON), "1").replace(
        '"id"', '"id": "said twice", "id"'
    ): "USABLE",
    VALID_BODY + '],"x":[1': "BAD_BODY",
    VALID_BODY + ",{}]}": "BAD_BODY",
    f"{VALID_BODY},{VALID_BODY}": "BAD_BODY",
    VALID_BODY[:-2]: "BAD_BODY",
    VALID_BODY + "<html>": "BAD_BODY",
    '{"feed":[]}': "BAD_BODY",
    None: "BAD_BODY",
}


def test_triage_quarantines_http_errors_and_malformed_pages_with_bodies(spark, ledger):
    pages = [
        page(id, DAY, []) | {"body": body} for id, body in enumerate(EXPECTED_VERDICTS)
    ]
    pages.append(page(len(pages), DAY, []) | {"body": VALID_BODY, "http_status": 500})
    expected = [*EXPECTED_VERDICTS.values(), "REFUSED"]
    for _ in range(2):
        triaged = collect_by_key(
            triage_pages(ledger, create_local_df(spark, FEED_PAGE, pages)), "page_id"
        )
        assert [triaged[id]["verdict"] for id in range(len(pages))] == expected
    invalid = [
        row | {"verdict": verdict}
        for row, verdict in zip(pages, expected)
        if verdict in ("BAD_BODY", "REFUSED")
    ]
    assert_same_rows(ledger.read(UNUSABLE_PAGE), invalid)


def test_invalid_entries_do_not_shift_indexes_and_first_ingestion_date_is_used(spark):
    valid = entry("a", NOON)
    multi_date = entry("b", NOON) | {
        "date": [{"name": "ingestiondate", "content": "pending"}, *valid["date"]]
    }
    pages = create_local_df(
        spark,
        FEED_PAGE,
        [page(1, DAY, [None, valid, {"id": "untitled"}, multi_date, 7, valid])],
    )
    entries = explode_page_entries(parse_pages(pages)).select(
        "entry_index", "uuid", "ingestion_date"
    )
    assert entries.collect() == [(1, "a", NOON), (3, "b", None), (5, "a", NOON)]


def test_pages_without_total_or_expected_entries_are_reported_missing(spark):
    entries = [entry("a", NOON), entry("b", NOON)]
    bodies = [
        make_feed_body(entries, None),
        make_feed_body(None, "73"),
        make_feed_body(None, "0"),
        make_feed_body([], None),
        "torn",
    ]
    pages = [
        page(read_id, DAY, [], read_id=read_id) | {"body": body}
        for read_id, body in enumerate(bodies)
    ]
    requests = missing_pages(
        parse_pages(create_local_df(spark, FEED_PAGE, pages))
    ).drop("query_day")
    assert sorted(requests.collect()) == [
        (0, 0, 2),
        (1, 0, 30),
        (1, 30, 30),
        (1, 60, 13),
        (4, 0, None),
    ]


def test_page_files_round_trip(spark, odd_dir, tmp_path):
    pages = read_table(spark, odd_dir, FEED_PAGE)
    write_page_files(pages, str(tmp_path / "pages"))
    assert_same_rows(read_page_files(spark, str(tmp_path / "pages")), pages)


def test_ingest_partitions_entries_by_day_and_is_idempotent(spark, ledger, tmp_path):
    pages_dir = tmp_path / "pages"
    pages = [page(day, date(2021, 3, day), [entry("a", NOON)]) for day in (1, 2)]
    write_page_files(create_local_df(spark, FEED_PAGE, pages), str(pages_dir))
    # Simulate a truncated JSON line.
    (pages_dir / "torn.json").write_text('{"page_id": 3, "bo\n')
    for _ in range(2):
        assert ingest_pages(ledger, read_page_files(spark, str(pages_dir))).count() == 2
    assert {path.name for path in tmp_path.glob("ledger/feed_entry/*/day=*")} == {
        "day=2021-03-01",
        "day=2021-03-02",
    }
    assert ledger.read(UNUSABLE_PAGE).select("body", "verdict").collect() == [
        ('{"page_id": 3, "bo', "BAD_BODY")
    ]


def test_page_plan_covers_all_offsets_for_large_total(spark):
    pages = create_local_df(
        spark,
        FEED_PAGE,
        [page(1, DAY, [entry("a", NOON)], total=3_000_001, offset=300_000)],
    )
    aggregates = (
        F.count_distinct("start_offset"),
        F.sum("expected_items"),
        F.count_if("answered"),
    )
    assert build_page_plan(parse_pages(pages)).agg(*aggregates).first() == (
        100_001,
        3_000_001,
        1,
    )


@pytest.mark.parametrize("block_size", [1, 7, 10_000])
def test_blockwise_pagination_matches_sequential_traversal(spark, block_size):
    rng, pages, expected = Random(5), [], []
    for read_id in range(40):
        first_page_by_offset = {}
        num_entries = 400 if read_id == 0 else rng.randint(1, 30)
        for offset in [*range(num_entries), *rng.choices(range(num_entries), k=5)]:
            if read_id == 0 or rng.random() < 0.9:
                uuids = [
                    f"u{rng.randrange(300)}"
                    for _ in range(rng.randint(read_id == 0, 9))
                ]
                total = num_entries - rng.choice([0, 0, 3])
                pages.append(
                    page(
                        len(pages),
                        DAY,
                        [entry(uuid, NOON) for uuid in uuids],
                        max(total, 0),
                        offset,
                        read_id,
                    )
                )
                if uuids:
                    first_page_by_offset.setdefault(offset, (uuids, total))
        offset = 0
        pages_visited = 0
        seen_uuids = set()
        status = "EMPTY"
        while status != "COMPLETE" and offset in first_page_by_offset:
            uuids, total = first_page_by_offset[offset]
            offset = offset + len(uuids)
            pages_visited = pages_visited + 1
            seen_uuids = seen_uuids | set(uuids)
            status = "COMPLETE" if offset >= total else "BROKEN"
        expected.append((read_id, DAY, status, pages_visited, offset, len(seen_uuids)))
    assert {row[2] for row in expected} == {"EMPTY", "BROKEN", "COMPLETE"}
    assert (
        sorted(
            traverse_pagination(
                parse_pages(create_local_df(spark, FEED_PAGE, pages)), block_size
            ).collect()
        )
        == expected
    )
