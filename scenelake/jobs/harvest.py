"""Fetch the hub's paginated feed for multiple days in parallel.

A single page gives a day's total product count, so its other pages can be fetched independently. The first pass
requests the first page of every day. Each later pass requests, in parallel, whatever is still missing: the remaining
pages, refused or malformed pages, and the remainder of partial pages.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions.links import SearchQuery
from scenelake.functions.log_lines import JOB_INCOMPLETE
from scenelake.jobs.logbook import LogLine, log_lines
from scenelake.operators.admission import first_offers
from scenelake.operators.feed_audit import missing_pages
from scenelake.operators.joins import Batch
from scenelake.operators.windows import with_sequence
from scenelake.schemas import FEED_PAGE
from scenelake.scratch import materialize
from scenelake.settings import RunClock
from scenelake.sources.feed import explode_page_entries, parse_pages
from scenelake.sources.hub import Hub
from scenelake.sources.ledger import Append, Ledger
from scenelake.sources.literals import create_local_df

HARVESTED_PAGE = replace(FEED_PAGE, day_of="query_day")

_REQUEST = FEED_PAGE.without("page_id", "fetched_at", "http_status", "body")


class HarvestResult(NamedTuple):
    """The hub's responses and the number of missing pages for each incomplete day."""

    pages: DataFrame
    missing_pages: dict[date, int]


def harvest(
    ledger: Ledger,
    hub: Hub,
    days: Sequence[date],
    clock: RunClock,
    query: SearchQuery = SearchQuery(),
    passes: int = 6,
    pause_seconds: float = 5,
) -> HarvestResult:
    """Start a new read of each day, append all responses to the ledger's ``feed_page`` table and return them.

    Each pass after the second backs off for ``pause_seconds``. If pages are still missing after all ``passes``, the
    partial read is saved and a WARNING is logged. Passing the result's ``missing_pages`` to the acquisition run marks
    that day's job as FAILED.
    """
    if passes < 1:
        raise ValueError(f"a harvest needs at least one pass, not {passes}")
    last_page_id, last_read_id = (
        ledger.read(HARVESTED_PAGE)
        .agg(F.max("page_id"), F.max("read_id"))
        .fillna(0)
        .first()
    )
    reads = (
        {"read_id": read_id, "query_day": day, "start_offset": 0}
        for read_id, day in enumerate(days, last_read_id + 1)
    )
    requests = create_local_df(ledger.spark, _REQUEST, reads)
    responses = []
    for pass_index in range(passes):
        time.sleep(pause_seconds if pass_index >= 2 else 0)
        responses.append(
            materialize(
                parse_pages(hub.search(requests, query, clock), with_dates=False)
            )
        )
        missing = Batch.of(
            missing_pages(reduce(DataFrame.union, responses), query.page_size)
        )
        requests = missing.rows.select(_REQUEST.columns)
        if not missing.max_rows:
            break

    pages, _ = with_sequence(
        reduce(DataFrame.union, responses).select(FEED_PAGE.columns[1:]),
        "page_id",
        last_page_id + 1,
    )
    missing_counts = dict(requests.groupBy("query_day").count().collect())
    warnings = [
        LogLine(
            clock.now(),
            None,
            JOB_INCOMPLETE,
            f"Day: {day}\nMissing pages: {count}",
            "WARNING",
        )
        for day, count in sorted(missing_counts.items())
    ]
    ledger.commit(
        Append(HARVESTED_PAGE, pages),
        *(log_lines(ledger, warnings) if warnings else []),
    )
    return HarvestResult(pages.select(FEED_PAGE.columns), missing_counts)


def extract_product_files(pages: DataFrame) -> DataFrame:
    """Return the ``uuid`` and ``file_path`` of each product in ``pages``. The hub names files by product title."""
    offers = first_offers(explode_page_entries(parse_pages(pages)))
    return materialize(
        offers.select("uuid", F.concat("title", F.lit(".zip")).alias("file_path"))
    )
