"""Ingest feed entries and quarantine unusable pages so that they can be requested again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.operators.feed_audit import with_item_counts
from scenelake.operators.joins import anti_join_null_safe
from scenelake.schemas import FEED_PAGE, Table
from scenelake.scratch import materialize
from scenelake.sources.feed import explode_page_entries, parse_pages
from scenelake.sources.ledger import Append, Change, Ledger

FEED_ENTRY = Table.of(
    "feed_entry",
    key_size=2,
    day_of="query_day",
    page_id="bigint",
    entry_index="int",
    query_day="date",
    uuid="string",
    title="string",
    ingestion_date="timestamp_ntz",
)
UNUSABLE_PAGE = FEED_PAGE.extended("unusable_page", verdict="string")

ERROR_VERDICTS = ("REFUSED", "BAD_BODY")
UNUSABLE_VERDICTS = (*ERROR_VERDICTS, "NO_RESULTS")


def parse_and_prune_bodies(pages: DataFrame, with_dates: bool = True) -> DataFrame:
    """Parse pages, retaining the raw body only for unusable ones."""
    return parse_pages(pages, with_dates).withColumn(
        "body", F.when(F.col("verdict") != "USABLE", F.col("body"))
    )


def parse_and_materialize(pages: DataFrame) -> DataFrame:
    """Parse and materialize pages for a job that needs both the entries and the unusable pages."""
    return materialize(parse_and_prune_bodies(pages))


def quarantine_pages(
    ledger: Ledger, parsed: DataFrame, verdicts: Sequence[str] = UNUSABLE_VERDICTS
) -> Change:
    """Build the change that appends pages with the given verdicts to ``unusable_page``, skipping existing ones."""
    pages = parsed.where(F.col("verdict").isin(*verdicts))
    if UNUSABLE_PAGE in ledger:
        # A corrupt line in a page file has no page_id, so the body is part of the join key.
        pages = anti_join_null_safe(
            pages, ledger.read(UNUSABLE_PAGE).select("page_id", "body")
        )
    return Append(UNUSABLE_PAGE, pages)


def ingest_pages(ledger: Ledger, pages: DataFrame) -> DataFrame:
    """Append the entries of new pages to ``feed_entry``, partitioned by query day, and return the table."""
    ingested_ids = ledger.read(FEED_ENTRY).select("page_id").distinct()
    parsed = parse_and_materialize(pages.join(ingested_ids, "page_id", "left_anti"))
    ledger.commit(
        Append(FEED_ENTRY, explode_page_entries(parsed)),
        quarantine_pages(ledger, parsed),
    )
    return ledger.read(FEED_ENTRY)


def triage_pages(ledger: Ledger, pages: DataFrame) -> DataFrame:
    """Quarantine refused and malformed pages, and return every page's verdict and counts."""
    classified = materialize(
        with_item_counts(parse_and_prune_bodies(pages, with_dates=False)).drop("items")
    )
    ledger.commit(quarantine_pages(ledger, classified, ERROR_VERDICTS))
    return classified.select(
        "page_id", "verdict", "total_results", "item_count", "broken_items"
    )
