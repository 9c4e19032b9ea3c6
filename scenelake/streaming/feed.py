"""Streaming ingestion of feed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions.tile_filter import DEFAULT_TILE_FILTER, TileFilter
from scenelake.jobs.feed_ingest import (
    FEED_ENTRY,
    parse_and_prune_bodies,
    quarantine_pages,
)
from scenelake.operators.admission import (
    admitted,
    with_admission_decision,
    first_offers,
    filter_eligible_entries,
)
from scenelake.operators.joins import Batch
from scenelake.schemas import GRANULE, Table
from scenelake.scratch import materialize
from scenelake.sources.feed import explode_page_entries, parse_pages
from scenelake.sources.ledger import Append, Change, Ledger
from scenelake.streaming.sink import LedgerStream

DOWNLOAD_QUEUE = Table.of(
    "download_queue",
    uuid="string",
    decision="string",
    query_day="date",
    title="string",
    ingestion_date="timestamp_ntz",
)


def ingest_feed(
    ledger: Ledger, pages_df: DataFrame, tile_filter: TileFilter = DEFAULT_TILE_FILTER
) -> LedgerStream:
    """Append eligible entries from incoming pages to ``feed_entry``, and quarantine invalid pages."""

    def build_changes(parsed_pages: Batch) -> list[Change]:
        entries_df = filter_eligible_entries(
            explode_page_entries(parsed_pages.rows), tile_filter
        )
        return [
            Append(FEED_ENTRY, entries_df),
            quarantine_pages(ledger, parsed_pages.rows),
        ]

    return LedgerStream(
        "feed_ingest", ledger, parse_and_prune_bodies(pages_df), build_changes
    )


def admit_once(
    ledger: Ledger, pages_df: DataFrame, tile_filter: TileFilter = DEFAULT_TILE_FILTER
) -> LedgerStream:
    """Add new and failed granules to ``download_queue`` and insert the new ones as NOT_STARTED.

    Entries are deduplicated against the queue itself, so the stream is stateless and admits a granule only once, no
    matter how late it reappears. Each task also deduplicates its entries by granule before the shuffle.
    """

    def build_changes(candidates: Batch) -> list[Change]:
        unqueued_df = ledger.unrecorded(candidates, DOWNLOAD_QUEUE)
        admitted_df = materialize(
            admitted(
                with_admission_decision(
                    unqueued_df, ledger.read(GRANULE, near=candidates)
                )
            )
        )
        defaults = {
            field.name: F.lit(field.default)
            for field in GRANULE.fields
            if field.name not in admitted_df.columns
        }
        new_granules_df = admitted_df.where(F.col("decision") == "INSERT").withColumns(
            defaults
        )
        return [Append(DOWNLOAD_QUEUE, admitted_df), Append(GRANULE, new_granules_df)]

    entries_df = filter_eligible_entries(
        explode_page_entries(parse_pages(pages_df)), tile_filter
    )
    return LedgerStream(
        "admit_once", ledger, entries_df, build_changes, reduce=first_offers
    )
