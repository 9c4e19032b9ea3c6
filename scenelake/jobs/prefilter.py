"""Persist a Bloom filter of known granules, so later runs can detect new ones without scanning the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scenelake.operators.membership import WORD_COLUMNS, BlockedBloomFilter
from scenelake.schemas import GRANULE, Table
from scenelake.sources.ledger import Ledger, Note, Replace

KNOWN_GRANULES = Table.of(
    "known_granules", block="bigint", **dict.fromkeys(WORD_COLUMNS, "bigint")
)

_BLOCK_COUNT = f"{KNOWN_GRANULES.name}.block_count"


def save_bloom_filter(ledger: Ledger, granules: DataFrame) -> None:
    """Build a Bloom filter from ``granules`` and overwrite the saved one."""
    bloom_filter = BlockedBloomFilter.of(granules, GRANULE.key)
    ledger.commit(
        Replace(KNOWN_GRANULES, bloom_filter.blocks),
        Note(_BLOCK_COUNT, bloom_filter.block_count),
    )


def with_maybe_known(ledger: Ledger, candidates: DataFrame) -> DataFrame:
    """Add ``maybe_known``, which is false only if the row's ``uuid`` is definitely not in the saved Bloom filter."""
    bloom_filter = BlockedBloomFilter(
        ledger.read(KNOWN_GRANULES), ledger.notes[_BLOCK_COUNT]
    )
    return bloom_filter.probe(candidates, GRANULE.key, "maybe_known")
