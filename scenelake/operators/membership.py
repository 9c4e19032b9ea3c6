"""Approximate set membership using a blocked Bloom filter stored as a DataFrame.

Each key sets eight bits in one 256-bit block (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters").
Each block is a row, so the filter is built with an aggregation, probed with a join and never has to fit on one
machine. At 16 keys per block it uses 2.5 bytes per key and has a false positive rate below 0.2%.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.functions.predicates import all_of

WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")

_KEYS_PER_BLOCK = 16


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of ``block_count`` blocks. ``blocks`` has one row (``block``, ``WORD_COLUMNS``) per non-empty block."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], block_count: int | None = None
    ) -> BlockedBloomFilter:
        """Build a filter from the key columns of ``rows``, sized from the row count by default."""
        block_count = block_count or required_block_count(rows.count())
        by_block = rows.groupBy(_block(keys, block_count).alias("block"))
        return cls(
            by_block.agg(
                *(F.bit_or(mask).alias(word) for word, mask in _bit_masks(keys).items())
            ),
            block_count,
        )

    def probe(
        self, rows: DataFrame, keys: Sequence[str], output_column: str
    ) -> DataFrame:
        """Add a boolean ``output_column``: true if the row's key may be in the set, false if it is definitely absent."""
        joined = rows.join(
            self.blocks, _block(keys, self.block_count) == F.col("block"), "left"
        )
        all_bits_set = all_of(
            F.col(word).bitwiseAND(mask).eqNullSafe(mask)
            for word, mask in _bit_masks(keys).items()
        )
        return joined.select(*rows.columns, all_bits_set.alias(output_column))


def required_block_count(key_count: int) -> int:
    """Return the number of blocks needed for ``key_count`` keys."""
    return key_count // _KEYS_PER_BLOCK + 1


def _block(keys: Sequence[str], block_count: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(block_count))


def _bit_masks(keys: Sequence[str]) -> dict[str, Column]:
    """Build a mask of two bits for each word in the block. Each bit position comes from six bits of a second hash."""
    bit_hash = F.xxhash64(F.lit("bits"), *keys)

    def bit_mask(index: int) -> Column:
        position = F.shiftrightunsigned(bit_hash, 6 * index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)

    return {
        word: bit_mask(2 * index).bitwiseOR(bit_mask(2 * index + 1))
        for index, word in enumerate(WORD_COLUMNS)
    }
