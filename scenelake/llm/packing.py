"""Pack examples into training sequences under multiple capacity constraints.

Each sequence has limits on tokens, segments (attention kernels support a bounded number) and loss tokens (their
logits dominate memory use). This is a vector bin packing problem, solved with the dot-product heuristic of
Panigrahy et al., "Heuristics for Vector Bin Packing" (2011): among the examples that fit the open sequence, add the
one whose demand vector has the largest dot product with the remaining capacity, and repeat until none fits.

Examples are hash-partitioned into pools of a few thousand, which are packed independently. Each pool leaves about one
sequence partially filled, so padding remains a small, constant fraction at any scale.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.llm.frames import map_groups, quoted, stage
from scenelake.llm.tokenization import ID_BYTES
from scenelake.operators.skew import HOT_KEY_ROWS_CONF, find_hot_keys
from scenelake.session import session_settings

POOL_EXAMPLES = 4096


class SequenceLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096


def pack_bins(demands: np.ndarray, capacity: Sequence[int]) -> Iterator[list[int]]:
    """Yield each bin's item indices in placement order. ``demands`` has a row per resource and a column per item.

    Resources are weighted by total demand, so the scarcest has the most influence. Ties are broken by lower demand
    for the first resource, then by input order.
    """
    capacity = np.array(capacity)
    if (demands < 0).any() or (demands > capacity[:, None]).any():
        raise ValueError("an example does not fit an empty sequence; cut it first")
    normalized = demands / capacity[:, None]
    weighted = normalized * normalized.sum(axis=1, keepdims=True) / capacity[:, None]
    # Sort by the first resource so that only the prefix of items that fit in that dimension needs to be scanned.
    order = np.argsort(demands[0], kind="stable")
    demands = demands.take(order, axis=1)
    weighted = weighted.take(order, axis=1)
    unplaced = np.ones(len(order), bool)
    for best in np.argsort(-capacity @ weighted, kind="stable"):
        remaining_capacity = capacity
        bin_items = []
        fits = unplaced
        while fits[best]:
            bin_items.append(order[best])
            remaining_capacity, unplaced[best] = (
                remaining_capacity - demands[:, best],
                False,
            )
            candidates = slice(
                max(1, demands[0].searchsorted(remaining_capacity[0], "right"))
            )
            fits = unplaced[candidates] & (
                demands[:, candidates] <= remaining_capacity[:, None]
            ).all(axis=0)
            best = ((remaining_capacity @ weighted[:, candidates] + 1) * fits).argmax()
        if bin_items:
            yield bin_items


def pack_examples(
    examples: DataFrame,
    key_cols: Sequence[str],
    limits: SequenceLimits = SequenceLimits(),
    loss_tokens_col: str = "length",
    pool_examples: int = POOL_EXAMPLES,
) -> DataFrame:
    """Assign each example a ``sequence_id`` and an ``offset`` in that sequence, overwriting those columns if present.

    ``length`` holds an example's token count. ``loss_tokens_col`` names the column counting its loss tokens: all tokens
    by default, or the response tokens for instruction data. Null counts are 0, and an example over a limit is an error.
    ``key_cols`` identify examples, assign pools and break ties, so the layout does not depend on partitioning.
    Rows with duplicate or null keys are all packed. Offsets leave no gaps. Sequence ids are unique but not consecutive.
    """
    input_df = examples.drop("sequence_id", "offset")
    items = input_df.select(
        F.struct("*").alias("example"),
        F.xxhash64(*map(quoted, key_cols)).alias("key"),
        F.coalesce("length", F.lit(0)).alias("tokens"),
        F.coalesce(quoted(loss_tokens_col), F.lit(0)).alias("loss_tokens"),
        F.monotonically_increasing_id().alias("row"),
    )
    items = stage(items, "examples")
    num_examples = items.count()
    with session_settings(items.sparkSession, {HOT_KEY_ROWS_CONF: str(pool_examples)}):
        with_salt_counts = find_hot_keys(
            items, ["key"], max_rows=num_examples
        ).with_ways(items, ["key"], "ways")
    # Salt hot keys with the row id so that a single key cannot overflow a pool.
    pool_hash = F.xxhash64("key", F.when(F.col("ways") > 1, F.col("row")))
    pooled = with_salt_counts.withColumn(
        "pool", F.pmod(pool_hash, max(1, math.ceil(num_examples / pool_examples)))
    ).drop("row", "ways")
    schema = f"{items.select('example').schema.toDDL()}, sequence_id long, offset long"
    return map_groups(pooled, "pool", partial(_pack_pools, limits), schema).select(
        "example.*", "sequence_id", "offset"
    )


def build_sequences(packed: DataFrame, max_tokens: int, pad_id: int) -> DataFrame:
    """Concatenate packed examples' ``ids`` into one row per sequence: ``sequence_id``, ``segment_lengths`` and ``ids``.

    Token ids are padded to ``max_tokens`` unless the token count is a power of two.
    """
    segment = F.struct("offset", "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(segment)).alias("segments"),
        F.sum("length").alias("tokens"),
    )
    ids = F.aggregate(
        "segments.ids",
        F.lit(b""),
        lambda acc, segment_ids: F.concat(acc, F.coalesce(segment_ids, F.lit(b""))),
    )
    num_bytes = (padded_length(F.col("tokens"), max_tokens) * ID_BYTES).cast("int")
    padded = F.rpad(ids, num_bytes, F.lit(pad_id.to_bytes(ID_BYTES, "little")))
    return sequences.select(
        "sequence_id",
        F.col("segments.length").alias("segment_lengths"),
        padded.alias("ids"),
    )


def padded_length(num_tokens: Column, max_tokens: int) -> Column:
    """Return the padded length of a sequence of ``num_tokens`` tokens."""
    return F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(max_tokens)


def _pack_pools(
    limits: SequenceLimits, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise(bounds):
        items = batch[start:end].sort_by(
            [(name, "ascending") for name in ("key", "tokens", "loss_tokens")]
        )
        lengths, loss_tokens = (
            items[name].to_numpy() for name in ("tokens", "loss_tokens")
        )
        sequence_ids, offsets = np.empty((2, len(items)), np.int64)
        base_id = items["pool"][0].as_py() << 32
        for bin_index, bin_items in enumerate(
            pack_bins(np.stack([lengths, np.ones_like(lengths), loss_tokens]), limits)
        ):
            sequence_ids[bin_items], offsets[bin_items] = (
                base_id + bin_index,
                np.cumsum(lengths[bin_items]) - lengths[bin_items],
            )
        yield pa.record_batch(
            {
                "example": items["example"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )
