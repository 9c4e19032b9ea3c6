"""Exact similarity links within candidate clusters of shingle sets, counted and connected without emitting all pairs.

Each cluster is partitioned into blocks of bounded size. Each pair of blocks forms a tile, which is compared in one
task and yields each set's match count and a spanning forest.

Large clusters are mostly near-duplicates of one text, which need no pairwise comparison. Define the cluster's centre as
the c shingles present in the majority of a small sample of members. Two sets missing m1 and m2 of these and having e1
and e2 extra shingles have a Jaccard similarity of at least (c - m1 - m2) / (c + e1 + e2). Any two sets that satisfy
m + t * e < (1 - t) * c / 2 therefore meet the threshold t. These sets form the cluster's core. Links within the core
are counted by aggregation, and core sets are compared only with non-core sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.llm.frames import map_groups, portions, stage
from scenelake.llm.shingles import jaccard_matrix, union_components, shingle_sets
from scenelake.operators.joins import Batch
from scenelake.operators.skew import HotKeys, find_hot_keys, salted_join
from scenelake.operators.windows import with_group_values

_DRAWN_FOR_CENTRE = 9


class ComparisonSettings(NamedTuple):
    """Similarity criteria for a link and limits on the average block size."""

    shingle_words: int
    threshold: float
    block_sets: int
    block_shingles: int


def find_exact_links(
    members: Batch, texts: DataFrame, given: ComparisonSettings
) -> DataFrame:
    """Return rows of ``node``, a connected node ``other``, and ``partners``, a partial count of matching copies.

    ``members`` describes each set by ``node``, cluster ``root``, ``shingles``, ``copies`` and ``document``, the join
    key for looking up its ``text`` in ``texts``. Few non-member texts are shuffled.
    """
    sets_df = (
        members.join_to(texts, ["document"]).drop("document").dropDuplicates(["node"])
    )
    sizes = (
        members.rows.groupBy("root").count().where(F.col("count") > given.block_sets)
    )
    large_clusters, max_size = Batch.measured(sizes, F.max("count"))
    if max_size is None:
        return _compare_blocks(
            _with_cluster_totals(
                sets_df.withColumn("in_core", F.lit(False)), given, HotKeys()
            ),
            given,
        )

    hot = find_hot_keys(members.rows, ["root"], max_rows=max_size)
    sets_df = stage(
        _with_cluster_totals(
            _with_core_flag(stage(sets_df, "candidates"), large_clusters, given, hot),
            given,
            hot,
        ),
        "clusters",
    )
    partners = (F.col("core_copies") - F.col("copies")).alias("partners")
    core_links = sets_df.where("in_core").select(
        "node", F.col("core_node").alias("other"), partners
    )
    return _compare_blocks(sets_df, given).unionByName(core_links)


def _with_core_flag(
    sets_df: DataFrame, large_clusters: Batch, given: ComparisonSettings, hot: HotKeys
) -> DataFrame:
    """Add an ``in_core`` flag for sets in the core of a large cluster. Sampling affects performance only."""
    members = salted_join(
        sets_df.select("root", "node", "text"),
        large_clusters.join_side(),
        ["root"],
        "inner",
        hot,
    )
    sampled_df = members.where(F.pmod(F.xxhash64("node"), "count") < _DRAWN_FOR_CENTRE)
    samples = stage(
        sampled_df.groupBy("root").agg(F.collect_list("text").alias("texts")), "samples"
    )
    centre_udf = F.arrow_udf(lambda texts: _compute_centres(given, texts), "binary")
    centres = Batch.of(samples.select("root", centre_udf("texts").alias("centre")))

    joined_df = salted_join(sets_df, centres.join_side(), ["root"], hot=hot)
    in_core_udf = F.arrow_udf(
        lambda text, centre: _in_core(given, text, centre), "boolean"
    )
    text = F.when(F.isnotnull("centre"), F.col("text"))
    flagged_df = joined_df.withColumn("in_core", in_core_udf(text, "centre")).drop(
        "centre"
    )
    return stage(flagged_df, "cores") if hot else flagged_df


def _with_cluster_totals(
    sets_df: DataFrame, given: ComparisonSettings, hot: HotKeys
) -> DataFrame:
    """Add per-cluster aggregates: core and non-core block counts, and the core's total copies and minimum node."""
    block_fraction = F.greatest(
        F.lit(1 / given.block_sets), F.col("shingles") / given.block_shingles
    )
    # Decimal sums are order-independent, so a retried task produces the same blocks.
    in_core = F.col("in_core")
    blocks_needed = block_fraction.cast("decimal(18, 9)")
    aggs = {
        "outer_blocks": F.sum(F.when(~in_core, blocks_needed).otherwise(0)),
        "core_blocks": F.sum(F.when(in_core, blocks_needed).otherwise(0)),
        "core_copies": F.sum(F.when(in_core, F.col("copies"))),
        "core_node": F.min(F.when(in_core, F.col("node"))),
    }
    return with_group_values(sets_df, ["root"], aggs, hot)


def _compare_blocks(sets_df: DataFrame, given: ComparisonSettings) -> DataFrame:
    """Return the links from all block pairs except core-to-core pairs. Non-core (outer) blocks are numbered first."""

    def when_in_core(core_value: Column, outer_value: Column) -> Column:
        return F.when(F.col("in_core"), core_value).otherwise(outer_value)

    n_outer = F.ceil("outer_blocks").cast("long")
    n_core = F.ceil("core_blocks").cast("long")
    node_hash = F.xxhash64("node")
    block = F.col("block")
    other_block = F.col("facing")
    blocks = sets_df.where(n_outer > 0).withColumn(
        "block",
        when_in_core(n_outer + F.pmod(node_hash, n_core), F.pmod(node_hash, n_outer)),
    )
    tiles = blocks.withColumn(
        "facing",
        F.explode(F.sequence(F.lit(0), when_in_core(n_outer, n_outer + n_core) - 1)),
    ).select(
        F.xxhash64(
            "root", F.least(block, other_block), F.greatest(block, other_block)
        ).alias("tile"),
        (block <= other_block).alias("is_left"),
        (block >= other_block).alias("is_right"),
        "node",
        "copies",
        "text",
    )
    node_type = sets_df.schema["node"].dataType.simpleString()
    schema = f"node {node_type}, other {node_type}, partners long"
    return map_groups(tiles, "tile", partial(_compare_tiles, given), schema)


def _iter_shingle_sets(
    texts: pa.Array, given: ComparisonSettings
) -> Iterator[np.ndarray]:
    return (
        shingles
        for chunk in portions(texts)
        for shingles in shingle_sets(texts[chunk], given.shingle_words)
    )


def _compute_centres(given: ComparisonSettings, samples: pa.Array) -> pa.Array:
    def compute_centre(texts: pa.Array) -> bytes:
        shingles, doc_freqs = np.unique(
            np.concatenate([*_iter_shingle_sets(texts, given)]), return_counts=True
        )
        return shingles[2 * doc_freqs > len(texts)].tobytes()

    return pa.array((compute_centre(sample.values) for sample in samples), pa.binary())


def _in_core(given: ComparisonSettings, texts: pa.Array, centres: pa.Array) -> pa.Array:
    def is_near_centre(shingles: np.ndarray, centre: np.ndarray) -> bool:
        overlap = len(np.intersect1d(shingles, centre, assume_unique=True))
        distance = len(centre) - overlap + given.threshold * (len(shingles) - overlap)
        return distance < (1 - given.threshold) * len(centre) / 2

    mask = np.zeros(len(texts), bool)
    unpacked = (
        np.frombuffer(centre.as_py(), np.uint64) for centre in centres.drop_null()
    )
    mask[np.flatnonzero(centres.is_valid())] = list(
        map(is_near_centre, _iter_shingle_sets(texts.drop_null(), given), unpacked)
    )
    return pa.array(mask)


def _compare_tiles(
    given: ComparisonSettings, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compute the links and match counts in each tile. In a diagonal tile, every set is on both sides."""
    copies, is_left, is_right = (
        np.asarray(batch[name]) for name in ("copies", "is_left", "is_right")
    )
    set_iter = _iter_shingle_sets(batch["text"], given)
    roots = np.arange(len(batch))
    partners = np.zeros(len(batch), np.int64)
    for start, end in pairwise(bounds.tolist()):
        sets = [next(set_iter) for _ in range(start, end)]
        left = np.flatnonzero(is_left[start:end])
        right = np.flatnonzero(is_right[start:end])
        is_similar = jaccard_matrix(sets, left, right) >= given.threshold
        src, dst = np.nonzero(
            np.triu(is_similar, 1) if is_left[start] and is_right[start] else is_similar
        )
        src = left[src]
        dst = right[dst]
        local_roots = np.arange(end - start)
        union_components(local_roots, src, dst)
        roots[start:end] = start + local_roots
        np.add.at(
            partners,
            start + np.concatenate([src, dst]),
            copies[start + np.concatenate([dst, src])],
        )
    links = pa.record_batch(
        {
            "node": batch["node"],
            "other": batch["node"].take(roots),
            "partners": partners,
        }
    )
    yield links.filter(partners > 0)
