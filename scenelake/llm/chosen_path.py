"""Candidate generation using the Chosen Path join from Christiani, Pagh and Sivertsen, "Scalable and Robust Set
Similarity Join" (ICDE 2018).

Each run starts with all sets in one bucket. Each step samples 1 / threshold sketch positions on average and splits the
bucket by the token at each sampled position, so a similar pair is expected to collide in at least one child bucket.
After each level of a few steps, buckets are handled in one of three ways:

* small buckets are compared by brute force, using the sketches;
* large, dense buckets of similar sets would never shrink, so all their members go to exact comparison;
* large, sparse buckets are split further.

Runs are repeated until the false negative rate for a pair exactly at the threshold is low enough. The output is a few
links per set that connect the candidates; the pairs within a bucket are never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scenelake.llm.arrays import expand_groups, mix64, extend_ngram_hashes
from scenelake.llm.frames import map_groups, stage
from scenelake.llm.shingles import (
    SKETCH_TYPE,
    SKETCH_VALUES,
    union_components,
    sketch_matrix,
)
from scenelake.operators.joins import Batch
from scenelake.operators.skew import find_hot_keys, salted_join

_STEPS_PER_LEVEL = 3
_SAMPLED_PAIRS = 16


@dataclass(frozen=True)
class PathPlan:
    """Search parameters for finding a pair with similarity ``threshold`` with probability ``recall``.

    A pair is missed if too few of its sketch values match, if it collides in no run after one level, or if it collides
    in no run at the deepest level. The false negative budget is split equally among these three cases.
    """

    threshold: float
    recall: float
    bucket_sets: int

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")

    @cached_property
    def min_agreement(self) -> int:
        """The minimum number of matching sketch values for a candidate pair."""
        return max(
            1,
            int(
                np.searchsorted(
                    np.cumsum(self._agreement_odds), self._allowed_misses, "right"
                )
            ),
        )

    def more_runs(self, depths: Sequence[int], depth: int) -> int:
        """Return the number of additional runs of ``depth`` steps needed, given the ``depths`` of completed runs."""
        miss_probs = self._agreement_odds[self.min_agreement :]
        num_runs = 0
        for completed_depth in depths:
            miss_probs = miss_probs * self._parting_odds(completed_depth)
        while miss_probs.sum() > self._allowed_misses:
            miss_probs = miss_probs * self._parting_odds(depth)
            num_runs = num_runs + 1
        return num_runs

    @property
    def _allowed_misses(self) -> float:
        return (1 - self.recall) / 3

    @cached_property
    def _agreement_odds(self) -> np.ndarray:
        """The binomial distribution of the number of matching sketch values for a pair at the threshold."""
        p, n = self.threshold, SKETCH_VALUES
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def _parting_odds(self, depth: int) -> np.ndarray:
        """Return the probability that a candidate pair shares no bucket after ``depth`` steps, per match count."""
        agreement = np.arange(self.min_agreement, SKETCH_VALUES + 1) / SKETCH_VALUES
        extra_branch_prob, min_branches = math.modf(1 / self.threshold)
        miss_probs = np.zeros(len(agreement))
        for _ in range(depth):
            branch_miss = 1 - agreement * (1 - miss_probs)
            miss_probs = branch_miss**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss
            )
        return miss_probs


def find_candidate_links(sets_df: DataFrame, plan: PathPlan) -> DataFrame:
    """Return links (``node``, ``other``) connecting similar sets. The input has ``node`` and ``sketch`` columns.

    Only pairs from buckets too large for brute force need more than the initial runs, so the additional runs process
    only the sets in those buckets.
    """
    num_runs = plan.more_runs([], _STEPS_PER_LEVEL)
    members, max_size = _build_initial_buckets(sets_df, plan, num_runs)
    levels = list(_iter_levels(members, plan, max_size))
    depths = [len(levels) * _STEPS_PER_LEVEL] * num_runs
    while num_runs := plan.more_runs(depths, max(depths)):
        rerun_df = stage(
            levels[0].onward.select("node", "sketch").distinct(), "crowded-sets"
        )
        members = _split_buckets(
            _with_seed_paths(rerun_df, len(depths), num_runs), plan
        )
        max_size = rerun_df.count()
        new_levels = list(
            _iter_levels(
                members.withColumn("max_size", F.lit(max_size)), plan, max_size
            )
        )
        levels, depths = (
            levels + new_levels,
            depths + [len(new_levels) * _STEPS_PER_LEVEL] * num_runs,
        )

    small_df = reduce(DataFrame.unionByName, (level.small for level in levels))
    small_links = map_groups(
        small_df,
        "path",
        partial(_brute_force, plan.min_agreement),
        "node long, other long",
    )
    dense_links = (
        level.dense_links for level in levels if level.dense_links is not None
    )
    return _sparsify_links(reduce(DataFrame.union, dense_links, small_links))


class _Level(NamedTuple):
    """One level's bucket members (``path``, ``node``, ``sketch``, ``max_size``), split by how they are handled."""

    small: DataFrame
    dense_links: DataFrame | None = None
    onward: DataFrame | None = None


def _build_initial_buckets(
    sets_df: DataFrame, plan: PathPlan, num_runs: int
) -> tuple[DataFrame, int]:
    """Return the members of non-singleton first-level buckets, with bucket size as ``max_size``, and the largest size.

    Most sets appear only in singleton buckets, so bucket sizes are counted without carrying the sketches.
    """
    paths = _split_buckets(
        _with_seed_paths(sets_df, 0, num_runs), plan, carried=["node"]
    )
    sizes = paths.groupBy("path").agg(F.count("*").alias("max_size"))
    buckets, max_size = Batch.measured(
        sizes.where("max_size > 1"), F.coalesce(F.max("max_size"), F.lit(0))
    )
    members = salted_join(
        paths,
        buckets.join_side(),
        ["path"],
        "inner",
        find_hot_keys(paths, ["path"], max_rows=max_size),
    )
    return members.join(sets_df, "node"), max_size


def _iter_levels(members: DataFrame, plan: PathPlan, max_size: int) -> Iterator[_Level]:
    """Split buckets of at most ``max_size`` members, yielding each level until no bucket needs splitting."""
    while max_size > plan.bucket_sets:
        members = stage(members, "bucket-members")
        size_aggs = F.array(
            F.max("size"), F.max(F.when(~F.col("dense"), F.col("size")))
        )
        maybe_large_df = members.where(F.col("max_size") > plan.bucket_sets)
        large, (max_size, max_sparse_size) = Batch.measured(
            _large_buckets(maybe_large_df, plan), size_aggs
        )
        if max_size is None:
            break
        hot_keys = find_hot_keys(members, ["path"], max_rows=max_size)
        is_dense = F.col("dense")
        small_df = salted_join(members, large.join_side(), ["path"], "anti", hot_keys)
        dense_df = salted_join(
            members.drop("sketch"),
            large.where(is_dense).join_side(),
            ["path"],
            "inner",
            hot_keys,
        )
        sparse_df = salted_join(
            members, large.where(~is_dense).join_side(), ["path"], "semi", hot_keys
        )
        yield _Level(small_df, dense_df.select("node", "other"), sparse_df)
        if max_sparse_size is None:
            return
        members = _split_buckets(
            sparse_df.withColumn("paths", F.array("path")), plan
        ).withColumn("max_size", F.lit(max_size))
    yield _Level(members)


def _large_buckets(members: DataFrame, plan: PathPlan) -> DataFrame:
    """Return the buckets too large for brute force, flagged ``dense`` if at least half their sampled pairs match.

    This cutoff excludes buckets of dissimilar sets that only share a passage, which would inflate a cluster.
    """
    row_hash = F.xxhash64("path", "node")
    sample = F.col("drawn")
    sketches = (
        F.min_by("sketch", F.when(F.pmod(row_hash, _SAMPLED_PAIRS + 1) == i, row_hash))
        for i in range(_SAMPLED_PAIRS + 1)
    )
    aggs = [
        F.count("*").alias("size"),
        F.min("node").alias("other"),
        F.array_compact(F.array(*sketches)).alias("drawn"),
    ]
    match_counts = F.transform(
        sample, lambda sketch, i: _count_sketch_matches(sketch, F.get(sample, i + 1))
    )
    is_dense = (
        2 * F.size(F.filter(match_counts, lambda count: count >= plan.min_agreement))
        >= F.size(sample) - 1
    )
    large_df = (
        members.groupBy("path").agg(*aggs).where(F.col("size") > plan.bucket_sets)
    )
    return large_df.select("path", "size", "other", is_dense.alias("dense"))


def _sparsify_links(links: DataFrame) -> DataFrame:
    """Link each node and its other neighbours (one per bucket, mostly duplicates) to its minimum neighbour."""
    min_other, other = F.col("least"), F.col("other")
    with_min = links.withColumn("least", F.min(other).over(Window.partitionBy("node")))
    return with_min.select(
        F.when(other == min_other, F.col("node")).otherwise(other).alias("node"),
        min_other.alias("other"),
    )


def _count_sketch_matches(left: Column, right: Column) -> Column:
    width = SKETCH_TYPE.itemsize
    offsets = F.sequence(F.lit(1), F.lit(SKETCH_VALUES * width), F.lit(width))
    return F.size(
        F.filter(
            offsets,
            lambda pos: F.substring(left, pos, width) == F.substring(right, pos, width),
        )
    )


def _with_seed_paths(sets_df: DataFrame, first_run: int, num_runs: int) -> DataFrame:
    return sets_df.withColumn(
        "paths",
        F.sequence(F.lit(first_run).cast("long"), F.lit(first_run + num_runs - 1)),
    )


def _split_buckets(
    sets_df: DataFrame, plan: PathPlan, carried: Sequence[str] = ("node", "sketch")
) -> DataFrame:
    """Extend each set's ``paths`` by one level, returning one row per new ``path`` with the ``carried`` columns."""
    schema = f"path long, {sets_df.select(*carried).schema.toDDL()}"
    return sets_df.select("node", "sketch", "paths").mapInArrow(
        partial(_extend_paths, plan.threshold, carried), schema
    )


def _extend_paths(
    threshold: float, carried: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extend paths by one level. A path hashes prior choices and seeds the next, so a bucket splits consistently."""
    extra_branch_prob, min_branches = math.modf(1 / threshold)
    for batch in batches:
        sketches = sketch_matrix(batch["sketch"])
        rows = batch["paths"].value_parent_indices().to_numpy()
        paths = batch["paths"].flatten().to_numpy().view(np.uint64)
        for _ in range(_STEPS_PER_LEVEL):
            parent, branch = expand_groups(
                int(min_branches) + (mix64(paths) / 2.0**64 < extra_branch_prob)
            )
            paths = extend_ngram_hashes(paths[parent], branch.view(np.uint64) + 1)
            rows = rows[parent]
            paths = extend_ngram_hashes(
                paths, sketches[rows, (paths % SKETCH_VALUES).view(np.int64)]
            )
        yield batch.select(list(carried)).take(rows).add_column(
            0, "path", pa.array(paths.view(np.int64))
        )


def _brute_force(
    min_agreement: int, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each bucket, vectorized by row offset, skipping pairs that are already connected."""
    sketches = sketch_matrix(batch["sketch"])
    nodes, node_idx = np.unique(batch["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    rows = np.arange(len(batch))
    bucket_ends = np.repeat(bounds[1:], np.diff(bounds))
    for offset in range(1, np.diff(bounds).max()):
        rows = rows[rows + offset < bucket_ends[rows]]
        unlinked = rows[roots[node_idx[rows]] != roots[node_idx[rows + offset]]]
        matched = unlinked[
            np.count_nonzero(sketches[unlinked] == sketches[unlinked + offset], axis=1)
            >= min_agreement
        ]
        union_components(roots, node_idx[matched], node_idx[matched + offset])
    non_root = nodes != nodes[roots]
    yield pa.record_batch({"node": nodes[non_root], "other": nodes[roots][non_root]})
