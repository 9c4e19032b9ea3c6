"""Benchmark decontamination: detect documents containing benchmark text to keep test data out of the training set.

Texts are tokenized into words: A-Z are lowercased, and a word is a run of ASCII letters, digits and non-ASCII
characters. Each n-gram of ``window`` words in a benchmark item is a pattern; a shorter item is a single pattern.
Wu-Manber search runs within each partition of the documents, so the corpus is not shuffled.

The benchmark is split into shards of about ``shard_bytes``. Each shard is indexed and sent to the executors separately,
and requires one scan of the corpus. An index is about twenty times the size of its shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.llm.arrays import (
    Spans,
    TextBlock,
    sizes_to_offsets,
    build_byte_class_table,
    covered_positions,
    expand_groups,
    list_array,
    group_indices,
    struct_array,
)
from scenelake.llm.frames import (
    document_key,
    temp_column_name,
    stage,
    make_text_udf,
    sanitized_text,
)
from scenelake.llm.wu_manber import WuManber

WINDOW = 10
SHARD_BYTES = 8 << 20

_WORD_BYTES = build_byte_class_table(rb"[0-9a-z\x80-\xFF]")
_LISTS = ("hit_words", "item_ids")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for each row of ``docs``.

    ``benchmark`` has ``item_id`` and ``text`` columns. ``hit_words`` holds the sorted, zero-based positions of words
    covered by any match, and ``item_ids`` holds the distinct ids of the matched items as sorted strings. Null and empty
    texts in either input have no words. Items with a null id contribute to ``hit_words`` but not ``item_ids``.
    Duplicate items count once, and an empty benchmark produces no hits.
    """
    hits_col = temp_column_name()
    return _with_hits(
        docs.select("doc_id", "text"), benchmark, window, shard_bytes, hits_col
    ).select(
        "doc_id",
        f"{hits_col}.n_words",
        *(F.sort_array(f"{hits_col}.{field}").alias(field) for field in _LISTS),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` that match no pattern. Null texts, empty texts and duplicate rows are preserved."""
    hits_col = temp_column_name()
    annotated_df = _with_hits(docs, benchmark, window, shard_bytes, hits_col)
    return annotated_df.where(F.size(f"{hits_col}.hit_words") == 0).drop(hits_col)


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, shard_bytes: int, hits_col: str
) -> DataFrame:
    """Add the first shard's hits as ``hits_col``, then join and merge the sparse hits from the remaining shards."""
    if window < 1:
        raise ValueError("a window has at least one word")
    hit_exprs = _iter_shard_hits(benchmark, window, shard_bytes)
    annotated_df = docs.withColumn(hits_col, next(hit_exprs))
    key_col = temp_column_name()
    extra_col = temp_column_name()
    scans = (
        docs.select(document_key().alias(key_col), expr.alias(extra_col))
        for expr in hit_exprs
    )
    shard_hits = [
        stage(scan.where(F.size(f"{extra_col}.hit_words") > 0), "benchmark-hits")
        for scan in scans
    ]
    if not shard_hits:
        return annotated_df
    hits_agg = F.struct(
        *(
            F.flatten(F.collect_set(f"{extra_col}.{field}")).alias(field)
            for field in _LISTS
        )
    )
    extra_hits_df = (
        reduce(DataFrame.union, shard_hits)
        .groupBy(key_col)
        .agg(hits_agg.alias(extra_col))
    )
    merged = F.struct(
        f"{hits_col}.n_words",
        *(
            F.array_union(f"{hits_col}.{field}", f"{extra_col}.{field}").alias(field)
            for field in _LISTS
        ),
    )
    joined_df = annotated_df.join(
        extra_hits_df, document_key() == F.col(key_col), "left"
    )
    return joined_df.withColumn(
        hits_col, F.when(F.isnull(extra_col), F.col(hits_col)).otherwise(merged)
    ).drop(key_col, extra_col)


def _iter_shard_hits(
    benchmark: DataFrame, window: int, shard_bytes: int
) -> Iterator[Column]:
    """Yield one column expression per shard that searches ``text`` for the shard's patterns."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitized_text().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / shard_bytes)
    for shard in range(num_shards):
        index = _ShardIndex(
            items.where(
                F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard
            ).toArrow(),
            window,
        )
        search_udf = make_text_udf(
            "wu_manber",
            index.search,
            "n_words long, hit_words array<int>, item_ids array<string>",
        )
        # Marked nondeterministic only so Spark does not inline the UDF into a downstream filter and evaluate it twice.
        yield search_udf.asNondeterministic()(sanitized_text())


def _words(texts: pa.Array) -> Spans:
    return TextBlock.of(pc.ascii_lower(texts)).words(_WORD_BYTES)


class _PatternGroup:
    """Distinct patterns of the same length, each mapped to the benchmark items that contain it."""

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        patterns, pattern_idx = np.unique(windows, axis=0, return_inverse=True)
        self.matcher = WuManber(patterns)
        pattern_idx, self._items = _distinct_pairs(
            pattern_idx[items >= 0], items[items >= 0]
        )
        self._bounds = sizes_to_offsets(
            np.bincount(pattern_idx, minlength=len(patterns))
        ).astype(np.int32)

    def quoted_items(
        self, rows: np.ndarray, patterns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map (document, pattern) pairs to distinct (document, item) pairs."""
        rows, patterns = _distinct_pairs(rows, patterns)
        pair_idx, offsets = expand_groups(
            self._bounds[patterns + 1] - self._bounds[patterns]
        )
        return _distinct_pairs(
            rows[pair_idx], self._items[self._bounds[patterns[pair_idx]] + offsets]
        )


class _ShardIndex:
    """Index of dictionary-encoded items. Tables are built per pattern length so short items do not slow the rest."""

    def __init__(self, items: pa.Table, window: int):
        words = _words(items["text"].combine_chunks())
        encoded_words = pc.dictionary_encode(words.values())
        encoded_ids = pc.dictionary_encode(items["item_id"].combine_chunks())
        self._vocabulary = encoded_words.dictionary
        self._item_ids = encoded_ids.dictionary
        token_ids = encoded_words.indices.to_numpy()
        item_codes = encoded_ids.indices.fill_null(-1).to_numpy()
        item_starts = sizes_to_offsets(words.sizes)
        lengths = np.minimum(words.sizes, window)
        self._patterns = []
        for length in np.unique(lengths[lengths > 0]):
            item_idx, offsets = expand_groups(
                np.where(lengths == length, words.sizes - length + 1, 0)
            )
            windows = np.lib.stride_tricks.sliding_window_view(token_ids, length)[
                item_starts[item_idx] + offsets
            ]
            self._patterns.append(_PatternGroup(windows, item_codes[item_idx]))

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched word positions and matched item ids for each text."""
        words = _words(texts)
        token_ids = (
            pc.index_in(words.values(), self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        row_idx = group_indices(words.sizes)
        is_hit = np.zeros(len(token_ids), bool)
        item_matches = [np.empty((2, 0), np.int32)]
        for group in self._patterns:
            starts, pattern_idx = group.matcher.search(token_ids)
            in_same_text = row_idx[starts] == row_idx[starts + group.matcher.length - 1]
            starts = starts[in_same_text]
            pattern_idx = pattern_idx[in_same_text]
            is_hit[covered_positions(starts, group.matcher.length)] = True
            item_matches.append(
                np.stack(group.quoted_items(row_idx[starts], pattern_idx))
            )
        hits, (rows, items) = np.flatnonzero(is_hit), _distinct_pairs(
            *np.hstack(item_matches)
        )
        positions = (hits - sizes_to_offsets(words.sizes)[row_idx[hits]]).astype(
            np.int32
        )
        return struct_array(
            n_words=words.sizes,
            hit_words=list_array(
                np.bincount(row_idx[hits], minlength=len(texts)), positions
            ),
            item_ids=list_array(
                np.bincount(rows, minlength=len(texts)), self._item_ids.take(items)
            ),
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate pairs of non-negative 32-bit integers."""
    pairs = np.unique(left.astype(np.int64) << 32 | right)
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)
