"""Exact substring deduplication: find and remove all repeats of at least ``min_length`` bytes using suffix arrays.

A suffix array of the whole corpus would be too large, so only the sections that can contain a repeat are built:

1. Texts are split into overlapping passages around minimizers. Identical windows of ``min_length`` bytes have the same
   minimizer, so its hash is the section key that groups their suffixes together.
2. Minimizers are counted without their text. A passage with a unique minimizer has no repeats and is filtered out.
3. The remaining passages are shuffled by section, with identical ones collapsed into one row. A task sorts each
   section's suffixes and scans the longest common prefix (LCP) intervals for maximal repeats, comparing actual bytes.
4. A section with more than ``section_passages`` distinct passages, e.g. due to a common line, is split recursively on
   longer substrings of its windows. In the worst case these are full windows, leaving one passage per section.

Passages are shorter than twice ``min_length``, so a longer repeat is found as a chain of overlapping repeats, which
``find_repeat_groups`` merges. For the same reason, all repeats in a passage overlap, so removal needs only one byte
range per passage, regardless of how many texts share parts of it. Texts are treated as UTF-8 bytes, nulls are treated
as empty, and repeats never cross document boundaries.

Repeats with a minimum word count, regardless of byte length, are found by the same search over 64-bit word hashes.
Byte-level and word-level searches share steps 1 and 2, so the same reads and shuffles serve both.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scenelake.llm.arrays import (
    TextBlock,
    binary_array,
    sizes_to_offsets,
    list_array,
    struct_array,
)
from scenelake.llm.frames import document_key, map_groups, portions, stage
from scenelake.llm.minimizers import Passages, find_passages, find_word_passages
from scenelake.llm.suffix_array import find_aligned_repeats
from scenelake.operators.joins import Batch
from scenelake.operators.skew import find_hot_keys, salted_join
from scenelake.operators.windows import with_group_values

MIN_LENGTH = 400
SECTION_PASSAGES = 512

_MAX_MIN_LENGTH = 1 << 20
_BANDS = 8
_HASH_BYTES = 8
_RUNS = "array<struct<start: int, end: int>>"


class _RepeatSearch(NamedTuple):
    min_length: int
    section_passages: int
    nested: bool
    by_words: bool = False

    @property
    def fields(self) -> dict[str, str]:
        """Schema of a repeat. Unless ``nested``, a passage's repeats are merged into one, with no ``group_id``."""
        return {"offset": "int", "length": "int"} | (
            {"group_id": "long"} if self.nested else {}
        )

    def cut(self, block: TextBlock) -> tuple[pa.Array, Passages]:
        """Return each text's search input (raw bytes or word hashes) and its passages, with offsets in bytes."""
        if not self.by_words:
            return binary_array(block.data, block.bounds), find_passages(
                block, self.min_length
            )
        words = block.words()
        hashes = words.hashes()
        rows, starts, ends, keys, anchors = find_word_passages(
            hashes, words.sizes, self.min_length // _HASH_BYTES
        )
        passages = Passages(
            rows, starts * _HASH_BYTES, ends * _HASH_BYTES, keys, anchors * _HASH_BYTES
        )
        return (
            binary_array(
                hashes.view(np.uint8), sizes_to_offsets(words.sizes) * _HASH_BYTES
            ),
            passages,
        )


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    section_passages: int = SECTION_PASSAGES,
) -> DataFrame:
    """Return every occurrence of every maximal repeat: ``group_id``, ``length``, ``doc_id`` and ``start``, in bytes.

    Occurrences may overlap or share a document, and duplicate rows each have their own. A repeat is reported in full,
    at any length, unless a long substring of it also occurs elsewhere. That substring then forms a group with all its
    occurrences, and the parts on either side of it form their own groups.
    """
    occurrences = stage(
        _find_occurrences(
            docs, _RepeatSearch(min_length, section_passages, nested=True)
        ),
        "occurrences",
    )
    hot_keys = find_hot_keys(occurrences, ["group_id"], max_rows=occurrences.count())
    with_first_occurrence = with_group_values(
        occurrences,
        ["group_id"],
        {"first": F.min(F.struct("document", "start"))},
        hot_keys,
    )
    position_hash = F.xxhash64("document", F.col("start") - F.col("first.start")).cast(
        "decimal(28, 0)"
    )
    groups = with_first_occurrence.groupBy("group_id", "length", "first").agg(
        F.struct(F.count("*"), F.sum(position_hash)).alias("layout")
    )
    merged = salted_join(
        occurrences.drop("length"),
        _merge_repeat_chains(groups.select("*", "first.*")),
        ["group_id"],
        "inner",
        hot_keys,
    )
    return merged.select("group_id", "length", "document.doc_id", "start")


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    section_passages: int = SECTION_PASSAGES,
    min_words: int | None = None,
) -> DataFrame:
    """Remove repeats and return ``doc_id``, ``n_bytes``, the ``removed`` byte ranges and the ``kept`` bytes per row.

    Every occurrence is removed, including the first. Repeats are detected in the input only, not in the remaining text.
    ``removed`` lists the merged ranges in order, each with a ``start`` and an exclusive ``end``. A range can split a
    character, so ``kept`` is binary. Texts shorter than ``min_length`` are unchanged; duplicate rows count as repeats.

    A passage of many short words can be too small to remove. Setting ``min_words`` runs a second search that adds
    ``repeated_words``: the merged, zero-based word ranges covered by any ``min_words`` consecutive words that also
    occur elsewhere. Words are split on any run of ASCII whitespace. This search does not remove any additional text.
    """
    if min_words is not None and not 1 <= min_words <= _MAX_MIN_LENGTH // _HASH_BYTES:
        raise ValueError(
            f"min_words must lie between 1 and {_MAX_MIN_LENGTH // _HASH_BYTES}"
        )
    searches = {"ranges": _RepeatSearch(min_length, section_passages, nested=False)}
    result_col = F.arrow_udf(
        _remove_ranges, f"n_bytes long, removed {_RUNS}, kept binary"
    )("text", "ranges")
    if min_words is not None:
        searches["hash_ranges"] = _RepeatSearch(
            min_words * _HASH_BYTES, section_passages, nested=False, by_words=True
        )
        result_col = result_col.withField(
            "repeated_words", F.arrow_udf(_to_word_ranges, _RUNS)("hash_ranges")
        )
    joined = _keyed_bytes(docs)
    byte_range = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    for name, occurrences in zip(
        searches, _run_searches(docs, list(searches.values()))
    ):
        ranges = occurrences.groupBy("document").agg(
            F.sort_array(F.collect_set(byte_range)).alias(name)
        )
        joined = joined.join(ranges, "document", "left")
    return joined.select("document.doc_id", result_col.alias("cut")).select(
        "doc_id", "cut.*"
    )


def _merge_repeat_chains(groups: DataFrame) -> DataFrame:
    """Merge overlapping repeats with the same occurrence layout; return the first ``group_id`` and total ``length``."""
    start = F.col("start")
    end = F.col("start") + F.col("length")
    window = Window.partitionBy("document", "layout").orderBy(start, end)
    is_gap = start > F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_chain_ids = groups.withColumn("is_gap", is_gap).withColumn(
        "chain", F.count_if("is_gap").over(window)
    )
    agg_exprs = [
        F.min_by("group_id", F.struct(start, end)).alias("group_id"),
        (F.max(end) - F.min(start)).alias("length"),
    ]
    return (
        with_chain_ids.groupBy("document", "layout", "chain")
        .agg(*agg_exprs)
        .select("group_id", "length")
    )


def _keyed_bytes(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select(document_key().alias("document"), text.alias("text"))


def _find_occurrences(docs: DataFrame, search: _RepeatSearch) -> DataFrame:
    """Return ``document``, ``start`` and ``length`` per repeat occurrence, plus ``group_id`` in a ``nested`` search."""
    return _run_searches(docs, [search])[0]


def _run_searches(
    docs: DataFrame, searches: Sequence[_RepeatSearch]
) -> list[DataFrame]:
    """Run all searches on a shared passage table and return a DataFrame of occurrences for each."""
    if not all(1 <= search.min_length <= _MAX_MIN_LENGTH for search in searches):
        raise ValueError(f"min_length must lie between 1 and {_MAX_MIN_LENGTH}")
    passages = _stage_passages(_shared_passages(_keyed_bytes(docs), searches))

    def run_search(search_id: int, search: _RepeatSearch) -> DataFrame:
        search_passages = passages.where(F.col("search") == search_id).drop("search")
        exploded = _with_repeats(search_passages, search, search.min_length).withColumn(
            "start", F.explode("starts")
        )
        occurrences = exploded.select("document", "start", F.inline("repeats"))
        return occurrences.withColumn("start", F.col("start") + F.col("offset")).drop(
            "offset"
        )

    return [run_search(search_id, search) for search_id, search in enumerate(searches)]


def _shared_passages(texts: DataFrame, searches: Sequence[_RepeatSearch]) -> DataFrame:
    """Return each document's distinct passages whose minimizer is not unique in the corpus, with their ``starts``."""
    key_type = texts.schema["document"].dataType.simpleString()
    minimizers = texts.mapInArrow(
        partial(_list_minimizers, searches), f"document {key_type}, section long"
    )
    # Join back only the unique minimizers: each has a single location, which avoids a skewed join on frequent ones.
    doc_key_aggs = [F.first(name).alias(name) for name in ("doc_id", "text_hash")]
    minimizer_counts = (
        minimizers.select("document.*", "section")
        .groupBy("section")
        .agg(F.count("*").alias("n"), *doc_key_aggs)
    )
    by_document = minimizer_counts.where("n = 1").groupBy(
        F.struct("doc_id", "text_hash").alias("document")
    )
    unique_sections = by_document.agg(
        F.collect_list("section").alias("unique_sections")
    )
    schema = f"document {key_type}, search int, starts array<int>, section long, anchor int, passage binary"
    return texts.join(unique_sections, "document", "left").mapInArrow(
        partial(_extract_passages, searches), schema
    )


def _stage_passages(passages: DataFrame) -> DataFrame:
    """Stage the passages with a ``digest`` of their ``section``, ``anchor`` and bytes."""
    digest_input = F.concat(
        F.format_string("%d %d ", "section", "anchor").cast("binary"), "passage"
    )
    return stage(
        passages.withColumn(
            "digest", F.substring(F.unhex(F.sha2(digest_input, 256)), 1, 16)
        ),
        "passages",
    )


def _with_repeats(
    passages: DataFrame, search: _RepeatSearch, band_size: int
) -> DataFrame:
    """Replace ``section``, ``anchor`` and ``passage`` with the staged passage's ``repeats``, dropping rows with none.

    ``band_size`` is the maximum number of windows in a passage.
    """
    max_rows = passages.count()
    section_sizes = passages.groupBy("section").agg(
        F.count_distinct("digest").alias("size")
    )
    oversized_sections = Batch.of(
        section_sizes.where(
            (F.col("size") > search.section_passages) & F.lit(band_size > 1)
        ).select("section")
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy("section", "digest", "anchor", "passage").agg(
            F.sum(F.size("starts")).alias("copies")
        )

    if oversized_sections.max_rows:
        hot_keys = find_hot_keys(passages, ["section"], max_rows=max_rows)
        regular_df, oversized_df = (
            salted_join(
                passages, oversized_sections.join_side(), ["section"], how, hot_keys
            )
            for how in ("anti", "semi")
        )
        repeats = _scan(deduplicate(regular_df), search).unionByName(
            _find_repeats_by_band(
                deduplicate(oversized_df), search, math.ceil(band_size / _BANDS)
            )
        )
    else:
        repeats = _scan(deduplicate(passages), search)
    locations = passages.drop("section", "anchor", "passage")
    hot_keys = find_hot_keys(locations, ["digest"], max_rows=max_rows)
    return salted_join(
        locations, stage(repeats, "repeats"), ["digest"], "inner", hot_keys
    ).drop("digest")


def _scan(passages: DataFrame, search: _RepeatSearch) -> DataFrame:
    """Find the ``repeats`` for each ``digest`` by building a suffix array per bounded-size section."""
    fields_ddl = ", ".join(
        f"{name}: {data_type}" for name, data_type in search.fields.items()
    )
    scan_fn = partial(
        _list_repeats if search.nested else _merge_repeats, search.min_length
    )
    return map_groups(
        passages,
        "section",
        scan_fn,
        f"digest binary, repeats array<struct<{fields_ddl}>>",
    )


def _find_repeats_by_band(
    passages: DataFrame, search: _RepeatSearch, band_size: int
) -> DataFrame:
    """Find the ``repeats`` for each ``digest`` by splitting its passage into bands of at most ``band_size`` windows.

    Windows are banded by how far they start before the anchor. All windows in a band share a substring that is only
    ``band_size - 1`` bytes shorter than a window, and this substring determines their new section key.
    """
    anchor = F.col("anchor")
    window_size = search.min_length
    band_start = F.col("nearest")
    min_distance = anchor + window_size - F.octet_length("passage")
    banded = passages.withColumn(
        "nearest",
        F.explode(
            F.sequence(
                min_distance - min_distance % band_size, anchor, F.lit(band_size)
            )
        ),
    )
    band_min = F.greatest(min_distance, band_start)
    band_max = F.least(anchor, band_start + band_size - 1)
    subpassages = banded.select(
        F.col("digest").alias("whole"),
        F.array_repeat(
            anchor - band_max, F.least("copies", F.lit(2)).cast("int")
        ).alias("starts"),
        F.xxhash64(
            F.substring(
                "passage", anchor - band_start + 1, window_size - band_size + 1
            ),
            band_start,
        ).alias("section"),
        band_max.alias("anchor"),
        F.substring(
            "passage", anchor - band_max + 1, window_size + band_max - band_min
        ).alias("passage"),
    )
    shifted = F.transform(
        "repeats",
        lambda repeat: repeat.withField(
            "offset", repeat["offset"] + F.col("starts")[0]
        ),
    )
    by_passage = _with_repeats(_stage_passages(subpassages), search, band_size).groupBy(
        F.col("whole").alias("digest")
    )
    if search.nested:
        return by_passage.agg(F.flatten(F.collect_list(shifted)).alias("repeats"))
    start = F.min(shifted[0]["offset"])
    end = F.max(shifted[0]["offset"] + shifted[0]["length"])
    return by_passage.agg(
        F.array(F.struct(start.alias("offset"), (end - start).alias("length"))).alias(
            "repeats"
        )
    )


def _iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[chunk] for batch in batches for chunk in portions(batch["text"]))


def _list_minimizers(
    searches: Sequence[_RepeatSearch], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _iter_text_chunks(batches):
        block = TextBlock.of(batch["text"])
        for search in searches:
            _, passages = search.cut(block)
            yield pa.record_batch(
                {
                    "document": batch["document"].take(passages.rows),
                    "section": passages.keys,
                }
            )


def _extract_passages(
    searches: Sequence[_RepeatSearch], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate passages, deduplicated per document because periodic text produces one for every period."""
    for batch in _iter_text_chunks(batches):
        block = TextBlock.of(batch["text"])
        unique_sections = batch["unique_sections"].flatten().to_numpy()
        starts_by_passage = defaultdict(list)
        for search_id, search in enumerate(searches):
            search_input, candidates = search.cut(block)
            texts, is_shared = search_input.to_pylist(), ~np.isin(
                candidates.keys, unique_sections
            )
            for row, start, end, section, anchor in zip(
                *(column[is_shared].tolist() for column in candidates)
            ):
                starts_by_passage[
                    row, search_id, section, anchor, texts[row][start:end]
                ].append(start)
        if starts_by_passage:
            rows, search_ids, sections, anchors, passages = zip(*starts_by_passage)
            yield pa.record_batch(
                {
                    "document": batch["document"].take(list(rows)),
                    "search": pa.array(search_ids, pa.int32()),
                    "starts": pa.array(
                        starts_by_passage.values(), pa.list_(pa.int32())
                    ),
                    "section": pa.array(sections, pa.int64()),
                    "anchor": pa.array(anchors, pa.int32()),
                    "passage": pa.array(passages, pa.binary()),
                }
            )


def _scan_sections(
    min_length: int, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[bytes, set[tuple[int, int]]]]:
    """Yield the bytes of each section's maximal repeats, with the row and offset of every occurrence."""
    passages, anchors, copies = (
        batch[name].to_pylist() for name in ("passage", "anchor", "copies")
    )
    for section_start, section_end in pairwise(bounds.tolist()):
        # Two entries are enough to represent any number of copies of a passage.
        rows = [
            row
            for row in range(section_start, section_end)
            for _ in range(min(copies[row], 2))
        ]
        texts = [passages[row] for row in rows]
        for length, occurrences in find_aligned_repeats(
            texts, [anchors[row] for row in rows], min_length
        ):
            index, offset = occurrences[0]
            yield texts[index][offset : offset + length], {
                (rows[index], offset) for index, offset in occurrences
            }


def _list_repeats(
    min_length: int, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield all repeats in each passage, omitting passages with none."""
    records = []
    for substring, occurrences in _scan_sections(min_length, batch, bounds):
        group_id = xxhash.xxh3_64_intdigest(substring) - (1 << 63)
        records += [
            (row, offset, len(substring), group_id) for row, offset in occurrences
        ]
    if records:
        rows, offsets, lengths, group_ids = np.array(sorted(records)).T
        repeats = struct_array(
            offset=offsets.astype(np.int32),
            length=lengths.astype(np.int32),
            group_id=group_ids,
        )
        rows, counts = np.unique(rows, return_counts=True)
        yield pa.record_batch(
            {
                "digest": batch["digest"].take(rows),
                "repeats": list_array(counts, repeats),
            }
        )


def _merge_repeats(
    min_length: int, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Merge each passage's repeats into a single range, omitting passages with none."""
    range_by_row = {}
    for substring, occurrences in _scan_sections(min_length, batch, bounds):
        for row, offset in occurrences:
            start, end = range_by_row.get(row, (offset, offset))
            range_by_row[row] = min(start, offset), max(end, offset + len(substring))
    if range_by_row:
        starts, ends = (
            np.array(column, np.int32) for column in zip(*range_by_row.values())
        )
        repeats = list_array(
            np.ones(len(range_by_row), np.int64),
            struct_array(offset=starts, length=ends - starts),
        )
        yield pa.record_batch(
            {"digest": batch["digest"].take(list(range_by_row)), "repeats": repeats}
        )


def _merge_ranges(ranges: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each text's sorted ranges where overlapping or adjacent; return the starts, ends and per-text counts."""
    flat_ranges = ranges.flatten()
    rows = ranges.value_parent_indices().to_numpy()
    starts = rows << 32 | flat_ranges.field("start").to_numpy()
    running_max_end = np.maximum.accumulate(
        rows << 32 | flat_ranges.field("end").to_numpy()
    )
    is_gap = np.ones(len(flat_ranges) + 1, bool)
    is_gap[1:-1] = starts[1:] > running_max_end[:-1]
    starts = starts[is_gap[:-1]].astype(np.int32)
    ends = running_max_end[is_gap[1:]].astype(np.int32)
    return starts, ends, np.bincount(rows[is_gap[:-1]], minlength=len(ranges))


def _to_word_ranges(hash_ranges: pa.Array) -> pa.Array:
    """Return the word ranges whose hashes are fully covered. A repeat can extend into adjacent hashes by chance."""
    starts, ends, counts = _merge_ranges(hash_ranges)
    return list_array(
        counts, struct_array(start=-(-starts // _HASH_BYTES), end=ends // _HASH_BYTES)
    )


def _remove_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Remove the sorted byte ranges from each text."""
    starts, ends, counts = _merge_ranges(ranges)
    remaining_bytes = [
        b"".join(
            text[start:end]
            for start, end in zip([0, *ends[lo:hi]], [*starts[lo:hi], None])
        )
        for text, (lo, hi) in zip(
            map(pa.BinaryScalar.as_py, texts), pairwise(sizes_to_offsets(counts))
        )
    ]
    return struct_array(
        n_bytes=pc.binary_length(texts).cast(pa.int64()),
        removed=list_array(counts, struct_array(start=starts, end=ends)),
        kept=pa.array(remaining_bytes, pa.binary()),
    )
