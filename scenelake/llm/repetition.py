"""Repetition-based quality filters that measure the fraction of a text in duplicate word n-grams and lines.

Words are split on ASCII whitespace and lines on line feeds; both are compared by 64-bit hash without normalisation.
Each n-gram's rolling hash extends that of its (n - 1)-gram prefix and is computed only if the prefix is duplicated, so
ordinary prose costs little beyond its 2-grams. The metrics follow Rae et al., "Scaling Language Models" (2021).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.llm.arrays import (
    Spans,
    TextBlock,
    sizes_to_offsets,
    build_byte_class_table,
    covered_positions,
    group_indices,
    extend_ngram_hashes,
    run_offsets,
    struct_array,
)
from scenelake.llm.frames import make_text_udf, sanitized_text

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REPEAT_WINDOW = 3
_SYMBOL_BYTES = build_byte_class_table(rb"[#*$%&|<>]")


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a text must meet to pass the filter. Shares are fractions of the total characters in words."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_line_share: float = 0.2
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.4, 3: 0.3, 5: 0.25, 7: 0.22, 10: 0.2}
    )


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the ``doc_id``, repetition metrics and filter result for each row of ``docs``.

    * ``n_words``, ``word_chars``, ``n_symbols``: counts of words, code points in words and ``#*$%&|<>`` characters.
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: number of words covered by duplicated 3-grams, including first occurrences.
    * ``dup_line_share`` and ``dup_Ngram_share``: fraction of ``word_chars`` in lines or n-grams that duplicate an
      earlier one. First occurrences are excluded because they are original content.
    * ``base_failed``: too few words or too many repeated words. ``broken_rules`` lists the shares that exceed their
      thresholds, and ``kept`` is true if all checks pass.

    Null or empty texts score zero on every metric and fail the length check. Texts are never truncated.
    """
    if min(rules.max_ngram_shares, default=2) < 2:
        raise ValueError("an n-gram has at least two words")
    limits = {"dup_line_share": rules.max_line_share}
    limits |= {
        f"dup_{size}gram_share": limit
        for size, limit in sorted(rules.max_ngram_shares.items())
    }
    fields = [
        *(f"{name} long" for name in _COUNTS),
        *(f"{name} double" for name in limits),
    ]
    metrics_udf = make_text_udf(
        "repetition",
        partial(_compute_metrics, frozenset(rules.max_ngram_shares)),
        ", ".join(fields),
    )
    metrics_df = docs.select(
        "doc_id", metrics_udf(sanitized_text()).alias("measures")
    ).select("doc_id", "measures.*")

    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_word_percent * n_words
    )
    violations = _exceeded_limits(limits)
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "broken_rules": violations,
            "kept": ~base_failed & (F.size(violations) == 0),
        }
    )


def _exceeded_limits(limits: Mapping[str, float]) -> Column:
    return F.array_compact(
        F.array(*(F.when(F.col(name) > limit, name) for name, limit in limits.items()))
    )


def _compute_metrics(ngram_sizes: frozenset[int], texts: pa.Array) -> pa.Array:
    block = TextBlock.of(texts)
    words = block.words()
    word_rows = group_indices(words.sizes)
    word_lengths = _count_code_points(words)

    def sum_per_text(rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, weights, len(texts)).astype(np.int64)

    word_chars = sum_per_text(word_rows, word_lengths)
    line_rows, line_chars = _find_duplicate_lines(block.lines(), words, word_lengths)
    repeated_chars = {"dup_line_share": sum_per_text(line_rows, line_chars)}
    for size, duplicate_starts, repeat_starts in _find_duplicate_ngrams(
        words, max(ngram_sizes | {_REPEAT_WINDOW})
    ):
        if size == _REPEAT_WINDOW:
            n_repeat_words = sum_per_text(
                word_rows[covered_positions(duplicate_starts, size)]
            )
        if size in ngram_sizes:
            covered = covered_positions(repeat_starts, size)
            repeated_chars[f"dup_{size}gram_share"] = sum_per_text(
                word_rows[covered], word_lengths[covered]
            )
    return struct_array(
        n_words=words.sizes,
        word_chars=word_chars,
        n_symbols=block.count_per_text(
            np.flatnonzero(block.classify(_SYMBOL_BYTES).view(bool))
        ),
        n_dup_lines=sum_per_text(line_rows),
        n_repeat_words=n_repeat_words,
        **{
            name: count / np.maximum(word_chars, 1)
            for name, count in repeated_chars.items()
        },
    )


def _count_code_points(words: Spans) -> np.ndarray:
    """Count the code points in each word as its byte length minus its UTF-8 continuation bytes."""
    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)
    word_indices = np.searchsorted(words.starts, continuation_offsets, "right") - 1
    return (
        words.ends
        - words.starts
        - np.bincount(word_indices, minlength=len(words.starts))
    )


def _find_duplicate_lines(
    lines: Spans, words: Spans, word_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and word character count of each non-blank line that duplicates an earlier line."""
    start_word = np.searchsorted(words.starts, lines.starts)
    end_word = np.searchsorted(words.starts, lines.ends)
    rows = group_indices(lines.sizes)
    char_offsets = sizes_to_offsets(word_lengths)
    _, is_repeat = _duplicate_masks(
        extend_ngram_hashes(rows.view(np.uint64), lines.hashes())
    )
    mask = is_repeat & (end_word > start_word)
    return rows[mask], (char_offsets[end_word] - char_offsets[start_word])[mask]


def _find_duplicate_ngrams(
    words: Spans, max_size: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each size from 2 and the starts of n-grams duplicated within a text, with and without first occurrences."""
    word_hashes = words.hashes()
    rows = group_indices(words.sizes)
    starts = np.arange(len(rows))
    text_ends = sizes_to_offsets(words.sizes)[1:][rows]
    hashes = extend_ngram_hashes(rows.view(np.uint64), word_hashes)
    for size in range(2, max_size + 1):
        in_bounds = starts + size <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = extend_ngram_hashes(hashes[in_bounds], word_hashes[starts + size - 1])
        is_duplicated, is_repeat = _duplicate_masks(hashes)
        yield size, starts[is_duplicated], starts[is_repeat]
        starts = starts[is_duplicated]
        hashes = hashes[is_duplicated]


def _duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of duplicated values: all occurrences, and all except the first."""
    order = np.argsort(values)
    offsets = run_offsets(values[order])
    counts = np.diff(offsets)
    is_duplicated = np.empty(len(values), bool)
    is_duplicated[order] = np.repeat(counts > 1, counts)
    is_repeat = is_duplicated.copy()
    is_repeat[np.minimum.reduceat(order, offsets[:-1])] = False
    return is_duplicated, is_repeat
