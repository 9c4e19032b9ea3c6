"""Split texts into overlapping passages keyed by minimizer, so identical windows can be shuffled to the same task.

A window's minimizer is its fixed-length substring with the smallest hash, with ties going to the leftmost
(Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison", 2004). It depends only on the
window's bytes. Consecutive windows usually share a minimizer, and each such run of windows forms one passage.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from scenelake.llm.arrays import (
    GOLDEN_GAMMA,
    TextBlock,
    sizes_to_offsets,
    mix64,
    run_offsets,
)

_CHUNK_BITS = 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Passages(NamedTuple):
    """Parallel arrays of each passage's text index, byte range, minimizer hash and passage-relative minimizer offset."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    anchors: np.ndarray


def find_passages(block: TextBlock, width: int) -> Passages:
    """Split texts so that every ``width``-byte window is in exactly one passage and shares that passage's minimizer."""
    return _extract_passages(block.data, block.bounds, width)


def find_word_passages(
    hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> Passages:
    """Find passages measured in words, given the 64-bit ``hashes`` of all words and each text's word count."""
    return _extract_passages(
        np.insert(hashes, sizes_to_offsets(word_counts)[1:], 0),
        sizes_to_offsets(word_counts + 1),
        width,
    )


def _extract_passages(data: np.ndarray, bounds: np.ndarray, width: int) -> Passages:
    """Extract passages from the texts starting at ``bounds``. Each text in ``data`` is followed by one separator."""
    num_windows = len(data) - width + 1
    step = 1 << _CHUNK_BITS
    chunks = [
        _minimizer_runs(data[i : i + step + width - 1], width, i)
        for i in range(0, num_windows, step)
    ]
    run_starts, anchors, keys = np.hstack([np.empty((3, 0), np.int64), *chunks])
    unique_idx = run_offsets(anchors)[:-1]
    run_starts = run_starts[unique_idx]
    anchors = anchors[unique_idx]
    keys = keys[unique_idx]

    rows = np.searchsorted(bounds, anchors, "right") - 1
    text_starts = bounds[rows]
    starts = np.maximum(run_starts, text_starts)
    ends = (
        np.minimum(np.append(run_starts, num_windows)[1:] + width, bounds[rows + 1]) - 1
    )
    columns = (rows, starts - text_starts, ends - text_starts, keys, anchors - starts)
    return Passages(*(column[ends - starts >= width] for column in columns))


def _minimizer_runs(data: np.ndarray, width: int, offset: int) -> np.ndarray:
    """Return the start, minimizer position and minimizer hash of each run of windows sharing a minimizer."""
    length = max(1, width // 4)
    hashes = _substring_hashes(data, length)
    rolling_min = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span, num_candidates = 1, width - length + 1
    while span < num_candidates:
        shift = min(span, num_candidates - span)
        rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
        span = span + shift
    run_starts = run_offsets(rolling_min)[:-1]
    anchors = (rolling_min[run_starts] & _POSITION_MASK).view(np.int64)
    return np.stack(
        [run_starts + offset, anchors + offset, mix64(hashes[anchors]).view(np.int64)]
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` elements by repeatedly combining the hashes of two shorter substrings."""
    span = min(8 // data.itemsize, 1 << length.bit_length() - 1)
    packed = np.ndarray(
        len(data) - span + 1,
        f"<u{span * data.itemsize}",
        data,
        strides=(data.itemsize,),
    )
    hashes = mix64(packed.astype(np.uint64))
    while span < length:
        shift = min(span, length - span)
        hashes = hashes[:-shift] * (GOLDEN_GAMMA + np.uint64(2 * span)) + hashes[shift:]
        span = span + shift
    return hashes
