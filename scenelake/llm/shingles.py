"""Word shingling, MinHash sketches and exact Jaccard similarity between blocks of shingle sets."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from scenelake.llm.arrays import (
    TextBlock,
    binary_array,
    sizes_to_offsets,
    expand_groups,
    mix64,
    group_indices,
    extend_ngram_hashes,
    run_offsets,
    struct_array,
)

SKETCH_VALUES = 128
SKETCH_TYPE = np.dtype("<u2")

_MULTIPLIERS = mix64(np.arange(SKETCH_VALUES, dtype=np.uint64)).astype(np.uint32) | 1
_MATRIX_COLUMNS = 4096


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``size`` lowercased words as sorted 64-bit hashes.

    A non-blank text with fewer than ``size`` words produces a single shingle.
    """
    words = TextBlock.of(pc.utf8_lower(texts)).words()
    word_offsets = sizes_to_offsets(words.sizes)
    counts = np.maximum(words.sizes - size + 1, words.sizes > 0)
    rows, positions = expand_groups(counts)
    starts = word_offsets[rows] + positions
    text_ends = word_offsets[rows + 1]
    word_hashes, shingles = np.append(
        words.hashes(), np.zeros(size, np.uint64)
    ), np.zeros(len(rows), np.uint64)
    for step in range(size):
        shingles = extend_ngram_hashes(
            shingles, word_hashes[starts + step] * (starts + step < text_ends)
        )
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in pairwise(sizes_to_offsets(counts))
    )
    return [hashes[run_offsets(hashes)[:-1]] for hashes in sorted_shingles]


def summarise(size: int, texts: pa.Array) -> pa.Array:
    """Return the shingle count, 128-bit shingle set digest and MinHash sketch of each text."""
    sets = shingle_sets(texts, size)
    counts = np.array([len(shingles) for shingles in sets])
    hashes = np.concatenate(sets).astype(np.uint32)
    starts = sizes_to_offsets(counts)[:-1][counts > 0]
    sketches = np.zeros((len(sets), SKETCH_VALUES), SKETCH_TYPE)
    sketches[counts > 0] = np.stack(
        [np.minimum.reduceat(hashes * factor, starts) for factor in _MULTIPLIERS],
        axis=1,
    )
    return struct_array(
        digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        shingles=counts,
        sketch=binary_array(
            sketches, np.arange(len(sets) + 1) * sketches[0].nbytes
        ).cast(pa.binary()),
    )


def sketch_matrix(sketches: pa.Array) -> np.ndarray:
    """Decode a binary column of sketches into a matrix with one row per sketch."""
    return np.frombuffer(b"".join(sketches.to_pylist()), SKETCH_TYPE).reshape(
        -1, SKETCH_VALUES
    )


def jaccard_matrix(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity between the non-empty ``sets`` indexed by ``left`` and ``right``.

    Intersection sizes are a product of incidence matrices, which only need columns for shingles in two or more sets.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    hashes = np.concatenate(sets)
    order = np.argsort(hashes)
    doc_freqs = np.diff(run_offsets(hashes[order]))
    rows = group_indices(sizes)[order][np.repeat(doc_freqs > 1, doc_freqs)]
    chunks, columns = np.divmod(
        group_indices(doc_freqs[doc_freqs > 1]), _MATRIX_COLUMNS
    )
    intersection_sizes = np.zeros((len(left), len(right)))
    for start, end in pairwise(run_offsets(chunks)):
        incidence = np.zeros((len(sets), columns[end - 1] + 1), np.float32)
        incidence[rows[start:end], columns[start:end]] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes / (sizes[left, None] + sizes[right] - intersection_sizes)


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the connected components joined by the ``(left, right)`` edges, updating ``roots`` in place.

    On entry and on return, ``roots`` maps each node to the smallest node in its component.
    """
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
