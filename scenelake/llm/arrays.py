"""NumPy views over batches of text, so tasks can tokenize and hash without creating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values + GOLDEN_GAMMA
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def extend_ngram_hashes(hashes: np.ndarray, next_word_hashes: np.ndarray) -> np.ndarray:
    """Combine n-gram hashes with ``next_word_hashes`` to get (n + 1)-gram hashes."""
    return mix64(hashes * GOLDEN_GAMMA + next_word_hashes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of consecutive groups."""
    group_idx = group_indices(sizes)
    return group_idx, np.arange(len(group_idx)) - sizes_to_offsets(sizes)[group_idx]


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def covered_positions(starts: np.ndarray, width: int) -> np.ndarray:
    """Return the sorted, distinct positions covered by windows of ``width`` at the ascending ``starts``."""
    window_idx, offsets = expand_groups(
        np.minimum(np.diff(starts, append=starts[-1:] + width), width)
    )
    return starts[window_idx] + offsets


def list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` into consecutive groups of the given ``sizes``."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the named columns."""
    return pa.table(fields).to_struct_array().combine_chunks()


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of ``data`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a lookup table mapping each byte to the 1-based index of its first matching pattern, or 0 if none match."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([value]))
            ),
            0,
        )
        for value in range(256)
    )


NOT_WHITE_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class Spans:
    """Ascending byte ranges of ``data``, such as words. ``sizes`` holds the number of spans in each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sizes: np.ndarray

    def values(self) -> pa.Array:
        """Return the bytes of each span."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        return binary_array(self.data, offsets).take(np.arange(1, len(offsets), 2))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span's full content, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_spans = np.flatnonzero(lengths > 8)
        span_idx, block_idx = expand_groups((lengths[long_spans] - 1) // 8)
        span_idx = long_spans[span_idx]
        offsets = 8 * (block_idx + 1)
        tail = (
            blocks[self.starts[span_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
        )
        np.add.at(hashes, span_idx, mix64(mix64(tail) + offsets.view(np.uint64)))
        return hashes


@dataclass(frozen=True)
class TextBlock:
    """Concatenated UTF-8 texts, each followed by a line feed. ``bounds`` holds their offsets."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBlock:
        """Build a block from non-null texts."""
        raw = texts.cast(pa.large_binary())
        joined = b"\n".join([*raw.to_pylist(), b""])
        return cls(
            np.frombuffer(joined, np.uint8),
            sizes_to_offsets(pc.binary_length(raw).to_numpy() + 1),
        )

    def classify(self, class_table: bytes) -> np.ndarray:
        """Return the class of each byte, using a table from ``build_byte_class_table``."""
        return np.frombuffer(self.data.tobytes().translate(class_table), np.uint8)

    def words(self, class_table: bytes = NOT_WHITE_SPACE) -> Spans:
        """Return maximal runs of same-class bytes. Class 0 marks delimiters and must include the line feed."""
        byte_classes = self.classify(class_table)
        offsets = run_offsets(byte_classes)
        word_runs = np.flatnonzero(byte_classes[offsets[:-1]])
        return self._spans(offsets[word_runs], offsets[word_runs + 1])

    def lines(self) -> Spans:
        """Return the span of each line, excluding its line feed."""
        ends = np.flatnonzero(self.data == ord("\n"))
        return self._spans(np.concatenate([[0], ends + 1])[:-1], ends)

    def count_per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count how many of the ascending byte ``positions`` fall in each text."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(self.data, starts, ends, self.count_per_text(starts))
