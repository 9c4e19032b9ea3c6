"""Multi-pattern search on integer symbols, after Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994).

A cursor marks the end of a candidate window, whose last block of symbols is hashed. The shift table gives the distance
it can advance without skipping a match. When the shift is 0, the block's bucket lists the patterns ending in that
block. These candidates are filtered by prefix hash and then verified symbol by symbol.
"""

from __future__ import annotations

import numpy as np

from scenelake.llm.arrays import GOLDEN_GAMMA, expand_groups

# Each cursor scans a segment of this many symbols, so NumPy can advance thousands of cursors in one vectorised step.
_SEGMENT_LENGTH = 128
_MAX_TABLE_BITS = 26


class WuManber:
    """Finds all occurrences of distinct, equal-length patterns, given as the rows of a matrix."""

    def __init__(self, patterns: np.ndarray):
        n_patterns, self.length = patterns.shape
        self._patterns = patterns
        self._block = min(3, (self.length + 1) // 2)
        self._bits = min((8 * patterns.size).bit_length(), _MAX_TABLE_BITS)

        symbols = patterns.ravel()
        starts = np.arange(n_patterns) * self.length
        max_shift = self.length - self._block + 1
        self.shifts = np.full(1 << self._bits, max_shift, np.min_scalar_type(max_shift))
        for end in range(self._block, self.length + 1):
            self.shifts[self._block_hash(symbols, starts + end)] = self.length - end

        keys = self._bucket_key(symbols, starts)
        self._bucket_members = np.argsort(keys).astype(np.int32)
        self._bucket_keys = keys[self._bucket_members]

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ascending start offsets of all matches, including overlaps, and the pattern index of each."""
        starts = self._stops(symbols) - self.length
        keys = self._bucket_key(symbols, starts)
        bucket_starts, bucket_ends = (
            np.searchsorted(self._bucket_keys, keys, side) for side in ("left", "right")
        )
        window_ids, bucket_offsets = expand_groups(bucket_ends - bucket_starts)
        starts = starts[window_ids]
        pattern_ids = self._bucket_members[bucket_starts[window_ids] + bucket_offsets]
        for column in range(self.length):
            is_match = symbols[starts + column] == self._patterns[pattern_ids, column]
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def _stops(self, symbols: np.ndarray) -> np.ndarray:
        """Return the end offsets of candidate windows that the shift table cannot rule out."""
        is_candidate = np.zeros(len(symbols) + 1, bool)
        cursors = np.arange(self.length, len(is_candidate), _SEGMENT_LENGTH)
        segment_ends = np.minimum(cursors + _SEGMENT_LENGTH, len(is_candidate))
        while len(cursors):
            shifts = self.shifts[self._block_hash(symbols, cursors)]
            is_candidate[cursors] = shifts == 0
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < segment_ends
            cursors = cursors[is_active]
            segment_ends = segment_ends[is_active]
        return np.flatnonzero(is_candidate)

    def _bucket_key(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack each window's suffix hash (its bucket) into the high bits and its prefix hash into the low bits."""
        suffix, prefix = (
            self._block_hash(symbols, starts + end)
            for end in (self.length, self._block)
        )
        return suffix << self._bits | prefix

    def _block_hash(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self._block, 0, -1):
            hashes = (hashes + symbols[ends - offset].astype(np.uint64)) * GOLDEN_GAMMA
        return (hashes >> (64 - self._bits)).view(np.int64)
