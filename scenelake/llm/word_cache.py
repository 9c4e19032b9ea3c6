"""A cache of token ids per word, backed by three preallocated NumPy arrays and queried in batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from scenelake.llm.arrays import Spans, sizes_to_offsets

_EMPTY_SLOT = 0
_IDS_PER_SLOT = 4


class EncodedBatch(NamedTuple):
    """The token count of each text or word in a batch, and the flattened token ids in input order."""

    counts: np.ndarray
    ids: np.ndarray


class WordCache:
    """An open-addressing hash table keyed by 64-bit word hash. Uses 32 bytes per slot and is cleared when full."""

    def __init__(self, slots: int = 1 << 21):
        self._slots = slots
        self._empty()

    def look_up(
        self, words: Spans, encode: Callable[[pa.Array], EncodedBatch]
    ) -> EncodedBatch:
        """Return the token ids for any number of words, passing each uncached word to ``encode`` once."""
        step = self._slots // 8
        batches = (
            _select_spans(words, slice(i, i + step))
            for i in range(0, len(words.starts) or 1, step)
        )
        return EncodedBatch(
            *map(
                np.concatenate,
                zip(*(self._look_up(batch, encode) for batch in batches)),
            )
        )

    def _look_up(
        self, words: Spans, encode: Callable[[pa.Array], EncodedBatch]
    ) -> EncodedBatch:
        if (
            self._words > self._slots * 3 // 4
            or self._used > self._slots * _IDS_PER_SLOT
        ):
            self._empty()
        slots, misses = self._claim(words.hashes() | np.uint64(1 << 63))
        self._store(
            slots[misses],
            encode(_select_spans(words, misses).values().cast(pa.large_string())),
        )
        starts, counts = self._places.take(slots, axis=0).T
        offsets = sizes_to_offsets(counts)
        return EncodedBatch(
            counts,
            self._ids.take(
                np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
            ),
        )

    def _claim(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find or insert keys using linear probing.

        Return the slot of each key and, in ascending order, one index into ``keys`` per newly inserted key.
        """
        slots = (keys % self._slots).view(np.int64)
        inserted = [np.empty(0, np.int64)]
        pending = np.flatnonzero(self._keys.take(slots) != keys)
        while len(pending):
            candidates = pending[self._keys[slots[pending]] == _EMPTY_SLOT]
            inserted.append(
                candidates[np.unique(slots[candidates], return_index=True)[1]]
            )
            self._keys[slots[inserted[-1]]] = keys[inserted[-1]]
            pending = pending[self._keys[slots[pending]] != keys[pending]]
            slots[pending] = (slots[pending] + 1) % self._slots
        return slots, np.sort(np.concatenate(inserted))

    def _store(self, slots: np.ndarray, encoded: EncodedBatch) -> None:
        offsets = self._used + sizes_to_offsets(encoded.counts)
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1])
        self._ids[self._used : offsets[-1]] = encoded.ids
        self._places[slots] = np.column_stack([offsets[:-1], encoded.counts])
        self._words, self._used = self._words + len(slots), offsets[-1]

    def _empty(self) -> None:
        self._keys, self._places = np.zeros(self._slots, np.uint64), np.empty(
            (self._slots, 2), np.int32
        )
        self._ids, self._words, self._used = (
            np.empty(self._slots * _IDS_PER_SLOT, np.uint32),
            0,
            0,
        )


def _select_spans(words: Spans, indices: slice | np.ndarray) -> Spans:
    return replace(words, starts=words.starts[indices], ends=words.ends[indices])
