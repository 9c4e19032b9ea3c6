"""Maximal repeat detection using an enhanced suffix array.

Follows Abouelhoda, Kurtz and Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays" (2004). Suffixes that
share a prefix are adjacent in the array. These longest common prefix (LCP) intervals form a tree, which is traversed
bottom-up with a stack. An interval's prefix is always right-maximal. If its suffixes are not all preceded by the same
byte, it is also left-maximal and therefore a maximal repeat, and the interval lists all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Sentinel for the preceding byte when it differs between suffixes or a suffix is at the start of a text.
_LEFT_DIVERSE = -1


class Repeat(NamedTuple):
    """A maximal repeat and its occurrences as (text index, offset) pairs."""

    length: int
    occurrences: list[tuple[int, int]]


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(left), len(right))
    difference = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (difference.bit_length() + 7) // 8


def find_maximal_repeats(
    texts: Sequence[bytes], suffixes: Sequence[tuple[int, int]], min_length: int
) -> Iterator[Repeat]:
    """Yield maximal repeats of at least ``min_length`` bytes among ``suffixes``, given as (text index, offset) pairs.

    Each repeat is yielded before any repeat that is a prefix of it.
    """
    entries = sorted(
        (texts[text_index][offset:], text_index, offset)
        for text_index, offset in suffixes
    )
    suffix_array = [(text_index, offset) for _, text_index, offset in entries]
    lcp = [
        *(common_prefix_length(left[0], right[0]) for left, right in pairwise(entries)),
        0,
    ]

    # Each open interval is [LCP length, start rank, byte preceding all of its suffixes seen so far].
    stack = [[0, 0, _LEFT_DIVERSE]]
    for rank, (text_index, offset) in enumerate(suffix_array):
        start_rank = rank
        left_byte = texts[text_index][offset - 1] if offset else _LEFT_DIVERSE
        while stack[-1][0] > lcp[rank]:
            length, start_rank, interval_left_byte = stack.pop()
            left_byte = left_byte if left_byte == interval_left_byte else _LEFT_DIVERSE
            if left_byte == _LEFT_DIVERSE and length >= min_length:
                yield Repeat(length, suffix_array[start_rank : rank + 1])
        if stack[-1][0] < lcp[rank]:
            stack.append([lcp[rank], start_rank, left_byte])
        elif stack[-1][2] != left_byte:
            stack[-1][2] = _LEFT_DIVERSE


def find_aligned_repeats(
    texts: Sequence[bytes], anchors: Sequence[int], min_length: int
) -> Iterator[Repeat]:
    """Yield maximal repeats whose occurrences all start the same distance before their anchors, leftmost first.

    Such a repeat starts where two texts, read backwards from their anchors, first differ or end. Only the suffixes at
    these distances are sorted, one distance at a time, which keeps the suffix array sparse.
    """
    reversed_prefixes = sorted(
        text[:anchor][::-1] for text, anchor in zip(texts, anchors)
    )
    for distance in sorted(
        {common_prefix_length(a, b) for a, b in pairwise(reversed_prefixes)},
        reverse=True,
    ):
        suffixes = [
            (text_index, anchor - distance)
            for text_index, (text, anchor) in enumerate(zip(texts, anchors))
            if 0 <= anchor - distance <= len(text) - min_length
        ]
        if len(suffixes) > 1:
            yield from find_maximal_repeats(texts, suffixes, min_length)
