"""Multi-pattern glob matching with a bit-parallel automaton.

Implements the Shift-And algorithm from Baeza-Yates and Gonnet, "A New Approach to Text Searching" (1992), with
self-loops for stars. Each pattern has a start state plus one state per character it must consume. The states of all
patterns form one bit vector, stored in 64-bit words. For each input character, the vector is shifted by one, ANDed with
that character's transition mask, and ORed with the active states that have a matching self-loop.

``*`` matches any sequence of non-slash characters, ``**`` any sequence, and ``?`` a single non-slash character.
``[a-z_]`` is a character class and ``[!a-z]`` a negated class. A backslash escapes the next character.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

from scenelake.llm.arrays import sizes_to_offsets

_ELEMENT = re.compile(
    r"(?P<stars>\*+)|(?P<any>\?)|\[(?P<negated>!?)(?P<members>[^\]]+)\]|\\?(?P<plain>.)",
    re.DOTALL,
)
_RANGE = re.compile(r"(.)(?:-(.))?", re.DOTALL)
# Subjects are matched in vectorized batches sized to hold this many 64-bit words of state.
_STATE_WORDS = 1 << 16


def escape(text: str) -> str:
    """Escape glob metacharacters so the resulting pattern matches ``text`` literally."""
    return re.sub(r"[*?\[\\]", r"\\\g<0>", text)


class GlobAutomaton:
    """Finds the first glob pattern that fully matches each subject string."""

    def __init__(self, patterns: Sequence[str]):
        # Characters between adjacent cut points are equivalent for all patterns, so they share a mask row.
        code_points = {
            ord(character) for pattern in ("/", *patterns) for character in pattern
        }
        self._cuts = np.array(
            sorted({0, *code_points, *(code + 1 for code in code_points)})
        )
        empty_mask = np.zeros(len(self._cuts), bool)
        transitions, self_loops, starts = [], [], []
        for pattern in patterns:
            starts.append(len(transitions))
            transitions.append(empty_mask)
            self_loops.append(empty_mask)
            for element in _ELEMENT.finditer(pattern):
                if element["stars"]:
                    self_loops[-1] = self._accepted(element)
                else:
                    transitions.append(self._accepted(element))
                    self_loops.append(empty_mask)

        self._starts = np.array(starts, np.int64)
        states = np.arange(len(transitions))
        self._enter, self._stay = (
            _pack_bits(np.reshape(masks, (-1, len(empty_mask))).T)
            for masks in (transitions, self_loops)
        )
        self._initial = _pack_bits(np.isin(states, starts))
        self._final = _pack_bits(np.isin(states + 1, [*starts, len(transitions)]))

    @property
    def words(self) -> int:
        """The number of 64-bit words in the state vector."""
        return len(self._initial)

    def first_match(self, subjects: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching pattern for each subject, or -1 if none matches."""
        batch_size = max(1, _STATE_WORDS // self.words)
        matches = [
            self._simulate(subjects[i : i + batch_size])
            for i in range(0, len(subjects), batch_size)
        ]
        return np.concatenate([np.empty(0, np.int64), *matches])

    def _simulate(self, subjects: Sequence[str]) -> np.ndarray:
        """Run the automaton on a batch, sorted by descending length so active subjects are always the leading rows."""
        code_points = np.frombuffer("".join(subjects).encode("utf-32-le"), "<u4")
        symbols = np.searchsorted(self._cuts, code_points, "right") - 1
        lengths = np.array(list(map(len, subjects)))
        order = np.argsort(-lengths)
        offsets = sizes_to_offsets(lengths)[order]
        states = np.tile(self._initial, (len(subjects), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        ):
            current_symbols = symbols[offsets[:num_active] + position]
            prev_states = states[:num_active]
            shifted = prev_states << 1
            shifted[:, 1:] |= prev_states[:, :-1] >> 63
            states[:num_active] = (
                shifted & self._enter[current_symbols]
                | prev_states & self._stay[current_symbols]
            )
        accepted = np.unpackbits(
            (states & self._final).view(np.uint8), axis=1, bitorder="little"
        )[np.argsort(order)]
        return np.where(
            accepted.any(axis=1),
            np.searchsorted(self._starts, accepted.argmax(axis=1), "right") - 1,
            -1,
        )

    def _accepted(self, element: re.Match) -> np.ndarray:
        """Return a boolean mask of the character equivalence classes that ``element`` matches."""
        if element["plain"]:
            return self._cuts == ord(element["plain"])
        if element["members"]:
            ranges = [
                (ord(low), ord(high or low))
                for low, high in _RANGE.findall(element["members"])
            ]
            in_class = np.any(
                [(low <= self._cuts) & (self._cuts <= high) for low, high in ranges],
                axis=0,
            )
            return in_class != bool(element["negated"])
        return (self._cuts != ord("/")) | (len(element[0]) > 1)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into one or more 64-bit words, least significant bit first."""
    padded = np.zeros((*bits.shape[:-1], bits.shape[-1] // 64 * 64 + 64), bool)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")
