"""Tile filter expressions that select products by the tile code in their title.

A filter is a list of items or a comma-separated string of items, combined with AND:

* A single character, such as ``E``, is a latitude band: the title contains ``T``, any two characters, then ``E``.
* A longer token, such as ``33X``, is a tile prefix: the title contains ``T33X``.
* ``!item`` negates an item, and ``(a,b)`` groups items. Groups can be nested.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column

from scenelake.functions.predicates import all_of, first_matching_label

TileFilter = str | Sequence[str]

# Excludes far-southern tiles: bands A to C, and band E outside zones 23 and 26.
DEFAULT_TILE_FILTER = ("!A", "!B", "!C", "!(E,!23E,!26E)")

_TOKEN = re.compile(r"[!(),]|[^!(),\s]+")


@dataclass(frozen=True)
class FilterNode:
    """A parse tree node: either a latitude band or tile prefix (``word``), or a group of ``members``."""

    word: str = ""
    members: tuple[FilterNode, ...] = ()
    negated: bool = False

    @property
    def is_band(self) -> bool:
        return len(self.word) == 1


def parse_tile_filter(tile_filter: TileFilter) -> FilterNode:
    """Parse the filter into a single group node. Raise ``ValueError`` if it is malformed."""
    expressions = [tile_filter] if isinstance(tile_filter, str) else tile_filter
    return FilterNode(
        members=tuple(
            node for expression in expressions for node in _parse_nodes(expression)
        )
    )


def matches_tile_filter(
    title: Column, tile_filter: TileFilter = DEFAULT_TILE_FILTER
) -> Column:
    """Check whether the title matches the filter."""
    return _matches_node(title, parse_tile_filter(tile_filter))


def first_failing_item(
    title: Column, items: Sequence[str] = DEFAULT_TILE_FILTER
) -> Column:
    """Return the original text of the first filter item the title fails, or null if it passes all of them."""
    return first_matching_label(
        {item: ~matches_tile_filter(title, item) for item in items}
    )


def _matches_node(title: Column, node: FilterNode) -> Column:
    if node.word:
        is_match = (
            _in_bands(title, node.word)
            if node.is_band
            else title.contains(f"T{node.word}")
        )
    else:
        # Check all of the group's excluded bands with a single regex search.
        excluded = [
            member for member in node.members if member.is_band and member.negated
        ]
        conditions = (
            [~_in_bands(title, "".join(band.word for band in excluded))]
            if excluded
            else []
        )
        is_match = all_of(
            conditions
            + [
                _matches_node(title, member)
                for member in node.members
                if member not in excluded
            ]
        )
    return ~is_match if node.negated else is_match


def _in_bands(title: Column, bands: str) -> Column:
    return title.rlike(f"(?s)T..[{re.escape(bands)}]")


def _parse_nodes(expression: str) -> tuple[FilterNode, ...]:
    tokens = deque(_TOKEN.findall(expression))

    def syntax_error(reason: str) -> ValueError:
        return ValueError(f"bad tile filter {expression!r}: {reason}")

    def accept(token: str) -> bool:
        is_match = bool(tokens) and tokens[0] == token
        if is_match:
            tokens.popleft()
        return is_match

    def parse_items() -> tuple[FilterNode, ...]:
        members = [parse_item()] if tokens and tokens[0] != ")" else []
        while accept(","):
            members.append(parse_item())
        return tuple(members)

    def parse_item() -> FilterNode:
        if accept("!"):
            operand = parse_item()
            return replace(operand, negated=not operand.negated)
        if accept("("):
            group = FilterNode(members=parse_items())
            if not accept(")"):
                raise syntax_error("unbalanced parentheses")
            return group
        if not tokens or tokens[0] in (",", ")"):
            raise syntax_error("a lone '!' or ',' without a band, tile or group")
        return FilterNode(tokens.popleft())

    nodes = parse_items()
    if tokens:
        raise syntax_error(
            "unbalanced parentheses"
            if tokens[0] == ")"
            else f"a comma is missing before {tokens[0]!r}"
        )
    return nodes
