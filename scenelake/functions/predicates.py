"""Build predicates and sort keys from configuration values."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from scenelake.functions.times import timestamp_lit

PredicateMap = Mapping[str, object]
OrderBy = str | Sequence[str | tuple[str, str]]

# Operator suffixes for predicate map keys. Despite their names, "ge" and "le" are strict comparisons.
_COMPARISONS = {
    "ge": operator.gt,
    "le": operator.lt,
    "gte": operator.ge,
    "lte": operator.le,
}

# Nulls sort as the greatest value, which is the opposite of Spark's default.
_DIRECTIONS = {"asc": F.asc_nulls_last, "desc": F.desc_nulls_first}


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    labels = (F.when(condition, label) for label, condition in conditions.items())
    return F.coalesce(*labels, F.lit(None).cast("string"))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as an array."""
    labels = (F.when(condition, label) for label, condition in conditions.items())
    return F.array_compact(F.array(*labels).cast("array<string>"))


def require_columns(names: Iterable[str], columns: Sequence[str]) -> None:
    """Raise ``ValueError`` for the first name that is not in ``columns``."""
    for name in names:
        if name not in columns:
            raise ValueError(
                f"unknown column {name!r}; the columns are {', '.join(columns)}"
            )


def build_predicate(predicates: PredicateMap, columns: Sequence[str]) -> Column:
    """Build a filter condition from a predicate map for a table with the given columns.

    ``{"c": v}`` uses null-safe equality, so ``None`` matches only nulls. Suffixed keys such as ``{"c.gte": v}`` are
    comparisons and never match nulls. Entries are combined with AND. Unknown columns and suffixes raise ``ValueError``.
    """
    conditions = []
    for key, value in predicates.items():
        name, dot, suffix = key.partition(".")
        require_columns([name], columns)
        if dot and suffix not in _COMPARISONS:
            raise ValueError(
                f"unknown suffix {suffix!r} in {key!r}; the suffixes are {', '.join(_COMPARISONS)}"
            )
        column = F.col(name)
        literal = (
            timestamp_lit(value) if isinstance(value, date | datetime) else F.lit(value)
        )
        conditions.append(
            _COMPARISONS[suffix](column, literal) if dot else column.eqNullSafe(literal)
        )
    return all_of(conditions)


def sort_keys(order_by: OrderBy, columns: Sequence[str]) -> list[Column]:
    """Build sort keys from a column name, or from a list of names and ``(name, "asc" | "desc")`` pairs."""
    terms = [order_by] if isinstance(order_by, str) else order_by
    sort_specs = [(term, "asc") if isinstance(term, str) else term for term in terms]
    require_columns((name for name, _ in sort_specs), columns)
    if unknown := {direction for _, direction in sort_specs} - _DIRECTIONS.keys():
        raise ValueError(f"unknown direction {unknown.pop()!r}; use 'asc' or 'desc'")
    return [_DIRECTIONS[direction](name) for name, direction in sort_specs]
