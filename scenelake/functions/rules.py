"""Row-level validation checks derived from a table's schema constraints."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from scenelake.functions.predicates import any_of
from scenelake.schemas import Field


def constraint_violations(field: Field) -> dict[str, Column]:
    """Return a violation condition for each constraint on the field, keyed by ``null``, ``long`` or ``invalid``."""
    value, violations = F.col(field.name), {}
    if field.required:
        violations["null"] = value.isNull()
    if field.max_length is not None:
        violations["long"] = value.isNotNull() & (F.length(value) > field.max_length)
    if field.allowed:
        violations["invalid"] = value.isNotNull() & ~value.isin(*field.allowed)
    return violations


def violates_constraints(field: Field) -> Column:
    """Check whether the row's value violates any constraint on the field."""
    return any_of(constraint_violations(field).values())


def named_violations(fields: Iterable[Field]) -> dict[str, Column]:
    """Return the violation conditions for all fields, keyed by names such as ``title_long``."""
    return {
        f"{field.name}_{kind}": condition
        for field in fields
        for kind, condition in constraint_violations(field).items()
    }
