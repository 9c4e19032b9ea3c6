"""Look up plans and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "acquisition",
    "feed",
    "catalogue",
    "granules",
    "changes",
    "downloads",
    "operations",
    "logs",
    "audits",
    "storage",
    "streams",
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the topic modules, keyed by name."""
    modules = [import_module(f"{__package__}.{topic}") for topic in TOPICS]
    return {
        name: plan
        for module in modules
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_statements() -> dict[str, str]:
    """Return the DuckDB reference query for each plan whose full result can be expressed in SQL."""
    modules = {
        name: import_module(f"{plan.__module__}_sql")
        for name, plan in all_plans().items()
    }
    statements = {
        name: getattr(module, name.upper(), None) for name, module in modules.items()
    }
    return {name: statement for name, statement in statements.items() if statement}
