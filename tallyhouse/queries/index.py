"""Registry of the predefined queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.queries import (
    estimates,
    exports,
    intake,
    mechanisms,
    org_units,
    patients,
    published,
    quality,
    reports,
    revisions,
    validation,
)

QUERY_MODULES = (
    intake,
    validation,
    quality,
    revisions,
    reports,
    mechanisms,
    org_units,
    exports,
    published,
    patients,
    estimates,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
