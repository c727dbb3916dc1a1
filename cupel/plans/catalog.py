"""Look up plans by name, along with the reference SQL that some are tested against."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from cupel.plans import (
    audits,
    deliveries,
    direct,
    ingestion,
    layers,
    maintenance,
    models,
    reports,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            layers,
            direct,
            streams,
            deliveries,
            maintenance,
            audits,
            reports,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql() -> dict[str, str]:
    """Return equivalent DuckDB queries keyed by plan name. The queries read from views named after the tables."""
    files = (resources.files("cupel.plans") / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
