"""Catalog of built-in reports. Each report takes a SparkSession and a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Report = Callable[[SparkSession, str], DataFrame]

REPORT_MODULES = (
    "yearloom.plans.cases.queries",
    "yearloom.plans.cases.lookups",
    "yearloom.plans.emissions.queries",
    "yearloom.plans.emissions.lookups",
    "yearloom.plans.releases.queries",
    "yearloom.plans.courses.queries",
    "yearloom.plans.courses.lookups",
    "yearloom.plans.samples.queries",
    "yearloom.streaming.queries",
)


def discover_reports() -> dict[str, Report]:
    """Return the public functions defined in the report modules, keyed by name."""
    return {
        name: func
        for module in REPORT_MODULES
        for name, func in inspect.getmembers(import_module(module), inspect.isfunction)
        if func.__module__ == module and not name.startswith("_")
    }


def get_doc_summary(func: Callable) -> str:
    """Return the first line of a report's or command's docstring."""
    return inspect.getdoc(func).partition("\n")[0]
