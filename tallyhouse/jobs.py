"""Discovery of the jobs that can be run by name over an export archive."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "warehouse",
    "incremental",
    "edits",
    "quality",
    "reports",
    "streaming",
    "models",
)

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs(area: str) -> dict[str, Job]:
    """Return the public functions defined in a package's ``queries`` module, keyed by name."""
    module = import_module(f"tallyhouse.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


def discover_all_jobs() -> dict[str, Job]:
    return {name: job for area in AREAS for name, job in discover_jobs(area).items()}
