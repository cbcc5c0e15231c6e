"""Job discovery: every public function in a package's `jobs` module is exposed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "ingest",
    "warehouse",
    "quality",
    "inventory",
    "supply",
    "rules",
    "reports",
    "risk",
    "scenarios",
    "streaming",
    "plans",
)

Job = Callable[..., DataFrame]


def discover_package_jobs(package: str) -> dict[str, Job]:
    module = import_module(f"tillbook.{package}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_all_jobs() -> dict[str, Job]:
    return {
        name: job
        for package in PACKAGES
        for name, job in discover_package_jobs(package).items()
    }
