"""Registry of jobs that can be run by name. Each takes a Spark session and a source directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallyhouse.plans import (
    analyses,
    bundles,
    dispatch,
    erasure,
    estimates,
    incremental,
    live_report,
    maintenance,
    reports,
    volumes,
)
from tallyhouse.streaming import changes, responses


def _discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
    }


QUERIES = _discover_jobs(reports, analyses, estimates)
TABLE_JOBS = _discover_jobs(maintenance, incremental, live_report)
FILE_JOBS = _discover_jobs(bundles, dispatch, erasure, volumes)
STREAMING_JOBS = _discover_jobs(responses, changes)
ALL_JOBS = {**QUERIES, **TABLE_JOBS, **FILE_JOBS, **STREAMING_JOBS}
