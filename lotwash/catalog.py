"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from lotwash.plans import (
    cleaning,
    deliveries,
    dictionaries,
    distributions,
    editions,
    features,
    preparation,
    pricing,
    profiling,
    screening,
)
from lotwash.streaming import listings, monitors

JOB_MODULES = (
    deliveries,
    profiling,
    cleaning,
    dictionaries,
    editions,
    distributions,
    screening,
    preparation,
    features,
    pricing,
    listings,
    monitors,
)

JobRegistry = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> JobRegistry:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(*JOB_MODULES)


def get_reference_sql(name: str) -> str | None:
    """Return a job's DuckDB reference SQL, or None if its result is model-based or approximate."""
    return getattr(import_module(f"{JOBS[name].__module__}_sql"), name.upper(), None)
