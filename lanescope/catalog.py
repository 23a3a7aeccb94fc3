"""Registry of jobs that can be run by name. A job takes a SparkSession and a data directory and returns a DataFrame."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

JOB_PACKAGES = ("plans", "analytics", "maintenance", "streaming", "models")

_job_registry: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function as a job under its own name and return it unchanged."""
    _job_registry[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"lanescope.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))
