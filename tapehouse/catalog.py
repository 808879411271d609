"""Job discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "ingest",
    "models",
    "plans",
    "quality",
    "analytics",
    "learning",
    "streaming",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions that take `(spark, data_dir, ...)`, keyed by name. Jobs need no registration."""
    jobs = {}
    for package_name in PACKAGES:
        package = importlib.import_module(f"tapehouse.{package_name}")
        for submodule in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            module = importlib.import_module(submodule.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public_definition = (
                    function.__module__ == module.__name__ and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs
