"""Discover the batch jobs that run on a data directory and index them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from gridmatch import plans


def get_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each topic's ``queries`` module, in topic order."""
    topics = (
        topic.name for topic in pkgutil.iter_modules(plans.__path__) if topic.ispkg
    )
    modules = (
        importlib.import_module(f"{plans.__name__}.{topic}.queries") for topic in topics
    )
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
