"""Job discovery: find public functions whose first parameters are ``spark`` and ``data_dir``."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from tillgate import models, plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in walk_packages(package.__path__, f"{package.__name__}."):
            for name, member in vars(import_module(module_info.name)).items():
                if _is_job(name, member) and member.__module__ == module_info.name:
                    jobs[name] = member
    return jobs


def _is_job(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
