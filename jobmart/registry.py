"""Discover the built-in jobs so the CLI can look them up by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_JOB_PACKAGES = (
    "jobmart.jobs",
    "jobmart.analytics",
    "jobmart.models",
    "jobmart.streaming",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job packages' public ``(spark, data_dir) -> DataFrame`` functions by name."""
    jobs = {}
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name)).items()
            jobs |= {
                name: job for name, job in members if _is_job(job, module_info.name)
            }
    return jobs


def _is_job(member: object, module_name: str) -> bool:
    if not inspect.isfunction(member) or member.__module__ != module_name:
        return False
    signature = inspect.signature(member)
    return (
        not member.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
