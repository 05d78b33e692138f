"""Registry of jobs that run on a directory of input tables."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from undertone.plans import (
    classification,
    diagnostics,
    evaluation,
    features,
    ingestion,
    models,
    preparation,
    profiles,
    study,
    topics,
)
from undertone.streaming import backfill

Job = Callable[..., DataFrame]

_MODULES = (
    study,
    ingestion,
    preparation,
    features,
    profiles,
    topics,
    diagnostics,
    classification,
    models,
    evaluation,
    backfill,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(*_MODULES)


def accepts_output_dir(job: Job) -> bool:
    """Check whether a job takes an ``output_dir`` for writing additional output tables."""
    return "output_dir" in inspect.signature(job).parameters


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
