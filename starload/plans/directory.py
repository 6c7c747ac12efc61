"""Discovery of the ready-to-run jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starload.plans import (
    audits,
    bronze,
    dealers,
    dimensions,
    facts,
    landing,
    predictions,
    refreshes,
    reports,
    silver,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]

_LOAD_MODULES = (landing, bronze, silver, dimensions, facts, refreshes, streams)
_ANALYSIS_MODULES = (audits, reports, dealers, predictions)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of the job modules, keyed by name and in pipeline order."""
    return {
        name: function
        for module in (*_LOAD_MODULES, *_ANALYSIS_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
