"""Plan discovery for the command-line interface."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barlytics.plans import (
    features,
    files,
    forecasting,
    incremental,
    publishing,
    quality,
    regression,
    reports,
    streams,
)

PLAN_MODULES = (
    reports,
    quality,
    files,
    publishing,
    incremental,
    features,
    regression,
    forecasting,
    streams,
)


def get_all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the plan modules' public functions that are annotated to return a DataFrame, keyed by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and function.__module__ == module.__name__
        and inspect.signature(function).return_annotation is DataFrame
    }
