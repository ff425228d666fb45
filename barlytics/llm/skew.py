"""Aggregations that are joined back to their input on potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*aggregates)`` in a form that allows skew join optimisation downstream.

    Adaptive query execution splits a skewed join only if both sides read directly from a shuffle. A plain aggregate is
    already partitioned by its keys and would skip that shuffle. Returning the keys as aggregates hides the partitioning.
    """
    grouped = df.groupBy(*(F.col(key).alias(f"group_{key}") for key in keys))
    return grouped.agg(*(F.max(key).alias(key) for key in keys), *aggregates).drop(
        *(f"group_{key}" for key in keys)
    )
