"""Row-wise price calculations."""

import math
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

EUR_TO_MXN = 19.20


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so ``max`` would otherwise return it."""
    return F.nanvl(value, F.lit(None))


def convert_currency(price: Column, rate: float | Column = EUR_TO_MXN) -> Column:
    """Convert ``price`` at the given exchange rate, without rounding."""
    return price * rate


def row_stddev(*values: Column) -> Column:
    """Compute the row-wise sample standard deviation of the non-null ``values``, or null if there are fewer than two.

    Uses pairwise differences instead of deviations from the mean, so equal values give exactly 0.
    """
    if len(values) < 2:
        raise ValueError("A standard deviation needs at least two columns")
    diffs = [left - right for left, right in combinations(values, 2)]
    if len(values) == 2:
        return F.abs(diffs[0]) / math.sqrt(2)
    sum_of_squares = reduce(
        add, (F.coalesce(diff * diff, F.lit(0.0)) for diff in diffs)
    )
    non_null_count = reduce(add, (value.isNotNull().cast("int") for value in values))
    return F.when(
        non_null_count >= 2,
        F.sqrt(sum_of_squares / (non_null_count * (non_null_count - 1))),
    )


def percent_change(value: Column, previous: Column) -> Column:
    """Compute the percent change from ``previous`` to ``value``, or null if ``previous`` is null or 0."""
    return F.when(previous != 0, (value - previous) / previous * 100)
