"""Generic DataFrame projections and time filters."""

import datetime as dt
from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.dates import TimeRange, timestamp_literal


def select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that are missing from ``df``."""
    existing_columns = {name.lower() for name in df.columns}
    return df.select(*[name for name in columns if name.lower() in existing_columns])


def filter_by_time_of_day(
    df: DataFrame, time_range: TimeRange, column: str = "datetime"
) -> DataFrame:
    """Keep rows whose time of day falls in ``time_range``, regardless of date."""
    return df.filter(time_range.contains(F.col(column)))


def filter_by_timestamp_range(
    df: DataFrame, start: dt.datetime, end: dt.datetime, column: str = "datetime"
) -> DataFrame:
    """Keep rows between ``start`` and ``end``, inclusive. Neither bound has to occur in the data."""
    return df.filter(
        F.col(column).between(timestamp_literal(start), timestamp_literal(end))
    )


def split_at_boundaries(
    df: DataFrame, column: str, boundaries: Sequence[dt.datetime | int]
) -> list[DataFrame]:
    """Split ``df`` into ``len(boundaries) + 1`` ranges. The ascending ``boundaries`` are inclusive lower bounds.

    Every row belongs to exactly one range. Nulls go to the first.
    """
    value = F.col(column)
    bounds = [
        timestamp_literal(bound) if isinstance(bound, dt.datetime) else bound
        for bound in boundaries
    ]
    conditions = [value.isNotNull() & (value >= bound) for bound in bounds]
    return [
        df.filter(ge_lower & ~ge_upper)
        for ge_lower, ge_upper in pairwise([F.lit(True), *conditions, F.lit(False)])
    ]
