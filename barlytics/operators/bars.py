"""Validation, cleaning and deduplication of bars.

A bar is *usable* if it has an ``isin``, a valid ``yyyy-MM-dd`` date and a zero-padded time of day. Prices and volumes
may be null. Strings are compared exactly, and validation does not remove duplicates.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.dates import (
    TimeRange,
    compose_datetime,
    is_valid_time,
    parse_date,
)
from barlytics.functions.prices import (
    EUR_TO_MXN,
    convert_currency,
    nan_to_null,
    row_stddev,
)
from barlytics.schema import BAR_COLUMNS, PRICE_COLUMNS, require_columns


def select_bar_columns(bars: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the nine bar columns and ``extra_columns``. Raise ``MissingColumnsError`` if any is missing."""
    require_columns(bars, (*BAR_COLUMNS, *extra_columns), "the bars")
    return bars.select(*BAR_COLUMNS, *extra_columns)


def clean_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN prices with null. Raise ``MissingColumnsError`` if a bar column is missing."""
    require_columns(bars, BAR_COLUMNS, "the bars")
    return bars.withColumns({name: nan_to_null(F.col(name)) for name in PRICE_COLUMNS})


def is_usable() -> Column:
    """Return a predicate for bars with a non-null ``isin`` and a valid date and time."""
    return (
        F.col("isin").isNotNull()
        & is_valid_time(F.col("bar_time"))
        & parse_date(F.col("bar_date")).isNotNull()
    )


def unusable_reason() -> Column:
    """Return a bar's rejection reason: ``missing_key``, ``bad_date``, ``bad_time``, or null if it is usable."""
    return (
        F.when(
            F.expr("isin IS NULL OR bar_date IS NULL OR bar_time IS NULL"),
            "missing_key",
        )
        .when(parse_date(F.col("bar_date")).isNull(), "bad_date")
        .when(~is_valid_time(F.col("bar_time")), "bad_time")
    )


def key_by_datetime(bars: DataFrame) -> DataFrame:
    """Add a ``datetime`` column to usable bars and cast ``bar_date`` to a date."""
    bar_date = F.col("bar_date")
    bar_time = F.col("bar_time")
    return bars.withColumns(
        {
            "datetime": compose_datetime(bar_date, bar_time),
            "bar_date": bar_date.try_cast("date"),
        }
    )


def usable_bars(bars: DataFrame) -> DataFrame:
    """Return the usable bars with cleaned prices, a date-typed ``bar_date`` and a ``datetime`` column."""
    return key_by_datetime(clean_prices(bars).filter(is_usable()))


def label_time_ranges(
    usable_df: DataFrame, ranges: Mapping[str, TimeRange]
) -> DataFrame:
    """Return one row per usable bar and named ``time_range`` containing its time of day, in a single scan."""
    conditions = {
        name: time_range.contains_text(F.col("bar_time"))
        for name, time_range in ranges.items()
    }
    labels = F.array(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return (
        usable_df.filter(reduce(or_, conditions.values()))
        .select(F.explode(labels).alias("time_range"), "*")
        .filter("time_range IS NOT NULL")
    )


def deduplicate_bars(usable_df: DataFrame) -> DataFrame:
    """Keep the most recently delivered usable bar per ``isin`` and ``datetime``, including its null values.

    Ties are broken by highest volume and then highest prices, so the result does not depend on row order.
    """
    return (
        usable_df.groupBy("datetime", "isin", "bar_date")
        .agg(
            F.max(F.struct("delivered_at", "tradedvolume", *PRICE_COLUMNS)).alias(
                "latest"
            )
        )
        .select("isin", "datetime", "latest.*", "bar_date")
    )


def with_dispersion(bars: DataFrame, rate: float = EUR_TO_MXN) -> DataFrame:
    """Add row-wise price standard deviations and the end price in MXN to each bar.

    ``desviacion_estandar`` is the standard deviation of the start and end prices; ``price_stddev`` uses all four.
    """
    start, end, low, high = map(F.col, PRICE_COLUMNS)
    return clean_prices(bars).withColumns(
        {
            "desviacion_estandar": row_stddev(start, end),
            "price_stddev": row_stddev(start, end, low, high),
            "endprice_mxn": convert_currency(end, rate),
        }
    )
