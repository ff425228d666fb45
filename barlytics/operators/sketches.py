"""Approximate aggregations over the full bar history. Only bounded-size sketches are shuffled, never raw values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.operators.bars import usable_bars


def approx_active_instruments(bars: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the distinct instrument count per day, week and month; 14 bits give a standard error of 0.8%.

    HyperLogLog sketches are built once per day and merged into weeks and months. ISINs are hashed first because the
    sketch would skip an empty string.
    """
    periods_sql = "map('day', bar_date, 'week', trunc(bar_date, 'week'), 'month', trunc(bar_date, 'month'))"
    return (
        usable_bars(bars)
        .groupBy("bar_date")
        .agg(
            F.count("*").alias("n_bars"),
            F.hll_sketch_agg(F.xxhash64("isin"), precision_bits).alias("sketch"),
        )
        .selectExpr(
            f"explode({periods_sql}) AS (grain, period_start)", "n_bars", "sketch"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_bars").alias("n_bars"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_instruments"),
        )
    )


def approx_price_quantiles(bars: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute each instrument's exact min and max end price and its approximate 1st, 50th and 99th percentiles.

    Each percentile is an observed price of the instrument, with a relative rank error of at most about
    ``1 / accuracy``. The 1st and 99th percentiles provide scaling bounds that are robust to outliers.
    """
    return (
        usable_bars(bars)
        .filter("endprice IS NOT NULL")
        .groupBy("isin")
        .agg(
            F.count("*").alias("n_prices"),
            F.min("endprice").alias("lowest"),
            F.percentile_approx("endprice", [0.01, 0.5, 0.99], accuracy).alias("p"),
            F.max("endprice").alias("highest"),
        )
        .selectExpr(
            "isin",
            "n_prices",
            "lowest",
            "p[0] AS p01",
            "p[1] AS p50",
            "p[2] AS p99",
            "highest",
        )
    )
