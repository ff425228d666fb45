"""Open, high, low, close and volume (OHLCV) aggregations per instrument.

Rollups are built from *summaries*: partial aggregates for one instrument and day that can be merged in any order.
Bars are pre-aggregated before the first shuffle, so a heavily traded instrument costs no more to shuffle than a thinly
traded one, and incremental jobs can merge late-arriving bars into stored summaries.

The open is the earliest non-null start price, with ties broken by lowest price. The close is the latest non-null end
price, with ties broken by highest price.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.dates import timestamp_from_day_seconds, time_to_seconds
from barlytics.operators.bars import clean_prices, is_usable, usable_bars
from barlytics.workspace import materialize_as_parquet

DAY_KEY = ("isin", "bar_date")

# Summary measure -> aggregate function used to merge it. ``opening`` and ``closing`` are (second, price) structs.
SUMMARY_MERGE_FUNCTIONS = {
    "datetime": "min",
    "opening": "min",
    "closing": "max",
    "minimum_price_eur": "min",
    "maximum_price_eur": "max",
    "traded_volume": "sum",
    "startprice_eur": "min",
    "endprice_eur": "min",
    "n_bars": "sum",
}

_BAR_MEASURES = (
    "min(second) AS first_second",
    "min(struct(second, startprice AS price)) FILTER (WHERE startprice IS NOT NULL) AS opening",
    "max(struct(second, endprice AS price)) FILTER (WHERE endprice IS NOT NULL) AS closing",
    "min(minprice) AS minimum_price_eur",
    "max(maxprice) AS maximum_price_eur",
    "coalesce(sum(tradedvolume), 0) AS traded_volume",
    "min(startprice) AS startprice_eur",
    "min(endprice) AS endprice_eur",
    "count(*) AS n_bars",
)

SUMMARY_SCHEMA = """isin string, bar_date date, datetime timestamp_ntz, opening struct<second: bigint, price: double>,
    closing struct<second: bigint, price: double>, minimum_price_eur double, maximum_price_eur double,
    traded_volume bigint, startprice_eur double, endprice_eur double, n_bars bigint"""


def summarize_bars(bars: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Aggregate usable bars into one summary per ``isin``, ``bar_date`` and ``by``.

    Expressions in ``by`` can reference ``second``, the bar's time in seconds since midnight.
    """
    bar_date = F.col("bar_date").try_cast("date")
    return (
        clean_prices(bars)
        .filter(is_usable())
        .withColumn("second", time_to_seconds(F.col("bar_time")))
        .groupBy(*DAY_KEY, *by)
        .agg(*map(F.expr, _BAR_MEASURES))
        .withColumns(
            {
                "bar_date": bar_date,
                "datetime": timestamp_from_day_seconds(bar_date, F.col("first_second")),
            }
        )
        .drop("first_second")
    )


def merge_summaries(
    summaries: DataFrame, by: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Merge summaries per ``by``, ``isin`` and ``bar_date``, computing the measures present and ``extra_aggs``.

    ``by`` may also include ``isin`` and ``bar_date`` to control the order in which a task processes its groups.
    """
    aggs = [
        F.expr(f"{SUMMARY_MERGE_FUNCTIONS[name]}({name}) AS {name}")
        for name in summaries.columns
        if name in SUMMARY_MERGE_FUNCTIONS
    ]
    return summaries.groupBy(*dict.fromkeys([*by, *DAY_KEY])).agg(*aggs, *extra_aggs)


def unpack_prices(summaries: DataFrame) -> DataFrame:
    """Replace the (second, price) structs with ``opening_price_eur`` and ``closing_price_eur``."""
    return summaries.selectExpr(
        "* EXCEPT (opening, closing)",
        "opening.price AS opening_price_eur",
        "closing.price AS closing_price_eur",
    )


def build_daily_rollup(bars: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate bars to one row per instrument, day and ``by``. ``datetime`` is the first bar's timestamp.

    ``startprice_eur`` and ``endprice_eur`` are the day's *minimum* start and end prices, not its open and close. A
    price measure is null if all its inputs are null; the volume defaults to 0.
    """
    return unpack_prices(summarize_bars(bars, by))


def summarize_intervals(bars: DataFrame, minutes: int) -> DataFrame:
    """Summarize bars in tumbling windows keyed by ``window_start`` (start inclusive, end exclusive)."""
    if minutes <= 0 or 24 * 60 % minutes:
        raise ValueError(f"Intervals of {minutes} minutes do not divide a day")
    start_second = F.expr(f"second - second % {minutes * 60} AS window_start")
    summaries = summarize_bars(bars, [start_second])
    return summaries.withColumn(
        "window_start",
        timestamp_from_day_seconds(F.col("bar_date"), F.col("window_start")),
    )


def build_interval_bars(summaries: DataFrame) -> DataFrame:
    """Convert the output of ``summarize_intervals`` to one OHLCV bar per instrument and interval."""
    return unpack_prices(summaries).select(
        "isin",
        "window_start",
        "opening_price_eur",
        "closing_price_eur",
        "minimum_price_eur",
        "maximum_price_eur",
        "traded_volume",
        "n_bars",
        "bar_date",
    )


def build_interval_rollup(bars: DataFrame, minutes: int) -> DataFrame:
    """Resample usable bars to one row per instrument and non-empty interval of ``minutes``."""
    return build_interval_bars(summarize_intervals(bars, minutes))


def with_open_close(bars: DataFrame) -> DataFrame:
    """Add the instrument's daily ``opening_price`` and ``closing_price`` to every usable bar.

    This uses a join because a window would send all bars of a heavily traded instrument-day to one task. The daily
    prices are materialized first so that Spark has accurate size statistics: it broadcasts them only if they are
    small, and otherwise splits the join's skewed partitions.
    """
    daily_prices = build_daily_rollup(bars).selectExpr(
        *DAY_KEY,
        "opening_price_eur AS opening_price",
        "closing_price_eur AS closing_price",
    )
    return usable_bars(bars).join(
        materialize_as_parquet(daily_prices, "daily-prices"), list(DAY_KEY), "left"
    )
