"""The daily report and the tables derived from it."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlytics.functions.dates import TimeRange
from barlytics.functions.prices import (
    EUR_TO_MXN,
    convert_currency,
    percent_change,
    row_stddev,
)
from barlytics.operators.bars import select_bar_columns
from barlytics.operators.rollup import build_daily_rollup
from barlytics.operators.selection import filter_by_time_of_day
from barlytics.schema import REPORT_COLUMNS

MORNING = TimeRange(dt.time(8), dt.time(12))


def instrument_history_window() -> WindowSpec:
    """Return a per-instrument window ordered by date. With one row per day, trading activity cannot skew it."""
    return Window.partitionBy("isin").orderBy("datetime")


def drop_incomplete(report: DataFrame, implied: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a missing report value. Skip ``implied`` columns, which are only missing when another is."""
    return report.dropna(
        subset=[name for name in REPORT_COLUMNS if name not in implied]
    )


def is_reported(first_bar_range: TimeRange = MORNING) -> Column:
    """Return a predicate for the daily summaries that ``finalize_report`` includes."""
    prices = F.array(
        "startprice_eur", "endprice_eur", "minimum_price_eur", "maximum_price_eur"
    )
    return first_bar_range.contains(F.col("datetime")) & F.forall(prices, F.isnotnull)


def finalize_report(
    rollup: DataFrame,
    rate: float | Column = EUR_TO_MXN,
    first_bar_range: TimeRange = MORNING,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert a daily rollup to report rows, appending the columns listed in ``keep``."""
    start_price = F.col("startprice_eur")
    end_price = F.col("endprice_eur")
    enriched = filter_by_time_of_day(rollup, first_bar_range).withColumns(
        {
            "daily_traded_volume": F.col("traded_volume"),
            "desviacion_estandar": row_stddev(start_price, end_price),
            "endprice_mxn": convert_currency(end_price, rate),
        }
    )
    # Non-null start and end prices imply a non-null open and close. Only the open and close require a sort, so
    # excluding them from the null check lets jobs that do not read them skip it.
    return drop_incomplete(
        enriched.select(*REPORT_COLUMNS, *keep),
        implied=("opening_price_eur", "closing_price_eur"),
    )


def build_daily_report(
    bars: DataFrame,
    rate: float | Column = EUR_TO_MXN,
    first_bar_range: TimeRange = MORNING,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build one complete row per instrument and day whose *first* bar falls in ``first_bar_range``.

    The measures cover the whole day, including afternoon bars. ``desviacion_estandar`` is the standard deviation of
    the day's minimum start price and minimum end price; ``endprice_mxn`` is the latter times ``rate``. Columns in
    ``by`` are additional grouping keys, and each group is reported independently.
    """
    return finalize_report(build_daily_rollup(bars, by), rate, first_bar_range, keep=by)


def build_session_report(
    bars: DataFrame, session: TimeRange = MORNING, rate: float = EUR_TO_MXN
) -> DataFrame:
    """Build the report from the bars within ``session``. Other bars are ignored and cannot exclude a day."""
    in_session = session.contains_text(F.col("bar_time"))
    return build_daily_report(
        select_bar_columns(bars).filter(in_session), rate, session
    )


def weekly_rollup(report: DataFrame, rate: float = EUR_TO_MXN) -> DataFrame:
    """Aggregate the report to one row per instrument and week (Monday to Sunday)."""
    return (
        report.groupBy(
            "isin", F.trunc(F.col("datetime").cast("date"), "week").alias("week_start")
        )
        .agg(
            F.min_by("opening_price_eur", "datetime").alias("opening_price_eur"),
            F.max_by("closing_price_eur", "datetime").alias("closing_price_eur"),
            F.min("minimum_price_eur").alias("minimum_price_eur"),
            F.max("maximum_price_eur").alias("maximum_price_eur"),
            F.sum("daily_traded_volume").alias("traded_volume"),
            F.count("*").alias("n_days"),
        )
        .withColumn(
            "closing_price_mxn", convert_currency(F.col("closing_price_eur"), rate)
        )
    )


def compute_close_change(report: DataFrame) -> DataFrame:
    """Compute the percent change from each instrument's previous reported close, regardless of date gaps."""
    history_window = instrument_history_window()
    return report.select(
        "isin",
        "datetime",
        "closing_price_eur",
        F.lag(F.col("datetime").cast("date"))
        .over(history_window)
        .alias("previous_date"),
        F.lag("closing_price_eur")
        .over(history_window)
        .alias("previous_closing_price_eur"),
    ).withColumn(
        "change_percent",
        percent_change(F.col("closing_price_eur"), F.col("previous_closing_price_eur")),
    )
