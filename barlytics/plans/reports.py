"""Reports and rollups over the ``bars`` table."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from barlytics.functions.dates import TimeRange
from barlytics.functions.prices import EUR_TO_MXN
from barlytics.operators import report, rollup
from barlytics.operators.bars import label_time_ranges, usable_bars, with_dispersion
from barlytics.schema import PRICE_COLUMNS
from barlytics.sources.tables import read_table

TRADING_HOURS = {
    "morning": report.MORNING,
    "overnight": TimeRange(dt.time(17), dt.time(7, 59, 59)),
}


def daily_report(
    spark: SparkSession, data_dir: str, rate: float = EUR_TO_MXN
) -> DataFrame:
    """Return OHLC prices, volume, dispersion and MXN price per instrument and day."""
    return report.build_daily_report(read_table(spark, data_dir, "bars"), rate)


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bars per instrument and day, without the report's time and completeness filters."""
    return rollup.build_daily_rollup(read_table(spark, data_dir, "bars")).selectExpr(
        "isin",
        "datetime",
        "opening_price_eur",
        "closing_price_eur",
        "minimum_price_eur",
        "maximum_price_eur",
        "traded_volume AS daily_traded_volume",
        "startprice_eur",
        "endprice_eur",
    )


def morning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report using only bars from 08:00 to 12:00."""
    return report.build_session_report(
        read_table(spark, data_dir, "bars"), report.MORNING
    )


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OHLC prices and volume per instrument and clock hour."""
    hourly_df = rollup.build_interval_rollup(
        read_table(spark, data_dir, "bars"), minutes=60
    )
    return hourly_df.withColumnRenamed("window_start", "hour_start").drop("bar_date")


def weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the daily report per instrument and week."""
    return report.weekly_rollup(daily_report(spark, data_dir))


def report_close_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily close with the instrument's previous reported close."""
    return report.compute_close_change(daily_report(spark, data_dir))


def bars_with_open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable bar with its instrument's daily opening and closing prices."""
    return rollup.with_open_close(read_table(spark, data_dir, "bars")).select(
        "isin", "datetime", "startprice", "endprice", "opening_price", "closing_price"
    )


def between_time(
    spark: SparkSession, data_dir: str, ranges: Mapping[str, TimeRange] = TRADING_HOURS
) -> DataFrame:
    """Return the usable bars in each named time-of-day range, across all dates."""
    labelled_df = label_time_ranges(
        usable_bars(read_table(spark, data_dir, "bars")), ranges
    )
    return labelled_df.select(
        "time_range", "datetime", "isin", *PRICE_COLUMNS, "tradedvolume"
    )


def bar_dispersion_mxn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price standard deviation and MXN end price of each bar, including unusable bars."""
    return with_dispersion(read_table(spark, data_dir, "bars")).select(
        "isin",
        "bar_date",
        "bar_time",
        "desviacion_estandar",
        "price_stddev",
        "endprice_mxn",
    )
