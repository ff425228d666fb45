"""Data quality checks and approximate statistics for the ``bars`` table."""

from pyspark.sql import DataFrame, SparkSession

from barlytics.operators import quality, sketches
from barlytics.sources.tables import read_table


def bar_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, malformed, implausible, misfiled and duplicate bars per date folder."""
    return quality.profile_bar_quality(read_table(spark, data_dir, "bars"))


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative fraction of each trading day's bars delivered, by delay in days."""
    return quality.compute_delivery_completeness(read_table(spark, data_dir, "bars"))


def report_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument and day that has trades but is excluded from the daily report, with the reason."""
    return quality.find_report_exclusions(read_table(spark, data_dir, "bars"))


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report rows added, removed or changed by bars that arrived after the trading day ended."""
    return quality.find_report_restatements(read_table(spark, data_dir, "bars"))


def approx_active_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct instruments traded per day, week and month."""
    return sketches.approx_active_instruments(read_table(spark, data_dir, "bars"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper quantiles of each instrument's end price."""
    return sketches.approx_price_quantiles(read_table(spark, data_dir, "bars"))
