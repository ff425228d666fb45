"""Plans that replay the ``bars`` table through the incremental jobs in delivery order."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barlytics.jobs.backfill import backfill_reports, read_backfill
from barlytics.jobs.upserts import LatestBarTable, ReportTable
from barlytics.operators.selection import split_at_boundaries
from barlytics.sources.tables import read_table
from barlytics.workspace import new_temp_path

MID_DECEMBER = dt.datetime(2022, 12, 15, 12)
YEAR_END = dt.datetime(2022, 12, 31, 12)


def report_upsert_late_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three batches of bars into a daily report table, replay the last batch and return the table."""
    table = ReportTable(spark, new_temp_path(spark, "report-table"))
    batches = split_at_boundaries(
        read_table(spark, data_dir, "bars"), "delivered_at", [MID_DECEMBER, YEAR_END]
    )
    for batch_id in (1, 2, 3, 3):
        table.apply(batches[batch_id - 1], batch_id)
    return table.read().drop("bar_date")


def merge_redelivered_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two batches into a bar table and return the latest version of each bar."""
    table = LatestBarTable(spark, new_temp_path(spark, "bar-table"))
    for batch_id, batch_df in enumerate(
        split_at_boundaries(
            read_table(spark, data_dir, "bars"), "delivered_at", [MID_DECEMBER]
        ),
        1,
    ):
        table.apply(batch_df, batch_id)
    return table.read().drop("bar_date")


def report_backfill_resume(
    spark: SparkSession, data_dir: str, stop: dt.date = dt.date(2022, 12, 12)
) -> DataFrame:
    """Backfill the single-day report for each date folder, stopping before ``stop`` and resuming in a second run."""
    bars_df = read_table(spark, data_dir, "bars")
    target_path = new_temp_path(spark, "backfill")
    backfill_reports(bars_df, target_path, stop_before=stop)
    backfill_reports(bars_df, target_path)
    return read_backfill(spark, target_path)
