"""Plans for reading, validating and archiving the raw CSV files in the ``bar_files`` table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barlytics.jobs.archive import archive_new_files, read_archive, summarize_archive
from barlytics.operators.lines import (
    audit_files,
    split_and_rebalance_lines,
    rejected_lines,
    parse_and_validate_lines,
)
from barlytics.operators.selection import split_at_boundaries
from barlytics.sources import bar_store
from barlytics.sources.object_store import write_objects
from barlytics.sources.tables import read_table
from barlytics.workspace import materialize_as_parquet, new_temp_path

REPORT_DAY = dt.date(2022, 12, 31)
DESCRIPTIVE_HEADERS = ("SecurityDesc", "Currency", "NumberOfTrades")


def restore_store(spark: SparkSession, data_dir: str) -> str:
    """Restore the ``bar_files`` snapshot to a new source store and return its root path."""
    source_path = new_temp_path(spark, "bar-store")
    write_objects(read_table(spark, data_dir, "bar_files"), source_path)
    return source_path


def scan_bar_files(
    spark: SparkSession, data_dir: str, day: dt.date = REPORT_DAY
) -> DataFrame:
    """List all files in the store, flagging those selected by the single-day and lookback runs for ``day``."""
    return bar_store.BarStore(spark, restore_store(spark, data_dir)).inventory(day)


def read_bars_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all files in the store into a single typed DataFrame of bars."""
    return bar_store.read_bars_csv(spark, restore_store(spark, data_dir))


def lookback_extract(
    spark: SparkSession, data_dir: str, day: dt.date = REPORT_DAY
) -> DataFrame:
    """Extract the bars delivered from the day before ``day`` onward, including their descriptive columns."""
    return bar_store.extract_since(
        spark, restore_store(spark, data_dir), day, DESCRIPTIVE_HEADERS
    )


def audit_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing and extra columns, along with its total and rejected line counts."""
    return audit_files(
        split_and_rebalance_lines(read_table(spark, data_dir, "bar_files"))
    )


def quarantine_bar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a quarantine table of invalid lines with their file, line number and rejection reason."""
    lines_df = split_and_rebalance_lines(read_table(spark, data_dir, "bar_files"))
    return materialize_as_parquet(
        rejected_lines(parse_and_validate_lines(lines_df)), "quarantine"
    )


def archive_bar_files(
    spark: SparkSession,
    data_dir: str,
    first_load_at: dt.datetime = dt.datetime(2022, 12, 31, 12),
) -> DataFrame:
    """Load an archive incrementally and return its summary.

    The job runs three times: as of ``first_load_at``, after all files have arrived, and again with no new files.
    """
    source_path = new_temp_path(spark, "bar-store")
    archive_path = new_temp_path(spark, "archive")
    for batch_df in split_at_boundaries(
        read_table(spark, data_dir, "bar_files"), "last_modified", [first_load_at]
    ):
        write_objects(batch_df, source_path)
        archive_new_files(spark, source_path, archive_path)
    archive_new_files(spark, source_path, archive_path)
    return summarize_archive(read_archive(spark, archive_path))
