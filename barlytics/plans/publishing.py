"""Plans for publishing reports and reading them back."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.jobs import etl
from barlytics.jobs.requests import publish_requests
from barlytics.jobs.revisions import RevisionHistory
from barlytics.plans.files import REPORT_DAY, restore_store
from barlytics.plans.incremental import MID_DECEMBER
from barlytics.plans.reports import daily_report
from barlytics.sources import report_files
from barlytics.sources.report_store import ReportStore
from barlytics.sources.tables import read_table
from barlytics.workspace import new_temp_path


def report_etl(
    spark: SparkSession, data_dir: str, day: dt.date = REPORT_DAY
) -> DataFrame:
    """Run the single-day ETL: publish a Parquet report from CSV files, read it back and export it as indexed CSV."""
    return etl.report_etl(
        spark, restore_store(spark, data_dir), new_temp_path(spark, "reports"), day
    ).rows


def report_etl_lookback(
    spark: SparkSession, data_dir: str, day: dt.date = REPORT_DAY
) -> DataFrame:
    """Run the lookback ETL: publish one report covering all CSV files from the day before ``day`` onward."""
    return etl.report_etl_lookback(
        spark, restore_store(spark, data_dir), new_temp_path(spark, "reports"), day
    )


def _publish_history(spark: SparkSession, data_dir: str) -> str:
    history_path = new_temp_path(spark, "report-history")
    report_files.write_report_parquet(daily_report(spark, data_dir), history_path)
    return history_path


def export_report_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Convert the published report history from Parquet to indexed CSV and read it back."""
    published_df = report_files.read_report_parquet(
        spark, _publish_history(spark, data_dir)
    )
    return report_files.export_report_csv(
        published_df, target or new_temp_path(spark, "export")
    ).rows


def read_report_range(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = dt.datetime(2022, 12, 31, 8),
    end: dt.datetime = dt.datetime(2022, 12, 31, 12),
    columns: Sequence[str] = ("isin", "datetime", "mnemonic", "endprice_eur"),
) -> DataFrame:
    """Read ``columns`` from a time range of the published report history, ignoring any that are not in its schema."""
    return report_files.read_report_range(
        spark, _publish_history(spark, data_dir), start, end, columns
    )


def _publish_requests(spark: SparkSession, data_dir: str) -> ReportStore:
    target_path = new_temp_path(spark, "reports")
    publish_requests(
        read_table(spark, data_dir, "bars"),
        read_table(spark, data_dir, "run_requests"),
        target_path,
    )
    return ReportStore(spark, target_path)


def publish_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every request in ``run_requests`` and return all published versions."""
    return _publish_requests(spark, data_dir).read_all()


def list_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the run timestamp, size and date range of each version published from ``run_requests``."""
    return _publish_requests(spark, data_dir).list_reports()


def latest_published_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published record for each instrument and day across all versions."""
    return _publish_requests(spark, data_dir).read_latest()


def export_named_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the largest published version by name as indexed CSV, overwriting an export of the earliest version."""
    store = _publish_requests(spark, data_dir)
    export_path = new_temp_path(spark, "export")
    counts_df = store.read_all().groupBy("report_name").count()
    earliest_name, largest_name = counts_df.agg(
        F.min("report_name"), F.max(F.struct("count", "report_name"))["report_name"]
    ).first()
    if earliest_name is None:
        raise FileNotFoundError(f"{store.root} has no published version")
    etl.export_version(spark, store.root, earliest_name, export_path)
    return etl.export_version(spark, store.root, largest_name, export_path).select(
        F.lit(largest_name).alias("report_name"), "*"
    )


def report_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of published values for each instrument and day in two incremental loads."""
    store = _publish_requests(spark, data_dir)
    history = RevisionHistory(spark, new_temp_path(spark, "revisions"))
    history.fold(store, before=MID_DECEMBER)
    history.fold(store)
    return history.read()
