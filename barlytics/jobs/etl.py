"""ETL jobs that build and publish reports from CSV files.

In addition to the report versions, a run writes these folders under its target:

``report_csv``
    The latest run's report, with ``datetime`` as the first column.
``export_csv``
    The latest single-day run's published report, with a row index.
``rejected_lines``
    Lines that could not be parsed as bars, partitioned by run.

A failed read or write aborts the run, so it never continues with stale output from an earlier run.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barlytics.functions.prices import EUR_TO_MXN
from barlytics.operators.lines import (
    accepted_bars,
    parse_lines,
    rejected_lines,
    drop_accepted_raw_text,
)
from barlytics.operators.ordering import IndexedRows
from barlytics.operators.report import build_daily_report
from barlytics.schema import REPORT_COLUMNS
from barlytics.sources.bar_store import BarStore
from barlytics.sources.report_files import export_report_csv, write_report_csv
from barlytics.sources.report_store import (
    ReportStore,
    format_run_timestamp,
    format_version_name,
)
from barlytics.workspace import cached, materialize

EXPORT_COLUMNS = tuple(name for name in REPORT_COLUMNS if name != "datetime")


def build_report_from_lines(
    lines_df: DataFrame, target: str, rate: float, run_time: dt.datetime
) -> DataFrame:
    """Parse ``lines_df`` once and build the daily report. Writes ``rejected_lines`` and ``report_csv``."""
    with cached(drop_accepted_raw_text(parse_lines(lines_df))) as parsed_df:
        report_df = materialize(build_daily_report(accepted_bars(parsed_df), rate))
        rejected_df = rejected_lines(parsed_df).hint("rebalance")
        rejected_df.write.parquet(
            f"{target}/rejected_lines/run={format_run_timestamp(run_time)}",
            mode="overwrite",
        )
    write_report_csv(report_df, f"{target}/report_csv")
    return report_df


def report_etl(
    spark: SparkSession,
    source: str,
    target: str,
    arg_date: dt.date,
    rate: float = EUR_TO_MXN,
    run_time: dt.datetime | None = None,
) -> IndexedRows:
    """Build and publish the report for the ``arg_date`` folder, read it back and export it. Return the exported rows.

    ``run_time`` determines the published version name and defaults to the current time.
    """
    run_time = run_time or dt.datetime.now()
    store = ReportStore(spark, target)
    name = format_version_name(run_time)
    store.require_unused(name)
    store.publish(
        build_report_from_lines(
            BarStore(spark, source).scan_day(arg_date), target, rate, run_time
        ),
        name,
    )
    return export_report_csv(store.read(name), f"{target}/export_csv", EXPORT_COLUMNS)


def export_version(
    spark: SparkSession, target: str, name: str, export_path: str
) -> DataFrame:
    """Export the published version ``name`` as is to CSV at ``export_path``, with a row index. Return the rows.

    Overwrites any previous export, unless the version is missing or incomplete. Does not rebuild the report.
    """
    return export_report_csv(ReportStore(spark, target).read(name), export_path).rows


def report_etl_lookback(
    spark: SparkSession,
    source: str,
    target: str,
    arg_date: dt.date,
    rate: float = EUR_TO_MXN,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Build, publish and return a single report covering all folders from the day before ``arg_date`` onward."""
    run_time = run_time or dt.datetime.now()
    store = ReportStore(spark, target)
    name = format_version_name(run_time)
    store.require_unused(name)
    store.publish(
        build_report_from_lines(
            BarStore(spark, source).scan_since(arg_date), target, rate, run_time
        ),
        name,
    )
    return store.read(name)
