"""Daily reports, price models and forecasts from intraday price bars. Paths may be any URI that Spark can reach."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barlytics.functions.prices import EUR_TO_MXN
from barlytics.jobs import etl, modelling
from barlytics.jobs.archive import archive_new_files, read_archive, summarize_archive
from barlytics.jobs.backfill import backfill_reports, read_backfill
from barlytics.jobs.ledger import read_ledger, update_ledger
from barlytics.jobs.requests import publish_requests
from barlytics.jobs.revisions import RevisionHistory
from barlytics.jobs.upserts import ReportTable
from barlytics.plans.catalog import get_all_plans
from barlytics.session import get_session
from barlytics.sources.bar_store import BarStore, extract_since
from barlytics.sources.merged_table import NUM_BUCKETS
from barlytics.sources.networks import get_latest_network
from barlytics.sources.report_store import ReportStore
from barlytics.streaming.ingest import ingest_bar_files, read_ingested_bars


def extract(spark: SparkSession, source: str, date: dt.date) -> DataFrame:
    """Read the files from the day before a date onward into one table, with all their columns."""
    return extract_since(spark, source, date)


def report(
    spark: SparkSession,
    source: str,
    target: str,
    date: dt.date,
    rate: float,
    run_time: dt.datetime | None,
    lookback: bool,
) -> DataFrame:
    """Build and publish the daily report for a day's files."""
    if lookback:
        return etl.report_etl_lookback(spark, source, target, date, rate, run_time)
    return etl.report_etl(spark, source, target, date, rate, run_time).rows


def regress(
    spark: SparkSession,
    source: str,
    target: str,
    date: dt.date,
    rate: float,
    run_time: dt.datetime | None,
    period: modelling.Period | None,
    lookback: bool,
) -> DataFrame:
    """Build a daily report, then fit and evaluate the polynomial price model on that morning's rows."""
    job = (
        modelling.lookback_regression_job if lookback else modelling.day_regression_job
    )
    return job(spark, source, target, date, rate, run_time, period)


def forecast(
    spark: SparkSession,
    source: str,
    target: str,
    date: dt.date,
    rate: float,
    run_time: dt.datetime | None,
) -> DataFrame:
    """Build and publish a daily report, then train and evaluate the LSTM on its export."""
    return modelling.day_forecast_job(spark, source, target, date, rate, run_time)


def export(spark: SparkSession, target: str, version: str, csv: str) -> DataFrame:
    """Export a published report version to CSV with a row index."""
    return etl.export_version(spark, target, version, csv)


def forecast_export(spark: SparkSession, csv: str) -> DataFrame:
    """Train and evaluate the LSTM on an existing CSV export."""
    return modelling.forecast_export(spark, csv)


def archive(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Incrementally load new files into a Parquet archive."""
    archive_new_files(spark, source, target)
    return summarize_archive(read_archive(spark, target))


def ingest(
    spark: SparkSession, source: str, target: str, interval: str | None
) -> DataFrame:
    """Stream bars from incoming files into a table."""
    ingest_bar_files(BarStore(spark, source), target, interval).awaitTermination()
    return read_ingested_bars(spark, target)


def backfill(spark: SparkSession, bars: str, target: str, rate: float) -> DataFrame:
    """Backfill missing daily reports for the date folders of a bar table."""
    backfill_reports(spark.read.parquet(bars), target, rate)
    return read_backfill(spark, target)


def upsert(
    spark: SparkSession, bars: str, target: str, load: int, rate: float, buckets: int
) -> DataFrame:
    """Upsert a load of new and late-arriving bars into a daily report table."""
    table = ReportTable(spark, target, rate, buckets=buckets)
    table.apply(spark.read.parquet(bars), load)
    return table.read()


def publish(spark: SparkSession, bars: str, requests: str, target: str) -> DataFrame:
    """Process a table of run requests and publish their reports."""
    publish_requests(spark.read.parquet(bars), spark.read.parquet(requests), target)
    return versions(spark, target)


def versions(spark: SparkSession, target: str) -> DataFrame:
    """List the published report versions, newest first."""
    return (
        ReportStore(spark, target)
        .list_reports()
        .orderBy("report_name", ascending=False)
    )


def revisions(
    spark: SparkSession, target: str, history: str, buckets: int
) -> DataFrame:
    """Merge newly published report versions into a row-level revision history table."""
    table = RevisionHistory(spark, history, buckets=buckets)
    table.fold(ReportStore(spark, target))
    return table.read()


def ledger(
    spark: SparkSession, bars: str, networks: str, target: str, as_of: dt.date | None
) -> DataFrame:
    """Add new end-of-day forecasts to a ledger and reconcile earlier ones with actual prices."""
    update_ledger(
        spark.read.parquet(bars),
        get_latest_network(spark.read.parquet(networks)),
        target,
        as_of,
    )
    return read_ledger(spark, target)


def run(spark: SparkSession, plan: str, tables: str) -> DataFrame:
    """Run a predefined analysis on a folder of tables."""
    return get_all_plans()[plan](spark, tables)


COMMANDS = (
    extract,
    report,
    regress,
    forecast,
    export,
    forecast_export,
    archive,
    ingest,
    backfill,
    upsert,
    publish,
    versions,
    revisions,
    ledger,
    run,
)

# argparse options, keyed by command parameter name.
OPTIONS = {
    "source": {"required": True, "help": "root of the date folders with CSV files"},
    "target": {"required": True, "help": "folder of the job's outputs"},
    "bars": {"required": True, "help": "Parquet table of bars"},
    "requests": {"required": True, "help": "Parquet table of run requests"},
    "networks": {
        "required": True,
        "help": "Parquet table of stored networks; the newest is used",
    },
    "version": {"required": True, "help": "name of a published version"},
    "csv": {"required": True, "help": "folder of the CSV export"},
    "history": {"required": True, "help": "folder of the revision history"},
    "tables": {"required": True, "help": "folder of Parquet tables"},
    "plan": {
        "required": True,
        "choices": sorted(get_all_plans()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "date": {
        "required": True,
        "type": dt.date.fromisoformat,
        "help": "day to report, as yyyy-MM-dd",
    },
    "load": {
        "required": True,
        "type": int,
        "help": "number of the load; one that was applied before is skipped",
    },
    "rate": {
        "type": float,
        "default": EUR_TO_MXN,
        "help": "pesos per euro (default: %(default)s)",
    },
    "run_time": {
        "type": dt.datetime.fromisoformat,
        "help": "clock time that names the run (default: now)",
    },
    "period": {
        "type": dt.datetime.fromisoformat,
        "nargs": 2,
        "metavar": ("FROM", "TO"),
        "help": "rows to model",
    },
    "as_of": {
        "type": dt.date.fromisoformat,
        "help": "last evening to take bars from (default: all)",
    },
    "buckets": {
        "type": int,
        "default": NUM_BUCKETS,
        "help": "folders per date of the table (default: %(default)s)",
    },
    "lookback": {
        "action": "store_true",
        "help": "take all folders from the previous day onward",
    },
    "interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="barlytics", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        command_name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            command_name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in list(inspect.signature(command).parameters)[1:]:
            subparser.add_argument(f"--{name.replace('_', '-')}", **OPTIONS[name])
        subparser.add_argument(
            "--output",
            help="write the whole result to this new Parquet folder, not the screen",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then show the first rows of its result or write the full result to Parquet."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    output_path = args.pop("output")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("barlytics").setLevel(logging.INFO)
    result_df = command(get_session(), **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)
