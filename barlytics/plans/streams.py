"""Streaming plans that replay a full table in several batches, restarting the job between batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barlytics.jobs.upserts import IntervalTable, ReportTable
from barlytics.operators.bars import select_bar_columns
from barlytics.plans.reports import daily_report
from barlytics.schema import REPORT_COLUMNS
from barlytics.sources.networks import get_latest_network
from barlytics.sources.tables import read_table
from barlytics.streaming import forecasts
from barlytics.streaming.ingest import ingest_bar_files, read_ingested_bars
from barlytics.streaming.replay import replay_files, replay_table
from barlytics.streaming.scoring import read_scores, score_scenarios
from barlytics.streaming.tables import maintain_table
from barlytics.workspace import new_temp_path


def _replay_bars(
    spark: SparkSession, data_dir: str, start_job: Callable[[DataFrame], StreamingQuery]
) -> None:
    bars = select_bar_columns(read_table(spark, data_dir, "bars"), "delivered_at")
    replay_table(bars, "delivered_at", start_job)


def stream_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files as they arrive in date folders and return the typed bars."""
    target = new_temp_path(spark, "ingested")
    replay_files(
        read_table(spark, data_dir, "bar_files"),
        lambda store: ingest_bar_files(store, target),
    )
    return read_ingested_bars(spark, target)


def stream_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the daily report. Late-arriving bars can update, insert or delete rows."""
    table = ReportTable(spark, new_temp_path(spark, "report-table"))
    _replay_bars(spark, data_dir, lambda bars: maintain_table(bars, table))
    return table.read().select(*REPORT_COLUMNS)


def stream_quarter_hour_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain OHLC prices and volume per instrument and 15-minute window."""
    table = IntervalTable(spark, new_temp_path(spark, "quarter-hours"), minutes=15)
    _replay_bars(spark, data_dir, lambda bars: maintain_table(bars, table))
    return table.read().drop("bar_date")


def stream_scenario_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ``price_scenarios`` rows as they arrive, using a price model fitted once in advance."""
    target = new_temp_path(spark, "scores")
    report = daily_report(spark, data_dir)
    scenarios = read_table(spark, data_dir, "price_scenarios")
    replay_table(
        scenarios, "scenario_id", lambda stream: score_scenarios(stream, report, target)
    )
    return read_scores(spark, target)


def stream_next_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each instrument's next-session forecast as bars arrive, using the latest stored network."""
    target = new_temp_path(spark, "forecasts")
    network = get_latest_network(read_table(spark, data_dir, "saved_networks"))
    _replay_bars(
        spark,
        data_dir,
        lambda bars: forecasts.maintain_forecasts(bars, network, target),
    )
    return forecasts.read_forecasts(spark, target)


def stream_lstm_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the latest stored network on each batch's new days and return error metrics per version."""
    target = new_temp_path(spark, "retraining")
    networks = read_table(spark, data_dir, "saved_networks")
    _replay_bars(
        spark, data_dir, lambda bars: forecasts.retrain_network(bars, networks, target)
    )
    return forecasts.read_network_versions(spark, target).select(
        "network_id", "batch", *forecasts.VERSION_METRIC_TYPES
    )
