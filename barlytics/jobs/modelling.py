"""End-to-end jobs that build a report from CSV files, then train and evaluate a model.

Their outputs are described in ``barlytics.jobs.etl``. The regression jobs also write ``plot_data``, containing the
label and ``minimum_price_eur`` for every training row.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.functions.prices import EUR_TO_MXN
from barlytics.jobs.etl import report_etl, build_report_from_lines
from barlytics.models.backtests import Holdout, random_holdout
from barlytics.models.forecasts import forecast_sequence
from barlytics.models.training import TrainingSettings
from barlytics.operators.features import LABEL
from barlytics.operators.report import MORNING
from barlytics.operators.selection import filter_by_timestamp_range
from barlytics.operators.splits import SEED, TEST_FRACTION
from barlytics.operators.windows import PRICE_COLUMN
from barlytics.schema import REPORT_COLUMNS, REPORT_KEY
from barlytics.sources.bar_store import BarStore
from barlytics.sources.report_files import read_export_series
from barlytics.sources.report_store import ReportStore, format_version_name

# Synthetic row scored by every fitted model as a sanity check: open, low, high, volume and minimum start price.
SAMPLE_FEATURES = (50.0, 40.0, 60.0, 10000.0, 45.0)

type Period = tuple[dt.datetime, dt.datetime]


def morning_period(day: dt.date) -> Period:
    """Return the period from 08:00 to 12:00 on ``day``."""
    return dt.datetime.combine(day, MORNING.start), dt.datetime.combine(
        day, MORNING.end
    )


def _fit_and_plot(
    report: DataFrame,
    target: str,
    label: str = LABEL,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> Holdout:
    holdout = random_holdout(report, label, test_share, seed)
    train_df = holdout.rows.filter("split = 'train'").select(
        "minimum_price_eur", "actual"
    )
    plot_df = train_df.withColumn(label, F.col("actual")).drop("actual")
    plot_df.write.parquet(f"{target}/plot_data", mode="overwrite")
    return holdout


def _summary_columns(holdout: Holdout) -> list[Column]:
    return [
        F.lit(holdout.r2).cast("double").alias("r2"),
        F.lit(holdout.model.predict(SAMPLE_FEATURES)).alias("sample_prediction"),
    ]


def price_regression(
    report: DataFrame,
    target: str,
    label: str = LABEL,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Fit the polynomial model on a random training split of ``report`` and score every row.

    ``r2`` (on the test split) and ``sample_prediction`` (for ``SAMPLE_FEATURES``) are constant across rows.
    """
    holdout = _fit_and_plot(report, target, label, test_share, seed)
    return holdout.rows.select(
        *REPORT_KEY, "split", "actual", "prediction", *_summary_columns(holdout)
    )


def day_regression_job(
    spark: SparkSession,
    source: str,
    target: str,
    arg_date: dt.date,
    rate: float = EUR_TO_MXN,
    run_time: dt.datetime | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Build the ``arg_date`` folder's report and run ``price_regression`` on ``period`` (default: that morning)."""
    report = build_report_from_lines(
        BarStore(spark, source).scan_day(arg_date),
        target,
        rate,
        run_time or dt.datetime.now(),
    )
    return price_regression(
        filter_by_timestamp_range(report, *(period or morning_period(arg_date))), target
    )


def lookback_regression_job(
    spark: SparkSession,
    source: str,
    target: str,
    arg_date: dt.date,
    rate: float = EUR_TO_MXN,
    run_time: dt.datetime | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Build a report for folders from the day before ``arg_date`` onward, fit on ``period``, then publish all rows.

    Returns the published version with the model results. ``split`` and ``prediction`` are null outside ``period``.
    """
    run_time = run_time or dt.datetime.now()
    store = ReportStore(spark, target)
    name = format_version_name(run_time)
    store.require_unused(name)
    report = build_report_from_lines(
        BarStore(spark, source).scan_since(arg_date), target, rate, run_time
    )
    holdout = _fit_and_plot(
        filter_by_timestamp_range(report, *(period or morning_period(arg_date))), target
    )
    store.publish(report, name)
    scored_df = store.read(name).join(
        holdout.rows.select(*REPORT_KEY, "split", "prediction"),
        list(REPORT_KEY),
        "left",
    )
    return scored_df.select(
        *REPORT_COLUMNS, "split", "prediction", *_summary_columns(holdout)
    )


def day_forecast_job(
    spark: SparkSession,
    source: str,
    target: str,
    arg_date: dt.date,
    rate: float = EUR_TO_MXN,
    run_time: dt.datetime | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Run ``report_etl``, then train and evaluate the LSTM on the exported prices as a single series.

    Adjacent rows belong to different instruments. For time series forecasts, use ``build_instrument_windows``.
    """
    export = report_etl(spark, source, target, arg_date, rate, run_time)
    series = export._replace(rows=export.rows.select("pos", "isin", PRICE_COLUMN))
    return forecast_sequence(series, settings).select(
        "pos", "isin", "actual", "prediction", "rmse"
    )


def forecast_export(
    spark: SparkSession, path: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Train and evaluate the LSTM on an existing CSV export's prices as a single series. Does not write a report."""
    series = read_export_series(spark, path, PRICE_COLUMN)
    return forecast_sequence(series, settings).select(
        "pos", "actual", "prediction", "rmse"
    )
