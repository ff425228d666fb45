"""LSTM forecasting plans: training, inference with saved networks, and evaluation."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barlytics.jobs import modelling
from barlytics.jobs.fine_tuning import fine_tune
from barlytics.jobs.ledger import read_ledger, update_ledger
from barlytics.models import forecasts, tuning
from barlytics.models.training import (
    SHARD_WINDOWS,
    TrainingSettings,
    WindowSet,
    train_by_epoch,
)
from barlytics.operators.splits import SEED
from barlytics.operators.windows import (
    build_instrument_windows,
    build_latest_windows,
    build_sequence_windows,
)
from barlytics.parallelism import repartition_for_compute
from barlytics.plans.features import price_sequence
from barlytics.plans.files import REPORT_DAY, restore_store
from barlytics.plans.publishing import export_report_csv
from barlytics.plans.reports import daily_report
from barlytics.schema import REPORT_KEY
from barlytics.sources.networks import iter_networks, network_to_df, get_latest_network
from barlytics.sources.tables import read_table
from barlytics.workspace import new_temp_path, materialize, create_small_df


def fit_lstm(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 3,
    batch_size: int = 1,
    seed: int = SEED,
    shard_windows: int = SHARD_WINDOWS,
    target: str | None = None,
) -> DataFrame:
    """Train the network on the report as a single series, save its weights and return the loss after each epoch."""
    train_windows = WindowSet.of(
        materialize(
            build_sequence_windows(price_sequence(spark, data_dir)).filter(
                "split = 'train'"
            )
        )
    )
    epoch_states = list(
        train_by_epoch(
            train_windows,
            TrainingSettings(
                epochs, batch_size, seed=seed, shard_windows=shard_windows
            ),
        )
    )
    network = epoch_states[-1].learner.network
    network_to_df(spark, network, network_id=1).write.parquet(
        target or new_temp_path(spark, "network")
    )
    rows = [
        (epoch, train_windows.size, len(network.weights), loss)
        for epoch, loss in enumerate(train_windows.losses(epoch_states))
    ]
    return create_small_df(
        spark, rows, "epoch int, n_windows bigint, n_parameters bigint, loss double"
    )


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the network on the full report history, treated as a single series."""
    predictions_df = forecasts.forecast_sequence(price_sequence(spark, data_dir))
    return predictions_df.select("pos", *REPORT_KEY, "actual", "prediction", "rmse")


def day_forecast_job(
    spark: SparkSession, data_dir: str, day: dt.date = REPORT_DAY
) -> DataFrame:
    """Publish and export a report from one day's CSV files, then train and evaluate a network on the export."""
    return modelling.day_forecast_job(
        spark, restore_store(spark, data_dir), new_temp_path(spark, "reports"), day
    )


def forecast_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report history as CSV, then train and evaluate the network using only the export path as input."""
    export_path = new_temp_path(spark, "export")
    export_report_csv(spark, data_dir, export_path)
    return modelling.forecast_export(spark, export_path)


def predict_lstm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest saved network's one-step predictions for the test rows, treating the report as one series."""
    network = get_latest_network(read_table(spark, data_dir, "saved_networks"))
    test_df = build_sequence_windows(price_sequence(spark, data_dir), tests_only=True)
    return forecasts.predict_lstm(test_df, network).select(
        "pos", *REPORT_KEY, "actual", "prediction"
    )


def forecast_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-instrument RMSE of the naive last-price forecast, the baseline for trained models."""
    return forecasts.baseline_errors(
        build_instrument_windows(daily_report(spark, data_dir))
    )


def forecast_per_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a separate network per instrument and evaluate it on the last 20% of that instrument's days."""
    predictions_df = forecasts.forecast_per_instrument(daily_report(spark, data_dir))
    return predictions_df.select(*REPORT_KEY, "actual", "prediction", "rmse")


def forecast_shared_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one network on all per-instrument series and evaluate it on each instrument's latest days."""
    predictions_df = forecasts.forecast_with_shared_network(
        daily_report(spark, data_dir)
    )
    return predictions_df.select(*REPORT_KEY, "actual", "prediction", "scaled_rmse")


def compare_saved_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved network's per-instrument test error with the last-price baseline."""
    networks = iter_networks(read_table(spark, data_dir, "saved_networks"))
    return forecasts.compare_networks(
        build_instrument_windows(daily_report(spark, data_dir)), networks
    )


def forecast_days_ahead(
    spark: SparkSession, data_dir: str, steps: int = 5
) -> DataFrame:
    """Recursively forecast each instrument's next ``steps`` trading sessions with the latest saved network."""
    network = get_latest_network(read_table(spark, data_dir, "saved_networks"))
    windows_df = build_latest_windows(
        repartition_for_compute(daily_report(spark, data_dir), "isin")
    )
    predictions_df = forecasts.forecast_ahead(windows_df, network, steps)
    return predictions_df.select("isin", "step", "last_datetime", "prediction")


def forecast_horizon_errors(
    spark: SparkSession, data_dir: str, steps: int = 5
) -> DataFrame:
    """Compute the latest saved network's test error by forecast horizon, measured in trading sessions."""
    network = get_latest_network(read_table(spark, data_dir, "saved_networks"))
    return forecasts.errors_by_horizon(daily_report(spark, data_dir), network, steps)


def forecast_ledger(
    spark: SparkSession, data_dir: str, first_as_of: dt.date = dt.date(2022, 12, 15)
) -> DataFrame:
    """Build a ledger of point-in-time end-of-day forecasts and their actuals in two incremental runs."""
    bars_df = read_table(spark, data_dir, "bars")
    ledger_path = new_temp_path(spark, "ledger")
    network = get_latest_network(read_table(spark, data_dir, "saved_networks"))
    update_ledger(bars_df, network, ledger_path, first_as_of)
    update_ledger(bars_df, network, ledger_path)
    return read_ledger(spark, ledger_path)


def resume_lstm_training(
    spark: SparkSession,
    data_dir: str,
    stop_after: int = 5,
    updates: int = 10,
    target: str | None = None,
) -> DataFrame:
    """Fine-tune the latest saved network on all instruments, stopping and resuming once, and return the losses."""
    train_windows = WindowSet.of(
        materialize(
            build_instrument_windows(daily_report(spark, data_dir)).filter(
                "split = 'train'"
            )
        )
    )
    networks_df = read_table(spark, data_dir, "saved_networks")
    checkpoint_dir = target or new_temp_path(spark, "fine-tuning")
    fine_tune(train_windows, networks_df, checkpoint_dir, stop_after)
    return fine_tune(train_windows, networks_df, checkpoint_dir, updates)


def tune_lstm(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run a grid search over window length, layer width, batch size and epochs.

    Save the best network and return all trials, best first.
    """
    best_model, trials_df = tuning.tune_lstm(daily_report(spark, data_dir))
    network_to_df(spark, best_model.learner.network, network_id=1).write.parquet(
        target or new_temp_path(spark, "network")
    )
    return trials_df
