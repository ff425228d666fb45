"""LSTM forecasting and evaluation on the windows built by ``barlytics.operators.windows``."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.metrics import rmse, scaled_rmse
from barlytics.models.lstm import Network
from barlytics.models.shards import history_matrix
from barlytics.models.training import TrainingRun, TrainingSettings, fit_lstm
from barlytics.operators.ordering import IndexedRows
from barlytics.operators.report import instrument_history_window
from barlytics.operators.windows import (
    PRICE_COLUMN,
    build_instrument_windows,
    build_sequence_windows,
    get_window_scaler,
)
from barlytics.parallelism import ensure_min_parallelism, repartition_for_compute
from barlytics.workspace import materialize


def _autoregressive_predictions(networks: Sequence[Network], steps: int = 1) -> Column:
    """Return an array column with each network's next ``steps`` scaled predictions for ``history``.

    Each prediction is fed back as input to the following steps.
    """

    @F.arrow_udf("array<double>")
    def forecast(histories: pa.Array) -> pa.Array:
        observed, outputs = history_matrix(histories), []
        for network in networks:
            window = observed
            for _ in range(steps):
                outputs.append(network.predict(window))
                window = np.column_stack([window[:, 1:], outputs[-1]])
        values = np.column_stack(outputs).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, len(outputs)), values
        )

    return forecast("history")


def predict_lstm(windows: DataFrame, network: Network) -> DataFrame:
    """Add a ``prediction`` column with the one-step forecast for ``history``, inverse-scaled to a price."""
    return windows.withColumn(
        "prediction",
        get_window_scaler().inverse(_autoregressive_predictions([network])[0]),
    )


def forecast_ahead(windows: DataFrame, network: Network, steps: int) -> DataFrame:
    """Return one row per window and ``step`` (1 to ``steps``), with the ``prediction`` that many sessions ahead."""
    forecasts_df = windows.select(
        "*",
        F.posexplode(_autoregressive_predictions([network], steps)).alias(
            "step", "prediction"
        ),
    )
    return forecasts_df.withColumns(
        {
            "step": F.col("step") + 1,
            "prediction": get_window_scaler().inverse(F.col("prediction")),
        }
    )


def _train_and_test(
    windows: DataFrame, settings: TrainingSettings, metric: Column, metric_name: str
) -> DataFrame:
    network = fit_lstm(windows.filter("split = 'train'"), settings)
    predictions_df = materialize(
        predict_lstm(windows.filter("split = 'test'"), network)
    )
    return predictions_df.withColumn(
        metric_name, F.lit(predictions_df.agg(metric).first()[0]).cast("double")
    )


def forecast_sequence(
    series: IndexedRows,
    settings: TrainingSettings = TrainingSettings(),
    value_col: str = PRICE_COLUMN,
) -> DataFrame:
    """Train on the earlier part of one series and return its test windows with ``prediction`` and ``rmse``."""
    return _train_and_test(
        materialize(build_sequence_windows(series, value_col)), settings, rmse(), "rmse"
    )


def forecast_with_shared_network(
    report: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Train one network on all instruments and return the test windows with ``prediction`` and ``scaled_rmse``."""
    windows = materialize(build_instrument_windows(report))
    if windows.isEmpty():
        return windows.withColumns(
            dict.fromkeys(["prediction", "scaled_rmse"], F.lit(None).cast("double"))
        )
    return _train_and_test(windows, settings, scaled_rmse(), "scaled_rmse")


def forecast_per_instrument(
    report: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Train one network per instrument and return the test windows with ``prediction`` and per-instrument ``rmse``.

    An instrument has at most one window per day, so its training data fits in one task regardless of trading volume.
    Windowing and training share a single shuffle.
    """
    windows = build_instrument_windows(repartition_for_compute(report, "isin"))
    initial_run = TrainingRun(settings.new_learner(), settings)

    def train_and_predict(series: pa.Table) -> pa.Table:
        series = series.sort_by("pos")
        histories = history_matrix(series["history"].combine_chunks())
        labels = series["label"].to_numpy()
        test_mask = series["split"].to_numpy() == "test"
        run = initial_run
        rng = np.random.default_rng(settings.seed)
        for _ in range(settings.epochs):
            train_indices = rng.permutation(np.flatnonzero(~test_mask))
            run = run.local_epoch(histories[train_indices], labels[train_indices])
        outputs = run.learner.network.predict(histories[test_mask])
        return series.filter(test_mask).append_column("output", pa.array(outputs))

    schema = windows.withColumn("output", F.lit(None).cast("double")).schema
    scored_df = windows.groupBy("isin").applyInArrow(train_and_predict, schema)
    instrument_rmse = F.sqrt(
        F.avg(F.expr("pow(prediction - actual, 2)")).over(Window.partitionBy("isin"))
    )
    return scored_df.withColumn(
        "prediction", get_window_scaler().inverse(F.col("output"))
    ).withColumn("rmse", instrument_rmse)


def baseline_errors(windows: DataFrame) -> DataFrame:
    """Return the test RMSE of the naive last-price forecast for each instrument."""
    test_groups = windows.filter("split = 'test'").groupBy("isin")
    return test_groups.agg(
        F.count("*").alias("n_test"), rmse(prediction="previous").alias("rmse")
    )


def errors_by_horizon(report: DataFrame, network: Network, steps: int) -> DataFrame:
    """Backtest ``forecast_ahead`` from the session before each test day, scoring each ``step`` against actual prices.

    Errors are scaled by each instrument's range. ``baseline_rmse`` is the error of the naive forecast, which repeats
    the price at the forecast origin.
    """
    future_actuals = F.collect_list("actual").over(
        instrument_history_window().rowsBetween(Window.currentRow, steps - 1)
    )
    test_df = (
        build_instrument_windows(repartition_for_compute(report, "isin"))
        .filter("split = 'test'")
        .withColumn("coming", future_actuals)
    )
    return (
        forecast_ahead(test_df, network, steps)
        .withColumn("actual", F.expr("get(coming, step - 1)"))
        .filter("actual IS NOT NULL")
        .groupBy("step")
        .agg(
            F.count("*").alias("n_forecasts"),
            scaled_rmse().alias("scaled_rmse"),
            scaled_rmse(prediction="previous").alias("baseline_rmse"),
        )
    )


def compare_networks(
    windows: DataFrame,
    networks: Iterable[tuple[int, Network]],
    networks_per_pass: int = 32,
) -> DataFrame:
    """Return the test RMSE per instrument and network ID, along with that of the naive last-price baseline.

    At most ``networks_per_pass`` networks are held in memory and sent to the tasks at a time.
    """
    test_df = ensure_min_parallelism(
        materialize(windows.filter("split = 'test'")), "isin"
    )
    schema = "isin string, network_id bigint, n_test bigint, rmse double, baseline_rmse double"
    results = []
    for batch in batched(networks, networks_per_pass):
        network_ids, batch_networks = zip(*batch)
        outputs = F.map_from_arrays(
            F.lit(list(network_ids)).cast("array<bigint>"),
            _autoregressive_predictions(batch_networks),
        )
        scored_df = test_df.select(
            "*", F.explode(outputs).alias("network_id", "output")
        )
        metrics_df = (
            scored_df.withColumn(
                "prediction", get_window_scaler().inverse(F.col("output"))
            )
            .groupBy("isin", "network_id")
            .agg(
                F.count("*").alias("n_test"),
                rmse().alias("rmse"),
                rmse(prediction="previous").alias("baseline_rmse"),
            )
        )
        results.append(materialize(metrics_df))
    return (
        reduce(DataFrame.union, results)
        if results
        else windows.sparkSession.createDataFrame([], schema)
    )
