"""Grid search over the LSTM hyperparameters.

Each epoch trains all candidates in one pass over the windows, in separate tasks, and evaluates them in a second pass.
Every epoch count up to the maximum is therefore evaluated for the cost of the longest training run.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import product
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame

from barlytics.functions.metrics import scaled_rmse
from barlytics.models.forecasts import predict_lstm
from barlytics.models.training import TrainingRun, TrainingSettings, WindowSet
from barlytics.operators.splits import SEED
from barlytics.operators.windows import (
    PRICE_COLUMN,
    build_instrument_windows,
    select_training_days,
)
from barlytics.schema import REPORT_KEY
from barlytics.workspace import materialize, create_small_df

TRIALS_SCHEMA = """rank int, window_length int, units int, batch_size int, epochs int, n_train bigint,
    n_validation bigint, validation_rmse double, baseline_rmse double, test_rmse double"""


class Trial(NamedTuple):
    """A candidate's training state and validation loss after a given number of epochs."""

    loss: float
    trainee: TrainingRun


class Tuning(NamedTuple):
    """Tuning result: the best training run and a DataFrame with one row per candidate and epoch count."""

    best: TrainingRun
    trials: DataFrame


def grid_search(
    candidates: Sequence[TrainingSettings],
    train_set: WindowSet,
    val_set: WindowSet,
    max_epochs: int,
) -> list[Trial]:
    """Return one trial per candidate and epoch count, sorted by ascending validation loss."""
    runs = [TrainingRun(settings.new_learner(), settings) for settings in candidates]
    trials = []
    for epoch in range(max_epochs):
        trained_runs = train_set.train_epoch(runs, epoch)
        runs = [
            TrainingRun(learner, replace(settings, epochs=epoch + 1))
            for learner, settings in trained_runs
        ]
        trials += map(Trial, val_set.losses(runs), runs)
    return sorted(trials, key=attrgetter("loss"))


def tune_lstm(
    report: DataFrame,
    window_lengths: Sequence[int] = (3, 7),
    units: Sequence[int] = (20, 50),
    batch_sizes: Sequence[int] = (1, 8, 32),
    max_epochs: int = 4,
    seed: int = SEED,
) -> Tuning:
    """Find the hyperparameters that minimize validation error for one LSTM shared by all instruments.

    The search uses only each instrument's training days and holds out the last 20% of them for validation. Test days
    are used only for the best model's ``test_rmse``. All candidates are evaluated on the same days. Errors are scaled
    by each instrument's price range; ``baseline_rmse`` is the validation error of a naive last-price forecast.
    """
    prices = materialize(report.select(*REPORT_KEY, PRICE_COLUMN))
    max_length = max(window_lengths)
    windows = materialize(
        build_instrument_windows(select_training_days(prices), length=max_length)
    )
    train_set = WindowSet.of(windows.filter("split = 'train'"))
    val_set = WindowSet.of(windows.filter("split = 'test'"))
    candidates = [
        TrainingSettings(
            batch_size=batch_size, units=n_units, seed=seed, window_length=length
        )
        for length, n_units, batch_size in product(window_lengths, units, batch_sizes)
    ]
    trials = grid_search(candidates, train_set, val_set, max_epochs)

    best_run = trials[0].trainee
    test_windows = build_instrument_windows(
        prices, length=best_run.settings.window_length
    ).filter("split = 'test'")
    test_rmse = (
        predict_lstm(test_windows, best_run.learner.network)
        .agg(scaled_rmse())
        .first()[0]
    )
    baseline_rmse = val_set.rows.agg(scaled_rmse(prediction="previous")).first()[0]
    rows = [
        (
            rank,
            settings.window_length,
            settings.units,
            settings.batch_size,
            settings.epochs,
        )
        + (
            train_set.size,
            val_set.size,
            math.sqrt(loss),
            baseline_rmse,
            test_rmse if rank == 1 else None,
        )
        for rank, (loss, (_, settings)) in enumerate(trials, 1)
    ]
    return Tuning(best_run, create_small_df(report.sparkSession, rows, TRIALS_SCHEMA))
