"""Distributed data-parallel training of a single network.

Each epoch splits the windows into shards and trains one replica of the network per shard. The replicas are then
averaged, weighted by window count (federated averaging; McMahan et al., 2017). With one shard this is ordinary
sequential training. Only model state is exchanged between tasks, and its size does not depend on the data. When there
are more shards than cores, a task vectorizes training over several replicas, which is faster and gives the same
weights.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame

from barlytics.errors import NoTrainingRowsError
from barlytics.models.lstm import UNITS, Learner, Network, empty_aligned, batch_slices
from barlytics.models.shards import Shard, Shards, shards_per_task
from barlytics.operators.splits import SEED

SHARD_WINDOWS = 2000


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. If set, ``window_length`` limits the input to the latest values of each window.

    ``shard_windows`` is the number of windows a replica trains on between averaging rounds, regardless of dataset
    size: n windows are split into ``ceil(n / shard_windows)`` roughly equal shards. A lower value increases
    parallelism but gives fewer sequential updates, and so a less accurate network. A value of n or more is equivalent
    to sequential training.
    """

    epochs: int = 3
    batch_size: int = 1
    units: int = UNITS
    seed: int = SEED
    window_length: int | None = None
    shard_windows: int = SHARD_WINDOWS

    def __post_init__(self):
        if self.epochs < 0 or min(self.batch_size, self.units, self.shard_windows) < 1:
            raise ValueError(f"Cannot train with {self}")

    def new_learner(self) -> Learner:
        """Create a learner with seeded random weights."""
        return Learner.start(Network.random(self.seed, self.units, self.window_length))


class TrainingRun(NamedTuple):
    """A learner and its training settings."""

    learner: Learner
    settings: TrainingSettings

    def local_epoch(self, histories: np.ndarray, labels: np.ndarray) -> Self:
        """Return a copy trained for one epoch on the windows, in the given order and in single precision."""
        (learner,) = self.local_epochs([(histories, labels)])
        return self._replace(learner=learner)

    def local_epochs(self, shards: Sequence[Shard]) -> list[Learner]:
        """Return one learner per shard, trained as in ``local_epoch`` with the steps vectorized over replicas."""
        initial = self.learner
        batch_size = self.settings.batch_size
        shard_order = sorted(
            range(len(shards)), key=lambda index: len(shards[index][1])
        )
        lengths = [len(shards[index][1]) for index in shard_order]
        windows = np.zeros(
            (len(shards), lengths[-1], shards[0][0].shape[1] + 1), np.float32
        )
        for rows, index, length in zip(windows, shard_order, lengths):
            rows[:length] = np.column_stack(shards[index])
        states = empty_aligned((3, len(shards), initial.state.shape[1]), np.float32)
        states[:] = initial.state[:, None]

        def train_replicas(replicas: int | slice, start: int, end: int) -> None:
            learner = initial.with_state(
                states[:, replicas], initial.updates + start // batch_size
            )
            learner.train(
                windows[replicas, start:end, :-1],
                windows[replicas, start:end, -1],
                batch_size,
            )

        # Shortest shard first: train each replica's full batches with the remaining replicas, then its partial batch.
        offset, learners = 0, {}
        for replica, (index, length) in enumerate(zip(shard_order, lengths)):
            full_batches_end = length - length % batch_size
            train_replicas(
                replica if replica == len(shards) - 1 else slice(replica, None),
                offset,
                full_batches_end,
            )
            train_replicas(replica, full_batches_end, length)
            offset = full_batches_end
            learners[index] = initial.with_state(
                states[:, replica], initial.updates + math.ceil(length / batch_size)
            )
        return [learners[index] for index in range(len(shards))]


def _weighted_states(
    trainee: TrainingRun, shards: Sequence[Shard]
) -> Iterator[np.ndarray]:
    for learner, (_, labels) in zip(trainee.local_epochs(shards), shards):
        yield learner.state.astype(np.float64).ravel() * len(labels)


def _squared_errors(
    networks: Sequence[Network], histories: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    return np.array(
        [np.square(network.predict(histories) - labels).sum() for network in networks]
    )


@dataclass(frozen=True)
class WindowSet:
    """A DataFrame of windows and its row count, for use over multiple passes.

    One pass can serve several training runs in parallel. All use the first run's ``seed`` and ``shard_windows``.
    """

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, windows: DataFrame) -> Self:
        """Count and wrap ``windows``, which should be cheap to rescan, such as a stored or materialized table."""
        n_windows = windows.count()
        if not n_windows:
            raise NoTrainingRowsError(
                "There is no window to train on; windows of seven need a series of nine rows"
            )
        return cls(windows, n_windows)

    def shards(
        self, shard_windows: int = SHARD_WINDOWS, *seed: int, n_jobs: int = 1
    ) -> Shards:
        """Split the windows into shards of up to roughly ``shard_windows`` rows."""
        n_shards = math.ceil(self.size / shard_windows)
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return Shards.deal(
            self.rows,
            n_shards,
            *seed,
            n_jobs=n_jobs,
            per_task=shards_per_task(n_shards * n_jobs, n_cores),
        )

    def train_epoch(self, runs: Sequence[TrainingRun], epoch: int) -> list[TrainingRun]:
        """Train each run for one epoch and return the updated runs. The window order depends on ``epoch``."""
        shared_settings = runs[0].settings
        shards = self.shards(
            shared_settings.shard_windows, shared_settings.seed, epoch, n_jobs=len(runs)
        )
        totals = shards.joint_totals([partial(_weighted_states, run) for run in runs])
        updated_runs = []
        for total, (learner, settings) in zip(totals, runs):
            updates = learner.updates + math.ceil(
                self.size / shards.size / settings.batch_size
            )
            updated_runs.append(
                TrainingRun(
                    learner.with_state(total.reshape(3, -1) / self.size, updates),
                    settings,
                )
            )
        return updated_runs

    def losses(self, runs: Sequence[TrainingRun]) -> list[float]:
        """Return each run's mean squared error over all windows, which are shuffled only once for all runs."""
        (totals,) = self.shards().totals(
            [partial(_squared_errors, [learner.network for learner, _ in runs])]
        )
        return (totals / self.size).tolist()


def train_by_epoch(
    windows: WindowSet, settings: TrainingSettings = TrainingSettings()
) -> Iterator[TrainingRun]:
    """Train a new network, yielding the run before the first epoch and after each epoch."""
    run = TrainingRun(settings.new_learner(), settings)
    yield run
    for epoch in range(settings.epochs):
        (run,) = windows.train_epoch([run], epoch)
        yield run


def fit_lstm(
    windows: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> Network:
    """Train a new network on all ``windows``, which are read once per epoch."""
    *_, final_run = train_by_epoch(WindowSet.of(windows), settings)
    return final_run.learner.network


def full_gradient(shards: Shards, network: Network) -> tuple[float, np.ndarray]:
    """Return the mean squared error over all windows and its exact gradient, in double precision."""

    def compute_shard_sums(histories: np.ndarray, labels: np.ndarray) -> np.ndarray:
        total = np.zeros(2 + len(network.weights))
        for chunk in batch_slices(len(labels)):
            errors, gradient = network.gradient(histories[chunk], labels[chunk])
            total[:2] += len(errors), errors.dot(errors)
            total[2:] += gradient * len(errors)
        return total

    (total,) = shards.totals([compute_shard_sums])
    return float(total[1] / total[0]), total[2:] / total[0]
