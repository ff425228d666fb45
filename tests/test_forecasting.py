"""Tests for the LSTM forecaster against a NumPy reference implementation and simple baselines."""

import math
import tracemalloc
from itertools import product

import numpy as np
import pytest
from pyspark import TaskContext

from barlytics.errors import NoTrainingRowsError
from barlytics.functions.metrics import scaled_rmse
from barlytics.jobs import fine_tuning, modelling
from barlytics.models import forecasts
from barlytics.models.lstm import Learner, Network
from barlytics.models.shards import (
    SHARDS_PER_TASK,
    VECTORS_PER_SUM,
    Shards,
    shards_per_task,
)
from barlytics.models.training import (
    TrainingRun,
    TrainingSettings,
    WindowSet,
    fit_lstm,
    full_gradient,
    train_by_epoch,
)
from barlytics.models.tuning import tune_lstm
from barlytics.operators.ordering import add_global_position
from barlytics.operators.windows import build_instrument_windows
from barlytics.plans import forecasting
from barlytics.plans.features_sql import series_sql
from barlytics.plans.forecasting_sql import LEDGER_INPUTS_SQL
from barlytics.plans.publishing_sql import REPORT_ETL_SQL
from barlytics.schema import REPORT_KEY
from barlytics.session import session_settings
from barlytics.sources.networks import network_to_df, get_latest_network
from barlytics.workspace import materialize
from tests.support import (
    MANY_PARTITIONS_SETTINGS,
    assert_rows,
    make_price_report,
    collect_sorted_rows,
    run_sql,
    write_files,
)

INPUT_COLUMNS = [f"x{index}" for index in range(1, 8)]
SINE_WAVE = [100 + 10 * math.sin(pos / 5) for pos in range(200)]


def reference_forward_pass(weights, histories):
    """Compute the network's outputs from ``weights``, a mapping from parameter name to flat array."""

    def sigmoid(z):
        return 1 / (1 + np.exp(-z))

    def linear(layer, x):
        return (
            x @ np.reshape(weights[f"{layer}_kernel"], (x.shape[1], -1))
            + weights[f"{layer}_bias"]
        )

    sequence = list(np.asarray(histories).T[:, :, None])
    for layer in ("lstm1", "lstm2"):
        h = c = np.zeros((len(histories), len(weights[f"{layer}_bias"]) // 4))
        for step, x in enumerate(sequence):
            i, f, g, o = np.hsplit(
                linear(layer, x)
                + h @ np.reshape(weights[f"{layer}_recurrent"], (h.shape[1], -1)),
                4,
            )
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            h = sequence[step] = sigmoid(o) * np.tanh(c)
    return linear("dense2", linear("dense1", sequence[-1]))[:, 0]


def root_mean_square(errors):
    return math.sqrt(np.mean(np.square(errors)))


@pytest.fixture(scope="module")
def stored(tables):
    return (
        run_sql(tables, "FROM saved_networks ORDER BY network_id")
        .df()
        .to_dict("records")
    )


@pytest.fixture(scope="module")
def sequence(tables):
    return run_sql(tables, f"FROM ({series_sql()}) ORDER BY pos").df()


@pytest.fixture(scope="module")
def series(tables):
    return run_sql(
        tables, f"FROM ({series_sql('PARTITION BY isin')}) ORDER BY isin, pos"
    ).df()


@pytest.fixture(scope="module")
def wave_windows(spark):
    return materialize(build_instrument_windows(make_price_report(spark, A=SINE_WAVE)))


@pytest.fixture
def dealt(monkeypatch):
    """Record the ``Shards`` returned by each ``Shards.deal`` call during the test."""
    original_deal, recorded_shards = Shards.deal, []

    def spy(*args, **kwargs):
        recorded_shards.append(original_deal(*args, **kwargs))
        return recorded_shards[-1]

    monkeypatch.setattr(Shards, "deal", spy)
    return recorded_shards


def get_shard_and_task_counts(recorded_shards):
    return [
        (shards.size, shards.rows.rdd.getNumPartitions()) for shards in recorded_shards
    ]


def test_new_network_has_expected_parameter_count_and_initialization():
    network = Network.random(seed=1)
    matrices = network.matrices
    assert len(network.weights) == 31_901
    assert matrices["lstm2_recurrent"] @ matrices["lstm2_recurrent"].T == pytest.approx(
        np.eye(50)
    )
    assert list(matrices["lstm1_bias"]) == [0] * 50 + [1] * 50 + [0] * 100
    assert abs(matrices["lstm2_kernel"]).max() == pytest.approx(
        math.sqrt(6 / 250), rel=0.01
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    weights = rng.normal(0, 0.5, len(Network.random(0, units=3).weights))
    histories = rng.random((5, 7))
    labels = rng.random(5)

    def compute_loss(perturbed_weights):
        return np.mean(
            (
                reference_forward_pass(
                    Network(perturbed_weights, 3).matrices, histories
                )
                - labels
            )
            ** 2
        )

    expected = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    assert Network(weights, 3).gradient(histories, labels)[1] == pytest.approx(
        expected, abs=1e-7
    )


def test_adam_update_matches_reference_formula():
    learner = Learner.start(Network.random(3, units=2))
    weights = learner.network.weights.copy()
    first_moment = 0
    second_moment = 0
    for step, gradient in enumerate(
        np.random.default_rng(4).normal(0, 1e-6, (4, len(weights))), 1
    ):
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        weights -= (
            0.001
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-7)
        )
        learner.update(gradient)
    assert learner.network.weights == pytest.approx(weights, abs=1e-14)


def test_shard_count_scales_with_window_count(wave_windows):
    shard_counts = [
        WindowSet(wave_windows, n_windows).shards(300).size
        for n_windows in (1, 300, 301, 900, 3 * 10**9)
    ]
    assert shard_counts == [1, 1, 2, 3, 10**7]


def test_each_job_processes_every_window_once_in_separate_tasks(wave_windows):
    def count_windows_by_task(histories, labels):
        return np.eye(6)[TaskContext.get().partitionId()] * len(labels)

    first_counts, second_counts = Shards.deal(wave_windows, 3, n_jobs=2).totals(
        [count_windows_by_task] * 2
    )
    assert (
        first_counts.sum() == wave_windows.count()
        and first_counts[:3].all()
        and list(second_counts) == [0, 0, 0, *first_counts[:3]]
    )


def test_tree_aggregated_gradient_matches_local_gradient(wave_windows):
    network = Network.random(5, units=4)
    windows_pdf = wave_windows.toPandas()
    errors, local_gradient = network.gradient(
        np.stack(windows_pdf.history), windows_pdf.label.to_numpy()
    )
    loss, gradient = full_gradient(
        Shards.deal(wave_windows, 2 * VECTORS_PER_SUM + 1), network
    )
    assert [loss, *gradient] == pytest.approx(
        [np.mean(errors**2), *local_gradient], abs=1e-13
    )


def test_single_shard_training_matches_sequential_training(wave_windows):
    settings = TrainingSettings(epochs=2, units=4)
    learner = settings.new_learner()
    for epoch in range(2):
        for _, history, label, _ in sorted(
            Shards.deal(wave_windows, 1, settings.seed, epoch).rows.collect()
        ):
            learner.update(
                learner.network.gradient(np.array([history]), np.array([label]))[1]
            )
    *_, trained = train_by_epoch(WindowSet.of(wave_windows), settings)
    assert trained.learner.network.weights == pytest.approx(
        learner.network.weights, abs=1e-4
    )


def test_training_is_deterministic_regardless_of_partitioning(spark, wave_windows):
    def train_weights(windows_df, seed):
        *_, trained = train_by_epoch(
            WindowSet.of(windows_df),
            TrainingSettings(2, units=4, seed=seed, shard_windows=70),
        )
        return list(trained.learner.network.weights)

    expected = train_weights(wave_windows, 1)
    with session_settings(spark, MANY_PARTITIONS_SETTINGS):
        assert (
            train_weights(wave_windows.repartition(5), 1)
            == expected
            != train_weights(wave_windows, 2)
        )


@pytest.mark.parametrize("batch_size", [1, 8])
def test_batched_replicas_exactly_match_individually_trained_replicas(batch_size):
    rng = np.random.default_rng(7)
    settings = TrainingSettings(batch_size=batch_size, window_length=5)
    shards = [(rng.random((size, 7)), rng.random(size)) for size in (17, 3, 24, 17, 8)]
    run = TrainingRun(settings.new_learner(), settings).local_epoch(*shards[0])
    for replica, (histories, labels) in zip(
        run.local_epochs(shards), shards, strict=True
    ):
        reference = run.learner.with_state(
            run.learner.state.copy(), run.learner.updates
        )
        for start in range(0, len(labels), batch_size):
            batch = [
                values[start : start + batch_size].astype(np.float32)
                for values in (histories, labels)
            ]
            reference.update(reference.network.gradient(*batch)[1])
        assert replica.updates == reference.updates and np.array_equal(
            replica.state, reference.state
        )


def test_batched_replicas_share_gradient_buffer_and_are_cache_line_aligned():
    rng = np.random.default_rng(10)
    settings = TrainingSettings()
    shards = [(rng.random((3, 2)), rng.random(3)) for _ in range(SHARDS_PER_TASK)]
    run = TrainingRun(settings.new_learner(), settings)
    tracemalloc.start()
    try:
        learners = run.local_epochs(shards)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    overhead_bytes = peak_bytes - sum(learner.state.nbytes for learner in learners)
    assert overhead_bytes < sum(learner.network.weights.nbytes for learner in learners)
    assert {row.ctypes.data % 64 for learner in learners for row in learner.state} == {
        0
    }


def test_totals_are_independent_of_shards_per_task(wave_windows):
    def compute_totals(per_task):
        shards = Shards.deal(wave_windows, 75, per_task=per_task)
        return list(
            shards.totals(
                [lambda histories, labels: np.append(labels @ histories, len(labels))]
            )[0]
        )

    expected = compute_totals(1)
    assert (
        compute_totals(3) == compute_totals(SHARDS_PER_TASK) == expected
        and expected[-1] == wave_windows.count()
    )


def test_shards_per_task_is_balanced_and_capped():
    assert [
        shards_per_task(n_shards, 12) for n_shards in (1, 12, 13, 192, 193, 10**7)
    ] == [1, 1, 2, 16, 9, 16]


@pytest.mark.filterwarnings("error")
def test_predictions_match_training_forward_pass_with_saturated_gates():
    network = Network.random(8)
    histories = (
        np.random.default_rng(9).normal(size=(150, 7))
        * np.logspace(-3, 9, 150)[:, None]
    )
    assert network.predict(histories) == pytest.approx(
        network.gradient(histories, np.zeros(150))[0], abs=1e-13
    )


def test_scoring_multiple_networks_does_not_replicate_windows(wave_windows, dealt):
    candidates = [TrainingSettings(units=4, seed=seed) for seed in range(5)]
    windows_pdf = wave_windows.toPandas()
    runs = [TrainingRun(settings.new_learner(), settings) for settings in candidates]
    errors = [
        reference_forward_pass(learner.network.matrices, np.stack(windows_pdf.history))
        - windows_pdf.label
        for learner, _ in runs
    ]
    assert WindowSet.of(wave_windows).losses(runs) == pytest.approx(
        np.mean(np.square(errors), axis=1), rel=1e-12
    )
    assert [shards.rows.count() for shards in dealt] == [len(windows_pdf)]


def test_fitted_weights_are_independent_of_shards_per_task(
    wave_windows, dealt, monkeypatch
):
    settings = TrainingSettings(epochs=2, units=4, shard_windows=13)
    expected = fit_lstm(wave_windows, settings)
    monkeypatch.setattr("barlytics.models.shards.SHARDS_PER_TASK", 1)
    assert list(fit_lstm(wave_windows, settings).weights) == list(expected.weights)
    assert get_shard_and_task_counts(dealt) == [(15, 4), (15, 4), (15, 15), (15, 15)]


def test_resumed_fine_tuning_matches_uninterrupted_run(spark, wave_windows, tmp_path):
    windows = WindowSet.of(wave_windows)
    networks_df = network_to_df(spark, Network.random(6, units=4), 7)
    expected = collect_sorted_rows(
        fine_tuning.fine_tune(windows, networks_df, f"{tmp_path}/straight", 4)
    )

    fine_tuning.fine_tune(windows, networks_df, f"{tmp_path}/stopped", 2)
    write_files(
        tmp_path, {"stopped/progress/000000004/part-0.parquet": "cut off on purpose"}
    )
    assert (
        collect_sorted_rows(
            fine_tuning.fine_tune(
                windows, networks_df.limit(0), f"{tmp_path}/stopped", 4
            )
        )
        == expected
    )

    saved_df = spark.read.parquet(f"{tmp_path}/stopped/network")
    windows_pdf = wave_windows.toPandas()
    assert saved_df.columns == networks_df.columns and saved_df.first().network_id == 8
    errors = (
        get_latest_network(saved_df).predict(np.stack(windows_pdf.history))
        - windows_pdf.label
    )
    assert expected[-1] == (4, len(windows_pdf), pytest.approx(np.mean(errors**2)))


def test_training_requires_at_least_nine_rows(spark):
    report_df = make_price_report(spark, A=range(8))
    with pytest.raises(NoTrainingRowsError, match="nine rows"):
        forecasts.forecast_sequence(add_global_position(report_df, REPORT_KEY))
    assert (
        forecasts.forecast_with_shared_network(report_df)
        .select("prediction", "scaled_rmse")
        .count()
        == 0
    )


def test_large_export_uses_all_training_windows_in_few_tasks(spark, tmp_path, dealt):
    lines = [f"{pos},{price}\n" for pos, price in enumerate(SINE_WAVE)]
    export_dir = write_files(
        tmp_path,
        {
            f"part-{n}.csv": "".join(["pos,endprice_eur\n", *lines[n::2]])
            for n in range(2)
        },
    )
    predictions_df = modelling.forecast_export(
        spark, export_dir, TrainingSettings(epochs=1, units=4, shard_windows=5)
    )
    assert (
        get_shard_and_task_counts(dealt) == [(31, 4)]
        and dealt[0].rows.count() == 160 - 7
    )
    assert_rows(
        predictions_df.select("pos", "actual"), list(enumerate(SINE_WAVE))[160:]
    )


def test_forecast_is_independent_of_shards_per_task(spark, dealt, monkeypatch):
    series = add_global_position(make_price_report(spark, A=SINE_WAVE), REPORT_KEY)
    settings = TrainingSettings(epochs=1, units=4, shard_windows=5)
    expected = collect_sorted_rows(forecasts.forecast_sequence(series, settings))
    monkeypatch.setattr("barlytics.models.shards.SHARDS_PER_TASK", 1)
    assert (
        collect_sorted_rows(forecasts.forecast_sequence(series, settings)) == expected
    )
    assert get_shard_and_task_counts(dealt) == [(31, 4), (31, 31)]


def test_per_instrument_forecast_is_independent_of_other_instruments(spark):
    single_isin_df = forecasts.forecast_per_instrument(
        make_price_report(spark, B=SINE_WAVE[:20])
    )
    multi_isin_df = forecasts.forecast_per_instrument(
        make_price_report(spark, A=[5] * 9, B=SINE_WAVE[:20], short=range(8))
    )
    columns = ["isin", "pos", "prediction", "rmse"]
    assert collect_sorted_rows(multi_isin_df.select(columns)) == [
        ("A", 8, 5.0, 0.0),
        *collect_sorted_rows(single_isin_df.select(columns)),
    ]


def test_tuning_scores_full_grid_and_ranks_by_validation_error(spark):
    report_df = make_price_report(spark, A=SINE_WAVE)
    best_run, trials = tune_lstm(
        report_df, window_lengths=(2, 5), units=(8,), batch_sizes=(1, 64), max_epochs=2
    )
    trials = trials.orderBy("rank").toPandas()
    assert sorted(zip(trials.window_length, trials.batch_size, trials.epochs)) == list(
        product((2, 5), (1, 64), (1, 2))
    )
    assert trials.validation_rmse.is_monotonic_increasing

    test_pdf = (
        build_instrument_windows(report_df, length=best_run.settings.window_length)
        .where("split = 'test'")
        .toPandas()
    )
    errors = (
        reference_forward_pass(
            best_run.learner.network.matrices, np.stack(test_pdf.history)
        )
        - test_pdf.label
    )
    assert list(trials.test_rmse.dropna()) == [pytest.approx(root_mean_square(errors))]


def test_tuned_network_keeps_window_length_after_reload(spark, tmp_path):
    report_df = make_price_report(spark, A=SINE_WAVE)
    best_run, trials = tune_lstm(
        report_df, window_lengths=(3,), units=(8,), batch_sizes=(1,), max_epochs=1
    )
    network_to_df(spark, best_run.learner.network, 1).write.parquet(
        f"{tmp_path}/network"
    )
    reloaded = get_latest_network(spark.read.parquet(f"{tmp_path}/network"))
    predictions_df = forecasts.predict_lstm(
        build_instrument_windows(report_df).where("split = 'test'"), reloaded
    )
    assert predictions_df.agg(scaled_rmse()).first()[0] == pytest.approx(
        trials.first().test_rmse, rel=1e-9
    )


def test_predict_lstm(spark, tables, stored, sequence):
    test_pdf = sequence[sequence.split == "test"]
    test_pdf = test_pdf.assign(
        prediction=reference_forward_pass(stored[-1], test_pdf[INPUT_COLUMNS])
        * test_pdf.span
        + test_pdf.low
    )
    result_df = forecasting.predict_lstm(spark, tables)
    assert_rows(result_df, test_pdf[result_df.columns].itertuples(index=False))


def test_compare_saved_networks(spark, tables, stored, series):
    expected = []
    for isin, test_pdf in series[(series.n >= 9) & (series.split == "test")].groupby(
        "isin"
    ):
        for network in stored:
            errors = (
                reference_forward_pass(network, test_pdf[INPUT_COLUMNS]) * test_pdf.span
                + test_pdf.low
                - test_pdf.actual
            )
            baseline_rmse = root_mean_square(test_pdf.previous - test_pdf.actual)
            expected.append(
                (
                    isin,
                    network["network_id"],
                    len(test_pdf),
                    root_mean_square(errors),
                    baseline_rmse,
                )
            )
    assert_rows(forecasting.compare_saved_networks(spark, tables), expected)


def test_forecast_days_ahead(spark, tables, stored, series):
    expected = []
    for isin, instrument_pdf in series[series.n >= 7].groupby("isin"):
        values = list(instrument_pdf.label)
        last_row = instrument_pdf.iloc[-1]
        for step in range(1, 6):
            values += list(reference_forward_pass(stored[-1], [values[-7:]]))
            expected.append(
                (
                    isin,
                    step,
                    last_row.datetime,
                    values[-1] * last_row.span + last_row.low,
                )
            )
    assert_rows(forecasting.forecast_days_ahead(spark, tables), expected)


def test_forecast_horizon_errors(spark, tables, stored, series):
    test_pdf = series[(series.n >= 9) & (series.split == "test")]
    values = test_pdf[INPUT_COLUMNS].to_numpy()
    expected = []
    for step in range(1, 6):
        values = np.column_stack(
            [values, reference_forward_pass(stored[-1], values[:, -7:])]
        )
        actuals = test_pdf.groupby("isin").label.shift(1 - step)
        errors = (values[:, -1] - actuals).dropna()
        baseline_errors = (test_pdf.x7 - actuals).dropna()
        expected.append(
            (
                step,
                len(errors),
                root_mean_square(errors),
                root_mean_square(baseline_errors),
            )
        )
    assert_rows(forecasting.forecast_horizon_errors(spark, tables), expected)


def test_forecast_ledger_matches_daily_point_in_time_forecasts(spark, small_tables):
    rows = run_sql(small_tables, LEDGER_INPUTS_SQL).fetchall()
    network = (
        run_sql(small_tables, "FROM saved_networks ORDER BY network_id").df().iloc[-1]
    )
    expected = []
    for isin, issue_date, prices, *outcome in rows:
        min_price = min(prices)
        price_range = max(prices) - min(prices) or 1
        (output,) = reference_forward_pass(
            network, [(np.array(prices[-7:]) - min_price) / price_range]
        )
        expected.append(
            (
                isin,
                issue_date,
                len(prices),
                prices[-1],
                output * price_range + min_price,
                *outcome,
            )
        )
    assert_rows(forecasting.forecast_ledger(spark, small_tables), expected)


def test_resumed_training_matches_ten_local_updates(spark, tables, series):
    train_pdf = series[(series.n >= 9) & (series.pos >= 7) & (series.split == "train")]
    learner = Learner.start(
        get_latest_network(spark.read.parquet(f"{tables}/saved_networks.parquet"))
    )
    expected = []
    for update in range(11):
        errors, gradient = learner.network.gradient(
            train_pdf[INPUT_COLUMNS].to_numpy(), train_pdf.label.to_numpy()
        )
        expected.append((update, len(train_pdf), np.mean(errors**2)))
        learner.update(gradient)
    assert_rows(forecasting.resume_lstm_training(spark, tables), expected)


def test_training_reduces_loss_and_saved_weights_reproduce_it(
    spark, tables, sequence, tmp_path
):
    train_pdf = sequence[(sequence.pos >= 7) & (sequence.split == "train")]
    labels = train_pdf.label
    loss_history = collect_sorted_rows(
        forecasting.fit_lstm(spark, tables, target=f"{tmp_path}/network")
    )
    saved_df = spark.read.parquet(f"{tmp_path}/network")
    assert (
        saved_df.dtypes == spark.read.parquet(f"{tables}/saved_networks.parquet").dtypes
    )
    assert loss_history[-1][3] == pytest.approx(
        np.mean(
            (
                reference_forward_pass(saved_df.first(), train_pdf[INPUT_COLUMNS])
                - labels
            )
            ** 2
        )
    )
    assert [row[:3] for row in loss_history] == [
        (epoch, len(labels), 31_901) for epoch in range(4)
    ]
    assert loss_history[-1][3] < min(loss_history[0][3], labels.var()) / 4


@pytest.mark.parametrize(
    "plan, sql, share_of_baseline",
    [
        (forecasting.price_forecast, series_sql(), 0.5),
        (forecasting.forecast_from_export, series_sql(), 0.5),
        (forecasting.day_forecast_job, REPORT_ETL_SQL, 1.5),
    ],
    ids=["whole history", "from an export", "one day"],
)
def test_sequence_forecasts_against_training_mean_baseline(
    spark, tables, plan, sql, share_of_baseline
):
    prices = run_sql(tables, f"FROM ({sql}) ORDER BY pos").df().endprice_eur
    n_train = -(-8 * len(prices) // 10)
    result_pdf = plan(spark, tables).orderBy("pos").toPandas()
    assert list(zip(result_pdf.pos, result_pdf.actual)) == list(
        prices[n_train:].items()
    )
    assert result_pdf.rmse.unique() == pytest.approx(
        [root_mean_square(result_pdf.prediction - result_pdf.actual)]
    )
    assert result_pdf.rmse[0] < share_of_baseline * root_mean_square(
        prices[n_train:] - prices[:n_train].mean()
    )


@pytest.mark.parametrize(
    "plan", [forecasting.forecast_per_instrument, forecasting.forecast_shared_network]
)
def test_instrument_forecasts_beat_training_mean_baseline(spark, tables, series, plan):
    train_means = (
        series[series.split == "train"]
        .groupby("isin")
        .actual.mean()
        .rename("training_mean")
    )
    test_pdf = series[(series.n >= 9) & (series.split == "test")].join(
        train_means, on="isin"
    )
    result_pdf = plan(spark, tables).toPandas()
    joined_pdf = test_pdf.merge(
        result_pdf, on=[*REPORT_KEY, "actual"], validate="one_to_one"
    )
    errors = joined_pdf.prediction - joined_pdf.actual

    assert len(joined_pdf) == len(test_pdf) == len(result_pdf)
    assert root_mean_square(errors / joined_pdf.span) < root_mean_square(
        (joined_pdf.training_mean - joined_pdf.actual) / joined_pdf.span
    )
    if "rmse" in joined_pdf:
        assert list(joined_pdf.rmse) == pytest.approx(
            list(errors.groupby(joined_pdf["isin"]).transform(root_mean_square))
        )
    else:
        assert joined_pdf.scaled_rmse.unique() == pytest.approx(
            [root_mean_square(errors / joined_pdf.span)]
        )
