"""Test streaming jobs on synthetic bars, including crashes between writing and committing a batch."""

import gzip
import os

import pytest

from barlytics.jobs.upserts import ReportTable
from barlytics.models.lstm import Network
from barlytics.operators.report import build_daily_report
from barlytics.plans import forecasting, regression, streams
from barlytics.schema import REPORT_COLUMNS
from barlytics.sources.bar_store import BarStore
from barlytics.sources.networks import network_to_df, get_latest_network
from barlytics.sources.object_store import write_objects
from barlytics.streaming import forecasts, ingest
from barlytics.streaming.scoring import read_scores, score_scenarios
from barlytics.streaming.tables import maintain_table
from tests.support import (
    BARS_SCHEMA,
    HEADER,
    LINE,
    assert_rows,
    make_bar,
    make_bars_df,
    crash_after,
    collect_sorted_rows,
    write_files,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends bars to the landing directory and returns a stream over it."""

    def append_bars(bars):
        make_bars_df(spark, bars).coalesce(1).write.parquet(
            f"{tmp_path}/landing", mode="append"
        )
        return spark.readStream.schema(BARS_SCHEMA).parquet(f"{tmp_path}/landing")

    return append_bars


def make_daily_bars(isin, days):
    return [
        make_bar(isin, end=10.0 + day % 4, date=f"2022-12-{day:02d}") for day in days
    ]


def test_batch_replay_is_idempotent_and_late_bars_retract_rows(
    spark, tmp_path, deliver
):
    table = ReportTable(spark, f"{tmp_path}/report")
    initial_bars = [make_bar("kept"), make_bar("withdrawn")]
    late_bars = [make_bar("kept"), make_bar("withdrawn", "07:00"), make_bar(None)]
    late_bars += [
        make_bar(date="2022-11-31", volume=volume) for volume in (2**63 - 1, 5)
    ]
    with crash_after(ReportTable, "apply"):
        maintain_table(deliver(initial_bars), table).awaitTermination()
    assert table.read().count() == 2

    maintain_table(deliver(late_bars), table).awaitTermination()
    assert collect_sorted_rows(
        table.read().select(*REPORT_COLUMNS)
    ) == collect_sorted_rows(
        build_daily_report(make_bars_df(spark, initial_bars + late_bars))
    )


def test_files_are_ingested_exactly_once_regardless_of_age_and_layout(spark, tmp_path):
    body = f"{HEADER}\n{LINE}\n{HEADER}\n"
    source = write_files(
        tmp_path / "in", {"2022-12-31/a.csv": body, "notes/a.csv": body}
    )
    store = BarStore(spark, source, large_file_bytes=100)
    target = str(tmp_path / "out")
    with crash_after(ingest, "rejected_lines"):
        ingest.ingest_bar_files(store, target).awaitTermination()

    write_files(source, {"2022-12-31/late/b.csv": "TradedVolume,ISIN\n5,XX02\n"})
    os.utime(f"{source}/2022-12-31/late/b.csv", (10**9, 10**9))
    ingest.ingest_bar_files(store, target).awaitTermination()
    assert_rows(
        ingest.read_ingested_bars(spark, target).select("isin", "tradedvolume"),
        [("XX01", 100), ("XX02", 5)],
    )
    assert_rows(
        spark.read.parquet(f"{target}/rejected_lines").select("line_no", "reason"),
        [(3, "bad_number")],
    )


def test_only_large_or_compressed_files_are_rescanned(spark, tmp_path, monkeypatch):
    body = f"{HEADER}\n{LINE}\n"
    source = tmp_path / "in"
    target = str(tmp_path / "out")
    small_file_keys = [
        f"2022-12-31/{name}"
        for name in ("a b+c", "100%", "_x", "09:00", "[x]*?{y}", "late/é桜")
    ]
    files = dict.fromkeys(small_file_keys, body) | {
        "2022-12-31/large": body + "\n" * 200,
        "2022-12-31/empty": "",
    }
    write_objects(
        spark.createDataFrame(files.items(), "object_key string, body string"),
        str(source),
    )
    (source / "2022-12-31/a.gz").write_bytes(gzip.compress(body.encode()))
    original_scan_files = BarStore.scan_files
    rescanned_keys = []

    def scan_files_spy(store, files_df):
        rescanned_keys.extend(row.object_key for row in files_df.collect())
        return original_scan_files(store, files_df)

    monkeypatch.setattr(BarStore, "scan_files", scan_files_spy)
    query = ingest.ingest_bar_files(
        BarStore(spark, str(source), large_file_bytes=200), target
    )
    query.awaitTermination()
    assert (
        sorted(rescanned_keys) == ["2022-12-31/a.gz", "2022-12-31/large"]
        and len(query.lastProgress.sources) == 1
    )
    ingested = ingest.read_ingested_bars(spark, target).select(
        "object_key", "tradedvolume"
    )
    assert_rows(ingested, [(key, 100) for key in small_file_keys + rescanned_keys])


def test_scoring_reuses_stored_model_after_restart(spark, tmp_path):
    landing = f"{tmp_path}/landing"
    target = f"{tmp_path}/out"
    for scenario_id, price in enumerate((11.0, 99.0)):
        report = build_daily_report(make_bars_df(spark, [make_bar(end=price)]))
        scenario = report.selectExpr(f"{scenario_id}L AS scenario_id", "*")
        scenario.write.parquet(landing, mode="append")
        score_scenarios(
            spark.readStream.schema(scenario.schema).parquet(landing), report, target
        ).awaitTermination()
    assert_rows(read_scores(spark, target), [(0, 11.0), (1, 11.0)])


def test_forecasts_are_added_retained_and_retracted(spark, tmp_path, deliver):
    network = Network.random(1, units=4)
    target = f"{tmp_path}/out"
    initial_bars = (
        make_daily_bars("kept", range(1, 9))
        + make_daily_bars("withdrawn", range(1, 8))
        + make_daily_bars("added", range(1, 7))
    )
    late_bars = [
        make_bar("withdrawn", "07:00", date="2022-12-03"),
        *make_daily_bars("added", [7]),
    ]
    for bars, expected in [
        (initial_bars, [("kept", 8), ("withdrawn", 7)]),
        (late_bars, [("kept", 8), ("added", 7)]),
    ]:
        forecasts.maintain_forecasts(deliver(bars), network, target).awaitTermination()
        assert_rows(
            forecasts.read_forecasts(spark, target).select("isin", "n_days"), expected
        )


def test_forecasts_remain_readable_after_interrupted_refresh(spark, tmp_path, deliver):
    network = Network.random(1, units=4)
    target = f"{tmp_path}/out"
    forecasts.maintain_forecasts(
        deliver(make_daily_bars("A", range(1, 8))), network, target
    ).awaitTermination()
    stream = deliver(make_daily_bars("A", [8]))
    with crash_after(forecasts.ForecastTable, "_stage"):
        forecasts.maintain_forecasts(stream, network, target).awaitTermination()
    assert_rows(forecasts.read_forecasts(spark, target).select("n_days"), [(7,)])
    forecasts.maintain_forecasts(stream, network, target).awaitTermination()
    assert_rows(forecasts.read_forecasts(spark, target).select("n_days"), [(8,)])


def test_late_arriving_days_complete_training_windows(spark, tmp_path, deliver):
    networks = network_to_df(spark, Network.random(1, units=4), 3)
    target = f"{tmp_path}/out"
    for days in (range(6, 13), range(1, 6)):
        forecasts.retrain_network(
            deliver(make_daily_bars("A", days)), networks, target
        ).awaitTermination()
    assert_rows(
        forecasts.read_network_versions(spark, target).select("batch", "n_windows"),
        [(1, 5)],
    )


def test_updated_and_retracted_days_change_overlapping_windows(spark, tmp_path):
    report_table = ReportTable(spark, str(tmp_path))
    isins = ("revised", "withdrawn", "never reported", "quiet")
    early_bars = [
        make_bar(isin, "07:00", date="2022-12-03")
        for isin in ("never reported", "withdrawn")
    ]
    history = [bar for isin in isins for bar in make_daily_bars(isin, range(1, 13))]
    report_table.apply(make_bars_df(spark, [*history, early_bars[0]]), 0)
    report_table.apply(
        make_bars_df(spark, [*make_daily_bars("revised", [3]), *early_bars]), 1
    )
    changed_windows = forecasts.get_changed_windows(report_table, 1).selectExpr(
        "isin", "day(datetime)"
    )
    assert_rows(
        changed_windows,
        [
            ("revised", 8),
            ("revised", 9),
            ("revised", 10),
            ("withdrawn", 9),
            ("withdrawn", 10),
        ],
    )


def test_each_model_version_is_trained_incrementally_on_new_days(
    spark, tmp_path, deliver
):
    networks = network_to_df(spark, Network.random(1, units=4), 3)
    target = f"{tmp_path}/out"
    for days in (range(1, 4), range(4, 9), range(9, 13), range(13, 16)):
        forecasts.retrain_network(
            deliver(make_daily_bars("A", days)), networks, target
        ).awaitTermination()
    versions = forecasts.read_network_versions(spark, target)
    metrics = versions.selectExpr(
        "network_id", "batch", "n_windows", "updates", "rmse_after < rmse_before"
    )
    assert_rows(metrics, [(4, 1, 1, 1, True), (5, 2, 4, 5, True), (6, 3, 3, 8, True)])
    assert get_latest_network(versions).units == 4


def test_streamed_scores_equal_the_batch_scores(spark, small_tables):
    expected = regression.predict_regression(spark, small_tables).collect()
    assert_rows(streams.stream_scenario_scores(spark, small_tables), expected)


def test_streamed_forecasts_equal_the_first_batch_step(spark, small_tables):
    expected = (
        forecasting.forecast_days_ahead(spark, small_tables, steps=1)
        .drop("step")
        .collect()
    )
    assert_rows(
        streams.stream_next_forecast(spark, small_tables).drop("n_days"), expected
    )


def test_retraining_saves_one_model_version_per_micro_batch(spark, small_tables):
    versions = (
        streams.stream_lstm_retraining(spark, small_tables).orderBy("batch").collect()
    )
    assert [(row.network_id, row.batch) for row in versions] == [(4, 0), (5, 1), (6, 2)]
    assert all(row.rmse_after < 1.25 * row.baseline_rmse for row in versions)
