"""Tests for jobs that read stored outputs (exports, revision history, forecast ledger) on synthetic bars."""

import pytest

from barlytics.errors import MissingColumnsError
from barlytics.jobs.etl import export_version
from barlytics.jobs.ledger import read_ledger, update_ledger
from barlytics.jobs.modelling import forecast_export
from barlytics.jobs.revisions import RevisionHistory
from barlytics.models.lstm import Network
from barlytics.models.training import TrainingSettings
from barlytics.operators.report import build_daily_report
from barlytics.sources.report_store import ReportStore, format_version_name
from tests.support import (
    assert_rows,
    parse_timestamp,
    make_bar,
    make_bars_df,
    day,
    get_file_mtimes,
    collect_sorted_rows,
    write_files,
)


def run_time(hour):
    return parse_timestamp(f"2023-01-01 {hour:02}:00")


def publish(store, hour, rate=2.0, **end_prices):
    bars_df = make_bars_df(
        store.spark,
        [make_bar(isin, end=end_price) for isin, end_price in end_prices.items()],
    )
    store.publish(
        build_daily_report(bars_df, rate), format_version_name(run_time(hour))
    )
    return format_version_name(run_time(hour))


def test_export_is_overwritten_only_by_published_version(spark, tmp_path):
    store = ReportStore(spark, f"{tmp_path}/target")
    export_path = f"{tmp_path}/export"
    first_version = publish(store, 1, a=1.0, b=2.0, c=3.0)
    second_version = publish(store, 2, b=4.0, B=5.0)
    export_version(spark, store.root, first_version, export_path)
    exported_df = export_version(spark, store.root, second_version, export_path)
    assert_rows(
        exported_df.select("pos", "isin", "endprice_mxn"),
        [(0, "B", 10.0), (1, "b", 8.0)],
    )

    uncommitted_version = format_version_name(run_time(3))
    write_files(
        store.root,
        {
            f"{uncommitted_version}/part-0.parquet": "cut off on purpose",
            "report_csv/_SUCCESS": "",
        },
    )
    mtimes_before = get_file_mtimes(tmp_path)
    for name in (uncommitted_version, format_version_name(run_time(4)), "report_csv"):
        with pytest.raises(FileNotFoundError, match="not published"):
            export_version(spark, store.root, name, export_path)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_forecast_requires_only_position_and_price_columns(spark, tmp_path):
    prices = [(pos, 10 + pos % 5) for pos in range(20)]
    files = {
        "plain/a.csv": "pos,endprice_eur\n"
        + "".join(f"{pos},{price}\n" for pos, price in prices)
    }
    for part in (0, 1):
        lines = (
            f'{price},"two\nlines",{pos}\n' for pos, price in reversed(prices[part::2])
        )
        files[f"other/{part}.csv"] = "endprice_eur,isin,pos\n" + "".join(lines)
    root = write_files(tmp_path, files)
    settings = TrainingSettings(epochs=1, units=4)
    single_file_rows, multi_file_rows = (
        collect_sorted_rows(forecast_export(spark, f"{root}/{name}", settings))
        for name in ("plain", "other")
    )
    assert (
        single_file_rows == multi_file_rows
        and [row[:2] for row in single_file_rows] == prices[16:]
    )


@pytest.mark.parametrize(
    "files, error, message",
    [
        ({}, FileNotFoundError, "no export"),
        ({"export/_SUCCESS": ""}, FileNotFoundError, "no export"),
        ({"export/a.csv": "pos,isin\n0,A\n"}, MissingColumnsError, "endprice_eur"),
        ({"export/a.csv": "pos,endprice_eur\n0,1\n2,1\n"}, ValueError, "each pos"),
    ],
)
def test_forecast_rejects_invalid_export(spark, tmp_path, files, error, message):
    with pytest.raises(error, match=message):
        forecast_export(spark, f"{write_files(tmp_path, files)}/export")


def test_each_value_change_creates_new_revision(spark, tmp_path):
    store = ReportStore(spark, f"{tmp_path}/target")
    history = RevisionHistory(spark, f"{tmp_path}/history")
    publish(store, 1, returns=1.0, steady=7.0)
    publish(store, 3, returns=1.0, steady=7.0)
    publish(store, 4, rate=3.0, steady=7.0)
    assert len(history.fold(store, before=run_time(4))) == 2
    publish(store, 2, returns=5.0)
    assert len(history.fold(store)) == 2

    mtimes_before = get_file_mtimes(history.path)
    assert history.fold(store) == [] and get_file_mtimes(history.path) == mtimes_before
    assert_rows(
        history.read().select(
            "isin", "revision", "endprice_mxn", "valid_from", "valid_to"
        ),
        [
            ("returns", 1, 2.0, run_time(1), run_time(2)),
            ("returns", 2, 10.0, run_time(2), run_time(3)),
            ("returns", 3, 2.0, run_time(3), None),
            ("steady", 1, 14.0, run_time(1), run_time(4)),
            ("steady", 2, 21.0, run_time(4), None),
        ],
    )


def test_late_bars_update_actuals_but_not_predictions(spark, tmp_path):
    def make_delivered_bar(trade_day, delivery_day, price=10.0, time="09:00"):
        return make_bar(
            time=time,
            end=price,
            date=f"2022-12-{trade_day:02}",
            delivered=f"2022-12-{delivery_day:02} 23:59",
        )

    on_time_bars = [
        make_delivered_bar(trade_day, trade_day, 10.0 + trade_day)
        for trade_day in range(1, 10)
    ]
    late_bars = [
        make_delivered_bar(8, 20, 3.0),
        make_delivered_bar(9, 20, time="07:00"),
        make_delivered_bar(10, 20, time="07:00"),
    ]
    bars_df = make_bars_df(spark, on_time_bars + late_bars)
    network = Network.random(1, units=4)
    path = str(tmp_path)
    select_exprs = [
        "day(issue_date)",
        "n_days",
        "last_price",
        "day(target_date)",
        "actual",
    ]

    update_ledger(bars_df, network, path, day("2022-12-19"))
    expected = [(7, 7, 17.0, 8, 18.0), (8, 8, 18.0, 9, 19.0), (9, 9, 19.0, None, None)]
    assert_rows(read_ledger(spark, path).selectExpr(*select_exprs), expected)
    original_predictions = collect_sorted_rows(
        read_ledger(spark, path).select("issue_date", "prediction")
    )
    untouched_mtimes = get_file_mtimes(tmp_path / "issue_date=2022-12-09")

    update_ledger(bars_df, Network.random(2, units=4), path)
    expected = [
        (7, 7, 17.0, 8, 3.0),
        (8, 8, 18.0, None, None),
        (9, 9, 19.0, None, None),
    ]
    assert_rows(read_ledger(spark, path).selectExpr(*select_exprs), expected)
    assert (
        collect_sorted_rows(read_ledger(spark, path).select("issue_date", "prediction"))
        == original_predictions
    )

    mtimes_before = get_file_mtimes(path)
    update_ledger(bars_df, network, path)
    assert (
        untouched_mtimes.items() <= mtimes_before.items()
        and get_file_mtimes(path) == mtimes_before
    )
