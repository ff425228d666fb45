"""Properties of the physical plans that the jobs rely on at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from barlytics.jobs.upserts import IntervalTable
from barlytics.operators.quality import profile_bar_quality
from barlytics.operators.report import build_daily_report
from barlytics.operators.rollup import (
    build_daily_rollup,
    build_interval_rollup,
    with_open_close,
)
from barlytics.plans import features, forecasting, reports
from barlytics.schema import PRICE_COLUMNS
from barlytics.session import session_settings
from barlytics.sources.bar_store import read_bars_csv
from barlytics.sources.partitions import overwrite_partitions
from barlytics.workspace import get_shared_folder
from tests.support import (
    HEADER,
    LINE,
    LOW_THRESHOLD_SETTINGS,
    make_bar,
    make_bars_df,
    get_executed_plan,
    sum_plan_metric,
    collect_sorted_rows,
    write_files,
)


@pytest.fixture
def skewed_bars(spark):
    """Return synthetic bars, a third of which belong to one instrument and day."""
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 'busy', string(id % 1000)) AS isin",
        "'AAA' AS mnemonic",
        "'2022-12-31' AS bar_date",
        "'09:00' AS bar_time",
        *(
            f"id / 100 AS {name}"
            for name in ("startprice", "endprice", "minprice", "maxprice")
        ),
        "id AS tradedvolume",
    )


def test_daily_report_prunes_columns_and_shuffles_once_after_partial_aggregation(
    spark, small_tables
):
    plan = get_executed_plan(reports.daily_report(spark, small_tables))
    assert (
        plan.count("Exchange") == 1 and "partial_min" in plan[plan.index("Exchange") :]
    )
    assert (
        "mnemonic" not in plan and "securitydesc" not in plan and "Python" not in plan
    )


def test_daily_report_skips_sort_when_open_and_close_are_not_selected(spark):
    complementary_bars = [
        make_bar(isin="halves", start=None, end=3.0),
        make_bar(isin="halves", end=None),
    ]
    incomplete_bars = [
        make_bar(isin="no open", start=float("nan")),
        make_bar(isin="no close", end=None),
    ]
    prices = build_daily_report(
        make_bars_df(spark, complementary_bars + incomplete_bars)
    ).select("isin", "endprice_eur")
    assert collect_sorted_rows(prices) == [("halves", 3.0)]
    assert "Sort" not in get_executed_plan(prices)


@pytest.mark.parametrize("divisor", [1, 3])
def test_daily_rollup_shuffles_one_row_per_key_per_partition_regardless_of_prices(
    spark, skewed_bars, divisor
):
    times = F.expr(
        "format_string('09:%02d:%02d', tradedvolume div 1000 % 60, tradedvolume % 59)"
    )
    bars = skewed_bars.withColumns(
        {"bar_time": times, **{name: F.col(name) / divisor for name in PRICE_COLUMNS}}
    )
    assert (
        sum_plan_metric(build_daily_rollup(bars), "shuffleRecordsWritten") == 8 * 1001
    )


def test_csv_files_are_parsed_in_the_jvm_without_a_shuffle(spark, tmp_path):
    plan = get_executed_plan(
        read_bars_csv(spark, write_files(tmp_path, {"a.csv": f"{HEADER}\n{LINE}"}))
    )
    assert plan.count("FileScan") == 1 and not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.parametrize(
    "query",
    [features.training_windows, features.minmax_scale, forecasting.forecast_days_ahead],
)
def test_plan_avoids_single_partition_shuffles_and_cartesian_or_nested_loop_joins(
    spark, small_tables, query
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop",
        get_executed_plan(query(spark, small_tables)),
    )


def test_skew_join_is_used_when_prices_exceed_broadcast_threshold(spark, skewed_bars):
    with session_settings(spark, LOW_THRESHOLD_SETTINGS):
        assert "skew=true" in get_executed_plan(with_open_close(skewed_bars))


def test_large_date_partition_is_written_by_multiple_tasks(
    spark, skewed_bars, tmp_path
):
    with session_settings(spark, LOW_THRESHOLD_SETTINGS):
        overwrite_partitions(skewed_bars, str(tmp_path), "bar_date")
    assert len(list(tmp_path.glob("bar_date=2022-12-31/*.parquet"))) > 4


def test_duplicate_detection_scales_shuffle_partitions_with_row_count(skewed_bars):
    profile = profile_bar_quality(
        skewed_bars.withColumn("folder_date", F.to_date("bar_date")), bars_per_task=3000
    )
    exchange_node, upstream_plan = (
        get_executed_plan(profile).rsplit("Exchange", 1)[1].split("\n", 1)
    )
    assert ", 30)" in exchange_node and "Aggregate" not in upstream_plan
    assert collect_sorted_rows(profile.select("n_bars", "n_repeats")) == [(90_000, 0)]


def test_frequent_duplicates_are_aggregated_before_shuffle(spark):
    edge_case_bars = [
        make_bar(start=start) for start in (0.0, -0.0, None, float("nan"))
    ]
    hash_collision_bars = [make_bar(start=None, end=5.0), make_bar(start=5.0, end=None)]
    profile = profile_bar_quality(
        make_bars_df(spark, [make_bar()] * 5000 + edge_case_bars + hash_collision_bars),
        bars_per_task=1000,
    )
    assert sum_plan_metric(profile, "shuffleRecordsWritten") < 50
    assert collect_sorted_rows(
        profile.select("n_bars", "n_missing_price", "n_implausible", "n_repeats")
    ) == [(5006, 4, 2, 5001)]


def test_upsert_shuffles_only_to_aggregate_and_merge(
    spark, skewed_bars, tmp_path, monkeypatch
):
    table = IntervalTable(spark, str(tmp_path))
    original_parquet = DataFrameWriter.parquet
    plans = []
    table.apply(skewed_bars, 0)

    def parquet_spy(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with session_settings(spark, LOW_THRESHOLD_SETTINGS):
        table.apply(skewed_bars, 1)
    assert sum(plan.count("Exchange") for plan in plans) == 2
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        build_interval_rollup(skewed_bars.union(skewed_bars), 15)
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
