"""Tests for row numbering, train/test splits, scaling and windowing on synthetic series."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barlytics.operators.features import density_grid, polynomial_features
from barlytics.operators.ordering import add_global_position, add_group_position
from barlytics.operators.splits import (
    random_split,
    random_split_by_group,
    count_for_fraction,
    uniform_sample,
)
from barlytics.operators.windows import (
    build_instrument_windows,
    build_latest_windows,
    build_sequence_windows,
    get_window_scaler,
)
from barlytics.schema import REPORT_KEY
from barlytics.session import session_settings
from tests.support import (
    MANY_PARTITIONS_SETTINGS,
    assert_rows,
    parse_timestamp,
    make_price_report,
    collect_sorted_rows,
)


def test_global_positions_follow_code_point_order_across_partitions(spark):
    isins = sorted(
        [
            "",
            " ",
            "A",
            "A ",
            "B",
            "a",
            "é",
            "￿",
            "\U0001f600",
            *(f"X{n}" for n in range(300)),
        ]
    )
    df = spark.createDataFrame(
        [(isin,) for isin in reversed(isins)], "isin string"
    ).repartition(5)
    with session_settings(spark, MANY_PARTITIONS_SETTINGS):
        numbered_df, n_rows = add_global_position(df, ["isin"])
    assert numbered_df.rdd.getNumPartitions() > 5
    assert (collect_sorted_rows(numbered_df), n_rows) == (
        list(enumerate(isins)),
        len(isins),
    )


def test_group_positions_with_skewed_groups(spark):
    df = spark.range(600).selectExpr("id", "if(id < 400, 0, id % 5) AS kind")
    with session_settings(spark, MANY_PARTITIONS_SETTINGS):
        numbered_df = add_group_position(df, "kind", ["id"])
    ids_by_kind = {
        kind: [n for n in range(600) if (0 if n < 400 else n % 5) == kind]
        for kind in range(5)
    }
    expected = [
        (n, pos, len(ids)) for ids in ids_by_kind.values() for pos, n in enumerate(ids)
    ]
    assert_rows(numbered_df.select("id", "pos", "group_size"), expected)


@pytest.mark.parametrize(
    "size, share, expected",
    [(10, 0.3, 3), (683, 0.3, 205), (683, 0.8, 547), (100, 0.07, 7)],
)
def test_count_for_fraction_rounds_up_without_float_error(size, share, expected):
    assert count_for_fraction(size, share) == expected


def test_split_and_sample_depend_on_seed_not_partitioning(spark):
    df = spark.range(1001)

    def get_test_ids(input_df, seed):
        return {
            row.id
            for row in random_split(input_df, seed=seed, key=["id"])
            .rows.filter("split = 'test'")
            .collect()
        }

    test_ids = get_test_ids(df, 42)
    sample = collect_sorted_rows(uniform_sample(df, 200, key=["id"]))
    assert len(test_ids) == 301 and all(
        15 <= n <= 45 for n in Counter(n // 101 for n in test_ids).values()
    )
    assert len(set(sample)) == 200 and 400 < sample[100][0] < 600
    with session_settings(spark, MANY_PARTITIONS_SETTINGS):
        assert get_test_ids(df.repartition(7), 42) == test_ids != get_test_ids(df, 43)
        assert (
            collect_sorted_rows(uniform_sample(df.repartition(7), 200, key=["id"]))
            == sample
        )


def test_stratified_split_has_exact_test_count_per_group(spark):
    df = spark.range(1, 13).selectExpr(
        "id AS size", "explode(sequence(1, id)) AS member"
    )
    test_counts_df = (
        random_split_by_group(df, "size", key=["member"])
        .filter("split = 'test'")
        .groupBy("size")
        .count()
    )
    assert_rows(test_counts_df, [(size, -(-3 * size // 10)) for size in range(1, 13)])


@pytest.mark.parametrize("block_rows", [1, 7, 10, 2048])
def test_windows_span_block_boundaries(spark, block_rows):
    series = add_global_position(
        make_price_report(spark, A=range(10, 90, 10), B=range(90, 310, 10)), REPORT_KEY
    )
    windows = (
        build_sequence_windows(series, block_rows=block_rows).orderBy("pos").collect()
    )
    assert [(row.pos, row.split) for row in windows] == [
        (pos, "train" if pos < 24 else "test") for pos in range(7, 30)
    ]
    for row in windows:
        assert [*row.history, row.label] == pytest.approx(
            [pos / 29 for pos in range(row.pos - 7, row.pos + 1)]
        )
        assert (row.previous, row.actual) == (10 * row.pos, 10 * row.pos + 10)


@pytest.mark.parametrize(
    "size, splits", [(0, []), (8, []), (9, [("test",), ("train",)])]
)
def test_windowing_requires_at_least_nine_rows(spark, size, splits):
    report_df = make_price_report(spark, A=range(size))
    assert (
        collect_sorted_rows(
            build_sequence_windows(add_global_position(report_df, REPORT_KEY)).select(
                "split"
            )
        )
        == splits
    )
    assert (
        collect_sorted_rows(build_instrument_windows(report_df).select("split"))
        == splits
    )


def test_constant_series_scales_to_zero_and_round_trips(spark):
    windows_df = build_instrument_windows(make_price_report(spark, A=[5] * 9))
    assert_rows(
        windows_df.select("label", get_window_scaler().inverse(F.col("label"))),
        [(0.0, 5.0)] * 2,
    )


def test_latest_window_requires_seven_days(spark):
    latest_df = build_latest_windows(
        make_price_report(spark, short=range(6), enough=[2, 3, 4, 5, 6, 6, 2])
    )
    last_day = parse_timestamp("2022-01-01 09:00") + dt.timedelta(6)
    assert_rows(
        latest_df,
        [("enough", 7, last_day, [0.0, 0.25, 0.5, 0.75, 1.0, 1.0, 0.0], 2.0, 4.0)],
    )


def test_polynomial_features_are_ordered_and_do_not_overflow(spark):
    df = spark.createDataFrame(
        [(2, 3, 2**40)], "a bigint, b bigint, c bigint"
    ).select(polynomial_features("abc"))
    assert df.columns == [
        "x0",
        "x1",
        "x2",
        "x0_x0",
        "x0_x1",
        "x0_x2",
        "x1_x1",
        "x1_x2",
        "x2_x2",
    ]
    assert df.first() == (2, 3, 2**40, 4, 6, 2**41, 9, 3 * 2**40, 2**80)


def test_density_grid_handles_max_value_and_constant_axis(spark):
    points_df = spark.createDataFrame(
        [(0.0, 3.0), (9.9, 3.0), (10.0, 3.0)], "a double, b double"
    )
    assert_rows(
        density_grid(points_df, "a", "b"), [(0, 0, 1, 0.0, 3.0), (49, 0, 2, 9.95, 3.0)]
    )
