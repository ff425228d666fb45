"""Tests for the daily report and related operators on synthetic bars that cover every business rule."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from barlytics.errors import MissingColumnsError
from barlytics.functions.dates import TimeRange
from barlytics.functions.prices import row_stddev
from barlytics.operators.bars import label_time_ranges, usable_bars
from barlytics.operators.report import build_daily_report, weekly_rollup
from barlytics.operators.rollup import build_daily_rollup, build_interval_rollup
from barlytics.operators.selection import filter_by_time_of_day, select_existing_columns
from barlytics.plans import quality, quality_sql, reports, reports_sql
from tests.support import (
    assert_matches_sql,
    assert_rows,
    parse_timestamp,
    make_bar,
    make_bars_df,
    day,
    collect_sorted_rows,
    run_sql,
)

NAN, ROOT_HALF = math.nan, math.sqrt(0.5)


def test_report_rules(spark):
    bars = [
        make_bar("whole day", "15:30", 12.0, 13.0, 11.5, 13.5, 300),
        make_bar("whole day", "08:00", 10.0, 10.5, 9.5, 11.0, 100),
        make_bar("whole day", "09:15", 9.0, 8.0, 7.5, 9.5, 200),
        make_bar("at noon", "12:00", 20.0, 20.0, 20.0, 20.0, 50),
        make_bar("too late", "12:00:01"),
        make_bar("too early", "07:59:59"),
        make_bar("too early", "09:00"),
        make_bar("gaps", "08:30", None, 51.0, 49.0, NAN, None),
        make_bar("gaps", "08:31", 53.0, NAN, 50.0, 54.0, None),
        make_bar("no end price", end=None),
        make_bar("repeated", "11:00", 70.0, 73.0, 69.0, 74.0, 25),
        make_bar("repeated", "11:00", 70.0, 73.0, 69.0, 74.0, 25),
        make_bar("tied", "10:00", 81.0, 84.0, 80.0, 83.0, 10),
        make_bar("tied", "10:00:00", 80.0, 82.0, 79.0, 85.0, -20),
        make_bar(None),
    ]
    assert_rows(
        build_daily_report(make_bars_df(spark, bars), rate=20.0),
        [
            (
                parse_timestamp("2022-12-31 08:00"),
                "whole day",
                10.0,
                13.0,
                7.5,
                13.5,
                600,
                9.0,
                8.0,
                ROOT_HALF,
                160.0,
            ),
            (
                parse_timestamp("2022-12-31 12:00"),
                "at noon",
                20.0,
                20.0,
                20.0,
                20.0,
                50,
                20.0,
                20.0,
                0.0,
                400.0,
            ),
            (
                parse_timestamp("2022-12-31 08:30"),
                "gaps",
                53.0,
                51.0,
                49.0,
                54.0,
                0,
                53.0,
                51.0,
                2 * ROOT_HALF,
                1020.0,
            ),
            (
                parse_timestamp("2022-12-31 11:00"),
                "repeated",
                70.0,
                73.0,
                69.0,
                74.0,
                50,
                70.0,
                73.0,
                3 * ROOT_HALF,
                1460.0,
            ),
            (
                parse_timestamp("2022-12-31 10:00"),
                "tied",
                80.0,
                84.0,
                79.0,
                85.0,
                -10,
                80.0,
                82.0,
                2 * ROOT_HALF,
                1640.0,
            ),
        ],
    )


def test_malformed_dates_and_times_are_ignored(spark):
    dates = [
        None,
        "",
        "2022-11-31",
        "2022-12-3",
        "30.12.2022",
        "0000-01-01",
        "2022-12-31\n",
        " 2022-12-31",
        "2022",
    ]
    times = [
        None,
        "",
        "24:00",
        "9:05",
        "0930",
        "09:60",
        "09:00:60",
        "09:00\n",
        "09:00:00.5",
        "٠٩:٠٠",
        "99999999999",
    ]
    bars_df = make_bars_df(
        spark,
        [make_bar(date=date) for date in dates]
        + [make_bar(time=time) for time in times],
    )
    assert (
        collect_sorted_rows(usable_bars(bars_df))
        == collect_sorted_rows(build_daily_rollup(bars_df))
        == []
    )


def test_invalid_bars_do_not_overflow_volume_sum(spark):
    bars_df = make_bars_df(
        spark,
        [
            make_bar(),
            *(make_bar(date="2022-11-31", volume=volume) for volume in (2**63 - 1, 5)),
        ],
    ).coalesce(1)
    assert_rows(build_daily_report(bars_df).select("daily_traded_volume"), [(100,)])
    assert_rows(build_interval_rollup(bars_df, 60).select("traded_volume"), [(100,)])


@pytest.mark.parametrize(
    "price", [0.1 + 0.2, 12.3456, 499_999.9999, 5e5, 1e300, 1e-300, -7.25]
)
def test_tie_breaking_is_exact_for_nearly_equal_prices(spark, price):
    prices = [
        math.nextafter(price, math.inf),
        price,
        math.nextafter(price, -math.inf),
        price + 1e-4,
        price - 1e-4,
    ]
    bars = [
        make_bar(f"{first} {second}", "23:59:59", bar_price, bar_price)
        for first in prices
        for second in prices
        for bar_price in (first, second)
    ]
    for row in build_daily_rollup(make_bars_df(spark, bars).coalesce(1)).collect():
        assert [row.opening_price_eur, row.closing_price_eur] == sorted(
            map(float, row.isin.split())
        )


def test_error_lists_missing_bar_columns(spark):
    with pytest.raises(MissingColumnsError, match="mnemonic, maxprice"):
        build_daily_report(
            make_bars_df(spark, [make_bar()]).drop("mnemonic", "maxprice")
        )


def test_timestamps_in_dst_gap_are_preserved(spark):
    bars_df = make_bars_df(
        spark,
        [
            make_bar(time="02:30", date="2023-03-26"),
            make_bar("XX02", "12:00", date="2023-03-26"),
        ],
    )
    assert collect_sorted_rows(
        build_interval_rollup(bars_df, 60).select("window_start")
    )[0] == (parse_timestamp("2023-03-26 02:00"),)
    assert collect_sorted_rows(usable_bars(bars_df).select("datetime"))[0] == (
        parse_timestamp("2023-03-26 02:30"),
    )
    assert (
        filter_by_time_of_day(
            usable_bars(bars_df), TimeRange(dt.time(12), dt.time(12))
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    "start, end, expected",
    [
        ("08:00", "12:00", ["08:00", "08:00:00", "08:00:30", "12:00", "12:00:00"]),
        ("08:00:30", "11:59:59", ["08:00:30"]),
        ("12:00:01", "08:00", ["00:00", "08:00", "08:00:00", "12:00:01", "23:59:59"]),
    ],
)
def test_time_ranges_are_inclusive_and_wrap_past_midnight(spark, start, end, expected):
    times = [
        "00:00",
        "08:00",
        "08:00:00",
        "08:00:30",
        "12:00",
        "12:00:00",
        "12:00:01",
        "23:59:59",
    ]
    bars_df = usable_bars(make_bars_df(spark, [make_bar(time=time) for time in times]))
    time_range = TimeRange(dt.time.fromisoformat(start), dt.time.fromisoformat(end))
    assert (
        sorted(
            row.bar_time for row in filter_by_time_of_day(bars_df, time_range).collect()
        )
        == expected
    )
    labelled_df = label_time_ranges(bars_df, {"one": time_range, "other": time_range})
    assert sorted(row.bar_time for row in labelled_df.collect()) == sorted(expected * 2)


def test_weekly_rollup_spans_year_boundary(spark):
    bars = [make_bar(date=date) for date in ("2022-12-30", "2023-01-01", "2023-01-02")]
    weekly_df = weekly_rollup(build_daily_report(make_bars_df(spark, bars)))
    assert_rows(
        weekly_df.select("week_start", "n_days"),
        [(day("2022-12-26"), 2), (day("2023-01-02"), 1)],
    )


def test_row_stddev_skips_nulls_and_is_exactly_zero_for_equal_values(spark):
    values = [(0.1, 0.1, 0.1), (1.0, None, 3.0), (None, None, 3.0), (1.0, 2.0, 3.0)]
    df = spark.createDataFrame(values, "a double, b double, c double")
    assert [row[0] for row in df.select(row_stddev(*map(F.col, "abc"))).collect()] == [
        0.0,
        math.sqrt(2),
        None,
        1.0,
    ]


def test_select_existing_columns_ignores_missing_columns(spark):
    assert select_existing_columns(
        make_bars_df(spark, []), ["endprice", "nothing", "isin"]
    ).columns == ["endprice", "isin"]


@pytest.fixture(scope="module")
def hostile_tables(spark, tmp_path_factory):
    """Write synthetic bars with low-cardinality columns so that ties, duplicates and missing values are common."""
    choice = random.Random(7).choice
    prices = [None, NAN, 0.0, -1.5, 10.0, 10.0001, 1 / 3, 750_000.25]
    bars = [
        make_bar(
            choice([None, "", "a", "A", "A ", "é", *map(str, range(60))]),
            choice(
                [
                    "07:59:59",
                    "08:00",
                    "08:00:00",
                    "08:00:01",
                    "10:30",
                    "12:00",
                    "12:00:01",
                    "17:00",
                    "9:05",
                    None,
                ]
            ),
            *(choice(prices) for _ in range(4)),
            choice([None, 0, -5, 7, 2**40]),
            date=choice(
                [
                    "2022-12-30",
                    "2022-12-31",
                    "2023-01-02",
                    "2023-03-26",
                    "2022-11-31",
                    None,
                ]
            ),
            folder=choice(["2022-12-31", "2023-01-02"]),
            delivered=choice(
                ["2022-12-30 23:59:59", "2022-12-31 00:00", "2023-01-05 08:00"]
            ),
        )
        for _ in range(2000)
    ]
    tables_dir = str(tmp_path_factory.mktemp("hostile"))
    make_bars_df(spark, bars + bars[:200]).write.parquet(f"{tables_dir}/bars.parquet")
    return tables_dir


@pytest.mark.parametrize(
    "plan, sql",
    [
        (reports.daily_report, reports_sql.DAILY_REPORT_SQL),
        (reports.daily_rollup, reports_sql.DAILY_ROLLUP_SQL),
        (reports.morning_report, reports_sql.MORNING_REPORT_SQL),
        (reports.hourly_rollup, reports_sql.HOURLY_ROLLUP_SQL),
        (reports.report_close_change, reports_sql.REPORT_CLOSE_CHANGE_SQL),
        (reports.bars_with_open_close, reports_sql.BARS_WITH_OPEN_CLOSE_SQL),
        (reports.bar_dispersion_mxn, reports_sql.BAR_DISPERSION_MXN_SQL),
        (quality.bar_quality_profile, quality_sql.BAR_QUALITY_PROFILE_SQL),
        (quality.report_exclusions, quality_sql.REPORT_EXCLUSIONS_SQL),
        (quality.report_restatements, quality_sql.REPORT_RESTATEMENTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_plan_matches_reference_sql_on_edge_cases(spark, hostile_tables, plan, sql):
    assert_matches_sql(plan(spark, hostile_tables), hostile_tables, sql)


def test_approx_instrument_counts_are_within_tolerance(spark, tables):
    estimates = {
        row[:2]: row[2:]
        for row in quality.approx_active_instruments(spark, tables).collect()
    }
    for grain in ("day", "week", "month"):
        sql = f"""SELECT date_trunc('{grain}', datetime)::DATE, count(*), count(DISTINCT isin)
            FROM ({reports_sql.usable_bars_sql()}) GROUP BY 1"""
        for period_start, n_bars, n_instruments in run_sql(tables, sql).fetchall():
            assert estimates.pop((grain, period_start)) == (
                n_bars,
                pytest.approx(n_instruments, rel=0.02),
            )
    assert not estimates


def test_approx_quantiles_are_observed_prices_within_rank_error(spark, tables):
    sql = f"SELECT isin, list(endprice) FROM ({reports_sql.usable_bars_sql()}) WHERE endprice IS NOT NULL GROUP BY 1"
    prices_by_isin = dict(run_sql(tables, sql).fetchall())
    for isin, n, min_price, *quantiles, max_price in quality.approx_price_quantiles(
        spark, tables
    ).collect():
        prices = prices_by_isin.pop(isin)
        assert (n, min_price, max_price) == (len(prices), min(prices), max(prices))
        for probability, quantile in zip((0.01, 0.5, 0.99), quantiles):
            assert quantile in prices
            assert (
                sum(price < quantile for price in prices)
                <= (probability + 0.002) * n + 1
            )
            assert (
                sum(price <= quantile for price in prices)
                >= (probability - 0.002) * n - 1
            )
    assert not prices_by_isin
