"""Tests for report files, versioning and publishing jobs on synthetic bars."""

import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barlytics.jobs.etl import report_etl, report_etl_lookback
from barlytics.jobs.requests import publish_requests
from barlytics.operators.report import build_daily_report
from barlytics.plans import publishing
from barlytics.plans.publishing_sql import PUBLISH_VERSIONED_SQL
from barlytics.sources import report_files
from barlytics.sources.report_store import ReportStore, format_version_name
from tests.support import (
    HEADER,
    LINE,
    assert_rows,
    parse_timestamp,
    make_bar,
    make_bars_df,
    day,
    get_file_mtimes,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
    write_files,
)

REQUESTS_SCHEMA = "run_id bigint, started_at timestamp_ntz, arg_date string, scan_mode string, eur_to_mxn double"
EVENING = parse_timestamp("2022-12-31 22:45:19")
NEXT_EVENING = parse_timestamp("2023-01-01 22:00")


def read_csv_header(folder):
    return next(Path(folder).glob("*.csv")).read_text().splitlines()[0]


def test_csv_export_round_trip_is_lossless(spark, tmp_path):
    isins = [
        "",
        " ",
        " a ",
        "A",
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#a",
        "null",
        "桜",
        "\t",
    ]
    bars = [
        make_bar(
            isin, "09:00:01", 0.1 + 0.2, 1e-300, -1e300, 1 / 3, 2**62, date="2023-03-26"
        )
        for isin in isins
    ]
    report_df = build_daily_report(make_bars_df(spark, bars))
    expected = [
        (pos, *row)
        for pos, row in enumerate(
            sorted(report_df.collect(), key=lambda row: row["isin"])
        )
    ]
    for _ in range(2):
        assert_rows(
            report_files.export_report_csv(report_df, str(tmp_path / "export")).rows,
            expected,
            tolerance=0,
        )


def test_csv_report_does_not_overwrite_unrelated_files(spark, tmp_path):
    folder = write_files(tmp_path, {"notes.txt": "keep me"})
    report_df = build_daily_report(make_bars_df(spark, [make_bar()]))
    for path in (folder, f"{folder}/notes.txt"):
        with pytest.raises(FileExistsError):
            report_files.write_report_csv(report_df, path)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_export_does_not_overwrite_published_version(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    version = format_version_name(EVENING)
    store.publish(build_daily_report(make_bars_df(spark, [make_bar()])), version)
    mtimes_before = get_file_mtimes(str(tmp_path))
    with pytest.raises(FileExistsError):
        report_files.export_report_csv(store.read(version), f"{tmp_path}/{version}")
    assert mtimes_before and get_file_mtimes(str(tmp_path)) == mtimes_before


def test_range_read_prunes_partitions_and_columns(spark, tmp_path):
    bars = [
        make_bar(time=time, date=f"2022-12-{date}")
        for date, time in [(29, "09:00"), (30, "09:00"), (31, "10:00")]
    ]
    history_path = str(tmp_path / "history")
    report_files.write_report_parquet(
        build_daily_report(make_bars_df(spark, bars)), history_path
    )
    next(Path(history_path).glob("report_date=2022-12-29/*.parquet")).write_text(
        "unreadable on purpose"
    )

    result_df = report_files.read_report_range(
        spark,
        history_path,
        parse_timestamp("2022-12-30 09:00"),
        parse_timestamp("2022-12-31 09:59"),
        ["x", "isin"],
    )
    assert_rows(result_df, [("XX01",)])
    assert (
        "ReadSchema: struct<datetime:timestamp_ntz,isin:string>"
        in get_executed_plan(result_df)
    )


def test_etl_runs_retain_versions_and_overwrite_csv_files(spark, tmp_path):
    files = {
        "2022-12-30/a.csv": f"{HEADER}\n{LINE}\n",
        "2022-12-31/a.csv": f"{HEADER}\n{LINE}\n{HEADER}\n",
    }
    source = write_files(tmp_path / "source", files)
    target = str(tmp_path / "target")

    export = report_etl(spark, source, target, day("2022-12-31"), 2.0, EVENING)
    assert_rows(
        export.rows.select("pos", "daily_traded_volume", "endprice_mxn"),
        [(0, 100, 22.0)],
    )
    assert read_csv_header(f"{target}/export_csv").startswith(
        "pos,isin,opening_price_eur,"
    )
    assert read_csv_header(f"{target}/report_csv").startswith("datetime,isin,")
    assert_rows(
        spark.read.parquet(f"{target}/rejected_lines").select("line_no", "reason"),
        [(3, "bad_number")],
    )

    published_df = report_etl_lookback(
        spark, source, target, day("2022-12-31"), 3.0, NEXT_EVENING
    )
    assert_rows(
        published_df.select("daily_traded_volume", "endprice_mxn"), [(200, 33.0)]
    )
    assert collect_sorted_rows(
        report_files.read_report_csv(spark, f"{target}/report_csv")
    ) == collect_sorted_rows(published_df)
    assert ReportStore(spark, target).versions() == [
        "daily_report_20221231_224519.parquet",
        "daily_report_20230101_220000.parquet",
    ]

    mtimes_before = get_file_mtimes(target)
    with pytest.raises(FileExistsError):
        report_etl(spark, source, target, day("2022-12-31"), 4.0, EVENING)
    assert get_file_mtimes(target) == mtimes_before


def test_failed_write_publishes_nothing(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    with pytest.raises(Exception, match="broken on purpose"):
        store.publish(
            spark.range(3).select(F.raise_error("broken on purpose").cast("int")),
            format_version_name(EVENING),
        )
    assert list(tmp_path.glob("daily_report_*")) == []


def test_uncommitted_version_is_ignored_and_can_be_republished(spark, tmp_path):
    version = format_version_name(EVENING)
    report_df = build_daily_report(make_bars_df(spark, [make_bar()]))
    store = ReportStore(
        spark,
        write_files(tmp_path, {f"{version}/part-0.parquet": "cut off on purpose"}),
    )
    assert (
        store.versions()
        == collect_sorted_rows(store.read_all())
        == collect_sorted_rows(store.list_reports())
        == []
    )
    with pytest.raises(FileNotFoundError):
        store.read(version)

    store.publish(report_df, version)
    assert collect_sorted_rows(store.read(version)) == collect_sorted_rows(report_df)


def test_requests_are_validated_and_published_once(spark, tmp_path):
    bars_df = make_bars_df(
        spark,
        [
            make_bar(volume=1, folder="2022-12-29", delivered="2022-12-29 10:00"),
            make_bar(volume=10, folder="2022-12-30", delivered="2022-12-30 10:00"),
            make_bar(volume=100, folder="2022-12-31", delivered="2022-12-31 22:45:19"),
            make_bar(volume=1000, folder="2023-01-02", delivered="2023-01-02 10:00"),
        ],
    )
    dst_gap_timestamp = parse_timestamp("2023-03-26 02:30")
    rejection_reasons = {
        (1, EVENING, "2022-12-32", "day", 1.0): "bad_date",
        (2, EVENING, "2022-12-31", "day", 2.0): None,
        (
            3,
            EVENING.replace(microsecond=5),
            "2022-12-31",
            "since",
            9.0,
        ): "duplicate_name",
        (4, dst_gap_timestamp, "2022-12-31", "since", 3.0): None,
        (5, NEXT_EVENING, "2022-12-25", "day", 1.0): None,
        (6, NEXT_EVENING, "2022-12-31", "Day", 1.0): "bad_mode",
        (7, NEXT_EVENING, "2022-12-31", None, 1.0): "bad_mode",
        (8, NEXT_EVENING, "2022-12-31", "day", math.nan): "bad_rate",
        (9, NEXT_EVENING, "2022-12-31", "day", math.inf): "bad_rate",
        (10, NEXT_EVENING, "2022-12-31", "day", 0.0): "bad_rate",
    }
    requests_df = spark.createDataFrame(list(rejection_reasons), REQUESTS_SCHEMA)
    store = ReportStore(spark, str(tmp_path))
    first_version = format_version_name(EVENING)
    last_version = format_version_name(dst_gap_timestamp)

    assert publish_requests(bars_df, requests_df, store.root) == [
        first_version,
        last_version,
    ]
    columns = ["report_name", "daily_traded_volume", "endprice_mxn"]
    assert_rows(
        store.read_all().select(columns),
        [(first_version, 100, 22.0), (last_version, 1110, 33.0)],
    )
    assert_rows(
        store.read_latest().select(*columns, "n_versions"),
        [(last_version, 1110, 33.0, 2)],
    )
    assert_rows(
        store.list_reports().select("run_time"), [(EVENING,), (dst_gap_timestamp,)]
    )
    rejected_df = spark.read.parquet(f"{store.root}/refused_requests").select(
        "run_id", "refusal"
    )
    assert_rows(
        rejected_df,
        [
            (request[0], reason)
            for request, reason in rejection_reasons.items()
            if reason
        ],
    )

    mtimes_before = get_file_mtimes(tmp_path)
    assert publish_requests(bars_df, requests_df, store.root) == []
    assert get_file_mtimes(tmp_path) == mtimes_before

    publish_requests(
        bars_df,
        spark.createDataFrame(
            [(11, EVENING, "2022-12-31", "day", 5.0)], REQUESTS_SCHEMA
        ),
        store.root,
    )
    rejected_df = spark.read.parquet(f"{store.root}/refused_requests").select(
        "run_id", "refusal"
    )
    assert collect_sorted_rows(rejected_df)[-2:] == [
        (10, "bad_rate"),
        (11, "already_published"),
    ]


def test_report_listing_counts_all_published_rows(spark, small_tables):
    listing_df = publishing.list_reports(spark, small_tables).filter(
        "n_files > 0 AND size_bytes > 0"
    )
    sql = f"""SELECT report_name, strptime(report_name, 'daily_report_%Y%m%d_%H%M%S.parquet'),
        count(*), min(datetime)::DATE, max(datetime)::DATE FROM ({PUBLISH_VERSIONED_SQL}) GROUP BY 1"""
    assert_rows(
        listing_df.drop("n_files", "size_bytes"), run_sql(small_tables, sql).fetchall()
    )
