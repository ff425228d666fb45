"""Tests for incremental jobs on synthetic bars, including recovery from interrupted runs."""

import pytest

from barlytics.jobs import archive, backfill
from barlytics.jobs.upserts import LatestBarTable, ReportTable
from barlytics.operators.report import build_daily_report
from barlytics.schema import REPORT_COLUMNS
from barlytics.sources import merged_table
from tests.support import (
    HEADER,
    LINE,
    assert_rows,
    make_bar,
    make_bars_df,
    crash_after,
    day,
    get_file_mtimes,
    collect_sorted_rows,
    write_files,
)


def test_late_bars_insert_update_and_delete_report_rows(spark, tmp_path):
    initial_bars = [
        make_bar("untouched", date="2022-12-29"),
        make_bar("only row of its date", date="2022-12-30"),
        make_bar("revised"),
        make_bar("incomplete", end=None),
        make_bar("afternoon", "13:00"),
    ]
    late_bars = [
        make_bar("only row of its date", "07:00", date="2022-12-30"),
        make_bar("revised", "08:30", 5.0),
        make_bar("incomplete", "10:00"),
        make_bar("afternoon", "11:00"),
    ]
    table = ReportTable(spark, str(tmp_path))
    table.apply(make_bars_df(spark, initial_bars), 1)
    assert collect_sorted_rows(
        table.read().select(*REPORT_COLUMNS)
    ) == collect_sorted_rows(build_daily_report(make_bars_df(spark, initial_bars)))

    untouched_mtimes = get_file_mtimes(tmp_path / "bar_date=2022-12-29")
    for load_id, bars in [(2, late_bars), (2, late_bars), (3, [make_bar(None)])]:
        table.apply(make_bars_df(spark, bars), load_id)
    assert collect_sorted_rows(
        table.read().select(*REPORT_COLUMNS)
    ) == collect_sorted_rows(
        build_daily_report(make_bars_df(spark, initial_bars + late_bars))
    )
    assert_rows(
        spark.read.parquet(table.path).select(
            "isin", "daily_traded_volume", "last_load"
        ),
        [
            ("untouched", 100, 1),
            ("revised", 200, 2),
            ("incomplete", 200, 2),
            ("afternoon", 200, 2),
        ],
    )
    assert (
        untouched_mtimes
        and get_file_mtimes(tmp_path / "bar_date=2022-12-29") == untouched_mtimes
    )


@pytest.mark.parametrize("step", ["overwrite_partitions", "replace_partitions"])
def test_retrying_interrupted_load_is_idempotent(spark, tmp_path, step):
    table = ReportTable(spark, str(tmp_path))
    bars_df = make_bars_df(spark, [make_bar()])
    table.apply(bars_df, 1)
    with crash_after(merged_table, step):
        table.apply(bars_df, 2)
    table.apply(bars_df, 2)
    assert_rows(table.read().select("daily_traded_volume"), [(200,)])


def test_next_load_recovers_interrupted_load(spark, tmp_path):
    table = ReportTable(spark, str(tmp_path))
    with crash_after(merged_table, "overwrite_partitions"):
        table.apply(make_bars_df(spark, [make_bar(date="2022-12-30")]), 1)
    table.apply(make_bars_df(spark, [make_bar()]), 2)
    assert_rows(
        table.read().select("daily_traded_volume", "last_load"), [(100, 1), (100, 2)]
    )


def test_late_bar_reads_and_rewrites_only_one_compacted_bucket(spark, tmp_path):
    table = ReportTable(spark, str(tmp_path))
    table.apply(make_bars_df(spark, [make_bar(f"X{n}") for n in range(40)]), 0)
    (bucket,) = (
        spark.read.parquet(table.path).filter("isin = 'X0'").select("bucket").first()
    )
    bucket_dir = f"bucket={bucket}"
    other_bucket_files = [
        path
        for path in tmp_path.rglob("bucket=*/*.parquet")
        if path.parent.name != bucket_dir
    ]
    for path in other_bucket_files:
        path.write_text("unreadable on purpose")

    for load_id in range(1, 20):
        table.apply(make_bars_df(spark, [make_bar("X0")]), load_id)
    (state_file,) = tmp_path.glob(f"_state/rows/*/{bucket_dir}/*.parquet")
    assert_rows(
        spark.read.parquet(str(state_file)).filter("isin = 'X0'").select("n_bars"),
        [(20,)],
    )
    assert len(other_bucket_files) == 6 and all(
        path.read_text() == "unreadable on purpose" for path in other_bucket_files
    )
    assert_rows(
        table.read_instruments(spark.sql("SELECT 'X0' AS isin")).select(
            "daily_traded_volume"
        ),
        [(2000,)],
    )
    with pytest.raises(ValueError, match="has 4 buckets"):
        ReportTable(spark, table.path, buckets=8).apply(make_bars_df(spark, []), 20)


def test_upsert_keeps_latest_delivery_regardless_of_load_order(spark, tmp_path):
    early_bars = [
        make_bar("corrected", "08:00", delivered="2022-12-31 09:05"),
        make_bar("tied", volume=None, start=99.0),
    ]
    late_bars = [
        make_bar("corrected", "08:00:00", None, volume=1),
        make_bar("tied", volume=-1),
        make_bar("tied", volume=-1, start=20.0),
    ]
    for name, loads in {
        "forward": (early_bars, late_bars),
        "backward": (late_bars, early_bars),
    }.items():
        table = LatestBarTable(spark, str(tmp_path / name))
        for load_id, bars in enumerate(loads):
            table.apply(make_bars_df(spark, bars), load_id)
        result_df = table.read().select("isin", "startprice", "tradedvolume")
        assert_rows(result_df, [("corrected", None, 1), ("tied", 20.0, -1)])


def test_archive_ingests_files_exactly_once_despite_interrupted_load(spark, tmp_path):
    body = f"{HEADER}\n{LINE}\n{LINE}\nXX01,AAA,2022-11-31,09:00\n"
    source = write_files(
        tmp_path / "in", {"2022-12-31/a.csv": body, "notes/a.csv": body}
    )
    target = str(tmp_path / "out")
    assert archive.archive_new_files(spark, source, target) == 1

    write_files(source, {"2022-12-01/late/b.csv": body})
    with crash_after(archive, "overwrite_partitions"):
        archive.archive_new_files(spark, source, target)
    assert archive.read_archive(spark, target).count() == 2

    write_files(source, {"2022-12-31/c.csv": body})
    assert [archive.archive_new_files(spark, source, target) for _ in range(2)] == [
        2,
        None,
    ]
    assert_rows(
        archive.summarize_archive(archive.read_archive(spark, target)),
        [(day("2022-12-31"), 6, 3, 1, 600)],
    )
    assert_rows(
        spark.read.parquet(f"{target}/quarantine").select("line_no", "reason"),
        [(4, "bad_date")] * 3,
    )


def test_archive_ingests_full_backlog_in_bounded_batches(spark, tmp_path, monkeypatch):
    body = f"{HEADER}\n{LINE}\n"
    target = str(tmp_path / "out")
    source = write_files(tmp_path / "in", {"notes/a.csv": body})
    assert archive.archive_new_files(spark, source, target) is None

    object_keys = [
        "2022-12-30/a.csv",
        "2022-12-30/late/[b] 100%.csv",
        *(f"2022-12-31/{n}.csv" for n in range(3)),
    ]
    skipped_files = {
        "2022-12-31/empty.csv": "",
        "2022-12-31/c.csv._COPYING_": body,
        "2022-13-01/a.csv": body,
    }
    write_files(source, dict.fromkeys(object_keys, body) | skipped_files)
    original_scan_files = archive.BarStore.scan_files
    batch_sizes = []

    def scan_files_spy(store, files_df):
        batch_sizes.append(files_df.count())
        return original_scan_files(store, files_df)

    monkeypatch.setattr(archive.BarStore, "scan_files", scan_files_spy)
    assert archive.archive_new_files(spark, source, target, files_at_once=2) == 1
    assert batch_sizes == [2, 2, 1]
    assert_rows(
        archive.read_archive(spark, target).select("object_key"),
        [(key,) for key in object_keys],
    )


def test_backfill_resumes_without_reprocessing_completed_folders(spark, tmp_path):
    bars = [
        make_bar(time="07:00", folder="2022-12-28"),
        make_bar(folder="2022-12-29"),
        make_bar(folder="2022-12-30"),
    ]
    bars, target = make_bars_df(spark, bars), str(tmp_path)
    first_run_dates = backfill.backfill_reports(
        bars, target, stop_before=day("2022-12-30")
    )
    assert first_run_dates == [day("2022-12-28"), day("2022-12-29")]
    first_run_mtimes = get_file_mtimes(tmp_path / "reports")

    with crash_after(backfill, "replace_partitions"):
        backfill.backfill_reports(bars, target)
    write_files(
        tmp_path,
        {"reports/folder_date=2022-12-30/part-9.parquet": "cut off on purpose"},
    )
    assert backfill.read_backfill(spark, target).count() == 1

    assert [backfill.backfill_reports(bars, target) for _ in range(2)] == [
        [day("2022-12-30")],
        [],
    ]
    result_df = backfill.read_backfill(spark, target).select(
        "folder_date", "daily_traded_volume", "run_no"
    )
    assert_rows(result_df, [(day("2022-12-29"), 100, 1), (day("2022-12-30"), 100, 2)])
    assert first_run_mtimes.items() <= get_file_mtimes(tmp_path / "reports").items()


def test_backfill_stopped_before_first_folder_increments_run_number(spark, tmp_path):
    bars_df = make_bars_df(spark, [make_bar()])
    target = str(tmp_path)
    assert (
        backfill.backfill_reports(bars_df, target, stop_before=day("2022-12-12")) == []
    )
    backfill.backfill_reports(bars_df, target)
    mtimes_before = get_file_mtimes(target)
    backfill.backfill_reports(bars_df, target)
    assert (
        collect_sorted_rows(backfill.read_backfill(spark, target).select("run_no"))
        == [(2,)]
        and get_file_mtimes(target) == mtimes_before
    )
