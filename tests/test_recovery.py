"""Check on synthetic data that task failures and retries do not change results."""

import pytest

from barlytics.operators.ordering import add_global_position
from barlytics.operators.report import build_daily_report
from barlytics.session import session_settings
from barlytics.sources.bar_store import read_bars_csv
from barlytics.sources.object_store import write_objects
from barlytics.sources.report_store import ReportStore, format_version_name
from tests.support import (
    HEADER,
    LINE,
    MANY_PARTITIONS_SETTINGS,
    parse_timestamp,
    make_bar,
    make_bars_df,
    fail_first_task_attempts,
    collect_sorted_rows,
)


def test_task_retries_do_not_duplicate_files(spark, tmp_path):
    rows = [(f"2022-12-31/{n}.csv", f"{HEADER}\n{LINE}") for n in range(20)]
    write_objects(
        fail_first_task_attempts(
            spark.createDataFrame(rows, "object_key string, body string")
        ),
        str(tmp_path),
    )
    assert read_bars_csv(spark, str(tmp_path)).count() == 20


def test_task_retries_do_not_duplicate_published_rows(spark, tmp_path):
    report_df = build_daily_report(
        make_bars_df(spark, [make_bar(f"X{n}") for n in range(20)])
    )
    store = ReportStore(spark, str(tmp_path))
    version = format_version_name(parse_timestamp("2022-12-31 22:00"))
    store.publish(fail_first_task_attempts(report_df), version)
    assert collect_sorted_rows(store.read(version)) == collect_sorted_rows(report_df)


def test_global_positions_depend_only_on_reliable_checkpoint(spark, tmp_path):
    spark.range(0, 500, 1, 3).write.parquet(f"{tmp_path}/ids")
    source_df = spark.read.parquet(f"{tmp_path}/ids")
    with session_settings(spark, MANY_PARTITIONS_SETTINGS):
        numbered = add_global_position(fail_first_task_attempts(source_df), ["id"])

    for path in tmp_path.glob("ids/*.parquet"):
        path.write_text("unreadable on purpose")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        source_df.collect()
    lineage = numbered.rows.rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage and "Shuffled" not in lineage
    assert collect_sorted_rows(numbered.rows) == [(n, n) for n in range(500)]
