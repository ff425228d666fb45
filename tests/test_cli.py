"""Tests for the command-line interface, using a synthetic source store."""

import pytest

from barlytics.cli import main
from tests.support import HEADER, LINE, make_bar, make_bars_df, write_files


@pytest.fixture
def source(tmp_path):
    lines = [
        f"X{n},AAA,2022-12-31,09:0{n},{n},{n + 1},{n},{n + 2},100" for n in range(10)
    ]
    files = {
        "2022-12-31/a.csv": "\n".join([HEADER, *lines]),
        "2022-12-30/a.csv": f"{HEADER}\n{LINE}",
    }
    return write_files(tmp_path / "source", files)


@pytest.mark.parametrize(
    "command, n_rows",
    [
        ("report --date 2022-12-31 --lookback --run-time 2023-01-01T06:00", 11),
        ("regress --date 2022-12-31 --period 2022-12-31T09:02 2022-12-31T09:07", 6),
        ("forecast --date 2022-12-31", 2),
        ("archive", 1),
        ("ingest", 11),
    ],
)
def test_file_jobs_write_expected_row_count(spark, tmp_path, source, command, n_rows):
    main(
        [
            *command.split(),
            "--source",
            source,
            "--target",
            f"{tmp_path}/target",
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == n_rows


def test_export_forecast_and_revisions_run_on_published_version(
    spark, tmp_path, source
):
    target_args = ["--target", f"{tmp_path}/target"]
    csv_args = ["--csv", f"{tmp_path}/csv"]
    main(
        [
            "report",
            "--source",
            source,
            *target_args,
            "--date",
            "2022-12-31",
            "--lookback",
            "--run-time",
            "2023-01-01",
        ]
    )
    steps = [
        (
            [
                "export",
                *target_args,
                "--version",
                "daily_report_20230101_000000.parquet",
                *csv_args,
            ],
            11,
        ),
        (["forecast-export", *csv_args], 2),
        (["revisions", *target_args, "--history", f"{tmp_path}/history"], 11),
    ]
    for command, n_rows in steps:
        main([*command, "--output", f"{tmp_path}/{command[0]}"])
        assert spark.read.parquet(f"{tmp_path}/{command[0]}").count() == n_rows


@pytest.mark.parametrize("command", ["backfill", "upsert --load 1"])
def test_table_jobs_print_report_at_given_exchange_rate(
    spark, tmp_path, capsys, command
):
    make_bars_df(spark, [make_bar()]).write.parquet(f"{tmp_path}/bars")
    main(
        [
            *command.split(),
            "--bars",
            f"{tmp_path}/bars",
            "--target",
            f"{tmp_path}/target",
            "--rate",
            "7",
        ]
    )
    assert "|77.0" in capsys.readouterr().out


def test_runs_plan_by_name(spark, small_tables, capsys):
    main(["run", "--plan", "weekly_rollup", "--tables", small_tables])
    assert "week_start" in capsys.readouterr().out


def test_invalid_date_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["extract", "--source", "anywhere", "--date", "2022-11-31"])
    assert "--date" in capsys.readouterr().err
