"""Test data builders, assertions and Spark test utilities."""

import datetime as dt
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark import TaskContext

BARS_SCHEMA = """isin string, mnemonic string, bar_date string, bar_time string, startprice double, endprice double,
    minprice double, maxprice double, tradedvolume bigint, folder_date date, delivered_at timestamp_ntz"""

HEADER = "ISIN,Mnemonic,Date,Time,StartPrice,EndPrice,MinPrice,MaxPrice,TradedVolume"
LINE = "XX01,AAA,2022-12-31,09:00,10,11,9,12,100"

MANY_PARTITIONS_SETTINGS = {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Lower the thresholds so that Spark treats a few thousand rows as a large table.
LOW_THRESHOLD_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}

parse_timestamp = dt.datetime.fromisoformat
day = dt.date.fromisoformat


def make_bar(
    isin="XX01",
    time="09:00",
    start=10.0,
    end=11.0,
    low=9.0,
    high=12.0,
    volume=100,
    **overrides,
):
    """Build a synthetic bar row. ``overrides`` may set ``date``, ``folder`` and ``delivered`` as ISO strings."""
    bar_date = overrides.get("date", "2022-12-31")
    folder_date = day(overrides.get("folder", "2022-12-31"))
    delivered_at = parse_timestamp(overrides.get("delivered", "2022-12-31 23:00"))
    return (
        isin,
        "AAA",
        bar_date,
        time,
        start,
        end,
        low,
        high,
        volume,
        folder_date,
        delivered_at,
    )


def make_bars_df(spark, bars):
    return spark.createDataFrame(bars, BARS_SCHEMA)


def make_price_report(spark, **prices_by_isin):
    """Build a synthetic report with one price per instrument per day."""
    rows = [
        (
            isin,
            parse_timestamp("2022-01-01 09:00") + dt.timedelta(day_offset),
            float(price),
        )
        for isin, prices in prices_by_isin.items()
        for day_offset, price in enumerate(prices)
    ]
    return spark.createDataFrame(
        rows, "isin string, datetime timestamp_ntz, endprice_eur double"
    )


def write_files(root, files):
    """Write ``files``, a mapping from relative path to text, under ``root`` and return the root as a string."""
    for relative_path, body in files.items():
        path = Path(root, relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body.encode())
    return str(root)


def get_file_mtimes(root):
    """Return the modification time of every file under ``root``, for detecting rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def _sort_key(row):
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    rounded_floats = [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]
    return [value is None for value in row], non_floats, rounded_floats


def collect_sorted_rows(df):
    """Collect the rows of a DataFrame as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_rows(actual, expected, tolerance=1e-9):
    """Assert that a DataFrame equals the expected tuples in any order, comparing floats within ``tolerance``."""
    actual = collect_sorted_rows(actual)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        for left, right in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(left, float) and isinstance(right, float)
            matches = (
                math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
                if both_floats
                else left == right
            )
            assert matches, f"{actual_row} instead of {expected_row}"


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB, with every table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection.execute(sql)


def assert_matches_sql(df, data_dir, sql):
    result = run_sql(data_dir, sql)
    assert df.columns == [column[0] for column in result.description]
    assert_rows(df, result.fetchall())


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def sum_plan_metric(df, metric):
    """Execute ``df`` and sum a Spark metric, such as ``numFiles``, over the nodes of its physical plan."""

    def sum_subtree(node):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec" or name.endswith("QueryStageExec"):
            return sum_subtree(
                node.executedPlan() if name == "AdaptiveSparkPlanExec" else node.plan()
            )
        node_value = (
            node.metrics().apply(metric).value()
            if node.metrics().contains(metric)
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def fail_first_task_attempts(df):
    """Wrap ``df`` so that the first attempt of every task fails after emitting its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failed on purpose")

    return df.mapInArrow(fail_first_attempt, df.schema)


@contextmanager
def crash_after(module, step):
    """Patch the function ``step`` in ``module`` to raise after it runs, and expect the block to fail with that error."""
    original = getattr(module, step)

    def run_and_crash(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError("cut off by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="cut off by the test"
    ):
        patch.setattr(module, step, run_and_crash)
        yield
