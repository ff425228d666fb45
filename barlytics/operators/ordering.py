"""Global row numbering that avoids the single task required by ``row_number`` over an unpartitioned window.

Rows are range-partitioned and sorted. A row's position is its index within its partition plus the row count of all
preceding partitions. Spark samples the data to choose partition boundaries, so the sorted rows are materialized before
they are counted. Only per-partition statistics are collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.workspace import materialize_as_parquet, materialize


class IndexedRows(NamedTuple):
    """``rows`` with a unique, contiguous ``pos`` index from 0 to ``size - 1``. They are cheap to read repeatedly."""

    rows: DataFrame
    size: int


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    id_columns = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(id_columns))


def _get_partition_sizes(sorted_df: DataFrame, *by: str) -> DataFrame:
    return sorted_df.groupBy(*by, "_range").agg(
        F.min("_row").alias("_first_row"), F.count("*").alias("_size")
    )


def add_global_position(df: DataFrame, order_by: Sequence[str | Column]) -> IndexedRows:
    """Prepend a ``pos`` column with each row's 0-based position in ascending ``order_by`` order."""
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_stats = sorted(_get_partition_sizes(sorted_df).collect())
    start_positions = list(
        accumulate((size for _, _, size in partition_stats), initial=0)
    )
    offsets = {
        index: start - first_row
        for (index, first_row, _), start in zip(partition_stats, start_positions)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    indexed_df = sorted_df.selectExpr(
        f"_row + array({offsets_sql})[_range] AS pos", "* EXCEPT (_range, _row)"
    )
    return IndexedRows(indexed_df, start_positions[-1])


def add_group_position(
    df: DataFrame, group_col: str, order_by: Sequence[str | Column]
) -> DataFrame:
    """Add a 0-based ``pos`` and ``group_size`` per non-null ``group_col`` value. A group may span many partitions."""
    sorted_df = _range_partition_and_sort(df, [group_col, *order_by])
    group_window = Window.partitionBy(group_col)
    offsets_df = _get_partition_sizes(sorted_df, group_col).select(
        group_col,
        "_range",
        (
            F.sum("_size").over(group_window.orderBy("_range"))
            - F.expr("_size + _first_row")
        ).alias("_shift"),
        F.sum("_size").over(group_window).alias("group_size"),
    )
    joined_df = sorted_df.join(
        materialize_as_parquet(offsets_df, "range-shifts"), [group_col, "_range"]
    )
    return joined_df.selectExpr(
        "_row + _shift AS pos", "* EXCEPT (_range, _row, _shift)"
    )
