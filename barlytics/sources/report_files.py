"""Read and write reports as Parquet and CSV. Every output is a folder of part files, so tasks write in parallel."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlytics.operators.ordering import IndexedRows, add_global_position
from barlytics.operators.selection import (
    filter_by_timestamp_range,
    select_existing_columns,
)
from barlytics.parallelism import count_scan_tasks
from barlytics.schema import REPORT_COLUMNS, REPORT_KEY, REPORT_SCHEMA, require_columns
from barlytics.sources.folders import exists, contains_only_csv_output
from barlytics.sources.partitions import overwrite_partitions
from barlytics.workspace import materialize

# Use standard quoting and no trimming so that values round-trip unchanged.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_report_parquet(report_df: DataFrame, path: str) -> None:
    """Write a report to a history table partitioned by ``report_date``, overwriting only the dates it covers."""
    overwrite_partitions(
        report_df.withColumn("report_date", F.col("datetime").cast("date")),
        path,
        "report_date",
    )


def _read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{REPORT_SCHEMA}, report_date date").parquet(path)


def read_report_parquet(spark: SparkSession, path: str) -> DataFrame:
    """The whole history that ``write_report_parquet`` stored."""
    return _read_history(spark, path).drop("report_date")


def read_report_range(
    spark: SparkSession,
    path: str,
    start: dt.datetime,
    end: dt.datetime,
    columns: Sequence[str] = REPORT_COLUMNS,
) -> DataFrame:
    """Read the history from ``start`` to ``end`` inclusive, selecting the ``columns`` that exist in the report schema.

    Partition and column pruning limit the scan to the requested dates and columns.
    """
    pruned_df = _read_history(spark, path).filter(
        F.col("report_date").between(start.date(), end.date())
    )
    return select_existing_columns(
        filter_by_timestamp_range(pruned_df, start, end).drop("report_date"), columns
    )


def write_report_csv(report_df: DataFrame, path: str) -> None:
    """Write a report as CSV with a header in each file. Refuses to overwrite anything but a previous report."""
    if not contains_only_csv_output(report_df.sparkSession, path):
        raise FileExistsError(f"{path} holds files that are not an earlier report")
    report_df.write.options(**CSV_OPTIONS).csv(path, mode="overwrite")


def read_report_csv(
    spark: SparkSession, path: str, schema: str | StructType = REPORT_SCHEMA
) -> DataFrame:
    """Read the output of ``write_report_csv``. Fails if a header or value does not match ``schema``."""
    df = spark.read.options(**CSV_OPTIONS).csv(
        path, schema, mode="FAILFAST", enforceSchema=False, multiLine=True
    )
    # Spark reads empty strings as null, but a report's isin is never null.
    return df.fillna({"isin": ""})


def export_report_csv(
    report_df: DataFrame, path: str, columns: Sequence[str] = REPORT_COLUMNS
) -> IndexedRows:
    """Export ``pos``, the row index by instrument and date, followed by ``columns`` as CSV; return the rows read back.

    ``pos`` records the sort order, which is not otherwise preserved across part files.
    """
    indexed = add_global_position(report_df, REPORT_KEY)
    export_df = indexed.rows.select("pos", *columns)
    write_report_csv(export_df, path)
    return IndexedRows(
        read_report_csv(report_df.sparkSession, path, export_df.schema), indexed.size
    )


def read_export_series(spark: SparkSession, path: str, value_col: str) -> IndexedRows:
    """Read ``pos`` and the numeric column ``value_col`` from an export by header name, ignoring other columns.

    Raises ``FileNotFoundError`` if there is no export, ``MissingColumnsError`` if either column is missing, and
    ``ValueError`` if a value is missing or the positions are not contiguous from 0, e.g. after losing a part file.
    """
    if not exists(spark, path) or not count_scan_tasks(spark.read.text(path)):
        raise FileNotFoundError(f"There is no export at {path}")
    raw_df = spark.read.options(**CSV_OPTIONS).csv(
        path, mode="FAILFAST", enforceSchema=False, multiLine=True
    )
    require_columns(raw_df, ["pos", value_col], f"the export at {path}")
    series_df = materialize(
        raw_df.select(
            F.col("pos").try_cast("bigint"), F.col(value_col).try_cast("double")
        )
    )
    valid_pos = F.when(
        (F.col("pos") >= 0) & (F.abs(value_col) < float("inf")), F.col("pos")
    )
    n_rows, n_valid, max_pos = series_df.agg(
        F.count("*"), F.count_distinct(valid_pos), F.max("pos")
    ).first()
    if n_rows and not n_rows == n_valid == max_pos + 1:
        raise ValueError(
            f"The export at {path} must have one finite {value_col} for each pos from 0 to {n_rows - 1}"
        )
    return IndexedRows(series_df, n_rows)
