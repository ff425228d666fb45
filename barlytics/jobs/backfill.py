"""Resumable backfill of the daily report for every date folder.

The target contains ``reports``, partitioned by ``folder_date``, and ``finished``, a checkpoint of which run completed
each folder. A folder is checkpointed only after its report is written. A run that stops before its first folder is
recorded with a null date. The checkpoint has at most one row per calendar day or run.
"""

import datetime as dt
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.functions.dates import date_in
from barlytics.functions.prices import EUR_TO_MXN
from barlytics.operators.report import build_daily_report
from barlytics.schema import REPORT_COLUMNS, REPORT_SCHEMA
from barlytics.sources.folders import make_folder
from barlytics.sources.partitions import replace_partitions
from barlytics.workspace import materialize, create_small_df

CHECKPOINT_SCHEMA = "folder_date date, run_no int"


def _read_checkpoint(spark: SparkSession, target: str) -> tuple[set[dt.date], int]:
    """Return the completed folder dates and the last recorded run number."""
    records = (
        spark.read.schema(CHECKPOINT_SCHEMA).parquet(f"{target}/finished").collect()
    )
    return {folder for folder, _ in records if folder}, max(
        (run_no for _, run_no in records), default=0
    )


def _write_checkpoint(
    spark: SparkSession, target: str, folders: Sequence[dt.date | None], run_no: int
) -> None:
    checkpoint_df = create_small_df(
        spark, [(folder, run_no) for folder in folders], CHECKPOINT_SCHEMA
    )
    checkpoint_df.write.parquet(f"{target}/finished", mode="append")


def backfill_reports(
    bars: DataFrame,
    target: str,
    rate: float = EUR_TO_MXN,
    stop_before: dt.date | None = None,
    batch_size: int = 32,
) -> list[dt.date]:
    """Build a separate report for each pending folder, oldest first. Return the folder dates completed by this run.

    Each Spark job processes ``batch_size`` folders, so an interruption loses at most one batch. Partial output from an
    interrupted batch is overwritten. Folders dated ``stop_before`` or later are left for a later run.
    """
    spark = bars.sparkSession
    for table in ("reports", "finished"):
        make_folder(spark, f"{target}/{table}")
    completed, last_run_no = _read_checkpoint(spark, target)
    unprocessed = {
        folder for (folder,) in bars.select("folder_date").distinct().collect()
    } - completed
    pending = sorted(
        folder for folder in unprocessed if stop_before is None or folder < stop_before
    )

    for batch in batched(pending, batch_size):
        reports = build_daily_report(
            bars.filter(date_in("folder_date", batch)), rate, by=["folder_date"]
        )
        reports = materialize(reports.withColumn("run_no", F.lit(last_run_no + 1)))
        replace_partitions(
            reports,
            f"{target}/reports",
            ["folder_date"],
            [f"folder_date={folder}" for folder in batch],
        )
        _write_checkpoint(spark, target, batch, last_run_no + 1)
    if unprocessed and not pending:
        _write_checkpoint(spark, target, [None], last_run_no + 1)
    return pending


def read_backfill(spark: SparkSession, target: str) -> DataFrame:
    """Read the reports for all completed folders, with the ``run_no`` that wrote them."""
    reports = spark.read.schema(
        f"{REPORT_SCHEMA}, run_no int, folder_date date"
    ).parquet(f"{target}/reports")
    completed_reports = reports.filter(
        date_in("folder_date", _read_checkpoint(spark, target)[0])
    )
    return completed_reports.select("folder_date", *REPORT_COLUMNS, "run_no")
