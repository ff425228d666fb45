"""A typed Parquet archive of the source store, loaded incrementally.

The archive has three tables: ``bars``, partitioned by ``bar_date``; ``quarantine``, for rejected lines; and ``files``,
the manifest of loaded files. All are partitioned by ``load`` number. A load commits by writing its ``files`` partition
last. Readers ignore an uncommitted load, and the next load reuses its number and overwrites it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.operators.bars import key_by_datetime
from barlytics.operators.lines import (
    accepted_bars,
    rejected_lines,
    parse_and_validate_lines,
    drop_accepted_raw_text,
)
from barlytics.operators.ordering import IndexedRows, add_global_position
from barlytics.sources.bar_store import FILES_AT_ONCE, BarStore
from barlytics.sources.folders import (
    list_complete_subfolders,
    make_folder,
    temporary_folder,
    write_with_success_marker,
)
from barlytics.sources.partitions import overwrite_partitions
from barlytics.workspace import get_shared_folder

ARCHIVE_SCHEMA = """object_key string, isin string, mnemonic string, bar_time string, datetime timestamp_ntz,
    startprice double, endprice double, minprice double, maxprice double, tradedvolume bigint,
    bar_date date, load int"""


def _count_completed_loads(spark: SparkSession, archive: str) -> int:
    return len(list_complete_subfolders(spark, f"{archive}/files", "load=*"))


def _parse_files_in_batches(
    store: BarStore, files: IndexedRows, folder: str, files_at_once: int
) -> DataFrame:
    """Parse ``files`` in batches into a staging table in ``folder`` and return the parsed lines."""
    for start in range(0, files.size, files_at_once):
        lines_df = store.scan_files(
            files.rows.filter(F.col("pos").between(start, start + files_at_once - 1))
        )
        drop_accepted_raw_text(parse_and_validate_lines(lines_df)).write.parquet(
            folder, mode="append"
        )
    return store.spark.read.parquet(folder)


def archive_new_files(
    spark: SparkSession, source: str, archive: str, files_at_once: int = FILES_AT_ONCE
) -> int | None:
    """Archive new files from the date folders. Return the load number, or ``None`` if there are no new files.

    File listing runs on executors, and a load processes all new files in batches of ``files_at_once``. Driver memory
    usage is therefore independent of both the store size and the backlog.
    """
    store = BarStore(spark, source)
    load_id = _count_completed_loads(spark, archive) + 1
    make_folder(spark, f"{archive}/bars")
    files_df = store.dated_files()
    if load_id > 1:
        manifest_df = spark.read.schema("object_key string, load int").parquet(
            f"{archive}/files"
        )
        files_df = files_df.join(
            manifest_df.filter(F.col("load") < load_id), "object_key", "left_anti"
        )
    new_files = add_global_position(files_df, ["object_key"])
    if not new_files.size:
        return None

    with temporary_folder(
        spark, get_shared_folder(spark), "archive-lines"
    ) as staging_path:
        parsed = _parse_files_in_batches(store, new_files, staging_path, files_at_once)
        bars = key_by_datetime(accepted_bars(parsed)).withColumn("load", F.lit(load_id))
        overwrite_partitions(bars, f"{archive}/bars", "bar_date", "load")
        rejected_lines(parsed).hint("rebalance").write.parquet(
            f"{archive}/quarantine/load={load_id}", mode="overwrite"
        )
    write_with_success_marker(
        new_files.rows.drop("pos").hint("rebalance"), f"{archive}/files/load={load_id}"
    )
    return load_id


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read the bars from all completed loads."""
    bars = spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{archive}/bars")
    return bars.filter(F.col("load") <= _count_completed_loads(spark, archive))


def summarize_archive(bars: DataFrame) -> DataFrame:
    """Return bar, source file and instrument counts and total volume for each archived trading day."""
    return bars.groupBy("bar_date").agg(
        F.count("*").alias("n_bars"),
        F.count_distinct("object_key").alias("n_files"),
        F.count_distinct("isin").alias("n_instruments"),
        F.coalesce(F.sum("tradedvolume"), F.lit(0)).alias("traded_volume"),
    )
