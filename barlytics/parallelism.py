"""Partitioning and broadcast helpers for workloads that Spark cannot plan well from data size alone."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000

# Spark's default open cost adds 4 MB per file, which limits each task to a few dozen small files.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``n_rows`` is within the limit. Larger tables use a shuffle join."""
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def repartition_for_compute(df: DataFrame, *partition_cols: str | Column) -> DataFrame:
    """Repartition for compute-intensive work, where Spark would create too few tasks based on data size."""
    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(n_partitions, *partition_cols)


def get_file_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that limit file listing parallelism when reading many explicit paths.

    Spark would otherwise run one listing task per file, which takes longer than reading the file.
    """
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


def count_scan_tasks(scan_df: DataFrame) -> int:
    """Return the task count of a shuffle-free scan. This plans the query without reading any data."""
    return scan_df.rdd.getNumPartitions()


def ensure_min_parallelism(
    scan_df: DataFrame, *partition_cols: str | Column
) -> DataFrame:
    """Repartition a scan only if it has fewer tasks than cores, so large scans are never shuffled."""
    n_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(n_cores, *partition_cols)
        if count_scan_tasks(scan_df) < n_cores
        else scan_df
    )
