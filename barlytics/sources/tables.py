"""Read from a folder of Parquet tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name``: ``bars``, ``bar_files``, ``price_scenarios``, ``run_requests`` or ``saved_networks``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
