"""Helpers for writing date-partitioned Parquet tables."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.sources.folders import exists


def overwrite_partitions(
    df: DataFrame, path: str, *columns: str, clustered: bool = False
) -> None:
    """Overwrite the partitions present in ``df`` and leave all others untouched.

    Rebalancing writes a small partition as a single file and splits a large one across tasks. Set ``clustered`` to skip
    that shuffle when each task already holds rows for only a few partitions.
    """
    writer = (df if clustered else df.hint("rebalance", *columns)).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(columns))


def get_partition_paths(df: DataFrame, *columns: str) -> list[str]:
    """Return the partition paths of ``df``, such as ``bar_date=2022-12-31/bucket=3``, for date and integer columns."""
    path_col = F.concat_ws(
        "/",
        *(F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in columns),
    )
    return sorted(
        name for (name,) in df.select(*columns).distinct().select(path_col).collect()
    )


def replace_partitions(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    partitions: Collection[str],
    clustered: bool = False,
) -> None:
    """Replace ``partitions`` with ``df``, which is evaluated twice. A partition left with no rows gets an empty file."""
    overwrite_partitions(df, path, *columns, clustered=clustered)
    for partition in set(partitions) - set(get_partition_paths(df, *columns)):
        if exists(df.sparkSession, f"{path}/{partition}"):
            df.drop(*columns).limit(0).write.parquet(
                f"{path}/{partition}", mode="overwrite"
            )
