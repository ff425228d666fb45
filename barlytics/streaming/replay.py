"""Replay historical rows through a streaming job, for example to backfill its tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlytics.operators.selection import split_at_boundaries
from barlytics.parallelism import SMALL_FILE_SETTINGS, get_file_listing_settings
from barlytics.session import session_settings
from barlytics.sources.bar_store import BarStore
from barlytics.sources.folders import temporary_folder
from barlytics.sources.object_store import write_objects
from barlytics.workspace import get_shared_folder

NUM_DELIVERIES = 3


def _split_into_deliveries(
    df: DataFrame, arrival_col: str, n_deliveries: int
) -> list[DataFrame]:
    """Split ``df`` into ``n_deliveries`` equal-width ranges of the timestamp or integer column ``arrival_col``."""
    start, end = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    bounds = (
        []
        if start is None
        else [
            end - (end - start) * i // n_deliveries
            for i in range(n_deliveries - 1, 0, -1)
        ]
    )
    return split_at_boundaries(df, arrival_col, bounds)


def replay_table(
    df: DataFrame,
    arrival_col: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    n_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Replay ``df`` through a job in ``arrival_col`` order, restarting it from its checkpoint for each delivery."""
    spark = df.sparkSession
    with temporary_folder(spark, get_shared_folder(spark), "landing") as landing_path:
        for delivery_df in _split_into_deliveries(df, arrival_col, n_deliveries):
            delivery_df.write.parquet(landing_path, mode="append")
            start_job(
                spark.readStream.schema(df.schema).parquet(landing_path)
            ).awaitTermination()


def replay_files(
    files_df: DataFrame,
    start_job: Callable[[BarStore], StreamingQuery],
    n_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Like ``replay_table``, but write a table of files to a temporary source store in ``last_modified`` order."""
    spark = files_df.sparkSession
    scan_settings = get_file_listing_settings(spark) | SMALL_FILE_SETTINGS
    with temporary_folder(
        spark, get_shared_folder(spark), "bar-store"
    ) as root, session_settings(spark, scan_settings):
        for delivery_df in _split_into_deliveries(
            files_df, "last_modified", n_deliveries
        ):
            write_objects(delivery_df, root)
            start_job(BarStore(spark, root)).awaitTermination()
