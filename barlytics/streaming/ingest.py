"""Continuous ingestion of bar files as they land in the source store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlytics.operators.lines import (
    accepted_bars,
    parse_lines,
    rejected_lines,
    drop_accepted_raw_text,
)
from barlytics.sources.bar_store import BarStore, parse_folder_date
from barlytics.sources.folders import make_folder
from barlytics.streaming.queries import start_foreach_batch
from barlytics.workspace import cached

INGESTED_SCHEMA = """object_key string, folder_date date, isin string, mnemonic string, bar_date string,
    bar_time string, startprice double, endprice double, minprice double, maxprice double, tradedvolume bigint"""


def ingest_bar_files(
    store: BarStore, target: str, interval: str | None = None
) -> StreamingQuery:
    """Append each new file's bars to ``<target>/bars`` and its rejected lines to ``<target>/rejected_lines``.

    The stream carries whole files, so each is read by its own header. Of a large one it carries only the name, so that
    many tasks can read it. A batch writes to folders of its own, which a repeat of the batch replaces.
    """

    def ingest_batch(files_df: DataFrame, batch_id: int) -> None:
        with cached(files_df), cached(
            drop_accepted_raw_text(parse_lines(store.scan_arrived(files_df)))
        ) as parsed_df:
            bars_df = accepted_bars(parsed_df).withColumn(
                "folder_date", parse_folder_date(F.col("object_key"))
            )
            bars_df.write.parquet(f"{target}/bars/batch={batch_id}", mode="overwrite")
            rejected_df = rejected_lines(parsed_df).hint("rebalance")
            rejected_df.write.parquet(
                f"{target}/rejected_lines/batch={batch_id}", mode="overwrite"
            )

    make_folder(store.spark, f"{target}/bars")
    return start_foreach_batch(store.arriving_files(), ingest_batch, target, interval)


def read_ingested_bars(spark: SparkSession, target: str) -> DataFrame:
    """Read the bars written by ``ingest_bar_files``, including each bar's source file and folder date."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(f"{target}/bars").drop("batch")
