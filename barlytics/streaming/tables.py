"""Incrementally maintain tables from a stream of bars.

Bars can arrive weeks late and must not be dropped, so a watermark cannot be used, and a streaming aggregation would
keep every key in the state store indefinitely. The target table holds the state instead: each batch reads and rewrites
only the affected buckets, and the stream itself tracks only its offsets.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barlytics.sources.folders import make_folder
from barlytics.sources.merged_table import MergedTable
from barlytics.streaming.queries import start_foreach_batch


def maintain_table(
    bars_df: DataFrame, table: MergedTable, interval: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of ``bars_df`` into ``table`` as one load. This query must be the table's only writer."""
    make_folder(table.spark, table.path)
    return start_foreach_batch(bars_df, table.apply, table.path, interval)
