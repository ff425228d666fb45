"""Helpers for starting streaming queries.

Each job checkpoints to ``_checkpoint`` inside its own output folder, because its output is keyed by batch ID. With an
``interval`` such as ``"1 minute"`` it runs until stopped. Without one, it processes all available data and terminates,
which suits scheduled runs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def create_checkpointed_writer(
    stream_df: DataFrame, folder: str, interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints under ``folder`` and resumes from that checkpoint."""
    writer = stream_df.writeStream.option("checkpointLocation", f"{folder}/_checkpoint")
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. Spark retries a failed batch with the same ID."""
    return (
        create_checkpointed_writer(stream_df, folder, interval)
        .foreachBatch(process_batch)
        .start()
    )
