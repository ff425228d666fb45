"""Upserts into a plain Parquet table partitioned by ``bar_date`` and a hash ``bucket`` of ``isin``.

Each partition holds one compacted *state*, regardless of how many loads were applied. Parquet has no ``MERGE``, so a
load runs in two steps. First, it is merged with the state of the affected partitions and the result is staged. Then
those partitions are overwritten from the staged rows. Neither step reads the data it overwrites, so the next load
can complete an interrupted one.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.operators.bars import usable_bars
from barlytics.parallelism import get_file_listing_settings
from barlytics.session import session_settings
from barlytics.sources import folders
from barlytics.sources.partitions import (
    overwrite_partitions,
    get_partition_paths,
    replace_partitions,
)
from barlytics.workspace import create_small_df

NUM_BUCKETS = 4


@dataclass(frozen=True)
class MergedTable(ABC):
    """A table at ``path`` that is updated incrementally by numbered loads. Concurrent writers are not supported.

    A bucket is the smallest unit a load rewrites, so choose ``buckets`` to keep each within a few hundred megabytes.
    The bucket count is fixed by the first load. If ``state_schema`` is set, state is stored in the hidden ``_state``
    folder; otherwise the table's rows are the state. Set ``clustered`` if the output of ``merge`` is already
    clustered by partition, so it can be written without another shuffle.
    """

    spark: SparkSession
    path: str
    buckets: int = field(default=NUM_BUCKETS, kw_only=True)

    schema: ClassVar[str]
    state_schema: ClassVar[str | None] = None
    partitioned_by: ClassVar[tuple[str, ...]] = ("bar_date", "bucket")
    clustered: ClassVar[bool] = False

    @abstractmethod
    def merge(self, stored: DataFrame, rows: DataFrame, load: int) -> DataFrame:
        """Merge a load's ``rows`` with the ``stored`` state of the affected partitions and return the new state."""

    def present(self, state: DataFrame) -> DataFrame:
        """Convert ``state`` from ``state_schema`` to the table's output rows."""
        return state

    def keys_of(self, rows: DataFrame) -> DataFrame:
        """Return the ``isin`` and ``bar_date`` keys of a load's usable rows. By default, rows are treated as bars."""
        return usable_bars(rows)

    def apply(self, rows: DataFrame, load: int) -> None:
        """Upsert ``rows`` into the table. Idempotent per ``load`` number, which must always identify the same rows.

        Partitions with no rows in this load are neither read nor written.
        """
        self._require_same_buckets()
        self._finish_interrupted_load()
        if not self._is_applied(load):
            self._replace_from_staged(self._stage(rows, load), load)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._read(self.schema, self.path).drop("bucket")

    def read_instruments(self, instruments: DataFrame) -> DataFrame:
        """Join the table with ``instruments``, which must be unique by ``isin``, reading only the matching buckets."""
        bucket_ids = [
            bucket
            for (bucket,) in self._bucketed(instruments)
            .select("bucket")
            .distinct()
            .collect()
        ]
        rows = self._read(self.schema, self.path).filter(
            F.col("bucket").isin(bucket_ids)
        )
        return rows.drop("bucket").join(instruments, "isin")

    def latest_state(self) -> DataFrame:
        """Return the state of the partitions affected by the most recent load."""
        return self._read(self.state_schema or self.schema, self._staged)

    @property
    def _staged(self) -> str:
        return f"{self.path}/_staged/rows"

    @property
    def _state(self) -> str:
        return f"{self.path}/_state/rows" if self.state_schema else self.path

    def _read(self, schema: str, path: str) -> DataFrame:
        return self.spark.read.schema(f"{schema}, bucket int").parquet(path)

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "bucket", F.pmod(F.xxhash64("isin"), F.lit(self.buckets)).cast("int")
        )

    def _is_applied(self, load: int) -> bool:
        return folders.is_complete(self.spark, f"{self.path}/_applied/{load}")

    def _require_same_buckets(self) -> None:
        if (
            bucket_counts := folders.list_subfolders(
                self.spark, f"{self.path}/_buckets"
            )
        ) not in ([], [str(self.buckets)]):
            raise ValueError(
                f"{self.path} has {bucket_counts[0]} buckets, not {self.buckets}"
            )
        folders.make_folder(self.spark, f"{self.path}/_buckets/{self.buckets}")

    def _finish_interrupted_load(self) -> None:
        for name in folders.list_complete_subfolders(
            self.spark, self._staged, "_load*"
        ):
            if not self._is_applied(load := int(name.removeprefix("_load"))):
                partition_rows = self.spark.read.parquet(
                    f"{self._staged}/{name}/touched"
                ).collect()
                self._replace_from_staged(
                    [partition for (partition,) in partition_rows], load
                )

    def _stage(self, rows: DataFrame, load: int) -> list[str]:
        """Stage the affected partitions' new state and paths, writing the success marker last. Return the paths."""
        partitions = get_partition_paths(
            self._bucketed(self.keys_of(rows)), *self.partitioned_by
        )
        paths = [
            path
            for partition in partitions
            if folders.exists(self.spark, path := f"{self._state}/{partition}")
        ]
        reader = self.spark.read.schema(self.state_schema or self.schema)
        with session_settings(self.spark, get_file_listing_settings(self.spark)):
            stored = (
                reader.option("basePath", self._state).parquet(*paths)
                if paths
                else reader.parquet()
            )
        self._bucketed(self.merge(stored.drop("bucket"), rows, load)).write.parquet(
            self._staged, mode="overwrite"
        )
        partitions_df = create_small_df(
            self.spark, [(partition,) for partition in partitions], "folder string"
        )
        partitions_df.write.parquet(f"{self._staged}/_load{load}/touched")
        folders.mark_complete(self.spark, f"{self._staged}/_load{load}")
        return partitions

    def _replace_from_staged(self, partitions: Sequence[str], load: int) -> None:
        state = self.latest_state()
        if self.state_schema:
            overwrite_partitions(
                state, self._state, *self.partitioned_by, clustered=self.clustered
            )
        replace_partitions(
            self._bucketed(self.present(state)),
            self.path,
            self.partitioned_by,
            partitions,
            self.clustered,
        )
        folders.mark_complete(self.spark, f"{self.path}/_applied/{load}")
