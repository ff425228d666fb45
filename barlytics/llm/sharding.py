"""Deterministic global shuffle into shards, with each row's position computed rather than looked up.

Rows are numbered in a given order, and a keyed Feistel network permutes the row numbers. The network's domain size is
a power of four, so out-of-range results are permuted again until they are in range (cycle walking; Black and Rogaway,
2002), which takes fewer than four passes on average. The shuffled indices are then assigned to shards round-robin.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.arrays import chain, mix64
from barlytics.llm.text import unique_column_name
from barlytics.operators.ordering import add_global_position

ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation of ``range(size)``, determined by ``seed``."""

    size: int
    seed: int = 0

    @property
    def _half_bits(self) -> int:
        return ((self.size - 1).bit_length() + 1) // 2

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel network once. The output halves are swapped so that reversing the keys inverts it."""
        mask = (1 << self._half_bits) - 1
        left = values >> self._half_bits
        right = values & mask
        for key in round_keys:
            left, right = right, left ^ mix64(right ^ key) & mask
        return right << self._half_bits | left

    def _walk(
        self, indices: np.ndarray, order_keys: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Numbers must lie in range({self.size})")
        round_keys = order_keys(
            chain(mix64(np.full(ROUNDS, self.seed)), np.arange(ROUNDS))
        )
        active = np.arange(len(values))
        while len(active):
            values[active] = self._network(values[active], round_keys)
            active = active[values[active] >= self.size]
        return values.view(np.int64)

    def apply(self, row_numbers: np.ndarray) -> np.ndarray:
        return self._walk(row_numbers, np.asarray)

    def invert(self, shuffled_indices: np.ndarray) -> np.ndarray:
        """Map shuffled indices back to row numbers. A slot's shuffled index is ``slot * n_shards + shard``."""
        return self._walk(shuffled_indices, np.flip)


def assign_shards(
    df: DataFrame, order_by: Sequence[str], n_shards: int, seed: int = 0
) -> DataFrame:
    """Add zero-based ``row_number`` (ordered by ``order_by``), ``shard`` and ``slot`` columns.

    Shard sizes differ by at most one row and slots are contiguous. The result depends on the sort keys, seed and row
    count, but not on partitioning. Null keys sort first. Rows with duplicate keys get distinct positions in unspecified
    order and are spread across tasks. Other columns pass through unchanged. Empty input returns an empty DataFrame.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    sort_keys: list[Column] = [F.col("row")[name] for name in order_by]
    tagged = df.select(
        F.struct("*").alias("row"), F.spark_partition_id().alias("origin")
    )
    numbered, n_rows = add_global_position(tagged, [*sort_keys, "origin"])
    permutation = FeistelPermutation(n_rows, seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.apply(row_numbers.to_numpy()))

    row_number_column = unique_column_name(df, "number")
    shuffled_column = unique_column_name(df, "shuffled")
    shard_columns = {
        "row_number": F.col(row_number_column),
        "shard": (F.col(shuffled_column) % n_shards).cast("int"),
        "slot": F.expr(f"{shuffled_column} div {n_shards}"),
    }
    flattened = numbered.select(
        "row.*",
        F.col("pos").alias(row_number_column),
        permute("pos").alias(shuffled_column),
    )
    return flattened.withColumns(shard_columns).drop(row_number_column, shuffled_column)


def write_shards(
    df: DataFrame, order_by: Sequence[str], n_shards: int, path: str, seed: int = 0
) -> None:
    """Write a new Parquet table partitioned by shard. Reading a shard's files in name order gives rows in slot order.

    Large shards are written by multiple tasks.
    """
    assign_shards(df, order_by, n_shards, seed).orderBy(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
