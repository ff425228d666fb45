"""Exact-size train/test splits and samples that do not depend on input order or partitioning.

Randomness comes from hashing the seed with each row's key, so task retries are deterministic.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.operators.ordering import (
    IndexedRows,
    add_global_position,
    add_group_position,
)
from barlytics.schema import REPORT_KEY

TRAIN_FRACTION = 0.8
TEST_FRACTION = 0.3
SEED = 42


def _to_rational(fraction: float) -> Fraction:
    if not 0 < fraction <= 1:
        raise ValueError(f"A share is above 0 and at most 1, not {fraction}")
    return Fraction(fraction).limit_denominator(10**6)


def count_for_fraction(size: int, fraction: float) -> int:
    """Return ``ceil(fraction * size)`` using exact arithmetic. In floating point, 7% of 100 would round up to 8."""
    return math.ceil(size * _to_rational(fraction))


def is_in_leading_fraction(pos: Column, size: Column, fraction: float) -> Column:
    """Return whether the 0-based ``pos`` is among the first ``count_for_fraction(size, fraction)`` positions."""
    ratio = _to_rational(fraction)
    return pos * ratio.denominator < size * ratio.numerator


def ordered_split(
    indexed: IndexedRows, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add ``split``: ``train`` for the first ``train_fraction`` of the rows, ``test`` for the rest."""
    is_training = F.col("pos") < count_for_fraction(indexed.size, train_fraction)
    return indexed.rows.withColumn(
        "split", F.when(is_training, "train").otherwise("test")
    )


def _random_sort_keys(key: Sequence[str], seed: int) -> list[str | Column]:
    return [F.xxhash64(F.lit(seed), *key), *key]


def random_split(
    df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    key: Sequence[str] = REPORT_KEY,
) -> IndexedRows:
    """Add ``split``: ``test`` for exactly ``count_for_fraction(n, test_fraction)`` random rows, otherwise ``train``."""
    indexed_df, n_rows = add_global_position(df, _random_sort_keys(key, seed))
    is_test = F.col("pos") < count_for_fraction(n_rows, test_fraction)
    return IndexedRows(
        indexed_df.withColumn("split", F.when(is_test, "test").otherwise("train")),
        n_rows,
    )


def random_split_by_group(
    df: DataFrame,
    group_col: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    key: Sequence[str] = REPORT_KEY,
) -> DataFrame:
    """Split as in ``random_split``, stratified by ``group_col``, and add ``group_size``."""
    is_test = is_in_leading_fraction(F.col("pos"), F.col("group_size"), test_fraction)
    indexed_df = add_group_position(df, group_col, _random_sort_keys(key, seed))
    return indexed_df.withColumn(
        "split", F.when(is_test, "test").otherwise("train")
    ).drop("pos")


def uniform_sample(
    df: DataFrame, size: int, seed: int = SEED, key: Sequence[str] = REPORT_KEY
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or all if there are fewer. Each task emits at most ``size``."""
    return df.orderBy(*_random_sort_keys(key, seed)).limit(size)
