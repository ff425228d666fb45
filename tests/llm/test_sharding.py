"""Test the keyed Feistel permutation and the sharding of synthetic rows."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from barlytics.llm.sharding import FeistelPermutation, assign_shards, write_shards
from barlytics.session import session_settings
from tests.llm.support import conflicting_columns_preserved, make_documents_df
from tests.support import MANY_PARTITIONS_SETTINGS, collect_sorted_rows


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=3)
    indices = np.arange(size)
    shuffled = permutation.apply(indices)
    assert sorted(shuffled) == list(indices) == list(permutation.invert(shuffled))


def test_permutation_handles_large_ranges_without_lookup_table():
    permutation = FeistelPermutation(10**18)
    indices = np.array([0, 1, 10**18 - 1])
    assert list(permutation.invert(permutation.apply(indices))) == list(indices)
    with pytest.raises(ValueError, match="range"):
        permutation.apply(indices + 1)


def test_permutation_is_uncorrelated_across_adjacent_indices_and_seeds():
    indices = np.arange(20_000)
    shuffled_a, shuffled_b = (
        FeistelPermutation(len(indices), seed).apply(indices) for seed in (0, 1)
    )
    assert (
        abs(
            np.corrcoef([shuffled_a, shuffled_b, indices, np.roll(shuffled_a, 1)])
            - np.eye(4)
        ).max()
        < 0.03
    )


def test_assigns_unique_shard_slot_to_each_row(spark):
    rows = [
        *((n, "x") for n in range(60)),
        *[(7, None)] * 40,
        (None, ""),
        (None, "long " * 10**6),
        (-1, None),
    ]
    with session_settings(spark, MANY_PARTITIONS_SETTINGS):
        sharded_rows = assign_shards(
            make_documents_df(spark, rows), ["doc_id"], 10
        ).collect()
    assert Counter(row[:2] for row in sharded_rows) == Counter(
        rows
    ) and conflicting_columns_preserved(sharded_rows)
    assert sorted((row.slot, row.shard) for row in sharded_rows) == [
        divmod(n, 10) for n in range(len(rows))
    ]
    row_numbers = FeistelPermutation(len(rows)).invert(
        np.array([row.slot * 10 + row.shard for row in sharded_rows])
    )
    assert list(row_numbers) == [row.row_number for row in sharded_rows]


def test_assignment_is_independent_of_partitioning_and_files_are_in_slot_order(
    spark, tmp_path
):
    expected = collect_sorted_rows(
        assign_shards(spark.range(300), ["id"], 3, seed=5).select("shard", "slot", "id")
    )
    with session_settings(spark, MANY_PARTITIONS_SETTINGS):
        write_shards(
            spark.range(300).repartition(7), ["id"], 3, f"{tmp_path}/shards", seed=5
        )
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_ids = [
        value for path in files for value in pq.read_table(path)["id"].to_pylist()
    ]
    assert len(files) > 3 and written_ids == [row[2] for row in expected] != sorted(
        written_ids
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), ["doc_id"], 4).collect() == []
