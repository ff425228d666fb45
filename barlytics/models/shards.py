"""Deterministic sharding and aggregation of training windows, with bitwise-reproducible sums on any cluster.

Training amplifies even tiny rounding differences. Shard assignment, row order within a shard and summation order
across shards therefore depend only on the windows and a seed, never on partitioning or task timing.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, starmap
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VECTORS_PER_SUM = 8

# Maximum number of shards per task, to bound memory usage.
SHARDS_PER_TASK = 2 * VECTORS_PER_SUM

_PART_SCHEMA = "job int, part int, vector binary"

type Shard = tuple[np.ndarray, np.ndarray]
type Work = Callable[[np.ndarray, np.ndarray], np.ndarray]
type JointWork = Callable[[Sequence[Shard]], Iterable[np.ndarray]]


def history_matrix(histories: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return histories.flatten().to_numpy().reshape(len(histories), -1)


def _serialize_partial_sum(job_id: int, part_id: int, vector: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "job": np.int32([job_id]),
            "part": np.int32([part_id]),
            "vector": [vector.astype(np.float64).tobytes()],
        }
    )


def _merge_partial_sums(partial_sums: pa.Table) -> np.ndarray:
    return sum(
        np.frombuffer(vector.as_buffer())
        for vector in partial_sums.sort_by("part")["vector"]
    )


def shards_per_task(n_shards: int, n_cores: int) -> int:
    """Return the number of shards per task that balances load across cores. This does not affect results."""
    tasks_per_core = math.ceil(n_shards / (n_cores * SHARDS_PER_TASK))
    return math.ceil(n_shards / (n_cores * tasks_per_core))


class Shards(NamedTuple):
    """Windows split into ``size`` roughly equal shards, ordered pseudo-randomly by the ``draw`` hash column.

    Rows are replicated for each ``job``. Each partition holds ``per_task`` consecutive shards of one job.
    """

    rows: DataFrame
    size: int
    per_task: int = 1

    @classmethod
    def deal(
        cls,
        windows: DataFrame,
        size: int,
        *seed: int,
        n_jobs: int = 1,
        per_task: int = 1,
    ) -> Self:
        """Assign windows to shards by hashing the whole row, which avoids skew even for long or constant series."""
        row_hash = F.xxhash64(*map(F.lit, seed), *windows.columns).alias("draw")
        tasks_per_job = math.ceil(size / per_task)
        replicated_df = windows.select(row_hash, "history", "label").selectExpr(
            "*", f"explode(sequence(0, {n_jobs - 1})) AS job"
        )
        partition_id = F.expr(
            f"int(job * {tasks_per_job} + pmod(draw, {size}) div {per_task})"
        )
        return cls(
            replicated_df.repartitionById(n_jobs * tasks_per_job, partition_id),
            size,
            per_task,
        )

    def totals(self, jobs: Sequence[Work]) -> list[np.ndarray]:
        """Sum ``job(histories, labels)`` over all shards by tree aggregation, for each job allocated in ``deal``."""
        return self.joint_totals([partial(starmap, job) for job in jobs])

    def joint_totals(self, jobs: Sequence[JointWork]) -> list[np.ndarray]:
        """Compute ``totals`` for jobs that process all of a task's shards at once and return one vector per shard.

        If a task holds complete groups of the tree's first level, those groups are summed map-side.
        """
        n_shards = self.size
        shards_per_part = 1 if self.per_task % VECTORS_PER_SUM else VECTORS_PER_SUM

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                rows = pa.Table.from_batches(batches).sort_by("draw")
                histories = history_matrix(rows["history"].combine_chunks())
                labels = rows["label"].to_numpy()
                job_id = rows["job"][0].as_py()
                shard_ids = rows["draw"].to_numpy() % n_shards
                unique_ids = np.unique(shard_ids)
                vectors = jobs[job_id](
                    [
                        (
                            histories[shard_ids == shard_id],
                            labels[shard_ids == shard_id],
                        )
                        for shard_id in unique_ids
                    ]
                )
                for part_id, group in groupby(
                    zip(unique_ids // shards_per_part, vectors), itemgetter(0)
                ):
                    yield from _serialize_partial_sum(
                        job_id,
                        part_id,
                        sum(vector.astype(np.float64) for _, vector in group),
                    ).to_batches()

        def merge_group(group: pa.Table) -> pa.Table:
            return _serialize_partial_sum(
                group["job"][0].as_py(),
                group["part"][0].as_py() // VECTORS_PER_SUM,
                _merge_partial_sums(group),
            )

        partials_df = self.rows.mapInArrow(compute_partial_sums, _PART_SCHEMA)
        n_parts = math.ceil(n_shards / shards_per_part)
        while n_parts > VECTORS_PER_SUM:
            partials_df = partials_df.groupBy(
                "job", F.expr(f"part div {VECTORS_PER_SUM}")
            ).applyInArrow(merge_group, _PART_SCHEMA)
            n_parts = math.ceil(n_parts / VECTORS_PER_SUM)
        sums = partials_df.toArrow()
        return [
            _merge_partial_sums(sums.filter(sums["job"].to_numpy() == job_id))
            for job_id in range(len(jobs))
        ]
