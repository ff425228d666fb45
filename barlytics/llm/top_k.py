"""Exact top-k inner product search, using histogram refinement to find each query's k-th score.

Queries and candidates are partitioned into blocks, and each task scores one pair of blocks. The score matrix is never
stored or shuffled. Instead, each pass builds score histograms, and the next pass subdivides the bin containing a
query's global k-th score. Once the bin width is 1, a final pass keeps the candidates above that score and breaks ties
by smallest id. A block emits at most k bins or rows per query, regardless of how many scores are tied.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.arrays import concat_ranges
from barlytics.workspace import materialize_as_parquet

SCALE = 256
BLOCK_ROWS = 4096
BIN_BITS = 10
SCORES_PER_BATCH = 1 << 19

DOUBLE_EXACT_INT_LIMIT = 2.0**52
LONG = np.iinfo(np.int64)

BINS_SCHEMA = "query_id long, bin long, n long"
HITS_SCHEMA = "query_id long, vec_id long, score long"


def _quantize_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Drop invalid rows and return ``id``, the quantised ``vector`` and its ``squared_length``."""
    vector = F.col(vector_column).cast("array<double>")
    valid_df = df.filter(
        F.col(id_column).isNotNull() & F.forall(vector, lambda x: F.abs(x) < math.inf)
    )
    quantized = F.transform(vector, lambda x: F.floor(x * scale))
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    quantized_df = valid_df.select(
        F.col(id_column).cast("long").alias("id"), quantized.alias("vector")
    )
    return quantized_df.withColumn("squared_length", squared_norm)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise inner products clamped to int64. Integer overflow is detected by recomputing in float64."""
    if left.dtype == np.float64:
        return (left @ right.T).astype(np.int64)
    wrapped = left @ right.T
    approx = left.astype(np.float64) @ right.T
    return np.where(
        abs(approx - wrapped) < LONG.max,
        wrapped,
        np.where(approx > 0, LONG.max, LONG.min),
    )


def _iter_score_batches(
    queries: pa.Table, candidates: pa.Table, dtype: type
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, the score matrix and a mask excluding self-matches for each batch of queries."""
    columns = [table["vector"].combine_chunks() for table in (queries, candidates)]
    lengths = [column.value_lengths().to_numpy() for column in columns]
    n_dims = max(length.max(initial=0) for length in lengths)
    left, right = (np.zeros((len(length), n_dims), dtype) for length in lengths)
    for matrix, column, length in zip((left, right), columns, lengths):
        matrix[np.arange(n_dims) < length[:, None]] = column.flatten().to_numpy()
    query_ids = queries["query_id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    batch_size = SCORES_PER_BATCH // max(len(candidate_ids), 1 << BIN_BITS) + 1
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, max(len(query_ids), 1), batch_size)
    ):
        yield batch, _inner_products(left[batch], right), query_ids[
            batch, None
        ] != candidate_ids


def _build_score_histograms(
    queries: pa.Table, candidates: pa.Table, dtype: type, shift: int, n_bins: int
) -> pa.Table:
    """Bin scores at width ``2 ** shift`` from each query's ``low``, keeping the bins with its top ``wanted`` scores."""
    parts = []
    query_ids, low, n_needed = (
        queries[name].to_numpy() for name in ("query_id", "low", "wanted")
    )
    for batch, scores, eligible in _iter_score_batches(queries, candidates, dtype):
        bins = (scores >> shift) - (low[batch, None] >> shift)
        in_range = eligible & (bins.view(np.uint64) < n_bins)
        bins += np.arange(len(bins))[:, None] * n_bins
        counts = np.bincount(bins[in_range], minlength=len(bins) * n_bins).reshape(
            -1, n_bins
        )
        n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        row, bin_index = np.nonzero((counts > 0) & (n_above < n_needed[batch, None]))
        parts.append(
            pa.table(
                {
                    "query_id": query_ids[batch][row],
                    "bin": bin_index,
                    "n": counts[row, bin_index],
                }
            )
        )
    return pa.concat_tables(parts)


def _select_hits(queries: pa.Table, candidates: pa.Table, dtype: type) -> pa.Table:
    """Return the candidates scoring above each query's ``low``, plus the ``wanted`` smallest ids tied at ``low``."""
    candidates, parts = candidates.sort_by("id"), []
    candidate_ids = candidates["id"].to_numpy()
    query_ids, low, n_needed = (
        queries[name].to_numpy() for name in ("query_id", "low", "wanted")
    )
    for batch, scores, eligible in _iter_score_batches(queries, candidates, dtype):
        is_hit = eligible & (scores > low[batch, None])
        row, col = np.nonzero(eligible & (scores == low[batch, None]))
        is_hit[row, col] = concat_ranges(0, np.bincount(row)) < n_needed[batch][row]
        row, col = np.nonzero(is_hit)
        parts.append(
            pa.table(
                {
                    "query_id": query_ids[batch][row],
                    "vec_id": candidate_ids[col],
                    "score": scores[row, col],
                }
            )
        )
    return pa.concat_tables(parts)


def _narrow_score_range(
    state: DataFrame, histograms: DataFrame, shift: int
) -> DataFrame:
    """Narrow each query's range to the bin of its ``wanted``-th score, or the lowest bin if it has fewer candidates."""
    window = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    bins = histograms.groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
    bins = bins.withColumn("above", F.sum("n").over(window) - F.col("n"))
    top_bins = bins.join(state.select("query_id", "wanted"), "query_id").filter(
        "above < wanted"
    )
    cutoff_bins = top_bins.groupBy("query_id").agg(
        F.min("bin").alias("bin"), F.max("above").alias("above")
    )
    low = F.shiftleft(F.shiftright("low", shift) + F.col("bin"), shift).alias("low")
    return state.join(cutoff_bins, "query_id").select(
        "query_id", "vector", low, F.expr("wanted - above AS wanted")
    )


def _block_id(column: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_blocks))


def _explode_block_ids(n_blocks: int) -> Column:
    return F.expr(f"explode(sequence(0L, {n_blocks - 1}L))")


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: int = SCALE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Each component x is quantised to ``floor(scale * x)``, so scores are exact integers. Ties are broken by smallest id,
    and candidates with the same id as the query are excluded.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Components and scores are clamped
    to the int64 range. Shorter vectors are zero-padded. Duplicate candidates are ranked separately; queries are
    deduplicated by id, keeping the lexicographically smallest vector. Empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_vectors = _quantize_vectors(queries, id_column, vector_column, scale).groupBy(
        F.col("id").alias("query_id")
    )
    query_vectors = query_vectors.agg(
        F.min("vector").alias("vector"), F.max("squared_length").alias("squared_length")
    )
    query_vectors = materialize_as_parquet(query_vectors, "search-queries")
    candidate_vectors = materialize_as_parquet(
        _quantize_vectors(candidates, id_column, vector_column, scale),
        "search-candidates",
    )
    stats = [
        df.agg(F.count("*"), F.max("squared_length")).first()
        for df in (query_vectors, candidate_vectors)
    ]
    n_query_blocks, n_candidate_blocks = (
        n_rows // block_rows + 1 for n_rows, _ in stats
    )
    score_bound = math.sqrt(
        math.prod(max_squared_norm or 1 for _, max_squared_norm in stats)
    )
    dtype = np.float64 if score_bound < DOUBLE_EXACT_INT_LIMIT else np.int64
    right = candidate_vectors.withColumn(
        "i", _explode_block_ids(n_query_blocks)
    ).withColumn("j", _block_id("id", n_candidate_blocks))

    def map_tiles(
        state: DataFrame, kernel: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        left = state.withColumn("i", _block_id("query_id", n_query_blocks)).withColumn(
            "j", _explode_block_ids(n_candidate_blocks)
        )
        tiles = left.groupBy("i", "j").cogroup(right.groupBy("i", "j"))
        return tiles.applyInArrow(
            lambda query_block, candidate_block: kernel(
                query_block, candidate_block, dtype
            ),
            schema,
        )

    magnitude_bits = min(int(1.01 * score_bound).bit_length(), 63)
    state = query_vectors.selectExpr(
        "query_id", "vector", f"{-(1 << magnitude_bits)}L AS low", f"{k}L AS wanted"
    )
    for range_bits in range(magnitude_bits + 1, 0, -BIN_BITS):
        shift = max(0, range_bits - BIN_BITS)
        histograms = map_tiles(
            state,
            partial(
                _build_score_histograms, shift=shift, n_bins=1 << range_bits - shift
            ),
            BINS_SCHEMA,
        )
        state = materialize_as_parquet(
            _narrow_score_range(state, histograms, shift), "search-ranges"
        )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = map_tiles(state, _select_hits, HITS_SCHEMA).select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)
