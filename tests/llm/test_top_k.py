"""Test top-k search against a brute-force sort of all scores."""

import math
import random

import pytest

from barlytics.llm.top_k import top_k_by_inner_product
from tests.llm.support import make_documents_df
from tests.support import assert_rows

SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    (5, None),
    (10, [1.0, None]),
    (15, [math.nan]),
    (20, [-math.inf]),
    (None, [9.0, 9.0]),
]


def brute_force_top_k(rows, k):
    quantized_vectors = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    for query_id, query in {
        vec_id: vector for vec_id, vector in quantized_vectors if vec_id % 5 == 0
    }.items():
        candidates = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in quantized_vectors
        ]
        top_k = sorted(pair for pair in candidates if pair[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def run_top_k_search(spark, rows, k, **options):
    vectors_df = make_documents_df(spark, rows, SCHEMA)
    return top_k_by_inner_product(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, k, **options
    )


def test_results_match_brute_force_across_blocks_and_ties(spark):
    rng = random.Random(1)
    vectors = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(120)] + [
        [0.7, 0.7, -0.7, 0.1]
    ] * 60
    vectors += [[0.0] * 4, [], [0.5], [-1e-9] * 4, [0.1] * 6] * 5
    rng.shuffle(vectors)
    rows = list(enumerate(vectors, 100))
    rows += rows[:3]
    assert_rows(
        run_top_k_search(spark, rows + INVALID_VECTORS, 5, block_rows=32),
        brute_force_top_k(rows, 5),
    )


def test_scores_are_exact_within_int64_and_saturate_on_overflow(spark):
    rows = [
        (0, [4e6, 1 / 256]),
        (1, [4e6, 0.0]),
        (2, [4e6, 1 / 256]),
        (3, [-4e6, 0.0]),
        (4, [1e300]),
        (6, [-1e9]),
    ]
    square = (256 * 4_000_000) ** 2
    expected = [
        (4, 2**63 - 1),
        (2, square + 1),
        (1, square),
        (3, -square),
        (6, -(2**63)),
    ]
    assert_rows(
        run_top_k_search(spark, rows, 9),
        [(0, rank, *hit) for rank, hit in enumerate(expected, 1)],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0]), *INVALID_VECTORS]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert run_top_k_search(spark, rows, 5).collect() == []
