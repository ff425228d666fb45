"""Single-pass least squares using tall-skinny QR (Demmel, Grigori, Hoemmen and Langou, 2012).

Four of the price model's five features are almost identical, so its terms are nearly collinear. MLlib solves the
normal equations, which squares the condition number. Here each task instead reduces its rows of the matrix
``[1, terms, label]`` to a small upper-triangular R factor with the same least-squares solutions. R factors are merged
by stacking and factorizing them again, and the final one is solved directly.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.operators.features import assemble_features, polynomial_terms

# Singular values of the column-scaled terms below this threshold are treated as rounding noise and truncated.
RANK_TOLERANCE = 1e-12

FACTOR_SCHEMA = (
    "triangle array<array<double>>, n_rows bigint, label_low double, label_high double"
)


class LinearFit(NamedTuple):
    """Fitted coefficients (the intercept, then one weight per term), with the training row count and RMSE."""

    coefficients: list[float]
    n_rows: int
    rmse: float


class Factor(NamedTuple):
    """Mergeable sufficient statistics for least squares: the R factor, row count and label range."""

    triangle: np.ndarray
    n_rows: int
    label_low: float
    label_high: float

    @classmethod
    def of_rows(cls, matrix: np.ndarray) -> Self:
        """Compute the factor of a ``[1, terms, label]`` matrix."""
        return cls(
            np.linalg.qr(matrix, mode="r"),
            len(matrix),
            matrix[:, -1].min(),
            matrix[:, -1].max(),
        )

    @classmethod
    def of_record(cls, record) -> Self:
        """Rebuild a factor from a row of ``factor_table``."""
        return cls(
            np.array(record["triangle"]),
            record["n_rows"],
            record["label_low"],
            record["label_high"],
        )

    def merge(self, other: Self) -> Self:
        """Return the factor for the union of both sets of rows."""
        return Factor(
            np.linalg.qr(np.vstack([self.triangle, other.triangle]), mode="r"),
            self.n_rows + other.n_rows,
            min(self.label_low, other.label_low),
            max(self.label_high, other.label_high),
        )

    def solve(self, n_terms: int | None = None) -> LinearFit:
        """Fit the first ``n_terms`` terms. If they are rank-deficient, minimize the norm of the scaled weights."""
        if not np.isfinite(self.triangle).all():
            raise ValueError(
                "Features and label must be present and finite in every training row"
            )
        terms = self.triangle[:, 1:-1][:, :n_terms]
        label = self.triangle[:, -1]
        if self.label_low == self.label_high:
            return LinearFit(
                [float(self.label_low), *[0.0] * terms.shape[1]], self.n_rows, 0.0
            )

        # The first row of R encodes the column means, so the remaining rows describe the centred problem.
        column_norms = np.linalg.norm(terms, axis=0)
        column_norms[column_norms == 0] = 1
        u, singular_values, vt = np.linalg.svd(
            terms[1:] / column_norms, full_matrices=False
        )
        rank_mask = singular_values > RANK_TOLERANCE
        weights = (
            vt[rank_mask].T
            @ (u[:, rank_mask].T @ label[1:] / singular_values[rank_mask])
            / column_norms
        )
        intercept = (label[0] - terms[0] @ weights) / self.triangle[0, 0]
        rmse = np.linalg.norm(terms[1:] @ weights - label[1:]) / math.sqrt(self.n_rows)
        return LinearFit(
            [float(intercept), *weights.tolist()], self.n_rows, float(rmse)
        )


def _factors_to_batches(
    factors: Iterable[tuple[object, Factor]],
) -> Iterator[pa.RecordBatch]:
    merged: dict[object, Factor] = {}
    for key, factor in factors:
        merged[key] = merged[key].merge(factor) if key in merged else factor
    if merged:
        yield pa.RecordBatch.from_pylist(
            [
                {"key": key, **factor._asdict(), "triangle": factor.triangle.tolist()}
                for key, factor in merged.items()
            ]
        )


def factor_table(
    df: DataFrame, key: Column, features: Sequence[str], label: str, degree: int
) -> DataFrame:
    """Compute one ``Factor`` per value of ``key``, which must be a non-null date, string or bigint.

    Rows are aggregated map-side, so only one R factor per task and key is shuffled, regardless of group size.
    """
    terms = list(polynomial_terms(len(features), degree).values())

    def factorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[object, Factor]]:
        for batch in batches:
            *x, y = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns[1:]
            )
            matrix = np.column_stack(
                [
                    np.ones(len(y)),
                    *(math.prod(x[index] for index in term) for term in terms),
                    y,
                ]
            )
            encoded_keys = batch["key"].dictionary_encode()
            for code, value in enumerate(encoded_keys.dictionary.to_pylist()):
                yield value, Factor.of_rows(
                    matrix[encoded_keys.indices.to_numpy() == code]
                )

    def read_factors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[object, Factor]]:
        return (
            (record["key"], Factor.of_record(record))
            for batch in batches
            for record in batch.to_pylist()
        )

    value_cols = [
        F.expr(f"{value} AS v{index}")
        for index, value in enumerate(assemble_features([*features, label]))
    ]
    keyed_df = df.select(key.alias("key"), *value_cols).sortWithinPartitions("key")
    schema = f"key {keyed_df.schema['key'].dataType.simpleString()}, {FACTOR_SCHEMA}"
    return (
        keyed_df.mapInArrow(
            lambda batches: _factors_to_batches(factorize_batches(batches)), schema
        )
        .repartition("key")
        .mapInArrow(lambda batches: _factors_to_batches(read_factors(batches)), schema)
    )


def collect_factors(factors: DataFrame) -> dict[object, Factor]:
    """Collect a ``factor_table`` to the driver, sorted by key. Use for low-cardinality keys such as trading days."""
    return {
        row.key: Factor.of_record(row)
        for row in sorted(factors.collect(), key=lambda row: row.key)
    }
