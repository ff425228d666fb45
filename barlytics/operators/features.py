"""Features for the price regression, and data for plotting them against the label."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.operators.scaling import MinMaxScaler
from barlytics.workspace import materialize

FEATURES = (
    "opening_price_eur",
    "minimum_price_eur",
    "maximum_price_eur",
    "daily_traded_volume",
    "startprice_eur",
)
LABEL = "endprice_eur"
DEGREE = 2


def polynomial_terms(
    n_features: int, degree: int = DEGREE
) -> dict[str, tuple[int, ...]]:
    """Map each monomial name, such as ``x0`` or ``x1_x3``, to its feature indices, ordered by degree."""
    return {
        "_".join(f"x{index}" for index in indices): indices
        for term_degree in range(1, degree + 1)
        for indices in combinations_with_replacement(range(n_features), term_degree)
    }


def assemble_features(features: Sequence[str] = FEATURES) -> list[str]:
    """Return SQL casting each feature to double, with NaN as null. Squaring an integer volume could overflow."""
    return [f"nanvl(double(`{name}`), NULL)" for name in features]


def term_expressions(
    features: Sequence[str] = FEATURES, degree: int = DEGREE
) -> dict[str, str]:
    """Return the SQL expression for each of the ``polynomial_terms``, keyed by term name."""
    feature_exprs = assemble_features(features)
    terms = polynomial_terms(len(features), degree)
    return {
        name: " * ".join(feature_exprs[index] for index in indices)
        for name, indices in terms.items()
    }


def polynomial_features(
    features: Sequence[str] = FEATURES, degree: int = DEGREE
) -> list[Column]:
    """Return the ``polynomial_terms`` as named columns, without an intercept term."""
    return [
        F.expr(f"{term} AS {name}")
        for name, term in term_expressions(features, degree).items()
    ]


def density_grid(df: DataFrame, x: str, y: str, n_bins: int = 50) -> DataFrame:
    """Bin points into an ``n_bins`` by ``n_bins`` grid and return each non-empty cell's count and mean coordinates."""
    points = materialize(df.select(F.col(x).alias("x"), F.col(y).alias("y")))

    def assign_bin(axis: str) -> Column:
        scaled = MinMaxScaler.fit(points, axis).scale(F.col(axis)) * n_bins
        return (
            F.least(F.floor(scaled), F.lit(n_bins - 1))
            .cast("int")
            .alias(f"cell_{axis}")
        )

    return points.groupBy(assign_bin("x"), assign_bin("y")).agg(
        F.count("*").alias("n_points"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
    )
