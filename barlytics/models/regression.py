"""Polynomial regression as an MLlib estimator, for use on its own or in a ``Pipeline`` or ``CrossValidator``."""

import math
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.errors import NoTrainingRowsError
from barlytics.models.least_squares import LinearFit, collect_factors, factor_table
from barlytics.operators.features import (
    DEGREE,
    FEATURES,
    LABEL,
    polynomial_terms,
    term_expressions,
)


def polynomial(
    coefficients: Sequence[str],
    features: Sequence[str] = FEATURES,
    degree: int = DEGREE,
) -> Column:
    """Build the prediction column from SQL expressions for the intercept and each term's weight.

    The result is null if any feature is null or NaN.
    """
    intercept, *weights = coefficients
    terms = term_expressions(features, degree).values()
    products = [
        f"{weight} * ({term})" for weight, term in zip(weights, terms, strict=True)
    ]
    return F.expr(" + ".join([intercept, *products]))


class _PolynomialParams(
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    degree = Param(
        Params._dummy(), "degree", "highest degree of a term", TypeConverters.toInt
    )

    @keyword_only
    def __init__(self, **params):
        super().__init__()
        self._setDefault(inputCols=list(FEATURES), labelCol=LABEL, degree=DEGREE)
        self._set(**params)


class PolynomialModel(_PolynomialParams, Model):
    """A fitted polynomial. Scoring is a single column expression, so it runs in the JVM and supports streaming."""

    coefficients = Param(
        Params._dummy(),
        "coefficients",
        "intercept, then weights",
        TypeConverters.toListFloat,
    )
    trainingRows = Param(
        Params._dummy(), "trainingRows", "number of rows fitted", TypeConverters.toInt
    )
    trainingRmse = Param(
        Params._dummy(),
        "trainingRmse",
        "error on the rows fitted",
        TypeConverters.toFloat,
    )

    @property
    def summary(self) -> LinearFit:
        """The fitted coefficients, training row count and training RMSE."""
        return LinearFit(
            *map(
                self.getOrDefault,
                (self.coefficients, self.trainingRows, self.trainingRmse),
            )
        )

    @property
    def terms(self) -> dict[str, tuple[int, ...]]:
        """The polynomial terms in coefficient order, excluding the intercept."""
        return polynomial_terms(
            len(self.getInputCols()), self.getOrDefault(self.degree)
        )

    def predict(self, features: Sequence[float]) -> float:
        """Predict the label for a single feature vector."""
        term_values = [
            1.0,
            *(
                math.prod(features[index] for index in term)
                for term in self.terms.values()
            ),
        ]
        return math.sumprod(self.summary.coefficients, term_values)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        literals = [f"{coefficient!r}D" for coefficient in self.summary.coefficients]
        prediction = polynomial(
            literals, self.getInputCols(), self.getOrDefault(self.degree)
        )
        return dataset.withColumn(self.getPredictionCol(), prediction)


class PolynomialRegression(_PolynomialParams, Estimator):
    """Unregularised least squares of ``labelCol`` on an intercept and all monomials of ``inputCols`` up to ``degree``.

    The defaults define the price model, which predicts ``endprice_eur`` from the 20 terms of five report columns.
    Collinear and constant terms are allowed.
    """

    def _fit(self, dataset: DataFrame) -> PolynomialModel:
        degree = self.getOrDefault(self.degree)
        factors = collect_factors(
            factor_table(
                dataset, F.lit("all"), self.getInputCols(), self.getLabelCol(), degree
            )
        )
        if not factors:
            raise NoTrainingRowsError("The regression has no rows to fit")
        fit = factors["all"].solve()
        model = PolynomialModel(
            coefficients=fit.coefficients,
            trainingRows=fit.n_rows,
            trainingRmse=fit.rmse,
        )
        return self._copyValues(model)
