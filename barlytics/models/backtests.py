"""Out-of-sample backtests for the price regression.

Backtests that need many models use one pass to reduce each trading day to a ``Factor`` of a few kilobytes. A model for
any set of days is then fitted by merging their factors, and a second pass scores each row with the model for its day.
"""

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.errors import NoTrainingRowsError
from barlytics.functions.metrics import r2_score, rmse
from barlytics.models.least_squares import Factor, collect_factors, factor_table
from barlytics.models.regression import (
    PolynomialModel,
    PolynomialRegression,
    polynomial,
)
from barlytics.operators.features import DEGREE, FEATURES, LABEL, polynomial_terms
from barlytics.operators.report import instrument_history_window
from barlytics.operators.splits import (
    SEED,
    TEST_FRACTION,
    random_split,
    random_split_by_group,
)
from barlytics.parallelism import broadcast_if_small
from barlytics.schema import REPORT_KEY
from barlytics.workspace import materialize, create_small_df


class Holdout(NamedTuple):
    """A fitted model, its test-set R-squared, and all ``rows`` with ``split``, ``actual`` and ``prediction``."""

    model: PolynomialModel
    r2: float | None
    rows: DataFrame


def _build_examples(report: DataFrame, label: str) -> DataFrame:
    bar_date = F.col("datetime").cast("date").alias("bar_date")
    return report.select(
        *REPORT_KEY, bar_date, *FEATURES, F.col(label).cast("double").alias("actual")
    )


def _score_from_cutoff(
    examples: DataFrame, date_column: str, cutoff: dt.date
) -> DataFrame:
    """Train on examples before ``cutoff`` and score those on or after it. Return no rows if the training set is empty."""
    examples = materialize(examples)
    is_train = F.col(date_column) < cutoff
    try:
        model = PolynomialRegression(labelCol="actual").fit(examples.filter(is_train))
    except NoTrainingRowsError:
        return examples.limit(0).withColumn("prediction", F.col("actual"))
    return model.transform(examples.filter(~is_train))


def _daily_factors(examples: DataFrame, degree: int = DEGREE) -> dict[dt.date, Factor]:
    return collect_factors(
        factor_table(examples, F.col("bar_date"), FEATURES, "actual", degree)
    )


def _join_by_date(
    examples: DataFrame, rows: Sequence[tuple], *column_defs: str
) -> DataFrame:
    lookup_df = create_small_df(
        examples.sparkSession, rows, ", ".join(["bar_date date", *column_defs])
    )
    return examples.join(broadcast_if_small(lookup_df, len(rows)), "bar_date")


def _score_by_date(
    examples: DataFrame,
    models: Sequence[tuple],
    *column_defs: str,
    degree: int = DEGREE,
) -> DataFrame:
    """Score each example with every model for its date.

    Each model is a tuple of date, coefficients and one value per ``column_defs`` entry. Coefficients of lower-degree
    models are zero-padded.
    """
    n_coefficients = 1 + len(polynomial_terms(len(FEATURES), degree))
    padded = [
        (day, weights + [0.0] * (n_coefficients - len(weights)), *metadata)
        for day, weights, *metadata in models
    ]
    prediction = polynomial(
        [f"coefficients[{index}]" for index in range(n_coefficients)], FEATURES, degree
    )
    return _join_by_date(
        examples, padded, "coefficients array<double>", *column_defs
    ).withColumn("prediction", prediction)


def _aggregate_metrics(scored: DataFrame, *keys: str) -> DataFrame:
    return scored.groupBy(*keys).agg(
        F.count("*").alias("n_test"), rmse().alias("rmse"), r2_score().alias("r2")
    )


def random_holdout(
    report: DataFrame,
    label: str = LABEL,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> Holdout:
    """Randomly split the rows into training and test sets, fit on the training set and score all rows."""
    examples, n_rows = random_split(_build_examples(report, label), test_share, seed)
    if n_rows < 2:
        raise NoTrainingRowsError(
            f"A training and a test row take two report rows, but there are {n_rows}"
        )
    model = PolynomialRegression(labelCol="actual").fit(
        examples.filter("split = 'train'")
    )
    scored = model.transform(examples)
    return Holdout(
        model, scored.filter("split = 'test'").agg(r2_score()).first()[0], scored
    )


def holdout_per_day(
    report: DataFrame,
    label: str = LABEL,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate each date independently, as in ``random_holdout``. Dates with no training rows are skipped."""
    examples = random_split_by_group(
        _build_examples(report, label), "bar_date", test_share, seed
    )
    factors = _daily_factors(examples.filter("split = 'train'"))
    scored = _score_by_date(
        examples,
        [(day, factor.solve().coefficients) for day, factor in factors.items()],
    )
    daily_r2 = (
        scored.filter("split = 'test'").groupBy("bar_date").agg(r2_score()).collect()
    )
    return _join_by_date(scored, daily_r2, "r2 double").select(
        *REPORT_KEY, "split", "actual", "prediction", "r2"
    )


def scores_by_instrument(
    report: DataFrame, cutoff: dt.date, label: str = LABEL
) -> DataFrame:
    """Train one model on the days before ``cutoff`` and return per-instrument metrics for the remaining days."""
    return _aggregate_metrics(
        _score_from_cutoff(_build_examples(report, label), "bar_date", cutoff), "isin"
    )


def next_close_forecasts(report: DataFrame, cutoff: dt.date) -> DataFrame:
    """Predict each instrument's next reported close with a model trained only on data before ``cutoff``."""
    window = instrument_history_window()
    lead_columns = {
        "next_date": F.lead("bar_date").over(window),
        "actual": F.lead("actual").over(window),
    }
    examples = (
        _build_examples(report, "closing_price_eur")
        .withColumns(lead_columns)
        .filter("next_date IS NOT NULL")
    )
    return _score_from_cutoff(examples, "next_date", cutoff).select(
        *REPORT_KEY, "next_date", "actual", "prediction"
    )


def walk_forward(
    report: DataFrame, min_training_rows: int = 200, label: str = LABEL
) -> DataFrame:
    """Evaluate each date with a model trained on all earlier dates, once they total ``min_training_rows`` rows."""
    examples = materialize(_build_examples(report, label).drop(*REPORT_KEY))
    factors = _daily_factors(examples)
    models = [
        (day, train_factor.solve().coefficients, train_factor.n_rows)
        for day, train_factor in zip(
            list(factors)[1:], accumulate(factors.values(), Factor.merge)
        )
        if train_factor.n_rows >= min_training_rows
    ]
    return _aggregate_metrics(
        _score_by_date(examples, models, "n_train bigint"), "bar_date", "n_train"
    )


def cross_validate(
    report: DataFrame,
    degrees: Sequence[int] = (1, 2),
    folds: int = 5,
    label: str = LABEL,
) -> DataFrame:
    """Run k-fold cross-validation for each polynomial degree. Trading days are assigned to folds round-robin."""
    examples = materialize(_build_examples(report, label).drop(*REPORT_KEY))
    factors = _daily_factors(examples, max(degrees))
    days_by_fold = [
        list(factors)[fold::folds] for fold in range(min(folds, len(factors)))
    ]
    fold_factors = [
        reduce(Factor.merge, map(factors.get, days)) for days in days_by_fold
    ]

    models = []
    for fold, days in enumerate(days_by_fold):
        if train_fold_factors := fold_factors[:fold] + fold_factors[fold + 1 :]:
            train_factor = reduce(Factor.merge, train_fold_factors)
            for degree in degrees:
                fit = train_factor.solve(len(polynomial_terms(len(FEATURES), degree)))
                models += [
                    (day, fit.coefficients, degree, fold, fit.n_rows) for day in days
                ]
    scored = _score_by_date(
        examples,
        models,
        "degree int",
        "fold int",
        "n_train bigint",
        degree=max(degrees),
    )
    return _aggregate_metrics(scored, "degree", "fold", "n_train")
