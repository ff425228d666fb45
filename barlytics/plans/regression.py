"""Training, prediction and evaluation plans for the polynomial price model."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barlytics.jobs import modelling
from barlytics.models import backtests
from barlytics.models.regression import PolynomialRegression
from barlytics.operators.features import LABEL
from barlytics.operators.splits import SEED, TEST_FRACTION
from barlytics.plans.files import REPORT_DAY, restore_store
from barlytics.plans.reports import daily_report
from barlytics.sources.tables import read_table
from barlytics.workspace import new_temp_path, create_small_df

FIRST_TEST_DAY = dt.date(2022, 12, 19)


def price_regression(
    spark: SparkSession,
    data_dir: str,
    label: str = LABEL,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    target: str | None = None,
) -> DataFrame:
    """Fit, evaluate and apply the model over the full report history."""
    target = target or new_temp_path(spark, "regression")
    return modelling.price_regression(
        daily_report(spark, data_dir), target, label, test_share, seed
    )


def day_regression_job(
    spark: SparkSession, data_dir: str, day: dt.date = REPORT_DAY
) -> DataFrame:
    """Build a report from one day's CSV files, then fit and evaluate a model on that morning's data."""
    return modelling.day_regression_job(
        spark, restore_store(spark, data_dir), new_temp_path(spark, "regression"), day
    )


def lookback_regression_job(
    spark: SparkSession, data_dir: str, day: dt.date = REPORT_DAY
) -> DataFrame:
    """Publish a report from the lookback files, then fit and evaluate a model on the morning data for ``day``."""
    return modelling.lookback_regression_job(
        spark, restore_store(spark, data_dir), new_temp_path(spark, "reports"), day
    )


def fit_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on the full report and return the coefficients of the unscaled terms."""
    model = PolynomialRegression().fit(daily_report(spark, data_dir))
    coefficients, n_rows, rmse = model.summary
    rows = [
        (term, weight, n_rows, rmse)
        for term, weight in zip(["intercept", *model.terms], coefficients)
    ]
    return create_small_df(
        spark, rows, "term string, coefficient double, n_rows bigint, rmse double"
    )


def predict_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row of ``price_scenarios`` with the model fitted on the full report."""
    model = PolynomialRegression().fit(daily_report(spark, data_dir))
    return model.transform(read_table(spark, data_dir, "price_scenarios")).select(
        "scenario_id", "prediction"
    )


def r2_by_instrument(
    spark: SparkSession, data_dir: str, cutoff: dt.date = FIRST_TEST_DAY
) -> DataFrame:
    """Compute test-period R-squared per instrument to expose poor fits that the overall score hides."""
    return backtests.scores_by_instrument(daily_report(spark, data_dir), cutoff)


def regression_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate model for each trading day and evaluate it on that day's holdout set."""
    return backtests.holdout_per_day(daily_report(spark, data_dir))


def regression_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest that trains on earlier days and evaluates on the next day."""
    return backtests.walk_forward(daily_report(spark, data_dir))


def regression_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear and quadratic models using five-fold cross-validation over trading days."""
    return backtests.cross_validate(daily_report(spark, data_dir))


def regression_next_close(
    spark: SparkSession, data_dir: str, cutoff: dt.date = FIRST_TEST_DAY
) -> DataFrame:
    """Forecast each instrument's next reported close from the current day's features."""
    return backtests.next_close_forecasts(daily_report(spark, data_dir), cutoff)
