"""Regression metrics as aggregate expressions, for use in a global or grouped ``agg``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rmse(actual: str = "actual", prediction: str = "prediction") -> Column:
    """Compute the root mean squared error between two columns."""
    error = F.col(prediction) - F.col(actual)
    return F.sqrt(F.avg(error * error))


def scaled_rmse(
    actual: str = "actual", prediction: str = "prediction", span: str = "span"
) -> Column:
    """Compute RMSE with each error scaled by its row's price range, so high-priced instruments do not dominate."""
    error = (F.col(prediction) - F.col(actual)) / F.col(span)
    return F.sqrt(F.avg(error * error))


def r2_score(actual: str = "actual", prediction: str = "prediction") -> Column:
    """Compute the coefficient of determination (R-squared), which can be negative.

    Returns null for fewer than two rows. If ``actual`` is constant, returns 1 for a perfect prediction and 0 otherwise.
    """
    error = F.col(prediction) - F.col(actual)
    mean_squared_error = F.avg(error * error)
    score = F.when(
        F.min(actual) == F.max(actual), (mean_squared_error == 0).cast("double")
    ).otherwise(1 - F.try_divide(mean_squared_error, F.var_pop(actual)))
    return F.when(F.count(error) >= 2, score)
