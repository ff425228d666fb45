"""Min-max scaling with column arithmetic, since MLlib's scaler has no inverse and maps a constant column to 0.5."""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nonzero_span(low: Column, high: Column) -> Column:
    """Return ``high - low``, or 1 for a zero range so that a constant column scales to 0."""
    return F.when(high > low, high - low).otherwise(1.0)


class MinMaxScaler(NamedTuple):
    """Maps ``low`` to 0 and ``low + span`` to 1, without clipping. The fields are both constants or both columns."""

    low: float | Column
    span: float | Column

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> Self:
        """Fit a scaler that maps ``column`` to [0, 1]. Return the identity scaler if there are no values."""
        low, high = F.min(column), F.max(column)
        return cls(
            *df.agg(F.coalesce(low, F.lit(0.0)), nonzero_span(low, high)).first()
        )

    def scale(self, value: Column) -> Column:
        """Scale prices to the unit range."""
        return (value - self.low) / self.span

    def inverse(self, scaled: Column) -> Column:
        """Convert scaled values back to prices."""
        return scaled * self.span + self.low
