"""Sliding windows that turn a price series into samples for the forecasting model.

A *window* is a row of the series with these additional columns:

``history``
    The scaled lag values, oldest first.
``actual``, ``label``
    The row's unscaled and scaled value, respectively.
``previous``
    The previous unscaled value, used as the naive baseline forecast.
``low``, ``span``
    The min-max scaling parameters, fitted on the full series.
``split``
    ``train`` for the leading fraction of the series, otherwise ``test``. The history of a test window can include
    training rows, so every test row has a window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlytics.operators.ordering import IndexedRows
from barlytics.operators.report import instrument_history_window
from barlytics.operators.scaling import MinMaxScaler, nonzero_span
from barlytics.operators.splits import (
    TRAIN_FRACTION,
    is_in_leading_fraction,
    ordered_split,
    count_for_fraction,
)

WINDOW_LENGTH = 7
PRICE_COLUMN = "endprice_eur"


def get_window_scaler() -> MinMaxScaler:
    """Return a scaler that uses each window's ``low`` and ``span`` columns."""
    return MinMaxScaler(F.col("low"), F.col("span"))


def _add_lag_features(df: DataFrame, window_spec: WindowSpec, length: int) -> DataFrame:
    return df.withColumn(
        "label", get_window_scaler().scale(F.col("actual"))
    ).withColumns(
        {
            "history": F.array(
                *[
                    F.lag("label", offset).over(window_spec)
                    for offset in range(length, 0, -1)
                ]
            ),
            "previous": F.lag("actual").over(window_spec),
        }
    )


def build_sequence_windows(
    series: IndexedRows,
    value_col: str = PRICE_COLUMN,
    length: int = WINDOW_LENGTH,
    train_share: float = TRAIN_FRACTION,
    block_rows: int = 2048,
    tests_only: bool = False,
) -> DataFrame:
    """Build sliding windows over all rows as a single series ordered by ``pos``.

    The result is empty if the series is too short for a training window. The series is partitioned into blocks that
    are processed in parallel, each overlapping the end of the previous block. With ``tests_only``, training rows
    that are not part of any test window are filtered out first.
    """
    block_rows = max(block_rows, length)
    n_train = count_for_fraction(series.size, train_share)
    scaler = MinMaxScaler.fit(series.rows, value_col)
    blocks_df = (
        ordered_split(series, train_share)
        .filter(
            F.lit(n_train > length)
            & (F.col("pos") >= (n_train - length if tests_only else 0))
        )
        .withColumns(
            {
                "actual": F.col(value_col),
                "low": F.lit(scaler.low),
                "span": F.lit(scaler.span),
            }
        )
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(pos div {block_rows}, (pos + {length}) div {block_rows}))"
            ),
        )
    )
    windows_df = _add_lag_features(
        blocks_df, Window.partitionBy("block").orderBy("pos"), length
    )
    return windows_df.filter(
        f"block = pos div {block_rows} AND history[0] IS NOT NULL"
    ).drop("block")


def _build_instrument_series(
    report_df: DataFrame, value_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    history_window = instrument_history_window()
    unbounded_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return report_df.select(
        "isin",
        "datetime",
        *keep,
        F.col(value_col).alias("actual"),
        (F.row_number().over(history_window).cast("bigint") - 1).alias("pos"),
        F.count("*").over(unbounded_window).alias("n_days"),
        F.min(value_col).over(unbounded_window).alias("low"),
        nonzero_span(
            F.min(value_col).over(unbounded_window),
            F.max(value_col).over(unbounded_window),
        ).alias("span"),
    )


def build_instrument_windows(
    report_df: DataFrame,
    value_col: str = PRICE_COLUMN,
    length: int = WINDOW_LENGTH,
    train_share: float = TRAIN_FRACTION,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build sliding windows per instrument, scaling and splitting each series independently.

    The result also includes ``pos``, ``n_days`` and the ``keep`` columns. Missing days are skipped, not imputed.
    Instruments with too few days for a training window are excluded.
    """
    n_days = F.col("n_days")
    split = F.when(
        is_in_leading_fraction(F.col("pos"), n_days, train_share), "train"
    ).otherwise("test")
    return (
        _add_lag_features(
            _build_instrument_series(report_df, value_col, keep),
            instrument_history_window(),
            length,
        )
        .filter(
            (F.col("pos") >= length)
            & is_in_leading_fraction(F.lit(length), n_days, train_share)
        )
        .withColumn("split", split)
    )


def select_training_days(
    report_df: DataFrame,
    value_col: str = PRICE_COLUMN,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Return a report limited to the leading fraction of each instrument's days, excluding the test days."""
    series_df = _build_instrument_series(report_df, value_col, keep=[value_col])
    return series_df.filter(
        is_in_leading_fraction(F.col("pos"), F.col("n_days"), train_share)
    ).select("isin", "datetime", value_col)


def build_latest_windows(
    report_df: DataFrame, value_col: str = PRICE_COLUMN, length: int = WINDOW_LENGTH
) -> DataFrame:
    """Return the ``history`` and scaling parameters needed to forecast each instrument's next day.

    Instruments with fewer than ``length`` days are excluded.
    """
    windows_df = _add_lag_features(
        _build_instrument_series(report_df, value_col),
        instrument_history_window(),
        length,
    )
    return windows_df.filter(f"pos = n_days - 1 AND n_days >= {length}").selectExpr(
        "isin",
        "n_days",
        "datetime AS last_datetime",
        f"slice(array_append(history, label), 2, {length}) AS history",
        "low",
        "span",
    )


def history_columns(length: int = WINDOW_LENGTH) -> list[Column]:
    """Expand the ``history`` array into scalar columns ``x1``, ``x2``, etc."""
    return [F.col("history")[index].alias(f"x{index + 1}") for index in range(length)]
