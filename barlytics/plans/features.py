"""Train/test splits, scaling, sliding windows and plot data derived from the daily report of the ``bars`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.operators import features, splits, windows
from barlytics.operators.ordering import IndexedRows, add_global_position
from barlytics.operators.scaling import MinMaxScaler
from barlytics.operators.windows import PRICE_COLUMN, history_columns
from barlytics.plans.reports import daily_report
from barlytics.schema import REPORT_KEY


def price_sequence(spark: SparkSession, data_dir: str) -> IndexedRows:
    """Return the report's prices as a single indexed series, ordered by instrument and date."""
    return add_global_position(
        daily_report(spark, data_dir).select(*REPORT_KEY, PRICE_COLUMN), REPORT_KEY
    )


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the indexed report into the first 80% for training and the rest for testing."""
    return splits.ordered_split(price_sequence(spark, data_dir))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale prices to [0, 1] and apply the inverse transform. ``scaled_on_train`` is fitted on training rows only."""
    split_df = ordered_split(spark, data_dir)
    price = F.col(PRICE_COLUMN)
    full_scaler = MinMaxScaler.fit(split_df, PRICE_COLUMN)
    train_scaler = MinMaxScaler.fit(split_df.filter("split = 'train'"), PRICE_COLUMN)
    return split_df.select(
        *REPORT_KEY,
        price,
        full_scaler.scale(price).alias("scaled"),
        full_scaler.inverse(full_scaler.scale(price)).alias("restored"),
        train_scaler.scale(price).alias("scaled_on_train"),
    )


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training windows of seven scaled values, each labelled with the next value."""
    windows_df = windows.build_sequence_windows(price_sequence(spark, data_dir))
    return windows_df.filter("split = 'train'").select(
        "pos", *history_columns(), "label"
    )


def holdout_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven scaled lag values and the unscaled price for each test row."""
    windows_df = windows.build_sequence_windows(
        price_sequence(spark, data_dir), tests_only=True
    )
    return windows_df.select("pos", *REPORT_KEY, *history_columns(), "actual")


def instrument_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training and test windows per instrument, so that no window spans multiple instruments."""
    windows_df = windows.build_instrument_windows(daily_report(spark, data_dir))
    return windows_df.select(
        "isin", "pos", "datetime", "split", *history_columns(), "label", "actual"
    )


def random_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = splits.TEST_FRACTION,
    seed: int = splits.SEED,
) -> DataFrame:
    """Randomly split the report into training and test sets of exact sizes."""
    prices_df = daily_report(spark, data_dir).select(*REPORT_KEY, PRICE_COLUMN)
    return splits.random_split(prices_df, test_share, seed).rows.drop("pos")


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price regression's 20 polynomial features and label for each report row."""
    label = F.col(features.LABEL).alias("label")
    return daily_report(spark, data_dir).select(
        *REPORT_KEY, *features.polynomial_features(), label
    )


def feature_label_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a density grid of the label against the minimum price."""
    return features.density_grid(
        daily_report(spark, data_dir), "minimum_price_eur", features.LABEL
    )


def scatter_sample(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = splits.SEED
) -> DataFrame:
    """Return a uniform sample of points for a scatter plot of the label against the minimum price."""
    points_df = daily_report(spark, data_dir).select(
        *REPORT_KEY, "minimum_price_eur", features.LABEL
    )
    return splits.uniform_sample(points_df, size, seed)
