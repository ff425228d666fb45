"""Update forecasts and networks from a stream of bars. Both jobs maintain the daily report in ``<target>/report``."""

import math
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlytics.functions.metrics import scaled_rmse
from barlytics.jobs.upserts import ReportTable
from barlytics.models.forecasts import predict_lstm
from barlytics.models.lstm import Learner, Network
from barlytics.models.training import TrainingRun, TrainingSettings, WindowSet
from barlytics.operators.bars import select_bar_columns
from barlytics.operators.report import instrument_history_window
from barlytics.operators.windows import (
    WINDOW_LENGTH,
    build_instrument_windows,
    build_latest_windows,
)
from barlytics.sources.folders import (
    list_complete_subfolders,
    make_folder,
    write_with_success_marker,
)
from barlytics.sources.merged_table import NUM_BUCKETS, MergedTable
from barlytics.sources.networks import (
    LEARNER_SCHEMA,
    learner_from_row,
    learner_to_df,
    network_from_row,
    get_latest_network_row,
)
from barlytics.streaming.queries import start_foreach_batch
from barlytics.workspace import materialize

STEP_FRACTIONS = (1, 1 / 2, 1 / 4, 1 / 8)

FORECAST_SCHEMA = (
    "isin string, n_days bigint, last_datetime timestamp_ntz, prediction double"
)
VERSION_METRIC_TYPES = {
    "n_windows": "bigint",
    "last_date": "date",
    "baseline_rmse": "double",
    "rmse_before": "double",
    "rmse_after": "double",
}


@dataclass(frozen=True)
class ForecastTable(MergedTable):
    """A table with one forecast per instrument. Each load lists distinct instruments to recompute from ``report``."""

    report: ReportTable
    network: Network

    schema = FORECAST_SCHEMA
    partitioned_by = ("bucket",)

    def keys_of(self, updates_df: DataFrame) -> DataFrame:
        return updates_df

    def merge(
        self, existing_df: DataFrame, updates_df: DataFrame, load_id: int
    ) -> DataFrame:
        forecasts_df = predict_lstm(
            build_latest_windows(self.report.read_instruments(updates_df)), self.network
        )
        return existing_df.join(updates_df, "isin", "left_anti").unionByName(
            forecasts_df.select(existing_df.columns)
        )


def maintain_forecasts(
    bars_df: DataFrame,
    network: Network,
    target: str,
    interval: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Keep each instrument's next-session forecast up to date in ``<target>/forecasts``.

    Each batch refreshes the instruments whose report rows changed, and deletes a forecast if too few days remain.
    Only affected buckets are replaced, and only after the new rows are written, so forecasts stay available to readers.
    """
    report = ReportTable(bars_df.sparkSession, f"{target}/report", buckets=buckets)
    table = ForecastTable(
        bars_df.sparkSession, f"{target}/forecasts", report, network, buckets=buckets
    )

    def refresh_forecasts(batch_df: DataFrame, batch_id: int) -> None:
        report.apply(batch_df, batch_id)
        table.apply(
            materialize(report.changed_days(batch_id).select("isin").distinct()),
            batch_id,
        )

    make_folder(table.spark, table.path)
    return start_foreach_batch(
        select_bar_columns(bars_df), refresh_forecasts, target, interval
    )


def read_forecasts(spark: SparkSession, target: str) -> DataFrame:
    """Read the forecasts written by ``maintain_forecasts``."""
    return (
        spark.read.schema(FORECAST_SCHEMA).parquet(f"{target}/forecasts").drop("bucket")
    )


def get_changed_windows(report: ReportTable, load_id: int) -> DataFrame:
    """Return the windows that span a day inserted, updated or deleted by the latest load.

    Windows are built only for the affected instruments.
    """
    changes_df = materialize(
        report.changed_days(load_id)
        .groupBy("isin")
        .agg(F.collect_set("bar_date").alias("changed"))
    )
    first_day = F.lag("bar_date", WINDOW_LENGTH).over(instrument_history_window())
    history_df = report.read_instruments(changes_df).withColumn("first_day", first_day)
    has_change = F.exists(
        "changed", lambda day: day.between(F.col("first_day"), F.col("bar_date"))
    )
    windows_df = build_instrument_windows(
        history_df.withColumn("changed", has_change), train_share=1, keep=["changed"]
    )
    return windows_df.filter("changed").drop("changed")


def _load_previous_version(
    spark: SparkSession, path: str, batch_id: int, base_row: Row
) -> tuple[int, Learner]:
    """Load the last version saved before ``batch_id``, or else ``base_row``, so retries start from the same state."""
    saved_ids = [
        int(name.removeprefix("batch="))
        for name in list_complete_subfolders(spark, path, "batch=*")
    ]
    if earlier_ids := [saved_id for saved_id in saved_ids if saved_id < batch_id]:
        row = (
            spark.read.schema(LEARNER_SCHEMA)
            .parquet(f"{path}/batch={max(earlier_ids)}")
            .first()
        )
        return row.network_id, learner_from_row(row)
    return base_row.network_id, Learner.start(network_from_row(base_row))


def _train_version(
    windows: WindowSet, previous: TrainingRun, network_id: int
) -> DataFrame:
    """Train ``previous`` on ``windows`` and return a serialized network with the ``VERSION_METRIC_TYPES`` columns.

    An outlier late in an epoch can badly degrade the weights, and a new version is used immediately. To guard against
    this, a line search over ``STEP_FRACTIONS`` picks the fraction of the weight update with the lowest training error.
    """
    trained = previous
    for epoch in range(previous.settings.epochs):
        (trained,) = windows.train_epoch([trained], epoch)
    candidates = [
        trained._replace(
            learner=trained.learner.part_way_from(previous.learner, fraction)
        )
        for fraction in STEP_FRACTIONS
    ]
    rmse_before, *candidate_rmses = map(
        math.sqrt, windows.losses([previous, *candidates])
    )
    rmse_after, trained = min(zip(candidate_rmses, candidates), key=itemgetter(0))
    last_date, baseline = windows.rows.agg(
        F.max("datetime").cast("date"), scaled_rmse(prediction="previous")
    ).first()
    metrics = zip(
        VERSION_METRIC_TYPES.items(),
        (windows.size, str(last_date), baseline, rmse_before, rmse_after),
    )
    version_df = learner_to_df(windows.rows.sparkSession, trained.learner, network_id)
    return version_df.withColumns(
        {name: F.lit(value).cast(data_type) for (name, data_type), value in metrics}
    )


def retrain_network(
    bars_df: DataFrame,
    networks_df: DataFrame,
    target: str,
    settings: TrainingSettings = TrainingSettings(epochs=1),
    interval: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Incrementally train the latest network in ``networks_df``, saving a version per batch in ``<target>/networks``.

    Each batch trains on the output of ``get_changed_windows``. Each version records its RMSE on those windows before
    and after training, scaled by each instrument's range, along with the last-price baseline.
    """
    spark = bars_df.sparkSession
    path = f"{target}/networks"
    report = ReportTable(spark, f"{target}/report", buckets=buckets)
    base_row = get_latest_network_row(networks_df)

    def retrain_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        report.apply(batch_df, batch_id)
        windows_df = materialize(get_changed_windows(report, batch_id))
        if not windows_df.isEmpty():
            network_id, learner = _load_previous_version(
                spark, path, batch_id, base_row
            )
            version_df = _train_version(
                WindowSet.of(windows_df), TrainingRun(learner, settings), network_id + 1
            )
            write_with_success_marker(version_df, f"{path}/batch={batch_id}")

    make_folder(spark, path)
    return start_foreach_batch(
        select_bar_columns(bars_df), retrain_on_batch, target, interval
    )


def read_network_versions(spark: SparkSession, target: str) -> DataFrame:
    """Read all versions saved by ``retrain_network`` as serialized networks with ``VERSION_METRIC_TYPES`` columns."""
    metrics_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in VERSION_METRIC_TYPES.items()
    )
    return spark.read.schema(f"{LEARNER_SCHEMA}, {metrics_schema}, batch int").parquet(
        f"{target}/networks"
    )
