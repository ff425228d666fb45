"""A ledger of end-of-day forecasts for the next session, reconciled with actual prices.

Each forecast uses a point-in-time snapshot: the daily report over the bars both dated and delivered by its issue date.
This prevents look-ahead bias. Bars are aggregated once, by the date they became available. Cumulative aggregates then
give every version of every report row, and therefore every snapshot, without rebuilding the report for each date.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlytics.functions.dates import date_in
from barlytics.models.forecasts import predict_lstm
from barlytics.models.lstm import Network
from barlytics.operators.report import is_reported
from barlytics.operators.rollup import DAY_KEY, SUMMARY_MERGE_FUNCTIONS, summarize_bars
from barlytics.operators.scaling import nonzero_span
from barlytics.operators.windows import PRICE_COLUMN, WINDOW_LENGTH, get_window_scaler
from barlytics.parallelism import repartition_for_compute
from barlytics.sources.folders import make_folder, list_subfolders
from barlytics.sources.partitions import overwrite_partitions
from barlytics.workspace import materialize

FORECAST_COLUMNS = ("isin", "issue_date", "n_days", "last_price", "prediction")
OUTCOME_COLUMNS = ("target_date", "actual")
LEDGER_SCHEMA = """isin string, issue_date date, n_days bigint, last_price double, prediction double,
    target_date date, actual double"""


def _build_price_history(bars: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Return every ``price`` version of each report row, valid from ``known_from`` until ``known_until``."""
    known_from = F.greatest(
        F.col("bar_date").try_cast("date"), F.col("delivered_at").cast("date")
    )
    available_bars = bars if as_of is None else bars.filter(known_from <= as_of)
    window = Window.partitionBy(*DAY_KEY).orderBy("known_from")
    running_aggs = {
        name: F.expr(f"{agg_fn}({name})").over(window)
        for name, agg_fn in SUMMARY_MERGE_FUNCTIONS.items()
    }
    return (
        summarize_bars(available_bars, [known_from.alias("known_from")])
        .withColumns(running_aggs | {"known_until": F.lead("known_from").over(window)})
        .filter(is_reported())
        .select(
            *DAY_KEY, "known_from", "known_until", F.col(PRICE_COLUMN).alias("price")
        )
    )


def _generate_forecasts(
    versions: DataFrame, network: Network, issued: list[dt.date]
) -> DataFrame:
    """Generate forecasts for dates not in ``issued``. Versions per instrument are bounded by days, not bar count."""
    version = F.struct("bar_date", "known_from", "known_until", "price")
    as_of_filter = "version -> version.known_from <= issue_date AND (version.known_until <= issue_date) IS NOT TRUE"
    snapshots_df = (
        repartition_for_compute(versions, "isin")
        .groupBy("isin")
        .agg(F.sort_array(F.collect_list(version)).alias("versions"))
        .selectExpr(
            "*",
            "explode(filter(versions, day -> day.known_from = day.bar_date).bar_date) AS issue_date",
        )
        .filter(~date_in("issue_date", issued))
        .selectExpr(
            "isin", "issue_date", f"filter(versions, {as_of_filter}).price AS prices"
        )
        .withColumns(
            {
                "n_days": F.size("prices").cast("bigint"),
                "last_price": F.element_at("prices", -1),
            }
        )
        .filter(F.col("n_days") >= WINDOW_LENGTH)
        .withColumn("low", F.array_min("prices"))
        .withColumn("span", nonzero_span(F.col("low"), F.array_max("prices")))
        .withColumn(
            "history",
            F.transform(
                F.slice("prices", -WINDOW_LENGTH, WINDOW_LENGTH),
                get_window_scaler().scale,
            ),
        )
    )
    return predict_lstm(snapshots_df, network).select(*FORECAST_COLUMNS)


def _with_outcome(forecasts: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``outcome``: the date and price of the instrument's first current row after the ``issue_date``."""
    outcomes_df = versions.filter("known_until IS NULL").selectExpr(
        "isin",
        "bar_date - 1 AS issue_date",
        "struct(bar_date AS target_date, price AS actual) AS outcome",
    )
    forward_window = Window.partitionBy("isin").orderBy(F.desc("issue_date"))
    combined_df = forecasts.unionByName(outcomes_df, allowMissingColumns=True)
    return combined_df.withColumn(
        "outcome", F.min("outcome").over(forward_window)
    ).filter("n_days IS NOT NULL")


def update_ledger(
    bars: DataFrame, network: Network, path: str, as_of: dt.date | None = None
) -> None:
    """Update the ledger at ``path`` through the end of ``as_of``, using all bars by default.

    An instrument gets a forecast when a date's snapshot has at least seven of its rows, including one for that date.
    A date's forecasts are immutable once issued, while outcomes are filled in, revised or cleared as bars arrive.
    The table is partitioned by ``issue_date``, and only changed partitions are written.
    """
    spark = bars.sparkSession
    make_folder(spark, path)
    issued = [
        dt.date.fromisoformat(name.partition("=")[2])
        for name in list_subfolders(spark, path, "issue_date=*")
    ]
    versions = materialize(_build_price_history(bars, as_of))
    existing_df = read_ledger(spark, path).select(
        *FORECAST_COLUMNS, F.struct(*OUTCOME_COLUMNS).alias("stored")
    )
    forecasts = existing_df.unionByName(
        _generate_forecasts(versions, network, issued), allowMissingColumns=True
    )
    ledger_df = materialize(
        _with_outcome(forecasts, versions).select(
            *FORECAST_COLUMNS, "outcome.*", "stored"
        )
    )
    changed_df = ledger_df.filter(
        ~F.struct(*OUTCOME_COLUMNS).eqNullSafe(F.col("stored"))
    )
    if changed_dates := [
        date for (date,) in changed_df.select("issue_date").distinct().collect()
    ]:
        overwrite_partitions(
            ledger_df.filter(date_in("issue_date", changed_dates)).drop("stored"),
            path,
            "issue_date",
        )


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the forecasts written by ``update_ledger``, with their outcomes where available."""
    return (
        spark.read.schema(LEDGER_SCHEMA)
        .parquet(path)
        .select(*FORECAST_COLUMNS, *OUTCOME_COLUMNS)
    )
