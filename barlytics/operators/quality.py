"""Data quality checks for the report: bar defects, excluded days and restatements caused by late-arriving bars."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.dates import TimeRange, time_to_interval, time_of_day
from barlytics.operators.bars import clean_prices, unusable_reason, usable_bars
from barlytics.operators.report import MORNING
from barlytics.operators.rollup import DAY_KEY, SUMMARY_MERGE_FUNCTIONS, summarize_bars
from barlytics.schema import BAR_COLUMNS, PRICE_COLUMNS

# Approximate maximum number of distinct bars per task when counting duplicates.
BARS_PER_TASK = 500_000

# Sample size per task for detecting hot keys: bars with enough duplicates to overload a task.
SAMPLE_PER_TASK = 100

# Quality profile metric name -> SQL predicate for the bars it counts.
BAR_DEFECT_CONDITIONS = {
    "n_unusable": "NOT usable",
    "n_missing_price": " OR ".join(f"{price} IS NULL" for price in PRICE_COLUMNS),
    "n_missing_volume": "tradedvolume IS NULL",
    "n_implausible": f"minprice > maxprice OR least({', '.join(PRICE_COLUMNS)}) <= 0 OR tradedvolume < 0",
    "n_other_day": "usable AND try_cast(bar_date AS date) != folder_date",
}


def _count_duplicates(bars: DataFrame, bars_per_task: int) -> DataFrame:
    """Return the distinct rows of ``bars`` with their exact occurrence count in ``copies``.

    Nearly all bars are distinct, so map-side aggregation would save nothing and hold a task's whole input in memory.
    Bars are hash-partitioned first, with the partition count scaled to the row count. Only hot keys are aggregated
    before the shuffle. They are detected by sampling, which affects where a bar is counted but never the result.
    """
    n_bars = bars.count()
    parallelism = bars.sparkSession.sparkContext.defaultParallelism
    hashed_df = bars.withColumn("hash", F.hash(*bars.columns))
    hot_keys = []
    if n_bars > bars_per_task:
        fraction = min(1.0, SAMPLE_PER_TASK / bars_per_task)
        sample_counts = hashed_df.sample(fraction, seed=0).groupBy("hash").count()
        hot_keys = [
            row.hash
            for row in sample_counts.filter(
                F.col("count") > fraction * bars_per_task / 2
            ).collect()
        ]

    def count_copies(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*hashed_df.columns)
            .agg(F.count("*").alias("copies"))
            .drop("hash")
        )

    is_hot = F.col("hash").isin(hot_keys)
    n_tasks = max(parallelism, math.ceil(n_bars / bars_per_task))
    return count_copies(hashed_df.filter(~is_hot).repartition(n_tasks, "hash")).union(
        count_copies(hashed_df.filter(is_hot))
    )


def profile_bar_quality(
    bars: DataFrame, bars_per_task: int = BARS_PER_TASK
) -> DataFrame:
    """Count incomplete, malformed, implausible, misfiled and duplicate bars per ``folder_date``.

    The counts are independent, so a bar can contribute to several. The shuffle key is the whole bar, which distributes
    even the largest folder evenly, with at most about ``bars_per_task`` distinct bars per task.
    """
    defect_aggs = [
        f"coalesce(sum(copies) FILTER (WHERE {cond}), 0) AS {name}"
        for name, cond in BAR_DEFECT_CONDITIONS.items()
    ]
    return (
        _count_duplicates(
            clean_prices(bars).select("folder_date", *BAR_COLUMNS), bars_per_task
        )
        .withColumn("usable", unusable_reason().isNull())
        .groupBy("folder_date")
        .agg(
            *map(
                F.expr,
                ["sum(copies) AS n_bars", *defect_aggs, "sum(copies - 1) AS n_repeats"],
            )
        )
    )


def compute_delivery_completeness(bars: DataFrame) -> DataFrame:
    """Count usable bars per trading day and delivery delay in days.

    ``share_delivered`` is the cumulative fraction of the day's bars available by the end of day ``days_late``. It
    indicates how far back reports need to be reprocessed.
    """
    day_window = Window.partitionBy("bar_date")
    cumulative_fraction = F.sum("n_bars").over(day_window.orderBy("days_late")) / F.sum(
        "n_bars"
    ).over(day_window)
    return (
        usable_bars(bars)
        .groupBy(
            "bar_date",
            F.datediff(F.col("delivered_at").cast("date"), "bar_date").alias(
                "days_late"
            ),
        )
        .agg(F.count("*").alias("n_bars"))
        .withColumn("share_delivered", cumulative_fraction)
    )


def _exclusion_reason(summary: Column, first_bar_range: TimeRange) -> Column:
    """Return the reason a merged daily summary is excluded from the report, or null if it is included."""
    first_ts = summary["datetime"]
    is_incomplete = (
        summary["opening"].isNull()
        | summary["closing"].isNull()
        | summary["minimum_price_eur"].isNull()
        | summary["maximum_price_eur"].isNull()
    )
    reason = F.when(
        time_of_day(first_ts) < time_to_interval(first_bar_range.start), "too_early"
    ).otherwise("too_late")
    return F.when(~first_bar_range.contains(first_ts), reason).when(
        is_incomplete, "incomplete"
    )


def find_report_exclusions(
    bars: DataFrame, first_bar_range: TimeRange = MORNING
) -> DataFrame:
    """Return traded instrument-days excluded from the report as ``too_early``, ``too_late`` or ``incomplete``."""
    return (
        summarize_bars(bars)
        .withColumn(
            "reason",
            _exclusion_reason(F.struct(*SUMMARY_MERGE_FUNCTIONS), first_bar_range),
        )
        .filter("reason IS NOT NULL")
        .selectExpr(
            "isin",
            "datetime",
            "n_bars",
            "traded_volume AS daily_traded_volume",
            "reason",
        )
    )


def _merge_summaries_where(condition: str) -> Column:
    """Return an aggregate expression that merges the summaries matching ``condition`` into one struct."""
    aggs = (
        f"{agg_fn}({name}) FILTER (WHERE {condition}) AS {name}"
        for name, agg_fn in SUMMARY_MERGE_FUNCTIONS.items()
    )
    return F.expr(f"struct({', '.join(aggs)})")


def _report_metrics(summary_col: str, first_bar_range: TimeRange) -> Column:
    """Return a struct of the metrics that determine a summary's report row, or null if the day is excluded."""
    metrics = F.expr(f"""struct(
        {summary_col}.datetime, {summary_col}.opening.price AS open, {summary_col}.closing.price AS close,
        {summary_col}.minimum_price_eur, {summary_col}.maximum_price_eur, {summary_col}.traded_volume,
        {summary_col}.startprice_eur, {summary_col}.endprice_eur)""")
    return F.when(
        _exclusion_reason(F.col(summary_col), first_bar_range).isNull(), metrics
    )


def find_report_restatements(
    bars: DataFrame, first_bar_range: TimeRange = MORNING
) -> DataFrame:
    """Return the report rows ``added``, ``removed`` or ``changed`` by bars delivered after their trading day.

    The old and new reports are computed in the same scan and aggregation, which avoids a join.
    """
    return (
        summarize_bars(bars, [F.col("delivered_at").cast("date").alias("delivered_on")])
        .groupBy(*DAY_KEY)
        .agg(
            _merge_summaries_where("delivered_on <= bar_date").alias("old"),
            _merge_summaries_where("true").alias("new"),
        )
        .withColumns(
            {
                version: _report_metrics(version, first_bar_range)
                for version in ("old", "new")
            }
        )
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            *DAY_KEY,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            "old.close AS old_closing_price_eur",
            "new.close AS new_closing_price_eur",
            "old.traded_volume AS old_volume",
            "new.traded_volume AS new_volume",
        )
    )
