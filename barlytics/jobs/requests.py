"""On-demand report runs, each with its own date, scan mode, exchange rate and start time.

A request has a ``run_id``, ``started_at``, ``arg_date``, ``scan_mode`` and ``eur_to_mxn``. It covers the bars that were
delivered by ``started_at`` to the ``arg_date`` folder (mode ``day``) or to any folder from the previous day onward
(mode ``since``).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.dates import date_in, parse_date
from barlytics.operators.bars import select_bar_columns
from barlytics.operators.report import finalize_report
from barlytics.operators.rollup import build_daily_rollup
from barlytics.parallelism import broadcast_if_small
from barlytics.sources.bar_store import LOOKBACK
from barlytics.sources.folders import exists
from barlytics.sources.report_store import ReportStore, version_name_column
from barlytics.workspace import materialize


def validate_requests(
    requests: DataFrame, published_names: Sequence[str] = ()
) -> DataFrame:
    """Add ``report_name`` and ``refusal`` (the rejection reason, or null if accepted) to each request.

    Among valid requests with the same name, only the lowest ``run_id`` is accepted. All are rejected if the name is in
    ``published_names``.
    """
    input_error = (
        F.when(parse_date(F.col("arg_date")).isNull(), "bad_date")
        .when(F.expr("(scan_mode IN ('day', 'since')) IS NOT TRUE"), "bad_mode")
        .when(
            F.expr("(eur_to_mxn > 0 AND eur_to_mxn < double('infinity')) IS NOT TRUE"),
            "bad_rate",
        )
    )
    named_df = requests.withColumns(
        {
            "report_name": version_name_column(F.col("started_at")),
            "refusal": input_error,
        }
    )
    first_runs_df = (
        named_df.filter("refusal IS NULL")
        .groupBy("report_name")
        .agg(F.min("run_id").alias("owner"))
    )
    name_conflict = F.when(F.expr("run_id != owner"), "duplicate_name").when(
        F.col("report_name").isin(list(published_names)), "already_published"
    )
    validated_df = named_df.join(first_runs_df, "report_name", "left")
    return validated_df.select(
        *requests.columns,
        "report_name",
        F.coalesce("refusal", name_conflict).alias("refusal"),
    )


def build_requested_reports(bars: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Build the reports for all accepted requests in one pass over the bars, tagging each row with ``report_name``.

    Each run is exploded into the folder dates it reads, at most one per calendar day, to allow an equi-join.
    """
    scope_filter = f"if(scan_mode = 'day', folder = date(arg_date), folder >= date(arg_date) - {LOOKBACK.days})"
    run_folders_df = materialize(
        runs_df.withColumn(
            "folders", bars.agg(F.collect_set("folder_date")).scalar()
        ).selectExpr(
            "run_id",
            "started_at",
            f"explode(filter(folders, folder -> {scope_filter})) AS folder_date",
        )
    )
    run_folder_count, folder_dates = run_folders_df.agg(
        F.count("*"), F.collect_set("folder_date")
    ).first()
    available_bars = (
        select_bar_columns(bars, "folder_date", "delivered_at")
        .filter(date_in("folder_date", folder_dates))
        .join(broadcast_if_small(run_folders_df, run_folder_count), "folder_date")
        .filter("delivered_at <= started_at")
    )
    settings_df = broadcast_if_small(
        runs_df.select("run_id", "report_name", "eur_to_mxn"), runs_df.count()
    )
    rollups_df = build_daily_rollup(available_bars, by=["run_id"]).join(
        settings_df, "run_id"
    )
    return finalize_report(rollups_df, F.col("eur_to_mxn"), keep=["report_name"])


def _log_validation_results(validated_df: DataFrame, target: str) -> None:
    """Append each request to the accepted or refused log, skipping any ``run_id`` already in either log."""
    spark = validated_df.sparkSession
    logs = {
        f"{target}/accepted_requests": "refusal IS NULL",
        f"{target}/refused_requests": "refusal IS NOT NULL",
    }
    if existing_paths := [path for path in logs if exists(spark, path)]:
        logged_df = spark.read.schema(validated_df.select("run_id").schema).parquet(
            *existing_paths
        )
        validated_df = materialize(validated_df.join(logged_df, "run_id", "left_anti"))
    for path, condition in logs.items():
        if path not in existing_paths or not validated_df.filter(condition).isEmpty():
            validated_df.filter(condition).write.parquet(path, mode="append")


def publish_requests(bars: DataFrame, requests: DataFrame, target: str) -> list[str]:
    """Process the requests and return the published report names. Empty reports are not published.

    Each ``run_id`` is logged once, in ``<target>/accepted_requests`` or ``<target>/refused_requests``. The operation is
    idempotent: a retry completes an interrupted call and is a no-op after a successful one.
    """
    store = ReportStore(bars.sparkSession, target)
    validated_df = materialize(validate_requests(requests, store.versions()))
    _log_validation_results(validated_df, target)
    return store.publish_all(
        build_requested_reports(bars, validated_df.filter("refusal IS NULL"))
    )
