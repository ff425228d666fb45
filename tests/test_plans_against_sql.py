"""Check that each plan with a SQL equivalent returns the same rows as its DuckDB reference query."""

import pytest

from barlytics.plans import (
    features,
    features_sql,
    files,
    files_sql,
    forecasting,
    forecasting_sql,
    incremental,
    incremental_sql,
    publishing,
    publishing_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

SQL_BY_PLAN = {
    reports.daily_report: reports_sql.DAILY_REPORT_SQL,
    reports.daily_rollup: reports_sql.DAILY_ROLLUP_SQL,
    reports.morning_report: reports_sql.MORNING_REPORT_SQL,
    reports.hourly_rollup: reports_sql.HOURLY_ROLLUP_SQL,
    reports.weekly_rollup: reports_sql.WEEKLY_ROLLUP_SQL,
    reports.report_close_change: reports_sql.REPORT_CLOSE_CHANGE_SQL,
    reports.bars_with_open_close: reports_sql.BARS_WITH_OPEN_CLOSE_SQL,
    reports.between_time: reports_sql.BETWEEN_TIME_SQL,
    reports.bar_dispersion_mxn: reports_sql.BAR_DISPERSION_MXN_SQL,
    quality.bar_quality_profile: quality_sql.BAR_QUALITY_PROFILE_SQL,
    quality.delivery_completeness: quality_sql.DELIVERY_COMPLETENESS_SQL,
    quality.report_exclusions: quality_sql.REPORT_EXCLUSIONS_SQL,
    quality.report_restatements: quality_sql.REPORT_RESTATEMENTS_SQL,
    files.scan_bar_files: files_sql.SCAN_BAR_FILES_SQL,
    files.read_bars_csv: files_sql.READ_BARS_CSV_SQL,
    files.lookback_extract: files_sql.LOOKBACK_EXTRACT_SQL,
    files.audit_bar_files: files_sql.AUDIT_BAR_FILES_SQL,
    files.quarantine_bar_lines: files_sql.QUARANTINE_BAR_LINES_SQL,
    files.archive_bar_files: files_sql.ARCHIVE_BAR_FILES_SQL,
    publishing.report_etl: publishing_sql.REPORT_ETL_SQL,
    publishing.report_etl_lookback: publishing_sql.REPORT_ETL_LOOKBACK_SQL,
    publishing.export_report_csv: publishing_sql.EXPORT_REPORT_CSV_SQL,
    publishing.read_report_range: publishing_sql.READ_REPORT_RANGE_SQL,
    publishing.publish_versioned: publishing_sql.PUBLISH_VERSIONED_SQL,
    publishing.latest_published_report: publishing_sql.LATEST_PUBLISHED_REPORT_SQL,
    publishing.export_named_version: publishing_sql.EXPORT_NAMED_VERSION_SQL,
    publishing.report_revision_history: publishing_sql.REPORT_REVISION_HISTORY_SQL,
    incremental.report_upsert_late_bars: incremental_sql.REPORT_UPSERT_LATE_BARS_SQL,
    incremental.merge_redelivered_bars: incremental_sql.MERGE_REDELIVERED_BARS_SQL,
    incremental.report_backfill_resume: incremental_sql.REPORT_BACKFILL_RESUME_SQL,
    features.ordered_split: features_sql.ORDERED_SPLIT_SQL,
    features.minmax_scale: features_sql.MINMAX_SCALE_SQL,
    features.training_windows: features_sql.TRAINING_WINDOWS_SQL,
    features.holdout_windows: features_sql.HOLDOUT_WINDOWS_SQL,
    features.instrument_windows: features_sql.INSTRUMENT_WINDOWS_SQL,
    features.polynomial_features: features_sql.POLYNOMIAL_FEATURES_SQL,
    features.feature_label_grid: features_sql.FEATURE_LABEL_GRID_SQL,
    forecasting.forecast_baseline_rmse: forecasting_sql.FORECAST_BASELINE_RMSE_SQL,
    streams.stream_bar_files: streams_sql.STREAM_BAR_FILES_SQL,
    streams.stream_daily_report: streams_sql.STREAM_DAILY_REPORT_SQL,
    streams.stream_quarter_hour_bars: streams_sql.STREAM_QUARTER_HOUR_BARS_SQL,
}


@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan_matches_reference_sql(spark, tables, plan):
    assert_matches_sql(plan(spark, tables), tables, SQL_BY_PLAN[plan])
