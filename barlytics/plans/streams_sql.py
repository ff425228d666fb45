"""DuckDB SQL for the final output of the ``streams`` plans, defined over the ``bars`` and ``bar_files`` views."""

from barlytics.plans.files_sql import BAR_COLUMN_LIST, DATED_BARS_SQL
from barlytics.plans.reports_sql import DAILY_REPORT_SQL, interval_rollup_sql

STREAM_BAR_FILES_SQL = (
    f"SELECT object_key, folder_date, {BAR_COLUMN_LIST} {DATED_BARS_SQL}"
)

STREAM_DAILY_REPORT_SQL = DAILY_REPORT_SQL

STREAM_QUARTER_HOUR_BARS_SQL = interval_rollup_sql(15, "window_start")
