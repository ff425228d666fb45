"""DuckDB reference queries for ``publishing``, over the ``bars``, ``bar_files`` and ``run_requests`` views."""

from barlytics.plans.files_sql import DAY_BARS_SQL, LOOKBACK_BARS_SQL
from barlytics.plans.reports_sql import DAILY_REPORT_SQL, parse_date_sql, report_sql
from barlytics.schema import REPORT_COLUMNS

POSITION_SQL = "row_number() OVER (ORDER BY isin, datetime) - 1 AS pos"

REPORT_ETL_SQL = f"SELECT {POSITION_SQL}, * EXCLUDE (datetime) FROM ({report_sql(f'({DAY_BARS_SQL})')})"

REPORT_ETL_LOOKBACK_SQL = report_sql(f"({LOOKBACK_BARS_SQL})")

EXPORT_REPORT_CSV_SQL = f"SELECT {POSITION_SQL}, * FROM ({DAILY_REPORT_SQL})"

READ_REPORT_RANGE_SQL = f"""
    SELECT isin, datetime, endprice_eur
    FROM ({DAILY_REPORT_SQL})
    WHERE datetime BETWEEN TIMESTAMP '2022-12-31 08:00:00' AND TIMESTAMP '2022-12-31 12:00:00'"""

_BARS_BY_RUN_SQL = f"""(
    WITH runs AS (
        SELECT *, 'daily_report_' || strftime(started_at, '%Y%m%d_%H%M%S') || '.parquet' AS report_name,
            {parse_date_sql("arg_date")} AS day
        FROM run_requests
        WHERE day IS NOT NULL AND scan_mode IN ('day', 'since') AND isfinite(eur_to_mxn) AND eur_to_mxn > 0
        QUALIFY run_id = min(run_id) OVER (PARTITION BY report_name))
    SELECT report_name, eur_to_mxn, bars.*
    FROM runs JOIN bars
        ON delivered_at <= started_at AND if(scan_mode = 'day', folder_date = day, folder_date >= day - 1))"""

PUBLISH_VERSIONED_SQL = f"""
    SELECT * EXCLUDE (eur_to_mxn) FROM ({report_sql(_BARS_BY_RUN_SQL, "report_name, eur_to_mxn,", "eur_to_mxn")})"""

LATEST_PUBLISHED_REPORT_SQL = f"""
    SELECT * EXCLUDE (report_name), report_name, count(*) OVER same_day AS n_versions
    FROM ({PUBLISH_VERSIONED_SQL})
    WINDOW same_day AS (PARTITION BY isin, datetime::DATE)
    QUALIFY report_name = max(report_name) OVER same_day"""

EXPORT_NAMED_VERSION_SQL = f"""
    WITH published AS ({PUBLISH_VERSIONED_SQL})
    SELECT report_name, {POSITION_SQL}, * EXCLUDE (report_name)
    FROM published
    WHERE report_name = (SELECT report_name FROM published GROUP BY 1 ORDER BY count(*) DESC, 1 DESC LIMIT 1)"""

REPORT_REVISION_HISTORY_SQL = f"""
    WITH changes AS (
        SELECT *, strptime(report_name, 'daily_report_%Y%m%d_%H%M%S.parquet') AS valid_from
        FROM ({PUBLISH_VERSIONED_SQL})
        WINDOW same_day AS (PARTITION BY isin, datetime::DATE ORDER BY report_name)
        QUALIFY {" OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER same_day" for name in REPORT_COLUMNS)})
    SELECT datetime::DATE AS bar_date, (row_number() OVER same_day)::INT AS revision, {", ".join(REPORT_COLUMNS)},
        report_name, valid_from, lead(valid_from) OVER same_day AS valid_to
    FROM changes
    WINDOW same_day AS (PARTITION BY isin, datetime::DATE ORDER BY valid_from)"""
