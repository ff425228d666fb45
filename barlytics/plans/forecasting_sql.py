"""DuckDB reference query for ``forecasting.forecast_baseline_rmse``, over a ``bars`` view."""

from barlytics.plans.features_sql import series_sql
from barlytics.plans.reports_sql import parse_date_sql, report_sql

FORECAST_BASELINE_RMSE_SQL = f"""
    SELECT isin, count(*) AS n_test, sqrt(avg(pow(previous - actual, 2))) AS rmse
    FROM ({series_sql("PARTITION BY isin")})
    WHERE n >= 9 AND split = 'test'
    GROUP BY isin"""

_BARS_BY_EVENING_SQL = f"""(
    SELECT issue_date, bars.*
    FROM (SELECT DISTINCT {parse_date_sql("bar_date")} AS issue_date FROM bars)
    JOIN bars ON {parse_date_sql("bar_date")} <= issue_date AND delivered_at::DATE <= issue_date)"""

# Forecast ledger rows with their input prices. The predictions themselves cannot be computed in SQL.
LEDGER_INPUTS_SQL = f"""
    SELECT views.isin, issue_date, prices, datetime::DATE AS target_date, endprice_eur AS actual
    FROM (
        SELECT isin, issue_date, list(endprice_eur ORDER BY datetime) AS prices
        FROM ({report_sql(_BARS_BY_EVENING_SQL, "issue_date,")})
        GROUP BY 1, 2
        HAVING count(*) >= 7 AND max(datetime)::DATE = issue_date) AS views
    ASOF LEFT JOIN ({report_sql()}) AS report ON views.isin = report.isin AND issue_date < datetime::DATE"""
