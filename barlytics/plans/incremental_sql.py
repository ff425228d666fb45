"""DuckDB reference queries for ``incremental``, over a ``bars`` view."""

from barlytics.plans.reports_sql import DAILY_REPORT_SQL, report_sql, usable_bars_sql

REPORT_UPSERT_LATE_BARS_SQL = f"""
    SELECT report.*, last_load
    FROM ({DAILY_REPORT_SQL}) AS report
    JOIN (
        SELECT isin, min(datetime) AS datetime,
            max(CASE WHEN delivered_at < TIMESTAMP '2022-12-15 12:00:00' THEN 1
                WHEN delivered_at < TIMESTAMP '2022-12-31 12:00:00' THEN 2 ELSE 3 END) AS last_load
        FROM ({usable_bars_sql()})
        GROUP BY isin, bar_date) USING (isin, datetime)"""

MERGE_REDELIVERED_BARS_SQL = f"""
    SELECT isin, datetime, startprice, endprice, minprice, maxprice, tradedvolume, delivered_at
    FROM ({usable_bars_sql()})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY isin, datetime
        ORDER BY delivered_at DESC, tradedvolume DESC NULLS LAST, startprice DESC NULLS LAST,
            endprice DESC NULLS LAST, minprice DESC NULLS LAST, maxprice DESC NULLS LAST)"""

REPORT_BACKFILL_RESUME_SQL = f"""
    SELECT *, if(folder_date < DATE '2022-12-12', 1, 2) AS run_no FROM ({report_sql(by="folder_date,")})"""
