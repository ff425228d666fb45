"""DuckDB reference queries for the exact results of ``quality``, over a ``bars`` view."""

from barlytics.plans.reports_sql import (
    DAILY_REPORT_SQL,
    clean_bars_sql,
    report_sql,
    rollup_sql,
    usable_bars_sql,
)

BAR_QUALITY_PROFILE_SQL = f"""
    WITH all_bars AS (
        SELECT folder_date, count(*) AS n_bars,
            count(*) FILTER (startprice + endprice + minprice + maxprice IS NULL) AS n_missing_price,
            count(*) - count(tradedvolume) AS n_missing_volume,
            count(*) FILTER (minprice > maxprice OR tradedvolume < 0
                OR startprice <= 0 OR endprice <= 0 OR minprice <= 0 OR maxprice <= 0) AS n_implausible,
            count(*) - count(DISTINCT (isin, mnemonic, bar_date, bar_time,
                startprice, endprice, minprice, maxprice, tradedvolume)) AS n_repeats
        FROM ({clean_bars_sql()})
        GROUP BY folder_date),
    usable AS (
        SELECT folder_date, count(*) AS n_usable, count(*) FILTER (datetime::DATE != folder_date) AS n_other_day
        FROM ({usable_bars_sql()})
        GROUP BY folder_date)
    SELECT folder_date, n_bars, n_bars - coalesce(n_usable, 0) AS n_unusable, n_missing_price, n_missing_volume,
        n_implausible, coalesce(n_other_day, 0) AS n_other_day, n_repeats
    FROM all_bars LEFT JOIN usable USING (folder_date)"""

DELIVERY_COMPLETENESS_SQL = f"""
    SELECT day AS bar_date, days_late, count(*) AS n_bars, max(share) AS share_delivered
    FROM (
        SELECT datetime::DATE AS day, (delivered_at::DATE - datetime::DATE)::INTEGER AS days_late,
            cume_dist() OVER (PARTITION BY bar_date ORDER BY delivered_at::DATE) AS share
        FROM ({usable_bars_sql()}))
    GROUP BY day, days_late"""

REPORT_EXCLUSIONS_SQL = f"""
    SELECT isin, datetime, n_bars, daily_traded_volume,
        CASE WHEN datetime::TIME < TIME '08:00:00' THEN 'too_early'
            WHEN datetime::TIME > TIME '12:00:00' THEN 'too_late' ELSE 'incomplete' END AS reason
    FROM ({rollup_sql()}) ANTI JOIN ({DAILY_REPORT_SQL}) USING (isin, datetime)"""

REPORT_RESTATEMENTS_SQL = f"""
    SELECT coalesce(o.isin, n.isin) AS isin, coalesce(o.datetime, n.datetime)::DATE AS bar_date,
        CASE WHEN o.isin IS NULL THEN 'added' WHEN n.isin IS NULL THEN 'removed' ELSE 'changed' END AS change,
        o.closing_price_eur AS old_closing_price_eur, n.closing_price_eur AS new_closing_price_eur,
        o.daily_traded_volume AS old_volume, n.daily_traded_volume AS new_volume
    FROM ({report_sql("(FROM bars WHERE delivered_at::DATE <= try_cast(bar_date AS DATE))")}) AS o
    FULL JOIN ({DAILY_REPORT_SQL}) AS n ON o.isin = n.isin AND o.datetime::DATE = n.datetime::DATE
    WHERE o IS DISTINCT FROM n"""
