"""DuckDB SQL equivalents of the ``reports`` plans, defined over the ``bars`` view."""

from barlytics.schema import PRICE_COLUMNS

TIME_OF_DAY_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?"


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` strictly as a yyyy-MM-dd date, yielding null if it is invalid."""
    return f"""(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'
        THEN try_cast({expr} AS DATE) END)"""


def clean_bars_sql(bars: str = "bars") -> str:
    """Return SQL that replaces NaN prices with null in the ``bars`` relation."""
    price_exprs = ", ".join(
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}"
        for name in PRICE_COLUMNS
    )
    return f"SELECT * REPLACE ({price_exprs}) FROM {bars}"


def usable_bars_sql(bars: str = "bars") -> str:
    """Return SQL that filters the ``bars`` relation to usable bars and adds a ``datetime`` column."""
    return f"""
    SELECT *, try_cast(bar_date || ' ' || rpad(bar_time, 8, ':00') AS TIMESTAMP) AS datetime
    FROM ({clean_bars_sql(bars)})
    WHERE isin IS NOT NULL AND {parse_date_sql("bar_date")} IS NOT NULL
        AND regexp_full_match(bar_time, '{TIME_OF_DAY_PATTERN}')"""


OHLC_AGGREGATES_SQL = """
    first(startprice ORDER BY datetime, startprice) FILTER (startprice IS NOT NULL) AS opening_price_eur,
    last(endprice ORDER BY datetime, endprice) FILTER (endprice IS NOT NULL) AS closing_price_eur,
    min(minprice) AS minimum_price_eur,
    max(maxprice) AS maximum_price_eur"""


def rollup_sql(bars: str = "bars", by: str = "") -> str:
    """Return SQL that aggregates per instrument and day. ``by`` lists extra grouping keys, each followed by a comma."""
    return f"""
    SELECT {by} isin, min(datetime) AS datetime, {OHLC_AGGREGATES_SQL},
        coalesce(sum(tradedvolume), 0)::BIGINT AS daily_traded_volume,
        min(startprice) AS startprice_eur, min(endprice) AS endprice_eur, count(*) AS n_bars
    FROM ({usable_bars_sql(bars)})
    GROUP BY {by} isin, bar_date"""


def report_sql(bars: str = "bars", by: str = "", rate: str = "19.20::DOUBLE") -> str:
    """Return SQL for the daily report over the ``bars`` relation."""
    return f"""
    SELECT {by} datetime, isin, opening_price_eur, closing_price_eur, minimum_price_eur, maximum_price_eur,
        daily_traded_volume, startprice_eur, endprice_eur,
        abs(startprice_eur - endprice_eur) / sqrt(2) AS desviacion_estandar, endprice_eur * {rate} AS endprice_mxn
    FROM ({rollup_sql(bars, by)})
    WHERE datetime::TIME BETWEEN TIME '08:00:00' AND TIME '12:00:00'
        AND startprice_eur IS NOT NULL AND endprice_eur IS NOT NULL
        AND minimum_price_eur IS NOT NULL AND maximum_price_eur IS NOT NULL"""


def interval_rollup_sql(minutes: int, start_column: str) -> str:
    """Return SQL that aggregates per instrument and tumbling window of length ``minutes``."""
    return f"""
    SELECT isin, time_bucket(INTERVAL {minutes} MINUTE, datetime) AS {start_column}, {OHLC_AGGREGATES_SQL},
        coalesce(sum(tradedvolume), 0)::BIGINT AS traded_volume, count(*) AS n_bars
    FROM ({usable_bars_sql()})
    GROUP BY 1, 2"""


DAILY_REPORT_SQL = report_sql()

DAILY_ROLLUP_SQL = f"SELECT * EXCLUDE (n_bars) FROM ({rollup_sql()})"

MORNING_REPORT_SQL = report_sql(
    "(FROM bars WHERE rpad(bar_time, 8, ':00') BETWEEN '08:00:00' AND '12:00:00')"
)

HOURLY_ROLLUP_SQL = interval_rollup_sql(60, "hour_start")

WEEKLY_ROLLUP_SQL = f"""
    SELECT isin, date_trunc('week', datetime)::DATE AS week_start,
        arg_min(opening_price_eur, datetime) AS opening_price_eur,
        arg_max(closing_price_eur, datetime) AS closing_price_eur,
        min(minimum_price_eur) AS minimum_price_eur, max(maximum_price_eur) AS maximum_price_eur,
        sum(daily_traded_volume)::BIGINT AS traded_volume, count(*) AS n_days,
        arg_max(closing_price_eur, datetime) * 19.20::DOUBLE AS closing_price_mxn
    FROM ({DAILY_REPORT_SQL})
    GROUP BY 1, 2"""

REPORT_CLOSE_CHANGE_SQL = f"""
    SELECT isin, datetime, closing_price_eur,
        lag(datetime::DATE) OVER history AS previous_date,
        lag(closing_price_eur) OVER history AS previous_closing_price_eur,
        (closing_price_eur - previous_closing_price_eur) / nullif(previous_closing_price_eur, 0) * 100 AS change_percent
    FROM ({DAILY_REPORT_SQL})
    WINDOW history AS (PARTITION BY isin ORDER BY datetime)"""

BARS_WITH_OPEN_CLOSE_SQL = f"""
    SELECT isin, datetime, startprice, endprice,
        first_value(startprice) OVER (
            PARTITION BY isin, bar_date ORDER BY startprice IS NULL, datetime, startprice) AS opening_price,
        first_value(endprice) OVER (
            PARTITION BY isin, bar_date ORDER BY endprice IS NULL, datetime DESC, endprice DESC) AS closing_price
    FROM ({usable_bars_sql()})"""

BETWEEN_TIME_SQL = f"""
    WITH usable AS (
        SELECT datetime, isin, startprice, endprice, minprice, maxprice, tradedvolume FROM ({usable_bars_sql()}))
    SELECT 'morning' AS time_range, * FROM usable WHERE datetime::TIME BETWEEN TIME '08:00:00' AND TIME '12:00:00'
    UNION ALL
    SELECT 'overnight', * FROM usable WHERE datetime::TIME >= TIME '17:00:00' OR datetime::TIME <= TIME '07:59:59'"""

BAR_DISPERSION_MXN_SQL = f"""
    SELECT isin, bar_date, bar_time,
        list_stddev_samp([startprice, endprice]) AS desviacion_estandar,
        list_stddev_samp([startprice, endprice, minprice, maxprice]) AS price_stddev,
        endprice * 19.20::DOUBLE AS endprice_mxn
    FROM ({clean_bars_sql()})"""
