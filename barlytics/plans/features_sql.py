"""DuckDB reference queries for the exact results of ``features``, over a ``bars`` view."""

from barlytics.plans.reports_sql import DAILY_REPORT_SQL

_HISTORY_COLUMNS_SQL = ", ".join(f"x{index}" for index in range(1, 8))


def series_sql(partition_clause: str = "") -> str:
    """Return SQL that indexes, splits and scales the report rows in each partition and adds seven lag features."""
    lags = ", ".join(
        f"lag(label, {8 - index}) OVER series AS x{index}" for index in range(1, 8)
    )
    return f"""
    SELECT *, {lags}, lag(endprice_eur) OVER series AS previous
    FROM (
        SELECT isin, datetime, endprice_eur, endprice_eur AS actual,
            row_number() OVER ({partition_clause} ORDER BY isin, datetime) - 1 AS pos,
            count(*) OVER whole AS n,
            min(endprice_eur) OVER whole AS low,
            coalesce(nullif(max(endprice_eur) OVER whole - low, 0), 1) AS span,
            (endprice_eur - low) / span AS label,
            if(pos < ceil(0.8 * n), 'train', 'test') AS split
        FROM ({DAILY_REPORT_SQL})
        WINDOW whole AS ({partition_clause}))
    WINDOW series AS ({partition_clause} ORDER BY pos)"""


ORDERED_SPLIT_SQL = (
    f"SELECT pos, isin, datetime, endprice_eur, split FROM ({series_sql()})"
)

MINMAX_SCALE_SQL = f"""
    SELECT isin, datetime, endprice_eur, label AS scaled, label * span + low AS restored,
        (endprice_eur - min(seen) OVER ()) / coalesce(nullif(max(seen) OVER () - min(seen) OVER (), 0), 1)
            AS scaled_on_train
    FROM (SELECT *, if(split = 'train', endprice_eur, NULL) AS seen FROM ({series_sql()}))"""

TRAINING_WINDOWS_SQL = f"SELECT pos, {_HISTORY_COLUMNS_SQL}, label FROM ({series_sql()}) WHERE pos >= 7 AND split = 'train'"

HOLDOUT_WINDOWS_SQL = f"""
    SELECT pos, isin, datetime, {_HISTORY_COLUMNS_SQL}, actual FROM ({series_sql()}) WHERE n >= 9 AND split = 'test'"""

INSTRUMENT_WINDOWS_SQL = f"""
    SELECT isin, pos, datetime, split, {_HISTORY_COLUMNS_SQL}, label, actual
    FROM ({series_sql("PARTITION BY isin")})
    WHERE n >= 9 AND pos >= 7"""

POLYNOMIAL_FEATURES_SQL = f"""
    SELECT isin, datetime, opening_price_eur AS x0, minimum_price_eur AS x1, maximum_price_eur AS x2,
        daily_traded_volume::DOUBLE AS x3, startprice_eur AS x4,
        {", ".join(f"x{i} * x{j} AS x{i}_x{j}" for i in range(5) for j in range(i, 5))},
        endprice_eur AS label
    FROM ({DAILY_REPORT_SQL})"""

_GRID_CELL_SQL = """if(max({0}) OVER () = min({0}) OVER (), 0,
    least(floor(({0} - min({0}) OVER ()) / (max({0}) OVER () - min({0}) OVER ()) * 50), 49))::INTEGER"""

FEATURE_LABEL_GRID_SQL = f"""
    SELECT cell_x, cell_y, count(*) AS n_points, avg(minimum_price_eur) AS mean_x, avg(endprice_eur) AS mean_y
    FROM (
        SELECT *, {_GRID_CELL_SQL.format("minimum_price_eur")} AS cell_x, {_GRID_CELL_SQL.format("endprice_eur")} AS cell_y
        FROM ({DAILY_REPORT_SQL}))
    GROUP BY cell_x, cell_y"""
