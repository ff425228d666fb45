"""DuckDB reference queries for ``files``, over a ``bar_files`` view."""

from barlytics.plans.reports_sql import (
    TIME_OF_DAY_PATTERN,
    parse_date_sql,
    usable_bars_sql,
)
from barlytics.schema import BAR_COLUMNS, BAR_HEADERS, PRICE_COLUMNS

BAR_COLUMN_LIST = ", ".join(BAR_COLUMNS)
_TEXT_COLUMNS = BAR_HEADERS | {
    name: name.lower() for name in ("SecurityDesc", "Currency", "NumberOfTrades")
}


def _fields_sql(line_expr: str) -> str:
    return f"""list_transform(regexp_extract_all(',' || {line_expr}, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def _text_sql(header: str) -> str:
    field = f"fields[list_position(header, '{header}')]"
    return f"CASE WHEN {field} NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL') THEN {field} END"


def _is_price_sql(text_expr: str) -> str:
    return f"""(regexp_full_match(trim({text_expr}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast({text_expr} AS DOUBLE)))"""


FILES_SQL = f"""
    SELECT object_key, body,
        CASE WHEN contains(object_key, '/') THEN {parse_date_sql("split_part(object_key, '/', 1)")} END AS folder_date,
        rtrim(ltrim(split_part(body, chr(10), 1), chr(65279)), chr(13)) AS first_line,
        CASE WHEN first_line = '' THEN [] ELSE {_fields_sql("first_line")} END AS header
    FROM bar_files"""

PARSED_LINES_SQL = f"""
    WITH lines AS (
        SELECT object_key, folder_date, header,
            generate_subscripts(parts, 1)::BIGINT AS line_no, rtrim(unnest(parts), chr(13)) AS line
        FROM (SELECT * EXCLUDE (body), string_split(body, chr(10)) AS parts FROM ({FILES_SQL}))),
    texts AS (
        SELECT *, {", ".join(f"{_text_sql(header)} AS {name}" for header, name in _TEXT_COLUMNS.items())}
        FROM (SELECT *, {_fields_sql("line")} AS fields FROM lines WHERE line_no > 1 AND line != ''))
    SELECT * REPLACE ({", ".join(f"try_cast({name} AS DOUBLE) AS {name}" for name in PRICE_COLUMNS)},
            try_cast(tradedvolume AS BIGINT) AS tradedvolume),
        CASE WHEN len(fields) > len(header) THEN 'surplus_fields'
            WHEN NOT ({" AND ".join(_is_price_sql(f"texts.{name}") for name in PRICE_COLUMNS)})
                OR NOT regexp_full_match(trim(texts.tradedvolume), '[+-]?[0-9]+')
                OR texts.tradedvolume IS NOT NULL AND try_cast(texts.tradedvolume AS BIGINT) IS NULL
            THEN 'bad_number' END AS rejection
    FROM texts"""

ACCEPTED_BARS_SQL = f"FROM ({PARSED_LINES_SQL}) WHERE rejection IS NULL"
DAY_BARS_SQL = f"{ACCEPTED_BARS_SQL} AND folder_date = DATE '2022-12-31'"
LOOKBACK_BARS_SQL = f"{ACCEPTED_BARS_SQL} AND folder_date >= DATE '2022-12-30'"
DATED_BARS_SQL = f"{ACCEPTED_BARS_SQL} AND folder_date IS NOT NULL"

SCAN_BAR_FILES_SQL = f"""
    SELECT object_key, strlen(body)::BIGINT AS size_bytes, folder_date,
        coalesce(folder_date = DATE '2022-12-31', false) AS in_day_scan,
        coalesce(folder_date >= DATE '2022-12-30', false) AS in_lookback_scan
    FROM ({FILES_SQL})"""

READ_BARS_CSV_SQL = f"SELECT object_key, {BAR_COLUMN_LIST} {ACCEPTED_BARS_SQL}"

LOOKBACK_EXTRACT_SQL = f"SELECT {', '.join(_TEXT_COLUMNS.values())} {LOOKBACK_BARS_SQL}"

AUDIT_BAR_FILES_SQL = f"""
    SELECT object_key, len(header)::INTEGER AS n_columns,
        coalesce(array_to_string(
            list_filter({list(BAR_HEADERS)}, lambda h: NOT list_contains(header, h)), ','), '') AS missing_columns,
        coalesce(array_to_string(
            list_filter(header, lambda h: NOT list_contains({list(BAR_HEADERS)}, h)), ','), '') AS extra_columns,
        coalesce(n_lines, 0) AS n_lines, coalesce(n_rejected, 0) AS n_rejected
    FROM ({FILES_SQL}) LEFT JOIN (
        SELECT object_key, count(*) AS n_lines, count(rejection) AS n_rejected
        FROM ({PARSED_LINES_SQL})
        GROUP BY object_key) USING (object_key)"""

QUARANTINE_BAR_LINES_SQL = f"""
    SELECT object_key, line_no, line,
        CASE WHEN rejection IS NOT NULL THEN rejection
            WHEN isin IS NULL OR bar_date IS NULL OR bar_time IS NULL THEN 'missing_key'
            WHEN {parse_date_sql("bar_date")} IS NULL THEN 'bad_date'
            WHEN NOT regexp_full_match(bar_time, '{TIME_OF_DAY_PATTERN}') THEN 'bad_time' END AS reason
    FROM ({PARSED_LINES_SQL})
    WHERE reason IS NOT NULL"""

ARCHIVE_BAR_FILES_SQL = f"""
    SELECT datetime::DATE AS bar_date, count(*) AS n_bars, count(DISTINCT object_key) AS n_files,
        count(DISTINCT isin) AS n_instruments, coalesce(sum(tradedvolume), 0)::BIGINT AS traded_volume
    FROM ({usable_bars_sql(f"({DATED_BARS_SQL})")})
    GROUP BY 1"""
