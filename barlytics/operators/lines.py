"""Parse raw bar files into typed bars.

The steps share an intermediate *lines* DataFrame with one row per line of each file: ``object_key``, ``header`` (the
file's column names), ``positions`` (each bar column's index in the header, or -1), ``line_no`` (the header is line 1)
and ``line``. Each row includes its file's layout, so files with different schemas are aligned by name in a single scan.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.errors import MissingColumnsError
from barlytics.functions.csv import (
    parse_header,
    is_invalid_number,
    null_if_missing,
    parse_price,
    parse_volume,
    split_fields,
    strip_byte_order_mark,
    strip_line_end,
)
from barlytics.operators.bars import unusable_reason
from barlytics.parallelism import ensure_min_parallelism
from barlytics.schema import BAR_COLUMNS, BAR_HEADERS, PRICE_COLUMNS

# Files above this size have their lines repartitioned across multiple tasks.
LARGE_FILE_BYTES = 8 * 1024 * 1024

NUMBER_PARSERS = {
    **dict.fromkeys(PRICE_COLUMNS, parse_price),
    "tradedvolume": parse_volume,
}
FILE_COLUMNS = ("object_key", "header", "positions")
REJECTION_COLUMNS = ("object_key", "line_no", "line", "reason")

_MISSING_HEADERS = f"array_except(array{tuple(BAR_HEADERS)}, header)"
_EXTRA_HEADERS = f"array_except(header, array{tuple(BAR_HEADERS)})"


def _eval_once_sql(**columns: str) -> str:
    """Build a SQL projection that evaluates ``columns`` once per input row.

    Spark would otherwise inline these expensive expressions into every downstream filter that references them, and
    defer their evaluation into the loop of a later ``explode``.
    """
    return f"inline(array(struct({', '.join(f'{expr} AS {name}' for name, expr in columns.items())})))"


def with_layout(files: DataFrame) -> DataFrame:
    """Add ``header`` and ``positions``, parsed from the ``first_line`` column."""
    positions_sql = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in BAR_HEADERS
    )
    with_header_df = files.selectExpr(
        "*", _eval_once_sql(header=parse_header("first_line"))
    )
    return with_header_df.selectExpr(
        "*", _eval_once_sql(positions=f"array({positions_sql})")
    )


def split_lines(files: DataFrame) -> DataFrame:
    """Explode files (``object_key``, ``body``) into one row per line. An empty file yields one empty line."""
    return (
        files.selectExpr(
            _eval_once_sql(object_key="object_key", body=strip_byte_order_mark("body"))
        )
        .withColumn(
            "first_line", F.expr(strip_line_end("substring_index(body, chr(10), 1)"))
        )
        .transform(with_layout)
        .selectExpr(*FILE_COLUMNS, "posexplode(split(body, chr(10))) AS (index, line)")
        .selectExpr(
            *FILE_COLUMNS, "index + 1L AS line_no", f"{strip_line_end('line')} AS line"
        )
    )


def split_and_rebalance_lines(
    files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Apply ``split_lines`` and repartition the lines of large files across tasks."""
    is_large = F.octet_length("body") > large_file_bytes
    large_file_lines = split_lines(files.filter(is_large)).repartition(
        "object_key", F.expr("line_no div 1000")
    )
    return split_lines(
        ensure_min_parallelism(files.filter(~is_large), "object_key")
    ).unionByName(large_file_lines)


def require_bar_headers(lines: DataFrame) -> None:
    """Raise ``MissingColumnsError`` if a bar column is missing from every file. Stop at the first complete header."""
    missing_df = lines.filter("line_no = 1").selectExpr(f"{_MISSING_HEADERS} AS names")
    if not missing_df.filter("size(names) = 0").take(1):
        # Safe to collect: the nine names have at most 512 distinct subsets.
        missing_subsets = [row.names for row in missing_df.distinct().collect()]
        if missing := [
            name
            for name in BAR_HEADERS
            if all(name in subset for subset in missing_subsets)
        ]:
            raise MissingColumnsError(
                f"Missing from every selected file: {', '.join(missing)}"
            )


def collect_extra_headers(lines: DataFrame) -> list[str]:
    """Return the sorted, distinct header names that are not bar columns."""
    rows = (
        lines.filter("line_no = 1")
        .selectExpr(f"explode({_EXTRA_HEADERS})")
        .distinct()
        .collect()
    )
    return sorted(name for (name,) in rows)


def normalize_column_names(extra_headers: Sequence[str]) -> list[str]:
    """Lowercase each header, appending ``_2``, ``_3``, etc. if it collides with a bar column or another header."""
    used_names = dict.fromkeys(BAR_COLUMNS)
    reserved_names = set(map(str.lower, extra_headers))
    for name in map(str.lower, extra_headers):
        if name in used_names:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            name = next(
                alias
                for alias in candidates
                if alias not in used_names and alias not in reserved_names
            )
        used_names[name] = None
    return list(used_names)[len(BAR_COLUMNS) :]


def _parse_fields(lines: DataFrame) -> DataFrame:
    """Add each line's ``fields``, the nine bar columns and its rejection ``reason``, if any."""
    raw_sql = {
        name: null_if_missing(f"get(fields, positions[{index}])")
        for index, name in enumerate(BAR_COLUMNS)
    }
    number_sql = {name: parse(f"{name}_text") for name, parse in NUMBER_PARSERS.items()}
    invalid_sql = " OR ".join(
        is_invalid_number(f"{name}_text", name) for name in number_sql
    )
    reason = f"CASE WHEN size(fields) > size(header) THEN 'surplus_fields' WHEN {invalid_sql} THEN 'bad_number' END"
    return (
        lines.selectExpr("*", _eval_once_sql(fields=split_fields("line")))
        .selectExpr(
            "*",
            *[
                f"{sql} AS {name}{'_text' if name in number_sql else ''}"
                for name, sql in raw_sql.items()
            ],
        )
        .selectExpr("*", _eval_once_sql(**number_sql))
        .withColumn("reason", F.expr(reason))
    )


def parse_lines(lines: DataFrame, extra_headers: Sequence[str] = ()) -> DataFrame:
    """Parse each non-empty data line into a bar, matching fields to columns by exact header name.

    The result contains the ``REJECTION_COLUMNS``, the nine bar columns, and ``extra_headers`` as string columns named
    ``extra_0``, ``extra_1``, etc. to avoid name collisions. Missing columns and values are null.
    ``reason`` is null for an accepted line, and otherwise ``surplus_fields`` or ``bad_number``.
    """
    extra_exprs = [
        f"{null_if_missing(f'get(fields, int(array_position(header, extras[{index}])) - 1)')} AS extra_{index}"
        for index in range(len(extra_headers))
    ]
    return (
        _parse_fields(lines.filter("line_no > 1 AND line != ''"))
        .withColumn("extras", F.lit(list(extra_headers)))
        .selectExpr(*REJECTION_COLUMNS, *BAR_COLUMNS, *extra_exprs)
    )


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Apply ``parse_lines`` and also flag unusable bars as ``missing_key``, ``bad_date`` or ``bad_time``."""
    return parse_lines(lines).withColumn(
        "reason", F.coalesce("reason", unusable_reason())
    )


def accepted_bars(parsed_df: DataFrame) -> DataFrame:
    """Return the bars from accepted lines, each with its ``object_key``."""
    return parsed_df.filter("reason IS NULL").drop("line_no", "line", "reason")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their source file, line number, raw text and rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").select(*REJECTION_COLUMNS)


def drop_accepted_raw_text(parsed_df: DataFrame) -> DataFrame:
    """Set the raw text of accepted lines to null, since keeping it would double the cache size."""
    return parsed_df.withColumn("line", F.expr("if(reason IS NULL, NULL, line)"))


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's missing and extra columns and its total and rejected data line counts."""
    return (
        _parse_fields(lines.filter("line_no = 1 OR line != ''"))
        .groupBy("object_key", "header")
        .agg(
            F.expr("count(*) - 1 AS n_lines"),
            F.expr("count(reason) FILTER (WHERE line_no > 1) AS n_rejected"),
        )
        .selectExpr(
            "object_key",
            "size(header) AS n_columns",
            f"array_join({_MISSING_HEADERS}, ',') AS missing_columns",
            f"array_join({_EXTRA_HEADERS}, ',') AS extra_columns",
            "n_lines",
            "n_rejected",
        )
    )
