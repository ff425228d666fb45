"""Removes boilerplate: lines that recur on too large a share of one host's pages. Uses built-in functions only.

Lines are separated by line feeds and compared by a 64-bit hash, without the blanks, tabs and carriage returns around
them. Only hashes are counted, and they are added up before each shuffle, so neither a large host nor a very common line
gathers in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.text import unique_column_name
from barlytics.parallelism import MAX_BROADCAST_ROWS
from barlytics.workspace import materialize_as_parquet

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 5


def _lines(text_column: str) -> Column:
    return F.split(F.col(text_column).cast("string"), "\n")


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def _explode_line_keys(text_column: str) -> Column:
    return F.explode(
        F.array_distinct(F.transform(_lines(text_column), _line_key))
    ).alias("line_key")


def find_boilerplate_lines(
    pages: DataFrame,
    host_column: str,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    text_column: str = "text",
) -> DataFrame:
    """The ``host`` and ``line_key`` of every boilerplate line, with its ``n_pages`` and their ``share`` of the host.

    A line is boilerplate if it is on more than ``ratio`` of the host's pages, and on ``min_pages`` at least; without
    that floor a small host would lose every line. A page counts once however often it holds the line.
    """
    host = F.col(host_column).cast("string").alias("host")
    totals = (
        pages.groupBy(host)
        .agg(F.count("*").alias("host_pages"))
        .filter(F.col("host_pages") >= min_pages)
    )
    return (
        pages.select(host, _explode_line_keys(text_column))
        .groupBy("host", "line_key")
        .agg(F.count("*").alias("n_pages"))
        .filter(
            (F.col("n_pages") >= min_pages)
            & (F.col("line_key") != _line_key(F.lit("")))
        )
        .join(
            totals.withColumnRenamed("host", "counted_host"),
            F.col("host").eqNullSafe(F.col("counted_host")),
        )
        .select(
            "host",
            "line_key",
            "n_pages",
            (F.col("n_pages") / F.col("host_pages")).alias("share"),
        )
        .filter(F.col("share") > ratio)
    )


def remove_boilerplate(
    pages: DataFrame,
    host_column: str,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_lines: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Every page with the lines of ``boilerplate_lines`` taken out of its text, and ``n_lines`` and ``n_removed``.

    Up to ``broadcast_lines`` boilerplate lines are broadcast, and then no text is shuffled. Beyond that they are joined
    to the pages' line hashes, and each page fetches its own list by id. The result is the same either way.

    No row is dropped: a page of nothing but boilerplate gets an empty text. Blank lines stay. A null text stays null,
    has no lines and counts as a page. Pages without a host form one host. Repeated rows each count, and ids may repeat
    or be null. A share of exactly ``ratio`` is not boilerplate. An empty table gives an empty one.
    """
    found = materialize_as_parquet(
        find_boilerplate_lines(pages, host_column, ratio, min_pages, text_column),
        "boilerplate",
    )
    host = F.col(host_column).cast("string")
    if found.count() <= broadcast_lines:
        owner = host
        listed = F.broadcast(found.groupBy("host").agg(F.collect_set("line_key")))
    else:
        owner = F.struct(
            host.alias("host"),
            F.xxhash64(F.col(id_column).cast("string")).alias("page"),
        )
        own = pages.select(owner.alias("owner"), _explode_line_keys(text_column))
        is_boilerplate = own["owner.host"].eqNullSafe(found["host"]) & (
            own["line_key"] == found["line_key"]
        )
        listed = (
            own.join(found, is_boilerplate, "left_semi")
            .groupBy("owner")
            .agg(F.collect_set("line_key"))
        )

    key, unwanted, lines, kept = (
        unique_column_name(pages, stem)
        for stem in ("owner", "unwanted", "lines", "kept")
    )
    wanted = F.filter(lines, lambda line: ~F.array_contains(unwanted, _line_key(line)))
    return (
        pages.join(listed.toDF(key, unwanted), owner.eqNullSafe(F.col(key)), "left")
        .withColumn(lines, _lines(text_column))
        .withColumn(
            kept, F.when(F.col(unwanted).isNull(), F.col(lines)).otherwise(wanted)
        )
        .withColumns(
            {
                text_column: F.when(F.col(kept).isNotNull(), F.concat_ws("\n", kept)),
                "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
                "n_removed": F.coalesce(
                    F.array_size(lines) - F.array_size(kept), F.lit(0)
                ).cast("long"),
            }
        )
        .drop(key, unwanted, lines, kept)
    )
