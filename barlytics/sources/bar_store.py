"""Readers for source CSV bar files, delivered to one top-level ``yyyy-MM-dd`` folder per day.

Files are selected by folder date rather than record date, so late-arriving bars are read with their delivery folder.
"""

import datetime as dt
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlytics.functions.csv import strip_line_end
from barlytics.functions.dates import parse_date
from barlytics.operators.lines import (
    FILE_COLUMNS,
    LARGE_FILE_BYTES,
    accepted_bars,
    normalize_column_names,
    collect_extra_headers,
    parse_lines,
    require_bar_headers,
    split_lines,
    with_layout,
)
from barlytics.parallelism import get_file_listing_settings, count_scan_tasks
from barlytics.schema import BAR_COLUMNS
from barlytics.session import session_settings
from barlytics.sources.folders import list_subfolders
from barlytics.sources.object_store import (
    COMPRESSED_SUFFIX_PATTERN,
    list_files,
    list_objects,
    object_key_from_uri,
)
from barlytics.workspace import materialize_as_parquet

LOOKBACK = dt.timedelta(days=1)
FILES_AT_ONCE = 100_000
FILES_PER_BATCH = 20_000
DATE_FOLDER_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
GLOB_CHARACTER_PATTERN = re.compile(r"[\[\]{}*?\\]")
FILE_STATUS_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)


def parse_folder_date(object_key: Column) -> Column:
    """Parse the object key's top-level folder as a date. Return null if the key is not in a date folder."""
    return F.when(
        object_key.contains("/"), parse_date(F.substring_index(object_key, "/", 1))
    )


def _filter_to_date_folders(files: DataFrame) -> DataFrame:
    return files.withColumn(
        "folder_date", parse_folder_date(F.col("object_key"))
    ).filter("folder_date IS NOT NULL")


def _is_valid_date(text: str) -> bool:
    try:
        dt.date.fromisoformat(text)
    except ValueError:
        return False
    return True


@dataclass(frozen=True)
class BarStore:
    """Reader for the bar files under ``root``, which may be any path or URI that Spark can read.

    The ``scan_*`` methods return a DataFrame of lines, as described in ``barlytics.operators.lines``.
    """

    spark: SparkSession
    root: str
    large_file_bytes: int = LARGE_FILE_BYTES

    def scan_all(self) -> DataFrame:
        """Scan all files, regardless of folder."""
        return self._scan_folders([""], "at all")

    def scan_day(self, day: dt.date) -> DataFrame:
        """Recursively scan the folder for ``day`` without listing any other folder."""
        return self._scan_folders(
            list_subfolders(self.spark, self.root, day.isoformat()), f"for {day}"
        )

    def scan_since(self, day: dt.date) -> DataFrame:
        """Scan the date folders from the day *before* ``day`` onward, with no upper bound."""
        start = (day - LOOKBACK).isoformat()
        names = list_subfolders(self.spark, self.root, DATE_FOLDER_GLOB)
        return self._scan_folders(
            [name for name in names if name >= start and _is_valid_date(name)],
            f"since {start}",
        )

    def scan_files(self, files: DataFrame) -> DataFrame | None:
        """Scan ``files`` (rows from ``dated_files`` or ``arriving_files``), or return ``None`` if there are none.

        Files are opened by path, so no folder is listed and no other file is read. The paths are collected to the
        driver, so callers must limit the batch size, for example to ``FILES_AT_ONCE``.
        """
        paths = [
            GLOB_CHARACTER_PATTERN.sub(r"\\\g<0>", path)
            for (path,) in files.select("path").collect()
        ]
        with session_settings(self.spark, get_file_listing_settings(self.spark)):
            return self._lines(paths) if paths else None

    def scan_arrived(self, files: DataFrame) -> DataFrame:
        """Scan an ``arriving_files`` batch, opening only files with a null ``body``. The batch is read twice."""
        lines = split_lines(files.filter("body IS NOT NULL"))
        large_file_lines = self.scan_files(files.filter("body IS NULL"))
        return (
            lines if large_file_lines is None else lines.unionByName(large_file_lines)
        )

    def dated_files(self) -> DataFrame:
        """Return ``path``, ``object_key`` and ``folder_date`` for non-empty files in date folders.

        The file listing runs on the executors.
        """
        files = list_files(
            self.spark,
            self.root,
            list_subfolders(self.spark, self.root, DATE_FOLDER_GLOB),
        )
        path = F.concat(F.lit(f"{self.root}/"), "path").alias("path")
        return _filter_to_date_folders(
            files.filter("size_bytes > 0").select(path, "object_key")
        )

    def arriving_files(self, max_files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Return ``dated_files`` as a stream, including the ``body`` of each small, uncompressed file.

        Files are never skipped by age, so Spark tracks every file name. It also looks up the files in each
        micro-batch, and repeats the last lookup after a restart; ``max_files_per_batch`` bounds each lookup.
        """
        options = {
            "recursiveFileLookup": True,
            "maxFilesPerTrigger": max_files_per_batch,
            "maxFileAge": "36500d",
        }
        folder_glob = f"{self.root}/{DATE_FOLDER_GLOB}"
        files = self.spark.readStream.load(
            folder_glob, "binaryFile", FILE_STATUS_SCHEMA, **options
        )
        small_files = files.filter(~self._is_large()).select(
            "path", self._object_key(), F.expr("string(content) AS body")
        )
        large_files = files.filter(self._is_large()).select("path", self._object_key())
        return _filter_to_date_folders(
            small_files.unionByName(large_files, allowMissingColumns=True)
        )

    def inventory(self, day: dt.date) -> DataFrame:
        """List every file with its size and whether ``scan_day`` and ``scan_since`` select it for ``day``."""
        folder_date = F.col("folder_date")
        return (
            list_objects(self.spark, self.root)
            .withColumn("folder_date", parse_folder_date(F.col("object_key")))
            .withColumn("in_day_scan", folder_date.eqNullSafe(day))
            .withColumn(
                "in_lookback_scan",
                folder_date.isNotNull() & (folder_date >= day - LOOKBACK),
            )
        )

    def _object_key(self) -> Column:
        return object_key_from_uri(
            self.spark, self.root, F.col("_metadata.file_path")
        ).alias("object_key")

    def _is_large(self) -> Column:
        is_compressed = F.col("_metadata.file_name").rlike(
            f"[.]{COMPRESSED_SUFFIX_PATTERN}"
        )
        return is_compressed | (F.col("_metadata.file_size") > self.large_file_bytes)

    def _scan_folders(self, folder_names: Sequence[str], scope: str) -> DataFrame:
        if (
            not folder_names
            or (lines := self._lines([f"{self.root}/{name}" for name in folder_names]))
            is None
        ):
            raise FileNotFoundError(f"{self.root} has no bar files {scope}")
        require_bar_headers(lines)
        return lines

    def _lines(self, paths: list[str]) -> DataFrame | None:
        """Read the lines of all files at or under ``paths``.

        Small files are read whole, so headers and line numbers are assigned without a shuffle. Large files, and
        compressed files that might be large, are read line by line.
        """
        is_large = self._is_large()
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        lines = split_lines(
            files.filter(~is_large).select(
                self._object_key(), F.expr("string(content) AS body")
            )
        )
        if not count_scan_tasks(files.filter(is_large)):
            return lines if count_scan_tasks(files) else None

        text_df = self.spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
        block_lines = text_df.filter(is_large).select(
            self._object_key(),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
            F.expr(strip_line_end("value")).alias("line"),
        )
        return lines.unionByName(_add_header_and_line_numbers(block_lines))


def _add_header_and_line_numbers(block_lines: DataFrame) -> DataFrame:
    """Add the file header and line number to lines read from separate blocks (input splits) of large files.

    ``row`` increases within a block but depends on the scan's partitioning, so the lines are materialized before
    being counted and joined with the counts. Each grouping or join key covers at most one block's lines.
    """
    block_lines = materialize_as_parquet(block_lines, "large-files")
    file_window = Window.partitionBy("object_key").orderBy("block")
    blocks = (
        block_lines.groupBy("object_key", "block")
        .agg(
            F.min("row").alias("first_row"),
            F.count("*").alias("n"),
            F.min_by("line", "row").alias("first_line"),
        )
        .select(
            "object_key",
            "block",
            (F.sum("n").over(file_window) - F.expr("n + first_row - 1")).alias("shift"),
            F.first("first_line").over(file_window).alias("first_line"),
        )
    )
    blocks = materialize_as_parquet(with_layout(blocks), "large-file-blocks")
    return block_lines.join(blocks, ["object_key", "block"]).selectExpr(
        *FILE_COLUMNS, "row + shift AS line_no", "line"
    )


def read_bars_csv(spark: SparkSession, source: str) -> DataFrame:
    """Read all files in the store as typed bars with their ``object_key``, dropping rejected lines."""
    return accepted_bars(parse_lines(BarStore(spark, source).scan_all()))


def extract_since(
    spark: SparkSession,
    source: str,
    day: dt.date,
    extra_headers: Sequence[str] | None = None,
) -> DataFrame:
    """Extract bars delivered from the day before ``day`` onward, aligning columns by name across files.

    ``extra_headers`` are appended as string columns after the nine bar columns and named by
    ``normalize_column_names``. By default, every extra header found in any scanned file is included.
    """
    lines = BarStore(spark, source).scan_since(day)
    headers = collect_extra_headers(lines) if extra_headers is None else extra_headers
    return (
        accepted_bars(parse_lines(lines, headers))
        .drop("object_key")
        .toDF(*BAR_COLUMNS, *normalize_column_names(headers))
    )
