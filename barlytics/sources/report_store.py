"""The target store, which saves each run's report as a version named after the run timestamp."""

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.schema import REPORT_COLUMNS, REPORT_SCHEMA
from barlytics.sources import folders
from barlytics.sources.object_store import object_key_from_uri

NAME_PREFIX = "daily_report_"
NAME_SUFFIX = ".parquet"
NAME_GLOB = f"{NAME_PREFIX}{'[0-9]' * 8}_{'[0-9]' * 6}{NAME_SUFFIX}"

_NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}


def format_run_timestamp(run_time: dt.datetime) -> str:
    """Format a run's wall-clock time as ``yyyyMMdd_HHmmss``."""
    return f"{run_time:%Y%m%d_%H%M%S}"


def format_version_name(run_time: dt.datetime) -> str:
    """The name under which a run publishes, such as ``daily_report_20221231_224519.parquet``."""
    return f"{NAME_PREFIX}{format_run_timestamp(run_time)}{NAME_SUFFIX}"


def version_name_column(run_time: Column) -> Column:
    """Like ``format_version_name``, for a ``timestamp_ntz`` column. Avoids ``date_format``'s time zone conversion."""
    timestamp = F.translate(F.substring(run_time.cast("string"), 1, 19), " -:", "_")
    return F.concat(F.lit(NAME_PREFIX), timestamp, F.lit(NAME_SUFFIX))


def parse_run_time(name: Column) -> Column:
    """Parse the run timestamp from a version name."""
    return F.to_timestamp_ntz(
        name, F.lit(f"'{NAME_PREFIX}'yyyyMMdd_HHmmss'{NAME_SUFFIX}'")
    )


@dataclass(frozen=True)
class ReportStore:
    """A store of report versions under ``root``. Published versions are immutable.

    A version is written to a hidden staging folder, moved to its final path and then marked complete. Readers ignore
    folders without the marker, so partial writes are never visible, even on object stores where moves are not atomic.
    """

    spark: SparkSession
    root: str

    def versions(self) -> list[str]:
        """Return the names of the published versions, oldest first."""
        return folders.list_complete_subfolders(self.spark, self.root, NAME_GLOB)

    def require_unused(self, name: str) -> None:
        """Raise ``FileExistsError`` if version ``name`` is already published."""
        if folders.is_complete(self.spark, f"{self.root}/{name}"):
            raise FileExistsError(f"{self.root}/{name} is already published")

    def publish(self, report_df: DataFrame, name: str) -> None:
        """Publish ``report_df`` as version ``name``."""
        self.require_unused(name)
        with folders.temporary_folder(self.spark, self.root, "_staging") as staging:
            report_df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(
                f"{staging}/{name}"
            )
            self._commit(f"{staging}/{name}", name)

    def publish_all(self, reports_df: DataFrame) -> list[str]:
        """Publish one version per ``report_name`` in a single Spark job and return the version names."""
        with folders.temporary_folder(self.spark, self.root, "_staging") as staging:
            reports_df.hint("rebalance", "report_name").write.parquet(
                staging, mode="append", partitionBy="report_name"
            )
            names = [
                folder.removeprefix("report_name=")
                for folder in folders.list_subfolders(self.spark, staging)
            ]
            for name in names:
                self._commit(f"{staging}/report_name={name}", name)
        return names

    def read(self, name: str) -> DataFrame:
        """Read version ``name``. Raises ``FileNotFoundError`` if it is unknown or incomplete."""
        if not fnmatchcase(name, NAME_GLOB) or not folders.is_complete(
            self.spark, f"{self.root}/{name}"
        ):
            raise FileNotFoundError(f"{self.root}/{name} is not published")
        return self.spark.read.parquet(f"{self.root}/{name}")

    def read_all(self, names: Sequence[str] | None = None) -> DataFrame:
        """Read the published versions in ``names`` (all by default), with a leading ``report_name`` column."""
        df = self.spark.read.schema(REPORT_SCHEMA).parquet(
            *self._paths(self.versions() if names is None else names)
        )
        return df.selectExpr(
            "split_part(_metadata.file_path, '/', -2) AS report_name", *REPORT_COLUMNS
        )

    def read_latest(self) -> DataFrame:
        """Return the latest record per instrument and day, with the number of versions that contain that key."""
        return (
            self.read_all()
            .groupBy("isin", F.col("datetime").cast("date"))
            .agg(
                F.max_by(F.struct(*REPORT_COLUMNS, "report_name"), "report_name").alias(
                    "newest"
                ),
                F.count("*").alias("n_versions"),
            )
            .select("newest.*", "n_versions")
        )

    def list_reports(self) -> DataFrame:
        """Return one row per version with its run time, row count, date range, data file count and total size."""
        names = self.versions()
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        version = F.substring_index(
            object_key_from_uri(self.spark, self.root, F.col("_metadata.file_path")),
            "/",
            1,
        )
        files_df = reader.load(self._paths(names)).select(
            version.alias("report_name"), F.expr("length AS size_bytes")
        )
        dates_df = self.read_all(names).select(
            "report_name", F.col("datetime").cast("date").alias("date")
        )
        return (
            dates_df.unionByName(files_df, allowMissingColumns=True)
            .groupBy("report_name")
            .agg(
                parse_run_time(F.col("report_name")).alias("run_time"),
                F.count_if(F.isnull("size_bytes")).alias("n_rows"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
                F.count("size_bytes").alias("n_files"),
                F.sum("size_bytes").alias("size_bytes"),
            )
        )

    def _paths(self, names: Sequence[str]) -> list[str]:
        return [f"{self.root}/{name}" for name in names]

    def _commit(self, staged_path: str, name: str) -> None:
        """Move a staged version into place and mark it complete. Output of an interrupted run is renamed and kept."""
        path = f"{self.root}/{name}"
        if folders.exists(self.spark, path):
            self.require_unused(name)
            folders.move_folder(
                self.spark, path, f"{self.root}/_interrupted-{uuid.uuid4().hex}-{name}"
            )
        folders.move_folder(self.spark, staged_path, path)
        folders.mark_complete(self.spark, path)
