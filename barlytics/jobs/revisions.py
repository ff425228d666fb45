"""SCD Type 2 history of the published report, with a validity period for each revision of an instrument and day."""

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.schema import REPORT_COLUMNS, REPORT_SCHEMA
from barlytics.sources.folders import make_folder
from barlytics.sources.merged_table import MergedTable
from barlytics.sources.report_store import (
    ReportStore,
    parse_run_time,
    format_version_name,
)
from barlytics.workspace import create_small_df

HISTORY_COLUMNS = (
    "bar_date",
    "revision",
    *REPORT_COLUMNS,
    "report_name",
    "valid_from",
    "valid_to",
)


class RevisionHistory(MergedTable):
    """History table with one row per instrument, day and ``revision``, loaded from report rows with ``report_name``.

    A report version creates a revision if any value differs from the previous revision, even if it reverts to older
    values. A row missing from a version is not treated as a delete. ``valid_from`` is the run time of the version that
    created the revision. ``valid_to`` is the next revision's ``valid_from``, or null for the current revision.
    """

    schema = f"""revision int, {REPORT_SCHEMA}, report_name string, valid_from timestamp_ntz, valid_to timestamp_ntz,
        bar_date date"""

    def keys_of(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bar_date", F.col("datetime").cast("date"))

    def merge(
        self, existing_df: DataFrame, updates_df: DataFrame, load_id: int
    ) -> DataFrame:
        snapshots_df = self.keys_of(updates_df).withColumn(
            "valid_from", parse_run_time(F.col("report_name"))
        )
        window = Window.partitionBy("isin", "bar_date").orderBy("valid_from")
        tracked_values = F.struct(*REPORT_COLUMNS)
        return (
            snapshots_df.union(existing_df.select(snapshots_df.columns))
            .withColumn(
                "is_repeat",
                tracked_values.eqNullSafe(F.lag(tracked_values).over(window)),
            )
            .filter("NOT is_repeat")
            .withColumns(
                {
                    "revision": F.row_number().over(window),
                    "valid_to": F.lead("valid_from").over(window),
                }
            )
            .select(*HISTORY_COLUMNS)
        )

    def read(self) -> DataFrame:
        return super().read().select(*HISTORY_COLUMNS)

    def fold(self, store: ReportStore, before: dt.datetime | None = None) -> list[str]:
        """Load unprocessed report versions, optionally only those that ran ``before`` a time, and return their names.

        Versions that created no revision have no rows in the history. When a version arrives out of order, any later
        versions already loaded are therefore reprocessed, since they may now create a revision.
        """
        log_path = f"{self.path}/_versions/names"
        make_folder(self.spark, log_path)
        processed = {
            name
            for (name,) in self.spark.read.schema("report_name string")
            .parquet(log_path)
            .collect()
        }
        eligible = [
            name
            for name in store.versions()
            if before is None or name < format_version_name(before)
        ]
        if pending := [name for name in eligible if name not in processed]:
            names = sorted(
                {*pending, *(name for name in processed if name > pending[0])}
            )
            self.apply(
                store.read_all(names),
                int.from_bytes(hashlib.sha256(" ".join(names).encode()).digest()[:8]),
            )
            create_small_df(
                self.spark, list(zip(pending)), "report_name string"
            ).write.parquet(log_path, mode="append")
        return pending
