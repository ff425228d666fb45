"""Tables that upsert new, late-arriving and corrected bars, shared by batch and streaming jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.prices import EUR_TO_MXN
from barlytics.operators.bars import deduplicate_bars, usable_bars
from barlytics.operators.report import finalize_report, is_reported
from barlytics.operators.rollup import (
    SUMMARY_SCHEMA,
    build_interval_bars,
    merge_summaries,
    summarize_bars,
    summarize_intervals,
    unpack_prices,
)
from barlytics.schema import REPORT_SCHEMA
from barlytics.sources.merged_table import MergedTable


class SummaryTable(MergedTable):
    """A table that stores summaries as its state. A single shuffle merges them and clusters them by table partition."""

    clustered = True

    def _merge_by_folder(
        self, summaries: DataFrame, by: Sequence[str] = (), also: Sequence[Column] = ()
    ) -> DataFrame:
        """Merge summaries, range-partitioned by partition columns and ISIN to split large partitions across tasks."""
        range_cols = [*self.partitioned_by, "isin"]
        return merge_summaries(
            self._bucketed(summaries).repartitionByRange(*range_cols),
            [*range_cols, *by],
            also,
        )


@dataclass(frozen=True)
class ReportTable(SummaryTable):
    """The daily report over all bars loaded so far. ``last_load`` is the highest load ID with a bar for the row's day.

    The state also retains days excluded from the report, so a late-arriving bar can insert, update or delete a row.
    """

    rate: float = EUR_TO_MXN

    schema = f"{REPORT_SCHEMA}, last_load int, bar_date date"
    state_schema = f"{SUMMARY_SCHEMA}, last_load int, was_reported boolean"

    def merge(
        self, existing_df: DataFrame, updates_df: DataFrame, load_id: int
    ) -> DataFrame:
        new_df = summarize_bars(updates_df).withColumns(
            {"last_load": F.lit(load_id), "was_reported": F.lit(False)}
        )
        union_df = existing_df.withColumn("was_reported", is_reported()).unionByName(
            new_df
        )
        return self._merge_by_folder(
            union_df,
            also=[F.max(name).alias(name) for name in ("last_load", "was_reported")],
        )

    def present(self, state_df: DataFrame) -> DataFrame:
        return finalize_report(
            unpack_prices(state_df), self.rate, keep=["last_load", "bar_date"]
        )

    def changed_days(self, load_id: int) -> DataFrame:
        """Return the ``isin`` and ``bar_date`` of the rows that a load inserted, updated or deleted.

        ``load_id`` must be both the highest load ID and the most recently applied.
        """
        affected_df = self.latest_state().filter(F.col("last_load") == load_id)
        return affected_df.filter(is_reported() | F.col("was_reported")).select(
            "isin", "bar_date"
        )


@dataclass(frozen=True)
class IntervalTable(SummaryTable):
    """OHLCV aggregates per instrument and interval of ``minutes``, over all bars loaded so far."""

    minutes: int = 15

    schema = """isin string, window_start timestamp_ntz, opening_price_eur double, closing_price_eur double,
        minimum_price_eur double, maximum_price_eur double, traded_volume bigint, n_bars bigint, bar_date date"""
    state_schema = """isin string, bar_date date, window_start timestamp_ntz,
        opening struct<second: bigint, price: double>, closing struct<second: bigint, price: double>,
        minimum_price_eur double, maximum_price_eur double, traded_volume bigint, n_bars bigint"""

    def merge(
        self, existing_df: DataFrame, updates_df: DataFrame, load_id: int
    ) -> DataFrame:
        new_df = summarize_intervals(updates_df, self.minutes).select(
            existing_df.columns
        )
        return self._merge_by_folder(existing_df.union(new_df), ["window_start"])

    def present(self, state_df: DataFrame) -> DataFrame:
        return build_interval_bars(state_df)


class LatestBarTable(MergedTable):
    """The latest version of each usable bar by delivery time. The result is independent of load order."""

    schema = """isin string, datetime timestamp_ntz, startprice double, endprice double, minprice double,
        maxprice double, tradedvolume bigint, delivered_at timestamp_ntz, bar_date date"""

    def merge(
        self, existing_df: DataFrame, updates_df: DataFrame, load_id: int
    ) -> DataFrame:
        return deduplicate_bars(
            existing_df.union(usable_bars(updates_df).select(existing_df.columns))
        )
