"""Date and time expressions. Bars use exchange-local time, so nothing here depends on the session time zone."""

import datetime as dt
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?+\z"


class TimeRange(NamedTuple):
    """An inclusive time-of-day range. Wraps past midnight if ``start`` is after ``end``."""

    start: dt.time
    end: dt.time

    def contains(self, timestamp: Column) -> Column:
        """Check whether the time of day of a ``timestamp_ntz`` is in the range."""
        return self._within(
            time_of_day(timestamp),
            time_to_interval(self.start),
            time_to_interval(self.end),
        )

    def contains_text(self, time_str: Column) -> Column:
        """Like ``contains``, for strings that pass ``is_valid_time``. Skips parsing to allow predicate pushdown."""
        start_str = self.start.isoformat(
            "auto" if self.start.second or self.start.microsecond else "minutes"
        )
        return self._within(time_str, start_str, self.end.isoformat())

    def _within(self, value: Column, start: object, end: object) -> Column:
        return (
            (value >= start) & (value <= end)
            if self.start <= self.end
            else (value >= start) | (value <= end)
        )


def time_to_interval(time: dt.time) -> dt.timedelta:
    """Convert a time of day to an interval since midnight."""
    return dt.datetime.combine(dt.date.min, time) - dt.datetime.min


def time_of_day(timestamp: Column) -> Column:
    """Return the time of day of a ``timestamp_ntz`` as an interval since midnight."""
    return timestamp - timestamp.cast("date")


def timestamp_literal(timestamp: dt.datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Passing a datetime directly to ``F.lit`` would apply a time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def date_in(column: str, dates: Collection[dt.date]) -> Column:
    """Check whether a date column is in ``dates``. ``isin`` would convert them via the Julian calendar."""
    literals = ", ".join(f"DATE '{date}'" for date in dates)
    return F.expr(f"{column} IN ({literals})" if dates else "false")


def parse_date(date_str: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string. Return null for other formats and invalid dates."""
    return F.when(date_str.rlike(DATE_PATTERN), date_str.try_cast("date"))


def is_valid_time(time_str: Column) -> Column:
    """Check whether a string is a zero-padded ``HH:mm`` or ``HH:mm:ss`` from 00:00 to 23:59:59."""
    return time_str.rlike(TIME_PATTERN)


def time_to_seconds(time_str: Column) -> Column:
    """Convert a string that passes ``is_valid_time`` to seconds since midnight."""
    hhmmss = F.replace(time_str, F.lit(":")).try_cast("int") * F.when(
        F.octet_length(time_str) == 5, 100
    ).otherwise(1)
    return (
        F.floor(hhmmss / 10000) * 3600 + F.floor(hhmmss / 100) % 100 * 60 + hhmmss % 100
    )


def compose_datetime(date_str: Column, time_str: Column) -> Column:
    """Combine date and time strings into a ``timestamp_ntz``, or return null if they are invalid."""
    return F.concat(date_str, F.lit(" "), time_str).try_cast("timestamp_ntz")


def timestamp_from_day_seconds(day: Column, seconds: Column) -> Column:
    """Return the ``timestamp_ntz`` that is ``seconds`` after the start of ``day``."""
    return F.timestamp_add("SECOND", seconds, day.cast("timestamp_ntz"))
