"""Helpers for factory wall-clock times. All use ``timestamp_ntz``, so no result depends on the session time zone."""

from datetime import date, datetime, time
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    concat_ws,
    date_add,
    date_sub,
    last_day,
    lit,
    replace,
    rpad,
    sequence,
    struct,
    translate,
    trunc,
    when,
)

from lotloom.functions.columns import ColumnLike, as_column

MINUTE = 60
HOUR = 3600
DAY = 86400

WINDOW_KINDS = ("previous_day", "closing", "month_to_date")

# Spark's casts accept whitespace, unpadded fields, time zones and year 0, so the format is validated first.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"
_DATE_PATTERN = r"\A(?!0000)\d{8}\z"

# Using 0001-01-01 as the epoch keeps second counts non-negative, so integer division rounds down.
_ORIGIN = datetime(1, 1, 1)


class Period(NamedTuple):
    """A date range from ``begin`` (inclusive) to ``end`` (exclusive)."""

    begin: Column
    end: Column

    def contains(self, timestamp: ColumnLike) -> Column:
        """Check whether the timestamp is in range. Literal bounds are constant-folded, enabling predicate pushdown."""
        timestamp = as_column(timestamp)
        return (timestamp >= self.begin.cast("timestamp_ntz")) & (
            timestamp < self.end.cast("timestamp_ntz")
        )


def reporting_window(run_date: Column | date, kind: str) -> Period:
    """Return the date range covered by a run on ``run_date``.

    ``previous_day`` is yesterday. ``closing`` also includes the run date if it is the last day of the month, so the
    month-end close is complete. ``month_to_date`` runs from the start of yesterday's month through the run date.
    """
    today = lit(run_date)
    yesterday = date_sub(today, 1)
    tomorrow = date_add(today, 1)
    if kind == "previous_day":
        return Period(yesterday, today)
    if kind == "closing":
        return Period(
            yesterday, when(today == last_day(today), tomorrow).otherwise(today)
        )
    if kind == "month_to_date":
        return Period(trunc(yesterday, "month"), tomorrow)
    raise ValueError(f"unknown window kind {kind!r}; choose from {WINDOW_KINDS}")


def reporting_windows(run_date: Column) -> Column:
    """Return an array with one ``(kind, begin_day, end_day)`` struct per kind of reporting window."""
    windows = []
    for kind in WINDOW_KINDS:
        begin, end = reporting_window(run_date, kind)
        windows.append(
            struct(
                lit(kind).alias("kind"), begin.alias("begin_day"), end.alias("end_day")
            )
        )
    return array(*windows)


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min)


def timestamp_ntz_lit(value: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` would interpret the value in the system time zone."""
    return lit(value and value.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_timestamp(text: ColumnLike) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null for invalid input."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_day(text: ColumnLike) -> Column:
    """Parse a date in strict ``yyyyMMdd`` format, returning null for invalid input."""
    text = as_column(text)
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def format_compact_timestamp(value: ColumnLike, width: int) -> Column:
    """Format as the first ``width`` digits of ``yyyyMMddHHmmssSSSSSS``: 8 for day precision, 17 for milliseconds."""
    return rpad(translate(as_column(value).cast("string"), "-: .", ""), width, "0")


def format_slash_timestamp(timestamp: ColumnLike) -> Column:
    """Format a timestamp as ``yyyy/MM/dd HH:mm:ss``."""
    return replace(
        as_column(timestamp).cast("string").substr(1, 19), lit("-"), lit("/")
    )


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the exact duration from ``start`` to ``end`` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def to_seconds(timestamp: ColumnLike) -> Column:
    """Convert a timestamp to whole seconds since ``_ORIGIN``, for time bucketing. ``from_seconds`` is the inverse."""
    return (as_column(timestamp) - timestamp_ntz_lit(_ORIGIN)).cast("bigint")


def to_seconds_ceil(timestamp: ColumnLike) -> Column:
    """Like ``to_seconds``, but round fractional seconds up."""
    return ceil(seconds_between(timestamp_ntz_lit(_ORIGIN), timestamp)).cast("bigint")


def from_seconds(seconds: ColumnLike) -> Column:
    return timestamp_ntz_lit(_ORIGIN) + as_column(seconds).cast("interval second")


def bucket_index(value: ColumnLike, width: int) -> Column:
    """Return the index of the bucket of size ``width`` that contains a non-negative value."""
    return call_function("div", as_column(value), lit(width))


def floor_timestamp(timestamp: ColumnLike, seconds: int = 1) -> Column:
    """Truncate a timestamp to a whole second, or to a multiple of ``seconds`` such as ``HOUR``."""
    return from_seconds(bucket_index(to_seconds(timestamp), seconds) * seconds)


def date_range(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the dates from ``start`` through ``end``, or null if ``start > end``, where ``sequence`` would descend."""
    start, end = as_column(start), as_column(end)
    return when(start <= end, sequence(start, end))
