"""Timestamp parsing, arithmetic and bucketing.

All timestamps are `timestamp_ntz` values in UTC. They are never cast to a time-zone-aware type,
so results do not depend on the session time zone or its daylight-saving gaps.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    regexp_extract,
    substring,
    trim,
    trunc,
    unix_date,
    when,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)

_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"


def time_literal(dt: datetime) -> Column:
    """Create a UTC `timestamp_ntz` literal. A naive `dt` is treated as UTC."""
    return lit(to_utc(dt).isoformat(" ")).cast("timestamp_ntz")


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. A naive `dt` is treated as UTC."""
    return dt.replace(tzinfo=None) - (dt.utcoffset() or timedelta())


def _shift_to_utc(local_time: Column, offset: Column) -> Column:
    utc_time = local_time - offset.try_cast("interval hour to minute")
    return when(offset.isin("+00:00", ""), local_time).otherwise(utc_time)


def parse_time_text(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss`, with an optional offset such as `-05:00`, into a UTC timestamp.

    Leading and trailing spaces are ignored. Returns null for other formats and invalid dates.
    """
    text = trim(text)
    local_time = substring(text, 1, 19).try_cast("timestamp_ntz")
    matches_format = text.rlike(
        rf"^{_DATE_PATTERN} {_TIME_PATTERN}(?:{_OFFSET_PATTERN})?\z"
    )
    return when(matches_format, _shift_to_utc(local_time, substring(text, 20, 6)))


def parse_iso_time(text: Column) -> Column:
    """Read an ISO 8601 time such as `2021-06-02T08:00:00Z` as UTC; null if it is none."""
    offset = regexp_extract(text, rf"({_OFFSET_PATTERN})\z", 1)
    return _shift_to_utc(text.try_cast("timestamp_ntz"), offset)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from `start` to `end`, negative if `end` is earlier."""
    return (end - start).cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the fractional minutes from `start` to `end`."""
    return (end - start).cast("decimal(18,6)").cast("double") / 60


def time_bucket_index(time: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing `time`, counted from the Unix epoch."""
    return floor(seconds_between(time_literal(EPOCH), time) / width.total_seconds())


def time_bucket_start(time: Column, width: timedelta) -> Column:
    """Floor the timestamp to a multiple of `width`, which must be a whole number of seconds."""
    return time_literal(EPOCH) + lit(width) * time_bucket_index(time, width)


def epoch_day(time: Column) -> Column:
    """Convert a timestamp or date to days since the Unix epoch."""
    return unix_date(time.cast("date"))


def month_start(time: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(time.cast("date"), "month")
