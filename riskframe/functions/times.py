"""Date and time expressions. Strings without a time zone are treated as UTC, regardless of the session time zone."""

import calendar
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_date,
    date_from_unix_date,
    floor,
    lit,
    month,
    pmod,
    substring,
    timestamp_diff,
    unix_timestamp,
    when,
    year,
)

from riskframe.functions.values import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_DATE = r"\A\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d++)?+)?+)"
_WHOLE_SECONDS_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def parse_timestamp(text: ColumnOrName, bare_date: bool = True) -> Column:
    """Parse an ISO datetime string as ``timestamp_ntz``, returning null for any other input.

    A date-only string is parsed as midnight, or as null if ``bare_date`` is false.
    """
    return _extract_if_iso_timestamp(as_column(text), as_column(text), bare_date)


def epoch_seconds(text: ColumnOrName) -> Column:
    """Parse an ISO string to floored epoch seconds, or null if invalid. A date-only string is parsed as midnight."""
    # Dropping the fraction before parsing also floors pre-1970 timestamps, where division would round up.
    return unix_timestamp(
        _extract_if_iso_timestamp(
            as_column(text), substring(text, 1, _WHOLE_SECONDS_LENGTH), bare_date=True
        )
    )


def _extract_if_iso_timestamp(
    text: Column, text_to_parse: Column, bare_date: bool
) -> Column:
    """Validate the format, then cast. A plain cast would accept a year alone and silently drop a zone offset."""
    pattern = rf"{_DATE}{_TIME_OF_DAY}{'?+' if bare_date else ''}\z"
    return when(text.rlike(pattern), text_to_parse).try_cast("timestamp_ntz")


def seconds_early(timestamp: ColumnOrName, earliest: ColumnOrName) -> Column:
    """Return the whole seconds by which ``timestamp`` precedes ``earliest``, or null if it does not.

    The comparison includes fractional seconds, so the result can be 0.
    """
    return when(
        as_column(timestamp) < as_column(earliest),
        timestamp_diff("SECOND", timestamp, earliest),
    )


def period_number(epoch: ColumnOrName, seconds: int) -> Column:
    """Return the index of the tumbling window of length ``seconds``, counting from 0 at the Unix epoch."""
    return floor(as_column(epoch) / seconds)


def period_start(epoch: ColumnOrName, seconds: int) -> Column:
    """Round ``epoch`` down to a multiple of ``seconds``."""
    return period_number(epoch, seconds) * seconds


def date_string(epoch: ColumnOrName) -> Column:
    """Format epoch seconds as a ``yyyy-MM-dd`` UTC date."""
    return date_from_unix_date(period_number(epoch, DAY).cast("int")).cast("string")


def month_number(epoch: ColumnOrName) -> Column:
    """Convert epoch seconds to the UTC month as a ``yyyyMM`` integer, such as 202603."""
    utc_date = date_from_unix_date(period_number(epoch, DAY).cast("int"))
    return 100 * year(utc_date) + month(utc_date)


def hour_of_day(epoch: ColumnOrName) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return pmod(period_number(epoch, HOUR), lit(24)).cast("int")


def night_flag(hour: ColumnOrName, start: int = 0, end: int = 6) -> Column:
    """Return true for hours in ``[start, end)``. The range wraps around midnight when ``start > end``."""
    hour = as_column(hour)
    if start > end:
        return (hour >= start) | (hour < end)
    return (hour >= start) & (hour < end)


def latest_birth_year(as_of: date | None, min_age: int) -> Column:
    """Return the latest birth year eligible to hold an account on ``as_of`` (today if None)."""
    return year(current_date() if as_of is None else lit(as_of)) - min_age


def to_epoch_seconds(value: date | datetime) -> int:
    """Convert a Python date or datetime to epoch seconds, treating naive values as UTC."""
    return calendar.timegm(
        value.utctimetuple() if isinstance(value, datetime) else value.timetuple()
    )
