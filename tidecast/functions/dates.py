"""Date detection and parsing. Unparseable text returns null regardless of the session's ANSI mode or time zone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SYNTHETIC_START_DATE = datetime.date(2018, 1, 1)
EPOCH = datetime.date(1970, 1, 1)
MICROSECONDS_PER_DAY = 86_400_000_000

# Matches a date-like prefix: year first or year last, separated by '-', '/' or ':'.
DATE_LIKE_PATTERN = r"\A(?:\d{4}[-/:]\d{1,2}[-/:]\d{1,2}|\d{1,2}[-/:]\d{1,2}[-/:]\d{4})"

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_YEAR_FIRST_PATTERN = (
    rf"\A([1-9]\d{{3}})([-/:])(\d\d?)\2(\d\d?)((?: {_TIME_PATTERN})?)\z"
)
_MONTH_FIRST_PATTERN = (
    rf"\A(0?\d|1[0-2])([-/:])(\d\d?)\2([1-9]\d{{3}})((?: {_TIME_PATTERN})?)\z"
)
_DAY_FIRST_PATTERN = rf"\A(\d\d)([-/:])(\d\d?)\2([1-9]\d{{3}})((?: {_TIME_PATTERN})?)\z"


def looks_like_date(text: Column) -> Column:
    """Check whether the text has a date-like prefix. Trailing text is allowed, and the date is not validated."""
    return text.rlike(DATE_LIKE_PATTERN)


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a ``timestamp_ntz`` in strict ``yyyy-MM-dd HH:mm:ss`` format."""
    return F.when(
        text.rlike(rf"\A{_ISO_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def combine_date_and_time(date_text: Column, time_text: Column) -> Column:
    """Combine ``yyyy-MM-dd`` and ``HH:mm:ss`` columns into a timestamp. A null time defaults to midnight."""
    return parse_iso_timestamp(
        F.concat(date_text, F.lit(" "), F.coalesce(time_text, F.lit("00:00:00")))
    )


def parse_mixed_timestamp(text: Column) -> Column:
    """Parse year-month-day, month-day-year or, if the first number exceeds 12, day-month-year.

    The date parts must use the same separator (``-``, ``/`` or ``:``); a trailing `` HH:mm:ss`` is optional.
    """
    normalised = (
        F.when(
            text.rlike(_YEAR_FIRST_PATTERN),
            F.regexp_replace(text, _YEAR_FIRST_PATTERN, "$1-$3-$4$5"),
        )
        .when(
            text.rlike(_MONTH_FIRST_PATTERN),
            F.regexp_replace(text, _MONTH_FIRST_PATTERN, "$4-$1-$3$5"),
        )
        .when(
            text.rlike(_DAY_FIRST_PATTERN),
            F.regexp_replace(text, _DAY_FIRST_PATTERN, "$4-$3-$1$5"),
        )
    )
    return normalised.try_cast("timestamp_ntz")


def parse_any_timestamp(text: Column) -> Column:
    """Parse with :func:`parse_mixed_timestamp`, falling back to ISO 8601.

    The fallback handles variants found in exported files: a ``T`` separator, fractional seconds or no seconds.
    """
    return F.coalesce(
        parse_mixed_timestamp(text),
        F.when(looks_like_date(text), text.try_cast("timestamp_ntz")),
    )


def epoch_days(timestamp: Column) -> Column:
    """Convert a date or timestamp to fractional days since 1970-01-01, using wall-clock time."""
    epoch = F.lit(EPOCH.isoformat()).cast("timestamp_ntz")
    return (
        F.timestamp_diff("MICROSECOND", epoch, timestamp.cast("timestamp_ntz"))
        / MICROSECONDS_PER_DAY
    )


def stand_in_date(day_number: Column) -> Column:
    """Convert a synthetic day number to a calendar date."""
    return F.date_add(F.lit(SYNTHETIC_START_DATE), day_number.cast("int"))


def synthetic_epoch_days(day_number: Column) -> Column:
    """Convert a synthetic day number to :func:`epoch_days`, even beyond the supported date range."""
    return (day_number + (SYNTHETIC_START_DATE - EPOCH).days).cast("double")
