"""Date and time parsing, and calendar month arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    next_day,
    pmod,
    regexp_replace,
    substring,
    unix_seconds,
    when,
)

from areal.functions.columns import ColumnOrName, as_column

# Date formats used in the police files: 2024-01-15, 8/20/2024 12:00:00 AM and 01/15/2024.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_US_DATETIME_PATTERN = (
    rf"\d\d?/\d\d?/{_YEAR_PATTERN} (?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]"
)
_US_DATE_PATTERN = rf"\d\d/\d\d/{_YEAR_PATTERN}"

_TIME_OF_DAY_PATTERN = r"\A(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?\z"
_SECONDS_PER_DAY = 86_400


def reported_date(text: ColumnOrName) -> Column:
    """Parse a date in any of the three supported formats; null if unrecognized or invalid.

    Any text after an ISO date is ignored.
    """
    text = as_column(text)
    year_first = regexp_replace(text, r"\A(\d+)/(\d+)/(\d+).*", "$3-$1-$2")
    return (
        when(text.rlike(rf"\A{_ISO_DATE_PATTERN}"), substring(text, 1, 10))
        .when(
            text.rlike(rf"\A(?:{_US_DATETIME_PATTERN}|{_US_DATE_PATTERN})\z"),
            year_first,
        )
        .try_cast("date")
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd date; null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def hour_of_day(text: ColumnOrName) -> Column:
    """Extract the hour from an HH:mm or HH:mm:ss string; null if the time is invalid."""
    text = as_column(text)
    return when(text.rlike(_TIME_OF_DAY_PATTERN), substring(text, 1, 2).try_cast("int"))


def week_start(date: ColumnOrName) -> Column:
    """Return the Sunday on or before the date."""
    return date_sub(next_day(date, "Sunday"), 7)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date, regardless of the session time zone."""
    epoch_days = floor(unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def to_month_index(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return as_column(year).cast("long") * 12 + as_column(month) - 1


def from_month_index(month_index: ColumnOrName) -> tuple[Column, Column]:
    """Convert a month index to `(year, month)`; the inverse of `to_month_index`."""
    month_index = as_column(month_index)
    return floor(month_index / 12).cast("int"), (pmod(month_index, lit(12)) + 1).cast(
        "int"
    )
