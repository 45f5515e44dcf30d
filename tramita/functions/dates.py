"""Date and timestamp parsing, and period formatting.

Each parser validates the format with a regex and the calendar value with ``try_cast``, so invalid
input returns null instead of raising, and each row is parsed independently. Timestamps have no
time zone, and nothing here depends on the session time zone.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    element_at,
    expr,
    lit,
    ltrim,
    month,
    sequence,
    trunc,
    when,
    year,
)

from tramita.functions.text import WHITESPACE

# Month names: portals label periods in Spanish, run summaries in English.
SPANISH_MONTHS = (
    "Enero Febrero Marzo Abril Mayo Junio Julio Agosto Septiembre Octubre Noviembre Diciembre"
).split()
ENGLISH_MONTHS = (
    "January February March April May June July August September October November December"
).split()

_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first_day`` through ``last_day``."""

    first_day: date
    last_day: date

    @classmethod
    def month_before(cls, run_date: date) -> Period:
        """Return the filing period for ``run_date``: the previous calendar month."""
        last_day = run_date.replace(day=1) - timedelta(days=1)
        return cls(last_day.replace(day=1), last_day)

    @classmethod
    def of_months(cls, start: date, end: date) -> Period:
        """Return the period covering the full calendar months from ``start`` through ``end``."""
        _, days_in_month = calendar.monthrange(end.year, end.month)
        return cls(start.replace(day=1), end.replace(day=days_in_month))

    def bounds(self, separator: str = "T") -> tuple[str, str]:
        """Return the first and last second of the period as ISO 8601 strings."""
        return (
            f"{self.first_day}{separator}00:00:00",
            f"{self.last_day}{separator}23:59:59",
        )

    def day_labels(self) -> tuple[str, str]:
        """Format the first and last day as ``dd-MM-yyyy``."""
        return f"{self.first_day:%d-%m-%Y}", f"{self.last_day:%d-%m-%Y}"

    def english_label(self) -> str:
        """Format the period's last month in English, e.g. ``September 2025``."""
        return f"{ENGLISH_MONTHS[self.last_day.month - 1]} {self.last_day.year}"

    def holds(self, timestamp: Column) -> Column:
        """Check whether a timestamp, or a string starting with an ISO date, is in the period."""
        return timestamp.try_cast("date").between(self.first_day, self.last_day)

    def holds_text(self, flog: Column) -> Column:
        """Check whether a log timestamp is in the period using string comparison.

        Well-formed timestamps sort lexicographically, so the predicate is pushed down to the
        Parquet scan and out-of-range rows are never parsed. The format is not validated.
        """
        return flog.between(*self.bounds(" "))


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"^{pattern}\z"), text).try_cast(data_type)


def stamp(flog: Column) -> Column:
    """Parse a timestamp in exactly ``yyyy-MM-dd HH:mm:ss`` format; null if invalid."""
    return _cast_if_matches(flog, f"{_DATE_PATTERN} {_TIME_PATTERN}", "timestamp_ntz")


def is_malformed_timestamp(flog: Column) -> Column:
    """Check whether a log timestamp is non-null but cannot be parsed."""
    return flog.isNotNull() & stamp(flog).isNull()


def strict_date(text: Column) -> Column:
    """Parse a date in exactly ``yyyy-MM-dd`` format; null if invalid."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def date_or_time(text: Column) -> Column:
    """Parse an ISO date (as midnight) or timestamp (up to microseconds); null if invalid."""
    return _cast_if_matches(
        text, rf"{_DATE_PATTERN}([T ]{_TIME_PATTERN}(\.\d{{1,6}})?)?", "timestamp_ntz"
    )


def looks_year_first(text: Column) -> Column:
    """Check whether the text starts with a ``yyyy-MM-dd`` pattern, using hyphens or slashes."""
    return text.rlike(rf"^[{WHITESPACE}]*+{_YEAR_PATTERN}[-/]\d\d[-/]\d\d")


def looks_day_first(text: Column) -> Column:
    """Check whether the text starts with a ``dd-MM-yyyy`` pattern, using hyphens or slashes."""
    return text.rlike(rf"^[{WHITESPACE}]*+\d\d[-/]\d\d[-/]{_YEAR_PATTERN}")


def loose_date(text: Column) -> Column:
    """Parse a hand-entered date: year or day first, hyphens or slashes, trailing text ignored."""
    trimmed = ltrim(text, lit(WHITESPACE))

    def to_iso_string(year_pos: int, month_pos: int, day_pos: int) -> Column:
        parts = (
            trimmed.substr(year_pos, 4),
            trimmed.substr(month_pos, 2),
            trimmed.substr(day_pos, 2),
        )
        return concat_ws("-", *parts)

    return (
        when(looks_year_first(text), to_iso_string(1, 6, 9))
        .when(looks_day_first(text), to_iso_string(7, 4, 1))
        .try_cast("date")
    )


def truncate_to_month(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def month_sequence(start: Column, end: Column) -> Column:
    """Build an array of month start dates from ``start`` through ``end``."""
    return sequence(start, end, expr("INTERVAL 1 MONTH"))


def format_spanish_month(date_col: Column) -> Column:
    """Format a date as a portal month label, e.g. ``Enero 2024``, regardless of host locale."""
    month_name = element_at(lit(SPANISH_MONTHS), month(date_col))
    return concat(month_name, lit(" "), year(date_col).cast("string"))


def to_wall_clock_seconds(timestamp: Column) -> Column:
    """Return whole seconds since 0001-01-01, for time differences that ignore time zones."""
    return (timestamp - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast("long")
