"""Timestamp parsing and calendar arithmetic.

All calendar arithmetic here works on epoch microseconds, so a UTC day or hour comes out
the same whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions.util import as_col

# White space removed from both ends of text fields before they are read.
WHITESPACE = " \t\n\r\f\u000b"

# Accepted transaction-date text after trimming: a date, optionally followed by a space or
# "T" and a time of day with an optional fraction of a second.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def trim_ws(col) -> Column:
    """Trim spaces, tabs and line breaks from both ends of a string column."""
    return F.trim(as_col(col), F.lit(WHITESPACE))


def parse_transaction_date(col) -> Column:
    """Parse landed transaction-date text into a UTC timestamp, or null.

    Accepts ``yyyy-MM-dd`` (midnight) and ``yyyy-MM-dd HH:mm:ss`` with a space or ``T``
    and an optional fraction of a second, after trimming white space. Impossible calendar
    values (2026-02-30, hour 24) and any other text give null; nothing raises, whatever
    the ANSI setting. Fractions beyond microseconds are truncated.
    """
    text = trim_ws(col)
    with_time = F.when(F.length(text) == 10, F.concat(text, F.lit(" 00:00:00"))).otherwise(
        F.regexp_replace(text, "T", " ")
    )
    # The explicit Z pins the text to UTC regardless of the session time zone.
    parsed = F.concat(with_time, F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(DATE_TEXT_PATTERN), parsed)


def _micros(col) -> Column:
    return F.unix_micros(as_col(col))


def utc_day(col) -> Column:
    """UTC calendar day of a timestamp as a date."""
    m = _micros(col)
    day_number = ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day_number)


def utc_hour_start(col) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    m = _micros(col)
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def utc_hour_of_day(col) -> Column:
    """Hour of the day (0-23) in UTC."""
    return (F.pmod(_micros(col), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def hours_between(later, earlier) -> Column:
    """``later - earlier`` in hours, as a double."""
    return (_micros(later) - _micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def format_timestamp(col) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss`` text in UTC, dropping fractions of a second."""
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), as_col(col)),
                         "yyyy-MM-dd HH:mm:ss")
