"""Helpers for local timestamps and dates.

``date_format`` and ``date_trunc`` convert local timestamps through the session time zone, which
shifts those that fall in a DST gap. Everything here is independent of the time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerpost.schemas import TIME


def start_of_day(day: date) -> Column:
    """Return local midnight at the start of ``day``."""
    return F.lit(day).cast(TIME)


def local_time(time: datetime) -> Column:
    return F.lit(time.isoformat()).cast(TIME)


def latest_first_sort_key(time: Column) -> Column:
    """Return an interval that puts later timestamps first when sorted ascending."""
    return start_of_day(date(1970, 1, 1)) - time


def start_of_month(time: Column) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(time.cast("date"), "month")


def days_until(time: Column, day: date) -> Column:
    """Return the number of calendar days from the date of ``time`` to ``day``."""
    return F.datediff(F.lit(day), time.cast("date"))


def format_date_stamp(day: Column) -> Column:
    """Format a date like ``20250505``."""
    return F.replace(day.cast("string"), F.lit("-"), F.lit(""))


def format_long_date(day: date) -> Column:
    """Format a date like ``May 5, 2025``."""
    return F.date_format(F.lit(day), "MMMM d, yyyy")


def log_time(time: Column) -> Column:
    """Format a timestamp like ``2025-05-05 08:07:59,160``, truncated to milliseconds."""
    text = time.cast("string")
    milliseconds = F.rpad(F.regexp_extract(text, r"\.(\d+)", 1), 3, "0")
    return F.concat(F.substring_index(text, ".", 1), F.lit(","), milliseconds)
