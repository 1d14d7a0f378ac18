"""Calendar expressions over the published date text and feed timestamps.

Dates arrive as text, ``yyyy-MM-dd`` optionally followed by a time suffix such
as ``T00:00:00.000Z``. Only the first ten characters carry the day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dosewise.functions.arith import floor_div

DATE_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def admin_day(text: Column | str, strict: bool = True) -> Column:
    """Day of a date text, read from its first 10 characters.

    With ``strict`` an invalid prefix raises at run time and fails the job,
    whatever the session's ANSI setting; otherwise it yields null.
    """
    text = _col(text)
    prefix = F.substring(text, 1, 10)
    # The shape check keeps the parse as strict as the yyyy-MM-dd pattern; the cast
    # rejects impossible days such as 2021-02-30.
    parsed = F.when(prefix.rlike(DATE_SHAPE), prefix.try_cast("date"))
    if not strict:
        return parsed
    message = F.concat(F.lit("invalid admin_date: "), F.coalesce(text, F.lit("<null>")))
    return F.coalesce(parsed, F.raise_error(message))


def month_start(day: Column | str) -> Column:
    """First day of the calendar month."""
    return F.trunc(_col(day), "month")


def month_name(day: Column | str) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(_col(day), "MMMM")


def days_in_month(day: Column | str) -> Column:
    """Length of the day's calendar month in its own year."""
    return F.dayofmonth(F.last_day(_col(day)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    days = floor_div(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the whole UTC hour holding an instant."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(floor_div(micros, F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def day_start_micros(day: Column | str, plus_days: int = 0) -> Column:
    """Microseconds since the epoch of ``day + plus_days`` at 00:00 UTC."""
    return (F.unix_date(_col(day)).cast("long") + F.lit(plus_days)) * F.lit(MICROS_PER_DAY)
