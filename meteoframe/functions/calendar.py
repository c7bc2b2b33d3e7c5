"""Calendar keys and time-of-day parsing as built-in column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# HH:mm:ss with hour 00-23 and minute, second 00-59.
CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
# yyyy-MM-dd, shape only; calendar validity is checked by parsing.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(c: str | Column) -> Column:
    return F.year(col_of(c)).cast("int")


def month_of(c: str | Column) -> Column:
    return F.month(col_of(c)).cast("int")


def year_month_text(c: str | Column) -> Column:
    """'yyyy-MM' with a zero-padded month."""
    return F.date_format(col_of(c), "yyyy-MM")


def in_year_range(c: str | Column, first_year: int, last_year: int) -> Column:
    """Both years included.

    Written as a comparison with date literals rather than ``year(c)`` so that Catalyst can push it
    into the Parquet scan as a range filter on row-group statistics.
    """
    column = col_of(c)
    return (column >= F.lit(dt.date(first_year, 1, 1))) & (column < F.lit(dt.date(last_year + 1, 1, 1)))


def clock_seconds(c: str | Column) -> Column:
    """Seconds since midnight of an ``HH:mm:ss`` string; null when the text is not a valid time.

    Validated without a regular expression (this runs once per reading): eight characters, two
    colons in place, digits elsewhere, and hour, minute and second in range.
    """
    text = col_of(c)
    hours = F.substring(text, 1, 2).try_cast("int")
    minutes = F.substring(text, 4, 2).try_cast("int")
    seconds = F.substring(text, 7, 2).try_cast("int")
    shaped = (F.length(text) == 8) & (F.translate(text, "0123456789", "") == F.lit("::")) & (F.substring(text, 3, 1) == ":")
    valid = shaped & (hours <= 23) & (minutes <= 59) & (seconds <= 59)
    return F.when(valid, hours * 3600 + minutes * 60 + seconds)


def parse_iso_date(c: str | Column) -> Column:
    """A ``yyyy-MM-dd`` calendar date, or null for anything else (so 1998-02-30 gives null)."""
    text = col_of(c)
    parsed = F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
    return F.when(text.rlike(DATE_PATTERN), parsed)


def observation_instant(date_col: str | Column, seconds_col: str | Column) -> Column:
    """Date plus seconds of day as a zone-free timestamp."""
    midnight = F.to_timestamp_ntz(F.date_format(col_of(date_col), "yyyy-MM-dd"))
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), col_of(seconds_col).cast("decimal(18,6)"))


def days_in_year(year_col: str | Column) -> Column:
    y = col_of(year_col)
    return F.datediff(F.make_date(y + 1, F.lit(1), F.lit(1)), F.make_date(y, F.lit(1), F.lit(1)))


def ntz_epoch_micros(c: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-free timestamp, read off its wall clock.

    Built from the date and clock fields, so the session time zone and its daylight-saving rules
    never enter the arithmetic.
    """
    ts = col_of(c)
    day = F.unix_date(F.to_date(ts)).cast("long")
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long")
    fraction = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    return day * F.lit(86_400_000_000) + clock * F.lit(1_000_000) + fraction


def date_seconds_micros(date_col: str | Column, seconds_col: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a date plus seconds of the day."""
    day = F.unix_date(col_of(date_col)).cast("long")
    return day * F.lit(86_400_000_000) + col_of(seconds_col).cast("long") * F.lit(1_000_000)
