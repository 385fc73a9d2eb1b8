"""Date parsing that never fails: text that does not parse becomes null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January first; used to read month columns such as 'Mar-26'.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]

# Two-digit years below this pivot are 20yy, the rest 19yy.
CENTURY_PIVOT = 69


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: str | Column) -> Column:
    """A date when the text is exactly a valid yyyy-MM-dd calendar date, else null."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))


def parse_month_year(c: str | Column) -> Column:
    """The first day of the month for text such as 'Mar-26' (any case), else null.

    The month is looked up in a fixed English table rather than parsed with a
    locale-dependent pattern, and the century follows the two-digit-year pivot.
    """
    c = _col(c)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
                             F.lower(F.substring(c, 1, 3))).cast("int")
    yy = F.substring(c, 5, 2).cast("int")
    year = F.when(yy < CENTURY_PIVOT, yy + 2000).otherwise(yy + 1900)
    return F.when(c.rlike(r"^[A-Za-z]{3}-[0-9]{2}\z") & (month > 0),
                  F.make_date(year, month, F.lit(1)))


def month_start(c: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def utc_hour(ts: str | Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    tz = F.current_timezone()
    return F.from_utc_timestamp(F.date_trunc("hour", F.to_utc_timestamp(_col(ts), tz)), tz)
