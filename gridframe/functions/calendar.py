"""Calendar expressions over zone-less timestamps and plain years.

Weekdays count from Monday = 1 (Spark's ``dayofweek`` starts on Sunday, so
``weekday() + 1`` is used).  Hours of the year count from 1 at 1 January 00:00.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January first, used in series names.
MONTH_ABBR = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(ts: Column | str) -> Column:
    """Weekday with Monday = 1 .. Sunday = 7."""
    return (F.weekday(_col(ts)) + 1).cast("int")


def hour_of_year(ts: Column | str) -> Column:
    """Hour number within the calendar year, 1 at 1 January 00:00."""
    t = _col(ts)
    return ((F.dayofyear(t) - 1) * 24 + F.hour(t) + 1).cast("int")


def hours_in_year(year: Column | str) -> Column:
    """8,760, or 8,784 in a Gregorian leap year."""
    y = _col(year)
    return (F.dayofyear(F.make_date(y, F.lit(12), F.lit(31))) * 24).cast("int")


def jan1_weekday(year: Column | str) -> Column:
    """Weekday (Monday = 1) of 1 January of ``year``."""
    return (F.weekday(F.make_date(_col(year), F.lit(1), F.lit(1))) + 1).cast("int")


def month_abbr(month: Column | str) -> Column:
    """English three-letter month name of a month number 1-12."""
    return F.date_format(F.make_date(F.lit(2000), _col(month), F.lit(1)), "MMM")


def with_calendar(df, ts: str = "ts"):
    """Add year, month, day, hour_of_day, day_of_week and hour_of_year of ``ts``."""
    t = F.col(ts)
    return df.withColumns(
        {
            "year": F.year(t).cast("int"),
            "month": F.month(t).cast("int"),
            "day": F.dayofmonth(t).cast("int"),
            "hour_of_day": F.hour(t).cast("int"),
            "day_of_week": day_of_week(t),
            "hour_of_year": hour_of_year(t),
        }
    )
