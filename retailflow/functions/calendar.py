"""Date keys, names and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKEND_DAYS = ("Saturday", "Sunday")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c) -> Column:
    """Integer ``yyyyMMdd`` key of a date; null stays null."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_name(c) -> Column:
    return F.date_format(_col(c), "MMMM")


def day_name(c) -> Column:
    """Full English weekday name (``Saturday``), not the three-letter form."""
    return F.date_format(_col(c), "EEEE")


def weekend_flag(day: Column) -> Column:
    """1 for Saturday or Sunday, else 0 (also 0 for null)."""
    return F.when(day.isin(*WEEKEND_DAYS), F.lit(1)).otherwise(F.lit(0))


def days_between(end, start) -> Column:
    """Calendar days from ``start`` to the date of ``end``; time of day ignored."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def month_label(c) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(_col(c), "yyyy-MM")


def week_start(c) -> Column:
    """Monday of the ISO week containing the date."""
    return F.date_trunc("week", _col(c)).cast("date")
