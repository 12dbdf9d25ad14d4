"""Dates as interval numbers: whole days, months or years since 1970-01-01,
which turns shifting a date by intervals into an addition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTERVALS = ("D", "M", "Y")


def _column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def interval_number(date: Column | str, interval: str) -> Column:
    """Number of the day (D), month (M) or year (Y) that holds ``date``; the
    one that holds 1970-01-01 is 0, earlier ones are negative."""
    d = _column(date)
    years = F.year(d) - 1970
    return {"D": F.unix_date(d), "M": years * 12 + F.month(d) - 1, "Y": years}[interval].cast("int")


def interval_start(number: Column | str, interval: str) -> Column:
    """First day of the interval with this number."""
    n, first = _column(number).cast("int"), F.lit("1970-01-01").cast("date")
    return F.date_from_unix_date(n) if interval == "D" else F.add_months(first, n * (12 if interval == "Y" else 1))
