"""Date expressions and calendar attributes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_calendar_date(column: str) -> Column:
    """Cast a timestamp, date or ISO string column to a date."""
    return F.col(column).cast("date")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def in_year(date_col: Column, year: int) -> Column:
    """Check whether a date is in ``year``, using a range to allow Parquet predicate pushdown."""
    return date_col.between(date(year, 1, 1), date(year, 12, 31))


def calendar_attributes(date_col: Column | str) -> dict[str, Column]:
    """Return the date dimension attributes, keyed by column name.

    Weekdays run from Sunday (0) to Saturday (6). ``week`` is the ISO week while ``year`` is the
    calendar year, so 2 January 2022 is in week 52 of year 2022.
    """
    return {
        "day": F.dayofmonth(date_col),
        "weekday": F.dayofweek(date_col) - 1,
        "weekday_name": F.date_format(date_col, "EEEE"),
        "month": F.month(date_col),
        "month_name": F.date_format(date_col, "MMMM"),
        "year": F.year(date_col),
        "week": F.weekofyear(date_col),
        "quarter": F.quarter(date_col),
    }
