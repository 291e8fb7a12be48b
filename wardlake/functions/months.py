"""Conversions between dates, month labels and consecutive month indexes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(date_col: Column | str) -> Column:
    """Format a date as a year-month string, such as `2025-03`."""
    return F.date_format(date_col, "yyyy-MM")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since January 1970, so consecutive months differ by one."""
    return (F.year(date_col) - 1970) * 12 + F.month(date_col) - 1


def month_start(month_index: Column | str) -> Column:
    """Return the first day of the month for an index produced by `month_number`."""
    return F.add_months(F.expr("DATE '1970-01-01'"), month_index)
