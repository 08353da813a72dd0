"""Date and timestamp helpers that do not depend on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_sql(timestamp: datetime) -> str:
    """Format a naive UTC datetime as a SQL `timestamp_ntz` literal."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive UTC datetime to a literal `timestamp_ntz` column."""
    return F.expr(timestamp_sql(timestamp))


def year_month(date: Column) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(date, "yyyy-MM")


def month_number(month: Column) -> Column:
    """Convert a yyyy-MM month of any year to an index where consecutive months differ by 1."""
    year = F.left(month, F.length(month) - len("-MM"))
    return year.cast("int") * 12 + F.substring_index(month, "-", -1).cast("int")
