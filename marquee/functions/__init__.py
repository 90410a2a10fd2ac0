"""Column expressions shared by the operators.

All are built-in Spark expressions, so they compile into whole-stage code and never leave
the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(col: Column | str) -> Column:
    """First day of the calendar month of a date or zone-less timestamp, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "month")


def timestamp_ntz(value: dt.datetime) -> Column:
    """A zone-less timestamp literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def ratio_or_null(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, null when the denominator is null or zero."""
    return F.try_divide(numerator, F.when(denominator != 0, denominator))


def report_month(report_file: Column) -> Column:
    """Month named by the ``YYYY-MM`` folder of a delivered report path, as a date."""
    ym = F.regexp_extract(report_file, r"(?:^|/)(\d{4}-\d{2})/", 1)
    return F.concat(ym, F.lit("-01")).try_cast("date")
