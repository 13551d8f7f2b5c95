"""Calendar attributes of a month index."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from salecast.functions.dates import ORIGIN, month_start

# Days in each month of the year, January to December; February is always 28.
DAYS_IN_MONTH = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def month_of_year(block: Column) -> Column:
    """Calendar month 1-12 of a month index counted from January."""
    return (F.pmod(block, F.lit(12)) + 1).cast("int")


def days_per_month(block: Column) -> Column:
    """Length of the month over 30; February counts 28 days in every year."""
    days = F.array(*[F.lit(d) for d in DAYS_IN_MONTH])
    return (F.element_at(days, month_of_year(block)) / F.lit(30.0)).cast("double")


def block_year(block: Column, origin: _dt.date = ORIGIN) -> Column:
    """Calendar year of a month index."""
    return F.year(month_start(block, origin)).cast("int")


def block_start_date(block: Column, origin: _dt.date = ORIGIN) -> Column:
    """First day of the month a month index names."""
    return month_start(block, origin)
