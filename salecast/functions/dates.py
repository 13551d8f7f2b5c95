"""Sale-date parsing and month-index arithmetic.

A sale date is day.month.year text.  It is well formed when it is exactly one or
two digits of day, a dot, one or two digits of month, a dot and four digits of
year, naming a real calendar day.  Anything else (spaces, ISO form, day 31 of
February, month 13, a letter for a digit) is malformed and the row is
quarantined rather than guessed at.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a well-formed sale date: d.m.yyyy with one or two digit day and month.
DATE_TEXT_PATTERN = r"^[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}$"
# Spark datetime pattern that reads padded and unpadded day and month.
DATE_FORMAT = "d.M.yyyy"
# Month index 0 is January 2013.
ORIGIN = _dt.date(2013, 1, 1)

_MICROS_PER_DAY = 86_400_000_000


def parse_sale_date(text: Column) -> Column:
    """The day named by well-formed date text, else NULL (never an error)."""
    return F.when(text.rlike(DATE_TEXT_PATTERN),
                  F.try_to_date(text, DATE_FORMAT))


def is_well_formed(text: Column) -> Column:
    """True when the text is a well-formed sale date; NULL text is malformed."""
    return F.coalesce(parse_sale_date(text).isNotNull(), F.lit(False))


def month_start(block: Column, origin: _dt.date = ORIGIN) -> Column:
    """First calendar day of month index ``block``."""
    return F.add_months(F.lit(origin), block)


def month_index(day: Column, origin: _dt.date = ORIGIN) -> Column:
    """Month index of a date: months since ``origin``'s month."""
    return ((F.year(day) - origin.year) * 12 + F.month(day) - origin.month).cast("int")


def month_end_micros(block: Column, origin: _dt.date = ORIGIN) -> Column:
    """Epoch microseconds of the first UTC instant after month ``block``.

    Works on epoch numbers, so the result does not depend on the session time
    zone.
    """
    return F.unix_date(month_start(block + 1, origin)).cast("long") * F.lit(_MICROS_PER_DAY)


def whole_days_between_micros(later_micros: Column, earlier_micros: Column) -> Column:
    """Whole days (rounded down) from one epoch-microsecond instant to a later one."""
    return F.floor((later_micros - earlier_micros) / F.lit(_MICROS_PER_DAY)).cast("int")
