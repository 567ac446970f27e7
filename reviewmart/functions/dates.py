"""Date parsing and weekday labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A leading calendar date such as 2019-3-4 or 2019-03-04, optionally followed
# by a time; anything glued to the day digits disqualifies the value.
LEADING_DATE = r"^\s*(\d{4}-\d{1,2}-\d{1,2})(\D|$)"


def parse_date_prefix(col: Column) -> Column:
    """The leading ``yyyy-M-d`` date of a text value, ignoring a trailing time.

    Leading white space is skipped.  Junk, empty text and impossible dates
    such as ``2019-02-30`` give NULL instead of failing the job.
    """
    return F.try_to_date(F.regexp_extract(col, LEADING_DATE, 1), "yyyy-M-d")


def weekday_name(col: Column, upper: bool = False) -> Column:
    """English weekday name of a date, capitalised (``Monday``) or upper case."""
    name = F.date_format(col, "EEEE")
    return F.upper(name) if upper else name
