"""Numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^\s*[+-]?[0-9]+\s*$"


def whole_number(col: Column) -> Column:
    """A text value read as a BIGINT when it is a whole number, else NULL.

    White space around the number and a leading sign are allowed; values such
    as ``x``, ``1.5``, an empty string or an out-of-range number give NULL.
    """
    return F.when(
        col.rlike(WHOLE_NUMBER), F.regexp_replace(col, r"\s", "").try_cast("bigint")
    )
