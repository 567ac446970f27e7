"""Counting missing values in a row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType


def is_missing(col: Column, data_type) -> Column:
    """NULL, or NaN for floating-point columns."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def missing_count(df: DataFrame, columns: list[str] | None = None) -> Column:
    """Number of missing fields in each row.

    NaN counts as missing.  A NULL struct counts once; inside a non-NULL
    struct each missing field counts once.
    """
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    terms = []
    for f in fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StructType):
            inner = [
                is_missing(c.getField(sub.name), sub.dataType).cast("int")
                for sub in f.dataType.fields
            ]
            terms.append(F.when(c.isNull(), F.lit(1)).otherwise(sum_columns(inner)))
        else:
            terms.append(is_missing(c, f.dataType).cast("int"))
    return sum_columns(terms)


def any_missing(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when the row has a missing field (see :func:`missing_count`)."""
    return missing_count(df, columns) > 0


def sum_columns(cols: list[Column]) -> Column:
    """Sum of integer columns as one expression."""
    if not cols:
        return F.lit(0)
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total
