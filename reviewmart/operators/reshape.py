"""Reshaping nested and wide records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_struct(
    df: DataFrame,
    ids: list[str],
    struct_col: str,
    fields: list[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """One row per id and struct field: ``(ids..., name_col, value_col)``.

    A NULL struct or a NULL field gives a NULL value; no row is dropped, so
    each input row yields exactly ``len(fields)`` rows.
    """
    flat = df.select(*ids, *[F.col(struct_col).getField(f).alias(f) for f in fields])
    return flat.unpivot(ids, fields, name_col, value_col)


def struct_to_columns(
    df: DataFrame,
    ids: list[str],
    struct_col: str,
    fields: list[str],
    default: str | None = None,
    lower: bool = False,
) -> DataFrame:
    """The fields of a struct as top-level columns, missing values defaulted.

    This is the direct form of unpivoting a struct and pivoting it back: one
    projection, no aggregation and no label discovery job.
    """
    out = []
    for f in fields:
        value = F.col(struct_col).getField(f)
        if default is not None:
            value = F.coalesce(value, F.lit(default))
        out.append(value.alias(f.lower() if lower else f))
    return df.select(*ids, *out)
