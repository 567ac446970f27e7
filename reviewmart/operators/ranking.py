"""Sorting with full tie-breakers, top-k and top-k per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_spec(primary: list[tuple[str, str]], columns: list[str]) -> list[Column]:
    """Sort order: ``primary`` (name, "asc"|"desc") keys, then the other ``columns``.

    Every key puts NULLs last.  The remaining output columns break ties
    ascending, so limits and row order are deterministic.
    """
    spec: list[Column] = []
    used = set()
    for name, direction in primary:
        c = F.col(name)
        spec.append(c.desc_nulls_last() if direction == "desc" else c.asc_nulls_last())
        used.add(name)
    spec.extend(F.col(c).asc_nulls_last() for c in columns if c not in used)
    return spec


def ordered(df: DataFrame, primary: list[tuple[str, str]]) -> DataFrame:
    """``df`` sorted by ``primary`` keys with the other columns as tie-breakers."""
    return df.orderBy(*sort_spec(primary, df.columns))


def top_k(df: DataFrame, primary: list[tuple[str, str]], k: int, offset: int = 0) -> DataFrame:
    """Rows ``offset+1 .. offset+k`` in the order of :func:`ordered`.

    Spark plans ``orderBy(...).limit(n)`` as a per-partition top-n followed by
    a merge of ``n`` rows per partition, so no task sorts the whole input.
    """
    if offset:
        return ordered(df, primary).limit(offset + k).offset(offset)
    return ordered(df, primary).limit(k)


def top_k_per_group(
    df: DataFrame,
    groups: list[str],
    order: list[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k (no gaps, no ties) within each group.

    Spark limits each partition to ``k`` rows per group before the shuffle
    (a window group limit), so a group holding a third of the rows ships at
    most ``k`` rows per input partition.
    """
    w = Window.partitionBy(*[F.col(g) for g in groups]).orderBy(*order)
    return (
        df.withColumn(rank_name, F.row_number().over(w))
        .where(F.col(rank_name) <= k)
        .withColumn(rank_name, F.col(rank_name).cast("int"))
    )
