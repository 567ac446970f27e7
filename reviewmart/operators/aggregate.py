"""Grouped totals, subtotals and weighted sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.operators.skew import splittable_join


def attach_group_totals(df: DataFrame, keys: list[str], totals: dict[str, Column]) -> DataFrame:
    """Every row of ``df`` with the totals of its group attached.

    Rows whose key is NULL drop out, as in an inner join.  The totals are
    computed once per key with partial aggregation, and the join back is
    many-to-one and can be split, so a hot key is spread over several tasks.
    """
    grouped = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in totals.items()])
    return splittable_join(df, grouped, keys)


def grouping_level() -> Column:
    """Bit mask of the keys summed away in a cube or rollup row, as INT.

    For keys ``(a, b)``, 0 is a detail row, 1 has ``b`` summed away, 2 has
    ``a`` summed away and 3 is the grand total.  It tells a subtotal apart
    from a detail row whose key happens to be NULL.
    """
    return F.grouping_id().cast("int").alias("grouping_level")


def cube_totals(df: DataFrame, keys: list[str], measures: list[Column]) -> DataFrame:
    """Aggregates for every subset of ``keys``, with ``grouping_level``."""
    return df.cube(*keys).agg(*measures, grouping_level())


def rollup_totals(df: DataFrame, keys: list[str], measures: list[Column]) -> DataFrame:
    """Aggregates for every prefix of ``keys``, with ``grouping_level``."""
    return df.rollup(*keys).agg(*measures, grouping_level())


def exact_sum(value: Column) -> Column:
    """``sum(value)`` accumulated as DECIMAL(38,0), returned as BIGINT.

    Weighted totals multiply measures by combination counts; accumulating in
    38 digits keeps intermediate products and partial sums from overflowing
    64 bits, so only a final total beyond BIGINT can fail.
    """
    return F.sum(value.cast("decimal(38,0)")).cast("bigint")


def weighted_sum(value: Column, weight: Column, name: str) -> Column:
    """``sum(value * weight)``: the sum over ``weight`` copies of each row.

    Reports defined over an expanded fact (one row per combination of
    categories, check-in days and reviews) are answered on one row per
    entity, weighted by its number of combinations.
    """
    product = value.cast("decimal(38,0)") * weight.cast("decimal(38,0)")
    return F.sum(product).cast("bigint").alias(name)
