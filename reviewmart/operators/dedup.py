"""Making a table unique on its id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewmart.functions.nulls import missing_count


def _order_terms(df: DataFrame) -> list[Column]:
    """Sort terms that compare rows column by column in table order, NULLs last.

    Each value is preceded by its NULL flag, so a NULL sorts after every value
    and two NULLs compare equal.  Struct columns are compared field by field
    and then carried whole (which no longer changes the order).  Text compares
    by code point (Spark compares UTF-8 bytes), and NaN compares larger than
    every number.  Column ``i`` can be read back from the term ``v{i}``.
    """
    terms: list[Column] = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        terms.append(c.isNull().alias(f"n{i}"))
        if isinstance(f.dataType, StructType):
            for j, sub in enumerate(f.dataType.fields):
                s = c.getField(sub.name)
                terms.append(s.isNull().alias(f"n{i}_{j}"))
                terms.append(s.alias(f"v{i}_{j}"))
        terms.append(c.alias(f"v{i}"))
    return terms


def keep_most_complete(df: DataFrame, keys: list[str] | str) -> DataFrame:
    """One row per non-NULL key: the copy with the fewest missing fields.

    Remaining ties go to the row that is smallest comparing its columns in
    table order with NULLs last, so the survivor does not depend on row order
    or partitioning, and exact copies collapse to one row.

    The choice is an aggregation (``min`` over a struct that starts with the
    preference order and holds the row's values) rather than a window: Spark
    combines each partition's candidates before the shuffle, so a key holding
    a third of all rows still sends only one row per input partition across
    the network.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    columns = df.columns
    preference = F.struct(missing_count(df).alias("missing"), *_order_terms(df))
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    best = df.where(not_null).groupBy(*keys).agg(F.min(preference).alias("best"))
    return best.select(*[F.col("best").getField(f"v{i}").alias(c) for i, c in enumerate(columns)])


def best_copies(df: DataFrame, key: str, repeated: DataFrame) -> DataFrame:
    """:func:`keep_most_complete` where few keys repeat; ``repeated`` holds the ``digest`` (xxhash64) of every key that does.

    All other rows are the only copy of their key and stay where they are, so whole rows are shuffled only
    where there is a choice.  Digests of further keys in ``repeated`` do no harm.  It should be a stored table:
    Spark then knows that it is small and sends it to the rows.
    """
    tagged = df.where(F.col(key).isNotNull()).withColumn("digest", F.xxhash64(key))
    once = tagged.join(repeated, "digest", "left_anti").select(df.columns)
    return once.unionByName(keep_most_complete(tagged.join(repeated, "digest", "left_semi").select(df.columns), key))
