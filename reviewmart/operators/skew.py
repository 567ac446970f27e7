"""Spreading the expansion of busy entities over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fact rows one (entity, salt) pair should produce at most, roughly.  A busy entity then has
# many more salts than there are partitions, so hashing deals its rows out evenly.
TARGET_ROWS_PER_SALT = 1 << 15


def splittable_join(rows: DataFrame, per_key: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined to ``per_key``, which has one row per value of ``keys``, so that a busy key can be split.

    Adaptive execution splits a skewed partition only where both sides come straight from a shuffle
    for the join.  A table grouped by the keys is dealt out already and would be joined as it lies, with
    all rows of a busy key in one task.  A further join key that is always 0 makes Spark deal out both sides anew.
    """
    zero = F.pmod(F.xxhash64(*keys), F.lit(1))
    return rows.withColumn("_zero", zero).join(per_key.withColumn("_zero", zero), [*keys, "_zero"], how).drop("_zero")


def salted_entity_join(
    details: DataFrame,
    entities: DataFrame,
    key: str,
    detail_id: str,
    load: Column,
    target_rows: int = TARGET_ROWS_PER_SALT,
) -> DataFrame:
    """``details`` joined many-to-one to ``entities`` on ``key``, busy entities salted.

    ``load`` is, per entity row, the number of rows its details will expand
    into after the join.  An entity gets ``ceil(load / target_rows)`` salts;
    each detail row takes the salt ``xxhash64(detail_id) mod salts`` and the
    entity row is copied once per salt.  Both sides are hash-partitioned on
    (key, salt) into ``spark.sql.shuffle.partitions`` partitions, so the rows
    of one busy entity - which may hold a third of all details - are split
    evenly over many tasks, and every later ``explode`` runs there, whichever
    join strategy Spark then picks.  The partition count is explicit because
    adaptive execution sizes partitions by their input, which is small here,
    while the output is large.

    Salt copies total at most ``#entities + total_load / target_rows`` rows.
    """
    session = details.sparkSession
    partitions = int(session.conf.get("spark.sql.shuffle.partitions"))
    sized = entities.withColumn(
        "_salts", F.greatest(F.lit(1), F.ceil(load / F.lit(target_rows))).cast("int")
    )
    # Only busy entities need looking up, and they are few.
    busy = sized.where("_salts > 1").select(key, "_salts")
    tagged = (
        splittable_join(details, busy, [key], "left")
        .withColumn("_salt", F.pmod(F.xxhash64(F.col(detail_id)), F.coalesce("_salts", F.lit(1))).cast("int"))
        .drop("_salts")
    )
    copies = sized.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))).drop("_salts")
    left = tagged.repartition(partitions, key, "_salt")
    right = copies.repartition(partitions, key, "_salt")
    return left.join(right, [key, "_salt"]).drop("_salt")
