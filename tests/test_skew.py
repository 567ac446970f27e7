"""Salted expansion of a busy entity against a plain join."""

from collections import Counter

from pyspark.sql import functions as F

from reviewmart.operators.aggregate import attach_group_totals
from reviewmart.operators.skew import salted_entity_join


def test_salted_join_equals_plain_join_and_spreads_the_hot_key(spark):
    # One entity holds most details; one entity has none; one detail has no entity.
    details = [(f"d{i}", "hot" if i % 10 else f"e{i % 7}") for i in range(3000)] + [("orphan", "nobody")]
    entities = [("hot", 3000, ["a", "b", "c"]), ("idle", 0, ["a"])] + [(f"e{i}", 50, ["a", "b"]) for i in range(7)]
    d = spark.createDataFrame(details, "detail_id string, key string")
    e = spark.createDataFrame(entities, "key string, n long, tags array<string>")
    load = F.col("n") * F.size("tags")
    salted = salted_entity_join(d, e, "key", "detail_id", load, target_rows=500)
    expanded = salted.select("key", "detail_id", F.explode("tags").alias("tag"))
    plain = d.join(e, "key").select("key", "detail_id", F.explode("tags").alias("tag"))
    assert sorted(map(tuple, expanded.collect())) == sorted(map(tuple, plain.collect()))
    hot_partitions = (
        salted.where(F.col("key") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
    )
    assert hot_partitions > 1


def test_rows_of_a_busy_entity_are_dealt_out_evenly(spark):
    details = spark.range(4000).select(F.concat(F.lit("d"), "id").alias("detail_id"), F.lit("hot").alias("key"))
    entities = spark.createDataFrame([("hot", 4000, 500)], "key string, n long, tags long")
    joined = salted_entity_join(details, entities, "key", "detail_id", F.col("n") * F.col("tags"))
    per_task = Counter(r.part for r in joined.select(F.spark_partition_id().alias("part")).collect())
    assert sum(per_task.values()) == 4000 and max(per_task.values()) < 4000 / 3


def test_totals_of_a_busy_key_are_joined_in_several_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(60000, numPartitions=12).select(
            F.sha2(F.col("id").cast("string"), 256).alias("row"), F.when(F.col("id") % 3 == 0, "busy").otherwise(F.concat(F.lit("k"), F.col("id") % 500)).alias("key")
        )
        joined = attach_group_totals(rows, ["key"], {"n": F.count("row")})
        found = joined.select("key", "n", F.spark_partition_id().alias("part")).collect()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    per_task = Counter(r.part for r in found if r.key == "busy")
    assert len(found) == 60000 and {r.n for r in found if r.key == "busy"} == {20000}
    assert max(per_task.values()) < 10000
