"""Storing, checking and publishing the warehouse."""

import pytest
from pyspark.sql import functions as F

from conftest import data
from reviewmart.functions.keys import NATURAL_KEYS, DimensionKeys, digest
from reviewmart.plans.warehouse import (
    TABLE_KEYS,
    WAREHOUSE_TABLES,
    MartBuilder,
    WarehouseCheckError,
    build_tables,
    check_tables,
    duplicate_keys,
    irregular_facts,
    latest_run,
    open_latest,
    orphan_keys,
    outline_of,
    published_counts,
)
from reviewmart.sources.catalog import Sources, read_sources
from reviewmart.sources.schemas import SOURCE_SCHEMAS


class Stop(RuntimeError):
    pass


def test_refresh_publishes_only_complete_runs(spark, tmp_path):
    root = str(tmp_path / "wh")
    sources = read_sources(spark, data("sf0.001"))
    assert latest_run(spark, root) is None

    def stop_after_three(name, seen=[]):
        seen.append(name)
        if len(seen) == 3:
            raise Stop()

    with pytest.raises(Stop):
        build_tables(spark, sources, root, WAREHOUSE_TABLES, after_table=stop_after_three)
    assert latest_run(spark, root) is None  # the stopped run is invisible

    run1, counts1 = build_tables(spark, sources, root, WAREHOUSE_TABLES)
    run2, counts2 = build_tables(spark, sources, root, WAREHOUSE_TABLES)
    assert run1 != run2
    assert sorted(counts1.collect()) == sorted(counts2.collect())
    assert sorted(published_counts(spark, root).collect()) == sorted(counts2.collect())
    wh = open_latest(spark, root)
    assert wh.location == run2
    for name in WAREHOUSE_TABLES:
        a = spark.read.parquet(f"{run1}/{name}")
        b = wh.table(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_partial_builds_leave_other_tables_visible(spark, tmp_path):
    root, sources = str(tmp_path / "wh"), read_sources(spark, data("sf0.001"))
    elite_run, _ = build_tables(spark, sources, root, ["dim_elite"])
    build_tables(spark, sources, root, ["dim_time"])
    wh = open_latest(spark, root)
    assert wh.dim_elite.count() == spark.read.parquet(f"{elite_run}/dim_elite").count() > 0
    assert {r["table_name"]: r["row_count"] for r in published_counts(spark, root).collect()} == {
        "dim_elite": wh.dim_elite.count(), "dim_time": wh.dim_time.count()
    }


def test_check_rejects_repeated_keys_and_orphans(spark, tmp_path):
    run = str(tmp_path / "run")
    spark.createDataFrame([(1, 2020), (1, 2021)], "elite_id long, year int").write.parquet(f"{run}/dim_elite")
    with pytest.raises(WarehouseCheckError):
        check_tables(spark, run, ["dim_elite"])
    run2 = str(tmp_path / "run2")
    spark.createDataFrame([(1, 2020)], "elite_id long, year int").write.parquet(f"{run2}/dim_elite")
    spark.createDataFrame([(d, 0) for d in range(2)], "date_id long, x int").select(
        "date_id", F.lit(None).cast("string").alias("member_since")
    ).write.parquet(f"{run2}/dim_time")
    fact = spark.createDataFrame(
        [("u", "r", 1, 1, 1, 1, 7, 0, 1, 1.0, "n", 1)],
        "user_id string, review_id string, reviews_useful_count long, reviews_cool_count long, "
        "reviews_funny_count long, reviews_stars_count long, elite_id long, date_id long, fans long, "
        "average_stars double, name string, review_count long",
    )
    fact.write.parquet(f"{run2}/fact_users")
    with pytest.raises(WarehouseCheckError):
        check_tables(spark, run2, ["dim_elite", "dim_time", "fact_users"])


def test_key_checks_count_key_values_not_rows(spark):
    # NULLs leave a digest as it is, so the first two keys share theirs.
    pairs = spark.createDataFrame([(1, None), (None, 1), (2, 3), (2, 3), (2, 3), (None, 4), (None, 4)], "a long, b long")
    assert duplicate_keys(pairs, ["a", "b"]) == 2 and duplicate_keys(pairs.limit(2), ["a", "b"]) == 0
    fact = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,), (None,)], "k long")
    dim = spark.createDataFrame([(1,), (3,), (None,)], "k long")
    assert orphan_keys(fact, "k", dim) == 2 and orphan_keys(dim.limit(1), "k", dim) == 0


def test_colliding_keys_are_told_apart(spark, tmp_path):
    """Digests of 12 bits make many natural keys collide; each still gets a key of its own, the same in every build."""
    sources, tables = read_sources(spark, data("sf0.001")), [*WAREHOUSE_TABLES, "business_location_link", "user_elite_link"]
    runs = [build_tables(spark, s, str(tmp_path / n), tables, keys=DimensionKeys(bits=12))[0] for n, s in
            [("a", sources), ("b", Sources(**{n: sources.table(n).repartition(5) for n in SOURCE_SCHEMAS}))]]
    first, second = (lambda name: spark.read.parquet(f"{runs[0]}/{name}")), (lambda name: spark.read.parquet(f"{runs[1]}/{name}"))
    usual = MartBuilder(sources)
    for name in NATURAL_KEYS:
        key = TABLE_KEYS[name][0]
        assert first(name).select(key).distinct().count() == first(name).count() == usual.table(name).count()
        assert first(name).exceptAll(second(name)).count() == 0
    assert first("dim_tip").where("tip_id BETWEEN -2048 AND 2047").count() == first("dim_tip").count() > 0
    collided = len(set(usual.dim_category.select(digest(DimensionKeys().text("dim_category"), 12)).toPandas().iloc[:, 0])) < usual.dim_category.count()
    assert collided, "the test needs collisions"
    # The fact still tells the categories, places and days of each business apart.
    fact = first("fact_business").join(first("dim_category").select("category_id", "category"), "category_id").join(first("dim_checkin").select("checkin_id", "date"), "checkin_id")
    want = usual.fact_business.join(usual.dim_category.select("category_id", "category"), "category_id").join(usual.dim_checkin.select("checkin_id", "date"), "checkin_id")
    natural = ["business_id", "category", "date", "review_id"]
    assert fact.select(natural).exceptAll(want.select(natural)).count() == 0 and fact.count() == want.count()


def test_fact_checks_look_at_single_rows_only_of_irregular_reviews(spark):
    categories = spark.createDataFrame([("b1", 1), ("b1", 2), ("b2", 3)], "business_id string, category_id long")
    days = spark.createDataFrame([("b1", 10), ("b1", 11), ("b2", 12)], "business_id string, checkin_id long")
    pairs = categories.join(days, "business_id").select("business_id", "category_id", "checkin_id", F.lit(5).alias("hours_id"), F.lit(6).alias("location_id"))
    reviews = spark.createDataFrame([("b1", "r1"), ("b1", "r2"), ("b2", "r3")], "business_id string, review_id string")
    fact = pairs.join(reviews, "business_id")

    def irregular(rows):
        return irregular_facts(rows, outline_of(rows), categories, days)

    assert outline_of(fact).count() == 3 and irregular(fact).count() == 0
    first = fact.where("review_id = 'r1' and category_id = 1 and checkin_id = 10")
    # One row in place of another, so the number of rows stays; a whole review twice; an unknown day; a row without a review.
    swapped = fact.where("review_id != 'r1' or category_id != 2 or checkin_id != 11").unionByName(first)
    assert duplicate_keys(irregular(swapped), TABLE_KEYS["fact_business"]) == 1 and irregular(swapped).count() == 4
    assert duplicate_keys(irregular(fact.unionByName(fact.where("review_id = 'r3'").withColumn("hours_id", F.lit(7)))), TABLE_KEYS["fact_business"]) == 1
    assert orphan_keys(irregular(fact.withColumn("checkin_id", F.expr("if(review_id = 'r3', 99, checkin_id)"))), "checkin_id", days) == 1
    assert irregular(fact.unionByName(first.withColumn("review_id", F.lit(None).cast("string")))).count() == 1
