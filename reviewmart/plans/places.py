"""Businesses and what is near them: competitors, and places listed twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.operators.components import smallest_linked
from reviewmart.operators.nearby import nearby_pairs, on_earth

def nearby_competitors(businesses: DataFrame, categories: DataFrame, clean: DataFrame, km: float = 1.0) -> DataFrame:
    """How many businesses within ``km`` share a category with each one, and how many of them are rated better.

    One row per business with a valid location.  Businesses are compared per shared category; a pair that shares several
    counts only in the first of them.
    """
    rated = clean.groupBy("business_id").agg(F.avg("stars").alias("average_stars"))
    tagged = categories.groupBy("business_id").agg(F.collect_set("category").alias("categories"))
    located = businesses.where(on_earth("latitude", "longitude")).select("business_id", "latitude", "longitude").join(rated, "business_id", "left")
    per_category = located.join(tagged, "business_id").withColumn("category", F.explode("categories"))
    pairs = nearby_pairs(per_category, km, ["category"]).where(
        (F.col("a.business_id") != F.col("b.business_id"))
        & (F.col("a.category") == F.array_min(F.array_intersect("a.categories", "b.categories")))
    )
    counts = pairs.groupBy(F.col("a.business_id").alias("business_id")).agg(
        F.count("*").alias("competitors"), F.count_if(F.col("b.average_stars") > F.col("a.average_stars")).alias("better_rated")
    )
    return located.join(counts, "business_id", "left").select(
        "business_id",
        F.coalesce("competitors", F.lit(0)).alias("competitors"),
        "average_stars",
        F.when(F.col("average_stars").isNotNull(), F.coalesce("better_rated", F.lit(0))).alias("better_rated"),
    )


def duplicate_businesses(businesses: DataFrame, km: float = 0.1, edits: int = 2, least_length: int = 8) -> DataFrame:
    """Every business with the smallest id of its place and the number of listings that the place has.

    Two listings are alike if they are at most ``km`` apart and their names at most ``edits`` apart, or equal where one is
    shorter than ``least_length``; case and outer white space do not count.  Series of alike listings are one place.
    """
    name = F.lower(F.regexp_replace("name", r"(?U)^\s+|\s+$", ""))
    named = businesses.where(on_earth("latitude", "longitude")).select("business_id", "latitude", "longitude", name.alias("name")).where("name != ''")
    a, b = F.col("a.name"), F.col("b.name")
    close = (F.least(F.length(a), F.length(b)) >= least_length) & (F.abs(F.length(a) - F.length(b)) <= edits) & (F.levenshtein(a, b, edits) >= 0)
    alike = nearby_pairs(named, km).where((F.col("a.business_id") < F.col("b.business_id")) & ((a == b) | close))
    groups = smallest_linked(alike.select(F.col("a.business_id").alias("a"), F.col("b.business_id").alias("b")))
    places = businesses.select("business_id").join(groups.withColumnRenamed("id", "business_id"), "business_id", "left")
    places = places.select("business_id", F.coalesce("smallest", "business_id").alias("place_id"))
    return places.join(places.groupBy("place_id").agg(F.count("*").alias("listings")), "place_id").select("business_id", "place_id", "listings")
