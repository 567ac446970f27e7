"""Approximate reports over reviews, built on Spark's mergeable sketches.

Each aggregate is computed per partition and merged (HyperLogLog++ for
distinct counts, a quantile summary for percentiles), so a city or category
holding a third of all reviews costs one small sketch per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy parameter of the quantile summary: rank error about 1/accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_reviewers_per_city(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Estimated distinct authors per city of the reviewed business.

    ``reviews`` and ``businesses`` are unique on their ids; reviews of
    unknown businesses are left out, a NULL city is a group of its own.
    """
    cities = businesses.select("business_id", "city")
    authored = reviews.where(F.col("user_id").isNotNull()).select("business_id", "user_id")
    return (
        authored.join(cities, "business_id")
        .groupBy("city")
        .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("bigint").alias("reviewers"))
    )


def approx_review_length_quantiles(clean: DataFrame, categories: DataFrame) -> DataFrame:
    """Review count and approximate median / 90th percentile of text length per category.

    Length counts Unicode code points.
    """
    lengths = clean.select("business_id", F.length("text").alias("n_chars"))
    joined = lengths.join(categories.select("business_id", "category"), "business_id")
    q = F.percentile_approx("n_chars", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        joined.groupBy("category")
        .agg(F.count(F.lit(1)).cast("bigint").alias("reviews"), q.alias("q"))
        .select(
            "category",
            "reviews",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
        )
    )


def approx_busiest_businesses(reviews: DataFrame, share: float = 0.01) -> DataFrame:
    """Businesses holding at least ``share`` of all reviews, with their review counts.

    Reviews without a business count towards all reviews, but are no business.

    The per-business counts are exact: a partial aggregation already keeps
    one row per business and partition, so there is nothing to gain from a
    frequency sketch, and exact counts are within any error bound.
    """
    per_business = reviews.where("business_id is not null").groupBy("business_id").agg(F.count(F.lit(1)).cast("bigint").alias("reviews"))
    total = reviews.agg(F.count(F.lit(1))).scalar()
    return per_business.where(F.col("reviews") >= total * F.lit(share))
