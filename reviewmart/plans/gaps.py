"""Why businesses and users are missing from the marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.functions.nulls import any_missing
from reviewmart.plans.dimensions import authored
from reviewmart.plans.facts import TOTALS, USER_ATTRIBUTES, review_sums


def with_flag(entities: DataFrame, key: str, name: str, having: DataFrame) -> DataFrame:
    """``entities`` with a column that tells whether ``having`` has a row for them."""
    return entities.join(having.select(key).distinct().withColumn(name, F.lit(True)), key, "left")


def missing_parts(entities: DataFrame, mart: str, key: str, parts: dict[str, DataFrame], reasons: dict[str, F.Column]) -> DataFrame:
    """One row per entity and missing part, or other reason that applies."""
    flagged = reduce(lambda df, part: with_flag(df, key, part[0], part[1]), parts.items(), entities)
    absent = reasons | {name: F.col(name).isNull() for name in parts}
    missing = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in absent.items()]))
    return flagged.select(F.lit(mart).alias("mart"), F.col(key).alias("entity_id"), F.explode(missing).alias("missing"))


def mart_gaps(
    businesses: DataFrame, categories: DataFrame, checkins: DataFrame, tips: DataFrame, clean: DataFrame,
    reviewers: DataFrame, reviews: DataFrame, elite_pairs: DataFrame,
) -> DataFrame:
    """Every business and user that its mart leaves out, with one row for each thing it lacks.

    An entity has a row exactly if its mart's summary has none for it.
    """
    per_user = authored(reviews).groupBy("user_id").agg(*[total.alias(name) for name, total in review_sums().items()])
    rated = per_user.dropna(subset=TOTALS)
    return missing_parts(
        businesses.select("business_id", F.col("name").alias("business_name")), "business", "business_id",
        {"category": categories, "checkin": checkins, "tip": tips, "review": clean},
        {"name": F.col("business_name").isNull()},
    ).unionAll(missing_parts(
        reviewers.select("user_id", any_missing(reviewers, USER_ATTRIBUTES).alias("incomplete")), "user", "user_id",
        {"review": rated, "elite": elite_pairs},
        {"attributes": F.col("incomplete")},
    ))
