"""Review totals, entity summaries and the two wide facts.

The wide facts repeat an entity's attributes once per combination of its
sub-rows: a business has (categories x check-in days x clean reviews) rows
and an elite user (reviews x elite years) rows.  Both are built from one row
per entity that carries the short lists (categories, days, years) plus a
many-to-one join of the entity's reviews, followed by ``explode``.  The join
never fans out, and the expansion happens next to each review row, so a hot
business's output is spread over the tasks that hold its reviews instead of
being produced by one task for one join key.

Reports do not need the facts: each summary row carries its counts, and a
fact-row aggregate equals the summary aggregate weighted by those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.functions.keys import KEYS, DimensionKeys
from reviewmart.functions.nulls import any_missing
from reviewmart.functions.numbers import whole_number
from reviewmart.operators.aggregate import attach_group_totals
from reviewmart.operators.skew import salted_entity_join
from reviewmart.plans.dimensions import authored

TOTALS = ["reviews_useful_count", "reviews_cool_count", "reviews_funny_count", "reviews_stars_count"]


def review_sums() -> dict[str, F.Column]:
    """Sums of the vote and star columns, named as the marts name them."""
    return {
        "reviews_useful_count": F.sum("useful").cast("bigint"),
        "reviews_cool_count": F.sum("cool").cast("bigint"),
        "reviews_funny_count": F.sum("funny").cast("bigint"),
        "reviews_stars_count": F.sum("stars").cast("bigint"),
    }


def business_review_totals(clean: DataFrame) -> DataFrame:
    """Each clean review with its business's four totals over clean reviews."""
    joined = attach_group_totals(clean, ["business_id"], review_sums())
    return joined.select("review_id", "business_id", *TOTALS)


def user_review_totals(reviews: DataFrame) -> DataFrame:
    """Each authored review with its author's four totals over all authored reviews.

    Incomplete reviews count; NULL values are ignored by the sums.
    """
    joined = attach_group_totals(authored(reviews), ["user_id"], review_sums())
    return joined.select("review_id", "user_id", *TOTALS)


# ---------------------------------------------------------------- user mart

USER_ATTRIBUTES = ["name", "member_since", "fans", "average_stars", "review_count"]


def user_base(reviewers: DataFrame, reviews: DataFrame, elite_pairs: DataFrame, keys: DimensionKeys = KEYS) -> DataFrame:
    """One row per user reaching the user fact, with the list of elite years.

    A user needs complete attributes (no NULL or NaN), authored reviews whose
    four totals are all non-NULL, and at least one elite year.  The year list
    is bounded by the calendar, so collecting it per user is safe.
    """
    users = reviewers.where(~any_missing(reviewers, USER_ATTRIBUTES))
    per_user = authored(reviews).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), *[e.alias(n) for n, e in review_sums().items()]
    )
    complete = per_user.where(F.col(TOTALS[0]).isNotNull())
    for t in TOTALS[1:]:
        complete = complete.where(F.col(t).isNotNull())
    years = elite_pairs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_elite_years"), F.sort_array(F.collect_list("year")).alias("elite_years")
    )
    return (
        users.join(complete, "user_id")
        .join(years, "user_id")
        .withColumn("date_id", keys.of("dim_time"))
    )


USER_SUMMARY_COLUMNS = [
    "user_id",
    "name",
    "fans",
    "average_stars",
    "review_count",
    "member_since",
    "date_id",
    "n_reviews",
    "n_elite_years",
    *TOTALS,
]


def user_summary(base: DataFrame) -> DataFrame:
    """One row per user of the user fact, with review and elite-year counts.

    The sum of ``n_reviews * n_elite_years`` is the row count of the fact.
    """
    return base.select(*USER_SUMMARY_COLUMNS)


def fact_users(reviews: DataFrame, base: DataFrame, keys: DimensionKeys = KEYS) -> DataFrame:
    """User mart fact: one row per elite user, authored review and elite year."""
    pairs = authored(reviews).select("review_id", "user_id")
    load = F.col("n_reviews") * F.col("n_elite_years")
    joined = salted_entity_join(pairs, base, "user_id", "review_id", load)
    by_year = joined.select("*", F.explode("elite_years").alias("year"))
    return by_year.select(
        "user_id",
        "review_id",
        *TOTALS,
        keys.of("dim_elite").alias("elite_id"),
        "date_id",
        "fans",
        "average_stars",
        "name",
        "review_count",
    )


# ------------------------------------------------------------ business mart


def business_base(
    businesses: DataFrame,
    categories: DataFrame,
    checkins: DataFrame,
    tips: DataFrame,
    clean: DataFrame,
    keys: DimensionKeys = KEYS,
) -> DataFrame:
    """One row per business reaching the business fact, with its key lists.

    A business needs a non-NULL name, at least one category, one check-in
    day, one cleaned tip and one clean review.  Category and check-in-day key
    lists are bounded by the category text and by the calendar.
    """
    named = businesses.where(F.col("name").isNotNull()).select(
        "business_id",
        F.col("name").alias("business_name"),
        F.col("address").alias("location"),
        "city",
        "state",
        "postal_code",
        "latitude",
        "longitude",
    )
    named = named.select(
        "business_id",
        "business_name",
        keys.of("dim_location").alias("location_id"),
        keys.of("dim_hours").alias("hours_id"),
    )
    per_category = categories.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_categories"), F.collect_list("category_id").alias("category_ids")
    )
    per_day = checkins.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_checkin_days"), F.collect_list("checkin_id").alias("checkin_ids")
    )
    per_tip = tips.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_tips"),
        F.coalesce(F.sum(whole_number(F.col("compliment_count"))), F.lit(0))
        .cast("bigint")
        .alias("tip_compliments_count"),
    )
    per_review = clean.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), *[e.alias(n) for n, e in review_sums().items()]
    )
    return (
        named.join(per_category, "business_id")
        .join(per_day, "business_id")
        .join(per_tip, "business_id")
        .join(per_review, "business_id")
    )


BUSINESS_SUMMARY_COLUMNS = [
    "business_id",
    "business_name",
    "location_id",
    *TOTALS,
    "tip_compliments_count",
    "n_categories",
    "n_checkin_days",
    "n_reviews",
]


def business_summary(base: DataFrame) -> DataFrame:
    """One row per business of the business fact, with its totals and counts.

    The sum of ``n_categories * n_checkin_days * n_reviews`` is the row count
    of the fact.
    """
    return base.select(*BUSINESS_SUMMARY_COLUMNS)


def fact_business(clean: DataFrame, base: DataFrame) -> DataFrame:
    """Business mart fact: one row per business, category, check-in day and clean review."""
    reviews = clean.select("review_id", "business_id", "user_id")
    load = F.col("n_categories") * F.col("n_checkin_days") * F.col("n_reviews")
    joined = salted_entity_join(reviews, base, "business_id", "review_id", load)
    by_category = joined.select("*", F.explode("category_ids").alias("category_id"))
    return by_category.select(
        "business_id",
        "category_id",
        F.explode("checkin_ids").alias("checkin_id"),
        "hours_id",
        "tip_compliments_count",
        "business_name",
        "location_id",
        "review_id",
        "user_id",
        *TOTALS,
    )
