"""Reports over the warehouse.

Two families:

* Reports *as originally written* keep the meaning of their SQL over the wide
  facts, repeated rows included: a user weighs ``n_reviews * n_elite_years``
  fact rows and a business ``n_categories * n_checkin_days * n_reviews``.
  They are answered on the one-row-per-entity summaries with those weights
  (eager aggregation), which gives the same numbers without expanding the
  facts - the expanded business fact grows with the product of three counts.
* Reports *as titled* answer the question their title asks, counting each
  user or business once, and rank within areas where the title says so.

Every ordering ends with the remaining output columns ascending (NULLs last),
so limits pick the same rows on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.functions.dates import weekday_name
from reviewmart.operators.aggregate import cube_totals, exact_sum, rollup_totals, weighted_sum
from reviewmart.operators.ranking import ordered, top_k, top_k_per_group
from reviewmart.plans.warehouse import Warehouse


def _user_rows() -> F.Column:
    """Fact rows per user: reviews times elite years (38 digits, no overflow)."""
    return F.col("n_reviews").cast("decimal(38,0)") * F.col("n_elite_years").cast("decimal(38,0)")


def _business_rows() -> F.Column:
    """Fact rows per business: categories x check-in days x clean reviews (38 digits)."""
    d = "decimal(38,0)"
    return F.col("n_categories").cast(d) * F.col("n_checkin_days").cast(d) * F.col("n_reviews").cast(d)


def _with_location(wh: Warehouse, df: DataFrame) -> DataFrame:
    """Attach city and state of each row's location_id (one row per location)."""
    return df.join(wh.dim_location.select("location_id", "city", "state"), "location_id")


# ------------------------------------------------------------- user mart, as written


def influential_users(wh: Warehouse) -> DataFrame:
    """Users by fans, then by their number of fact rows joined to elite years."""
    s = wh.user_summary
    out = s.select("user_id", "name", "fans", _user_rows().cast("bigint").alias("elite_years"))
    return ordered(out, [("fans", "desc"), ("elite_years", "desc")])


def reviews_by_name(wh: Warehouse) -> DataFrame:
    """Sum of review_count over fact rows per first name, with a grand total."""
    s = wh.user_summary
    return cube_totals(s, ["name"], [weighted_sum(F.col("review_count"), _user_rows(), "total_reviews")])


def _signup_date_rows(wh: Warehouse) -> DataFrame:
    return wh.user_summary.groupBy("member_since").agg(exact_sum(_user_rows()).alias("frequency"))


def signup_dates(wh: Warehouse) -> DataFrame:
    """Fact rows per sign-up date, most frequent first."""
    return ordered(_signup_date_rows(wh), [("frequency", "desc")])


def signup_weekdays(wh: Warehouse) -> DataFrame:
    """Fact rows per sign-up date labelled with its upper-case weekday.

    Grouping is by date, as in the original report, so weekdays repeat.
    """
    rows = _signup_date_rows(wh).select(
        weekday_name(F.col("member_since"), upper=True).alias("day_of_week"), "frequency"
    )
    return ordered(rows, [("frequency", "desc")])


def users_by_fans(wh: Warehouse) -> DataFrame:
    """Distinct elite users with fans and review_count, by fans then review_count."""
    out = wh.user_summary.select("user_id", "name", "fans", "review_count")
    return ordered(out, [("fans", "desc"), ("review_count", "desc")])


def _mart_user_reviews(wh: Warehouse) -> DataFrame:
    """The user fact's distinct (user, review) pairs with the review date."""
    pairs = wh.review_bus.select("review_id", "user_id").join(
        wh.user_summary.select("user_id", "average_stars"), "user_id"
    )
    return pairs.join(wh.dim_review.select("review_id", "date"), "review_id")


def user_review_dates(wh: Warehouse) -> DataFrame:
    """One row per fact review: its date and the user's average stars."""
    out = _mart_user_reviews(wh).select(
        "user_id", F.col("date").alias("latest_review_date"), "average_stars", "review_id"
    )
    return ordered(out, [("average_stars", "desc")])


# --------------------------------------------------------- business mart, as written


def _distinct_top(wh: Warehouse, area: str | None, measure: str, k: int = 100) -> DataFrame:
    s = wh.business_summary
    if area is not None:
        s = _with_location(wh, s)
    columns = ([area] if area else []) + ["business_name", measure]
    return top_k(s.select(*columns).distinct(), [(measure, "desc")], k)


def top_stars(wh: Warehouse) -> DataFrame:
    """The 100 largest distinct (business_name, star total) pairs."""
    return _distinct_top(wh, None, "reviews_stars_count")


def top_stars_city(wh: Warehouse) -> DataFrame:
    """The 100 largest distinct (city, business_name, star total) rows, ranked globally."""
    return _distinct_top(wh, "city", "reviews_stars_count")


def top_stars_state(wh: Warehouse) -> DataFrame:
    """The 100 largest distinct (state, business_name, star total) rows, ranked globally."""
    return _distinct_top(wh, "state", "reviews_stars_count")


def top_useful(wh: Warehouse) -> DataFrame:
    """The 100 largest distinct (business_name, useful total) pairs."""
    return _distinct_top(wh, None, "reviews_useful_count")


def top_useful_city(wh: Warehouse) -> DataFrame:
    """Titled useful votes by city; ranks star totals exactly as top_stars_city."""
    return _distinct_top(wh, "city", "reviews_stars_count")


def top_useful_state(wh: Warehouse) -> DataFrame:
    """The 100 largest distinct (state, business_name, useful total) rows, ranked globally."""
    return _distinct_top(wh, "state", "reviews_useful_count")


def _category_weighted(wh: Warehouse, measure: str, name: str, k: int = 100) -> DataFrame:
    """Measure summed over fact rows joined to categories, per category and in total.

    A business contributes ``measure * n_checkin_days * n_reviews`` to each of
    its categories; the grand total adds all of them (so it counts a business
    once per category, as the fact join does).
    """
    s = wh.business_summary.select(
        "business_id",
        (
            F.col(measure).cast("decimal(38,0)")
            * F.col("n_checkin_days").cast("decimal(38,0)")
            * F.col("n_reviews").cast("decimal(38,0)")
        ).alias("w"),
    )
    rows = wh.dim_category.select("business_id", "category").join(s, "business_id")
    cubed = cube_totals(rows, ["category"], [exact_sum(F.col("w")).alias(name)])
    return top_k(cubed, [(name, "desc")], k)


def category_stars(wh: Warehouse) -> DataFrame:
    """Star totals over fact rows per category with a grand total; top 100."""
    return _category_weighted(wh, "reviews_stars_count", "total_reviews")


def category_useful(wh: Warehouse) -> DataFrame:
    """Useful-vote totals over fact rows per category with a grand total; top 100."""
    return _category_weighted(wh, "reviews_useful_count", "total_reviews")


def category_tips(wh: Warehouse) -> DataFrame:
    """Tip compliment totals over fact rows per category with a grand total; top 100."""
    return _category_weighted(wh, "tip_compliments_count", "total_tip_compliments")


def visits(wh: Warehouse) -> DataFrame:
    """Fact rows per business name with a grand total; the ten largest."""
    s = wh.business_summary.where(F.col("business_name").isNotNull())
    rolled = rollup_totals(s, ["business_name"], [exact_sum(_business_rows()).alias("num_visits")])
    return top_k(rolled, [("num_visits", "desc")], 10)


def _visits_area(wh: Warehouse, area: str) -> DataFrame:
    s = _with_location(wh, wh.business_summary.where(F.col("business_name").isNotNull()))
    rolled = rollup_totals(
        s, [area, "business_name"], [exact_sum(_business_rows()).alias("num_visits")]
    )
    return top_k(rolled, [(area, "asc"), ("num_visits", "desc")], 10)


def visits_state(wh: Warehouse) -> DataFrame:
    """Fact rows per state and name with state subtotals and a total; first ten."""
    return _visits_area(wh, "state")


def visits_city(wh: Warehouse) -> DataFrame:
    """Fact rows per city and name with city subtotals and a total; first ten."""
    return _visits_area(wh, "city")


def tip_compliments(wh: Warehouse) -> DataFrame:
    """Tip compliments over fact rows for every grouping of business id and name; top 100."""
    s = wh.business_summary
    cubed = cube_totals(
        s,
        ["business_id", "business_name"],
        [weighted_sum(F.col("tip_compliments_count"), _business_rows(), "total_tip_compliments")],
    )
    return top_k(cubed, [("total_tip_compliments", "desc")], 100)


def _mart_checkin_days(wh: Warehouse) -> DataFrame:
    """Check-in days (distinct checkin_id) of the businesses in the business fact."""
    mart = wh.business_summary.select("business_id", "location_id")
    return wh.dim_checkin.join(mart, "business_id")


def checkin_weekdays(wh: Warehouse) -> DataFrame:
    """Distinct check-in days of fact businesses per capitalised weekday."""
    days = _mart_checkin_days(wh)
    out = days.groupBy(weekday_name(F.col("date")).alias("day_of_week")).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_checkins")
    )
    return ordered(out, [("total_checkins", "desc")])


def checkin_weekdays_city(wh: Warehouse) -> DataFrame:
    """Distinct check-in days of fact businesses per city and weekday."""
    days = _with_location(wh, _mart_checkin_days(wh))
    out = days.groupBy("city", weekday_name(F.col("date")).alias("day_of_week")).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_checkins")
    )
    return ordered(out, [("total_checkins", "desc")])


# ------------------------------------------------------------------ as titled


def elite_years(wh: Warehouse) -> DataFrame:
    """Mart users by fans, then by their number of distinct elite years."""
    out = wh.user_summary.select(
        "user_id", "name", "fans", F.col("n_elite_years").cast("bigint").alias("elite_years")
    )
    return ordered(out, [("fans", "desc"), ("elite_years", "desc")])


def top_reviewers(wh: Warehouse) -> DataFrame:
    """Mart users by their own review_count, one row per user id."""
    out = wh.user_summary.select("user_id", "name", "review_count")
    return ordered(out, [("review_count", "desc")])


def signups_by_date(wh: Warehouse) -> DataFrame:
    """Number of mart users per sign-up date."""
    out = wh.user_summary.groupBy("member_since").agg(F.count(F.lit(1)).cast("bigint").alias("users"))
    return ordered(out, [("users", "desc")])


def signups_by_weekday(wh: Warehouse) -> DataFrame:
    """Number of mart users per sign-up weekday (at most seven rows)."""
    out = wh.user_summary.groupBy(weekday_name(F.col("member_since")).alias("day_of_week")).agg(
        F.count(F.lit(1)).cast("bigint").alias("users")
    )
    return ordered(out, [("users", "desc")])


def latest_review(wh: Warehouse) -> DataFrame:
    """Each mart user's newest review (NULL dates last, then smallest id) and average stars.

    The pick is a ``min`` over (date missing, -day number, review_id), an
    aggregation that combines map-side, so a prolific user costs no more than
    one row per partition in the shuffle.
    """
    rows = _mart_user_reviews(wh)
    pick = F.min(
        F.struct(
            F.col("date").isNull().alias("no_date"),
            (-F.unix_date(F.col("date"))).alias("neg_day"),
            F.col("review_id").alias("review_id"),
            F.col("date").alias("date"),
        )
    ).alias("pick")
    per_user = rows.groupBy("user_id", "average_stars").agg(pick)
    out = per_user.select(
        "user_id",
        F.col("pick.review_id").alias("review_id"),
        F.col("pick.date").alias("latest_review_date"),
        "average_stars",
    )
    return ordered(out, [("average_stars", "desc")])


def _top_per_area(wh: Warehouse, area: str, measure: str, k: int, out_name: str | None = None) -> DataFrame:
    s = _with_location(wh, wh.business_summary)
    ranked = top_k_per_group(
        s, [area], [F.col(measure).desc_nulls_last(), F.col("business_id").asc()], k
    )
    return ranked.select(area, "business_id", "business_name", F.col(measure).alias(out_name or measure), "rank")


def top_stars_per_city(wh: Warehouse, k: int = 100) -> DataFrame:
    """Within each city, the ``k`` mart businesses with the largest star totals."""
    return _top_per_area(wh, "city", "reviews_stars_count", k)


def top_useful_per_state(wh: Warehouse, k: int = 100) -> DataFrame:
    """Within each state, the ``k`` mart businesses with the most useful votes."""
    return _top_per_area(wh, "state", "reviews_useful_count", k)


def category_totals(wh: Warehouse) -> DataFrame:
    """Stars, useful votes and compliments per category, each business once, plus a total.

    The total row sums each mart business once, which a cube over the
    category join cannot do (it would count a business once per category).
    """
    s = wh.business_summary
    measures = [
        F.sum("reviews_stars_count").cast("bigint").alias("stars"),
        F.sum("reviews_useful_count").cast("bigint").alias("useful"),
        F.sum("tip_compliments_count").cast("bigint").alias("compliments"),
    ]
    per_category = (
        wh.dim_category.select("business_id", "category")
        .join(s, "business_id")
        .groupBy("category")
        .agg(*measures)
        .withColumn("grouping_level", F.lit(0))
    )
    total = s.agg(*measures).select(
        F.lit(None).cast("string").alias("category"), "stars", "useful", "compliments", F.lit(1).alias("grouping_level")
    )
    # A total over an empty mart has no rows, like the per-category part.
    total = total.where(F.col("stars").isNotNull() | F.col("useful").isNotNull() | F.col("compliments").isNotNull())
    return per_category.unionByName(total)


def most_visited(wh: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` mart businesses with the most check-in days."""
    out = wh.business_summary.select(
        "business_id", "business_name", F.col("n_checkin_days").cast("bigint").alias("visit_days")
    )
    return top_k(out, [("visit_days", "desc"), ("business_id", "asc")], k)


def most_visited_per_city(wh: Warehouse, k: int = 10) -> DataFrame:
    """Within each city, the ``k`` mart businesses with the most check-in days."""
    return _top_per_area(wh, "city", "n_checkin_days", k, "visit_days").select(
        "city", "business_id", "business_name", F.col("visit_days").cast("bigint").alias("visit_days"), "rank"
    )


def most_tipped(wh: Warehouse, k: int = 100) -> DataFrame:
    """The ``k`` mart businesses with the most cleaned tips, with their compliments."""
    tips = wh.dim_tip.groupBy("business_id").agg(F.count(F.lit(1)).cast("bigint").alias("tips"))
    out = wh.business_summary.join(tips, "business_id").select(
        "business_id",
        "business_name",
        "tips",
        F.coalesce("tip_compliments_count", F.lit(0)).cast("bigint").alias("compliments"),
    )
    return top_k(out, [("tips", "desc"), ("compliments", "desc"), ("business_id", "asc")], k)
