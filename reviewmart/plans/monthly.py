"""Businesses over time: a monthly fact, sudden bursts of reviews, and ratings at the time of tips.

Rows are first counted per business and month or day.  No business has more of these than the
calendar, so ordered windows per business stay small however many reviews it has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewmart.functions.numbers import whole_number


def month() -> F.Column:
    """The first day of the month of ``date``."""
    return F.trunc("date", "month").alias("month")


def fact_business_month(clean: DataFrame, tips: DataFrame, checkins: DataFrame) -> DataFrame:
    """Reviews, ratings, tips and check-in days per business and calendar month with any of them."""
    measures = ["reviews", "stars", "useful", "tips", "compliments", "checkin_days"]

    def monthly(rows: DataFrame, **sums: F.Column) -> DataFrame:
        totals = rows.where(F.col("date").isNotNull() & F.col("business_id").isNotNull()).groupBy("business_id", month()).agg(*[F.sum(v).alias(n) for n, v in sums.items()])
        return totals.select("business_id", "month", *[(F.col(m) if m in sums else F.lit(None)).cast("bigint").alias(m) for m in measures])

    one = F.lit(1)
    parts = [
        monthly(clean, reviews=one, stars=F.col("stars"), useful=F.col("useful")),
        monthly(tips, tips=one, compliments=whole_number(F.col("compliment_count"))),
        monthly(checkins, checkin_days=one),
    ]
    total = {m: F.coalesce(F.sum(m), F.lit(0)) for m in measures}
    return reduce(DataFrame.unionByName, parts).groupBy("business_id", "month").agg(
        total["reviews"].alias("reviews"),
        (F.sum("stars") / F.sum("reviews")).alias("average_stars"),
        *[total[m].alias(m) for m in ("useful", "tips", "compliments", "checkin_days")],
    )


def review_bursts(clean: DataFrame, months: int = 12, deviations: float = 3.0) -> DataFrame:
    """Months in which a business got far more reviews than in the ``months`` before.

    With ``expected`` reviews a month before, a month is a burst above expected + ``deviations`` * sqrt(expected + 1),
    if the business had a review that long ago or earlier.  Months without reviews count as 0.
    """
    counts = clean.groupBy("business_id", month()).agg(F.count("*").alias("reviews"), F.sum("stars").alias("stars"))
    counts = counts.withColumn("number", 12 * F.year("month") + F.month("month"))
    by_month = Window.partitionBy("business_id").orderBy("number")
    before = by_month.rangeBetween(-months, -1)
    expected = F.coalesce(F.sum("reviews").over(before), F.lit(0)) / months
    rows = counts.select(
        "business_id", "month", "reviews", "number",
        expected.alias("expected"),
        (F.col("stars") / F.col("reviews")).alias("average_stars"),
        (F.sum("stars").over(before) / F.sum("reviews").over(before)).alias("stars_before"),
        F.min("number").over(by_month.rowsBetween(Window.unboundedPreceding, 0)).alias("first"),
    )
    burst = (F.col("first") <= F.col("number") - months) & (F.col("reviews") > F.col("expected") + deviations * F.sqrt(F.col("expected") + 1))
    return rows.where(burst).drop("number", "first")


def rating_at_tip(tips: DataFrame, clean: DataFrame) -> DataFrame:
    """Each dated tip with the number and mean stars of the reviews its business had before that day."""
    dated = tips.where("date IS NOT NULL")
    asked = dated.select("business_id", "date").distinct().select("*", F.lit(0).alias("reviews"), F.lit(0).alias("stars"), F.lit(True).alias("asked"))
    days = clean.groupBy("business_id", "date").agg(F.count("*").alias("reviews"), F.sum("stars").alias("stars")).withColumn("asked", F.lit(False))
    # One row per business and day; the totals of all earlier days are the state of the business on that day.
    days = days.unionByName(asked).groupBy("business_id", "date").agg(F.sum("reviews").alias("reviews"), F.sum("stars").alias("stars"), F.max("asked").alias("asked"))
    earlier = Window.partitionBy("business_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    state = days.select("business_id", "date", "asked", F.coalesce(F.sum("reviews").over(earlier), F.lit(0)).alias("reviews"), F.sum("stars").over(earlier).alias("stars"))
    joined = dated.select("tip_id", "business_id", "date").join(state.where("asked").drop("asked"), ["business_id", "date"])
    return joined.select("tip_id", "business_id", "date", "reviews", F.when(F.col("reviews") > 0, F.col("stars") / F.col("reviews")).alias("average_stars"))
