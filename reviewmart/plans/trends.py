"""Trend reports: reviews and reviewers by year, visits by hour of day, open days by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewmart.functions.dates import parse_date_prefix
from reviewmart.sources.schemas import WEEKDAYS

# A check-in item: a date, white space, then hours and minutes (seconds optional).
CHECKIN_TIME = r"^\s*\d{4}-\d{1,2}-\d{1,2}\s+(\d{1,2}):\d{2}(:\d{2})?\s*$"

OPENING_HOURS = r"^\s*[0-9]{1,2}:[0-9]{1,2}-[0-9]{1,2}:[0-9]{1,2}\s*$"
# Midnight to midnight stands for days without opening hours.
CLOSED_HOURS = r"^\s*00?:00?-00?:00?\s*$"


def reviews_per_year(clean: DataFrame) -> DataFrame:
    """Clean reviews per calendar year: count, star total, average stars, useful votes."""
    return (
        clean.groupBy(F.year("date").alias("year"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("reviews"),
            F.sum("stars").cast("bigint").alias("stars"),
            F.avg("stars").alias("average_stars"),
            F.sum("useful").cast("bigint").alias("useful"),
        )
        .orderBy("year")
    )


def checkin_hours(checkin: DataFrame) -> DataFrame:
    """Visit-hours per hour of day: (business, day, hour) triples with a check-in.

    Items without a valid date or a time of day 0..23 are left out; repeated
    rows and several check-ins within one hour count once.
    """
    items = checkin.where(F.col("date").isNotNull() & F.col("business_id").isNotNull()).select(
        "business_id", F.explode(F.split(F.col("date"), ",")).alias("item")
    )
    parsed = items.select(
        "business_id",
        parse_date_prefix(F.col("item")).alias("day"),
        F.regexp_extract(F.col("item"), CHECKIN_TIME, 1).alias("hour_text"),
    )
    valid = parsed.where(F.col("day").isNotNull() & (F.col("hour_text") != "")).select(
        "business_id", "day", F.col("hour_text").cast("int").alias("hour")
    )
    triples = valid.where(F.col("hour").between(0, 23)).distinct()
    return triples.groupBy("hour").agg(F.count(F.lit(1)).cast("bigint").alias("visit_hours")).orderBy("hour")


def category_open_days(categories: DataFrame, businesses: DataFrame) -> DataFrame:
    """Seven rows per category: how many of its businesses there are, and how many and what share open that day.

    Businesses without hours count as not open.
    """

    def is_open(day: str) -> F.Column:
        hours = F.col(f"hours.{day}")
        return F.coalesce(hours.rlike(OPENING_HOURS) & ~hours.rlike(CLOSED_HOURS), F.lit(False))

    # One row per business with seven flags, so days multiply only the finished category rows.
    days = businesses.select("business_id", *[is_open(day).cast("bigint").alias(day) for day in WEEKDAYS])
    totals = categories.join(days, "business_id").groupBy("category").agg(
        F.count(F.lit(1)).alias("businesses"), *[F.sum(day).alias(day) for day in WEEKDAYS]
    )
    long = totals.unpivot(["category", "businesses"], WEEKDAYS, "day", "open_businesses")
    return long.select("category", "day", "businesses", "open_businesses", (F.col("open_businesses") / F.col("businesses")).alias("open_share"))


def reviewer_activity_by_year(reviews: DataFrame, elite: DataFrame) -> DataFrame:
    """Per user and year with a review or elite status: the number of reviews and whether the user was elite."""
    written = reviews.select("user_id", F.year("date").alias("year"), F.lit(1).alias("reviews"), F.lit(False).alias("elite"))
    held = elite.select("user_id", "year", F.lit(0).alias("reviews"), F.lit(True).alias("elite"))
    both = written.unionByName(held).where(F.col("user_id").isNotNull() & F.col("year").isNotNull())
    return both.groupBy("user_id", "year").agg(F.sum("reviews").alias("reviews"), F.max("elite").alias("elite"))


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """How many of the users who first wrote in a year wrote again so many years later, and their share."""
    dated = reviews.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
    # At most one row per user and calendar year from here on.
    years = dated.select("user_id", F.year("date").alias("year")).distinct()
    first = F.min("year").over(Window.partitionBy("user_id"))
    active = years.select(first.alias("first_year"), "year").groupBy("first_year", (F.col("year") - F.col("first_year")).alias("years_later"))
    counts = active.agg(F.count("*").alias("active_users"))
    new_users = F.max(F.when(F.col("years_later") == 0, F.col("active_users"))).over(Window.partitionBy("first_year"))
    rows = counts.withColumn("new_users", new_users)
    return rows.select("first_year", "years_later", "new_users", "active_users", (F.col("active_users") / F.col("new_users")).alias("active_share"))


def late_review_report(reviews: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Reviews by how many months (30 days, rounded up) they are older than the newest review that came before them.

    A review arrives when ``arrivals`` first logs it and is compared with reviews
    of its business that arrived strictly earlier.  ``share_kept`` is the share of
    reviews that a stream waiting that many months for late data would keep.
    """
    first = arrivals.where(F.col("arrived_at").isNotNull()).groupBy("review_id").agg(F.min("arrived_at").alias("arrived_at"))
    dated = reviews.select("review_id", "business_id", "date").where(F.col("business_id").isNotNull() & F.col("date").isNotNull())
    # Counted per date first, so the lists below are no longer than the calendar.
    counts = dated.join(first, "review_id").groupBy("business_id", "arrived_at", "date").agg(F.count(F.lit(1)).alias("reviews"))
    times = counts.groupBy("business_id", "arrived_at").agg(
        F.max("date").alias("newest"), F.collect_list(F.struct("date", "reviews")).alias("dates")
    ).withColumn("day", F.to_date("arrived_at"))
    # A busy business is split by day of arrival; what came on earlier days takes one row per day.
    earlier = lambda window: F.max("newest").over(window.rowsBetween(Window.unboundedPreceding, -1))
    days = times.groupBy("business_id", "day").agg(F.max("newest").alias("newest"))
    days = days.select("business_id", "day", earlier(Window.partitionBy("business_id").orderBy("day")).alias("before_day"))
    within = times.withColumn("within_day", earlier(Window.partitionBy("business_id", "day").orderBy("arrived_at")))
    rows = within.join(days, ["business_id", "day"]).select(F.greatest("before_day", "within_day").alias("newest"), F.inline("dates"))
    months = F.ceil(F.greatest(F.datediff("newest", "date"), F.lit(0)) / 30).cast("int")
    report = rows.groupBy(months.alias("months_late")).agg(F.sum("reviews").alias("reviews"))
    # One row per month of delay from here on.
    kept = F.sum("reviews").over(Window.orderBy("months_late")) / F.sum("reviews").over(Window.partitionBy())
    return report.select("months_late", "reviews", kept.alias("share_kept"))
