"""Runnable jobs: each takes a session and a folder of source Parquet tables.

The folder holds ``business.parquet``, ``checkin.parquet``, ``tip.parquet``,
``review.parquet``, ``reviewer.parquet`` and ``elite.parquet``.  Every job
returns a lazy DataFrame, except the ones that store tables, which write
before returning their (table_name, row_count) report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewmart.plans import cleaning, reports
from reviewmart.plans.warehouse import (
    BUSINESS_MART_TABLES,
    USER_MART_TABLES,
    WAREHOUSE_TABLES,
    MartBuilder,
    Warehouse,
    build_tables,
)
from reviewmart.session import fresh_dir
from reviewmart.sources.catalog import read_sources


def builder(spark: SparkSession, source_dir: str) -> MartBuilder:
    return MartBuilder(read_sources(spark, source_dir))


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.from_sources(read_sources(spark, source_dir))


# ----------------------------------------------------------------- cleaning


def source_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.source_quality_report(read_sources(spark, source_dir))


def dedup_reviews_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return builder(spark, source_dir).reviews


def dedup_businesses_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return builder(spark, source_dir).businesses


def dedup_reviewers_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return builder(spark, source_dir).reviewers


def clean_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return builder(spark, source_dir).clean_reviews


# --------------------------------------------------------------- dimensions


def dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return builder(spark, source_dir).dim_category


def dim_checkin(spark: SparkSession, source_dir: str) -> DataFrame:
    return builder(spark, source_dir).dim_checkin


def dim_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return builder(spark, source_dir).dim_hours


def unpivot_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return builder(spark, source_dir).unpivot_hours


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return builder(spark, source_dir).dim_location


def dim_tip(spark: SparkSession, source_dir: str) -> DataFrame:
    return builder(spark, source_dir).dim_tip


def business_tip_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return builder(spark, source_dir).business_tip_totals


def dim_review(spark: SparkSession, source_dir: str) -> DataFrame:
    return builder(spark, source_dir).dim_review


def review_bus(spark: SparkSession, source_dir: str) -> DataFrame:
    return builder(spark, source_dir).review_bus


def dim_elite(spark: SparkSession, source_dir: str) -> DataFrame:
    return builder(spark, source_dir).dim_elite


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return builder(spark, source_dir).dim_time


# ------------------------------------------------------------------- facts


def business_review_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return builder(spark, source_dir).business_review_totals


def user_review_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return builder(spark, source_dir).user_review_totals


def user_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return builder(spark, source_dir).user_summary


def business_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return builder(spark, source_dir).business_summary


def fact_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return builder(spark, source_dir).fact_users


def fact_business(spark: SparkSession, source_dir: str) -> DataFrame:
    return builder(spark, source_dir).fact_business


# --------------------------------------------------------- stored warehouse


def _root(spark: SparkSession, root: str | None) -> str:
    return root if root is not None else fresh_dir(spark, "warehouse")


def build_user_mart(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the user mart below ``root`` (default: a new folder in the shared folder)."""
    return build_tables(spark, read_sources(spark, source_dir), _root(spark, root), USER_MART_TABLES)[1]


def build_business_mart(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the business mart below ``root`` (default: a new folder in the shared folder)."""
    return build_tables(spark, read_sources(spark, source_dir), _root(spark, root), BUSINESS_MART_TABLES)[1]


def warehouse_full_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Refresh every warehouse table into a new run below ``root`` and publish it."""
    return build_tables(spark, read_sources(spark, source_dir), _root(spark, root), WAREHOUSE_TABLES)[1]


def _stored(spark: SparkSession, source_dir: str, name: str, root: str | None) -> DataFrame:
    run_path, _ = build_tables(spark, read_sources(spark, source_dir), _root(spark, root), [name])
    return Warehouse.open(spark, run_path).table(name)


def business_location_link(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the location of every business, also of those that reach no mart, and return the stored table."""
    return _stored(spark, source_dir, "business_location_link", root)


def fact_business_month(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the monthly business fact and return the stored table."""
    return _stored(spark, source_dir, "fact_business_month", root)


def user_elite_link(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the elite years of every user, also of those that reach no mart, and return the stored table."""
    return _stored(spark, source_dir, "user_elite_link", root)


# ----------------------------------------------------------------- reports


def _report(name: str):
    fn = getattr(reports, name)

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(warehouse(spark, source_dir))

    job.__name__ = name
    job.__qualname__ = name
    job.__doc__ = fn.__doc__
    return job


influential_users = _report("influential_users")
reviews_by_name = _report("reviews_by_name")
signup_dates = _report("signup_dates")
signup_weekdays = _report("signup_weekdays")
users_by_fans = _report("users_by_fans")
user_review_dates = _report("user_review_dates")
top_stars = _report("top_stars")
top_stars_city = _report("top_stars_city")
top_stars_state = _report("top_stars_state")
category_stars = _report("category_stars")
top_useful = _report("top_useful")
top_useful_city = _report("top_useful_city")
top_useful_state = _report("top_useful_state")
category_useful = _report("category_useful")
visits = _report("visits")
visits_state = _report("visits_state")
visits_city = _report("visits_city")
tip_compliments = _report("tip_compliments")
category_tips = _report("category_tips")
checkin_weekdays = _report("checkin_weekdays")
checkin_weekdays_city = _report("checkin_weekdays_city")
elite_years = _report("elite_years")
top_reviewers = _report("top_reviewers")
signups_by_date = _report("signups_by_date")
signups_by_weekday = _report("signups_by_weekday")
latest_review = _report("latest_review")
top_stars_per_city = _report("top_stars_per_city")
top_useful_per_state = _report("top_useful_per_state")
category_totals = _report("category_totals")
most_visited = _report("most_visited")
most_visited_per_city = _report("most_visited_per_city")
most_tipped = _report("most_tipped")


# ------------------------------------------------------------- approximate


def approx_distinct_reviewers_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    from reviewmart.plans import approx

    b = builder(spark, source_dir)
    return approx.approx_distinct_reviewers_per_city(b.reviews, b.businesses)


def approx_review_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    from reviewmart.plans import approx

    b = builder(spark, source_dir)
    return approx.approx_review_length_quantiles(b.clean_reviews, b.dim_category)


def approx_busiest_businesses(spark: SparkSession, source_dir: str) -> DataFrame:
    from reviewmart.plans import approx

    return approx.approx_busiest_businesses(builder(spark, source_dir).reviews)


# ----------------------------------------------------------------- learning


def review_stars_from_text(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on older clean reviews, save the model (default: the shared folder), score newer ones."""
    from reviewmart.plans import stars_model

    path = model_path if model_path is not None else fresh_dir(spark, "models") + "/review_stars"
    return stars_model.review_stars_from_text(builder(spark, source_dir).clean_reviews, path)


# ------------------------------------------------------------------- trends


def reviews_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    from reviewmart.plans import trends

    return trends.reviews_per_year(builder(spark, source_dir).clean_reviews)


def checkin_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    from reviewmart.plans import trends

    return trends.checkin_hours(read_sources(spark, source_dir).checkin)


def category_open_days(spark: SparkSession, source_dir: str) -> DataFrame:
    from reviewmart.plans import trends

    tables = builder(spark, source_dir)
    return trends.category_open_days(tables.dim_category, tables.businesses)


def reviewer_activity_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    from reviewmart.plans import trends

    tables = builder(spark, source_dir)
    return trends.reviewer_activity_by_year(tables.reviews, tables.sources.elite)


def late_review_report(spark: SparkSession, source_dir: str) -> DataFrame:
    from reviewmart.plans import trends

    arrivals = spark.read.parquet(f"{source_dir}/review_arrival.parquet")
    return trends.late_review_report(builder(spark, source_dir).reviews, arrivals)


def reviewer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    from reviewmart.plans import trends

    return trends.reviewer_retention(builder(spark, source_dir).reviews)


def category_review_words(spark: SparkSession, source_dir: str) -> DataFrame:
    from reviewmart.plans import words

    tables = builder(spark, source_dir)
    return words.category_review_words(tables.clean_reviews, tables.dim_category)


def review_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    from reviewmart.plans import monthly

    return monthly.review_bursts(builder(spark, source_dir).clean_reviews)


def rating_at_tip(spark: SparkSession, source_dir: str) -> DataFrame:
    from reviewmart.plans import monthly

    tables = builder(spark, source_dir)
    return monthly.rating_at_tip(tables.dim_tip, tables.clean_reviews)


# --------------------------------------------------- places, gaps and advice


def nearby_competitors(spark: SparkSession, source_dir: str) -> DataFrame:
    from reviewmart.plans import places

    tables = builder(spark, source_dir)
    return places.nearby_competitors(tables.businesses, tables.dim_category, tables.clean_reviews)


def duplicate_businesses(spark: SparkSession, source_dir: str) -> DataFrame:
    from reviewmart.plans import places

    return places.duplicate_businesses(builder(spark, source_dir).businesses)


def mart_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    from reviewmart.plans import gaps

    t = builder(spark, source_dir)
    return gaps.mart_gaps(t.businesses, t.dim_category, t.dim_checkin, t.dim_tip, t.clean_reviews, t.reviewers, t.reviews, t.elite_link)


def recommend_businesses(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on older reviews, save the model (default: the shared folder), recommend ten businesses to each user."""
    from reviewmart.plans import recommend

    tables = builder(spark, source_dir)
    path = model_path if model_path is not None else fresh_dir(spark, "models") + "/recommendations"
    return recommend.recommend_businesses(tables.businesses, tables.clean_reviews, path)
