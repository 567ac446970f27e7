"""Dimension tables and the links that carry their keys into the facts.

Every builder is a pure function from DataFrames to DataFrames.  Keys come
from :class:`reviewmart.functions.keys.DimensionKeys` over the natural key, so a
link or fact computes a dimension key on its own rows without joining the
dimension back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.functions.dates import parse_date_prefix
from reviewmart.functions.keys import KEYS, NATURAL_KEYS, DimensionKeys
from reviewmart.functions.nulls import any_missing
from reviewmart.functions.numbers import whole_number
from reviewmart.operators.reshape import struct_to_columns, unpivot_struct
from reviewmart.sources.schemas import WEEKDAYS

# Opening hours stored for a day the source leaves empty.
DEFAULT_HOURS = "00:00-00:00"

# Separator of the category list: exactly a comma followed by one space.
CATEGORY_SEPARATOR = ", "

LOCATION_COLUMNS = NATURAL_KEYS["dim_location"]


def dim_category(businesses: DataFrame, keys: DimensionKeys = KEYS) -> DataFrame:
    """One row per business and category, keyed by ``category_id``.

    ``businesses`` must be unique on business_id.  Items are not trimmed, so
    ``Cafes,Bakeries`` stays one item; a NULL list gives no row and an empty
    list one empty item.  Repeated items collapse within the row, so no
    shuffle is needed.
    """
    items = businesses.select(
        "business_id",
        F.explode(F.array_distinct(F.split(F.col("categories"), CATEGORY_SEPARATOR))).alias("category"),
    )
    return items.select("business_id", "category", keys.of("dim_category").alias("category_id"))


def checkin_days(checkin: DataFrame) -> DataFrame:
    """Distinct (business_id, date) pairs with at least one valid check-in.

    Items are split on commas and read by their leading date; junk, empty
    items and impossible dates are dropped.  Repeats within a row collapse
    before the explode, and the remaining repeats (several rows, several
    times a day) collapse in a distinct whose shuffle is spread by both
    business and day, so one very busy business does not land in one task.
    """
    days = F.array_distinct(
        F.filter(
            F.transform(F.split(F.col("date"), ","), lambda item: parse_date_prefix(item)),
            lambda d: d.isNotNull(),
        )
    )
    return (
        checkin.where(F.col("date").isNotNull() & F.col("business_id").isNotNull())
        .select("business_id", F.explode(days).alias("date"))
        .distinct()
    )


def dim_checkin(checkin: DataFrame, keys: DimensionKeys = KEYS) -> DataFrame:
    """One row per business and check-in day, keyed by ``checkin_id``.

    Businesses unknown to the business source are kept.
    """
    return checkin_days(checkin).select("business_id", "date", keys.of("dim_checkin").alias("checkin_id"))


def dim_hours(businesses: DataFrame, keys: DimensionKeys = KEYS) -> DataFrame:
    """One row per business with its seven opening-hour strings, keyed by ``hours_id``.

    Days (or a whole struct) that are NULL hold ``00:00-00:00``; empty strings
    are kept as they are.
    """
    wide = struct_to_columns(businesses, ["business_id"], "hours", WEEKDAYS, DEFAULT_HOURS, lower=True)
    return wide.withColumn("hours_id", keys.of("dim_hours"))


def unpivot_hours(businesses: DataFrame) -> DataFrame:
    """Seven rows per business: ``day`` Monday..Sunday and its ``hour`` text, NULLs kept."""
    return unpivot_struct(businesses, ["business_id"], "hours", WEEKDAYS, "day", "hour")


def locations(businesses: DataFrame) -> DataFrame:
    return businesses.select(
        "business_id",
        F.col("address").alias("location"),
        "city",
        "state",
        "postal_code",
        "latitude",
        "longitude",
        F.col("name").alias("business_name"),
    )


def business_location_link(businesses: DataFrame, keys: DimensionKeys = KEYS) -> DataFrame:
    """Every business with its own name and the ``location_id`` of its address, which others may share."""
    return locations(businesses).select("business_id", "business_name", keys.of("dim_location").alias("location_id"))


def dim_location(businesses: DataFrame, keys: DimensionKeys = KEYS) -> DataFrame:
    """One row per distinct address, keyed by ``location_id``.

    The natural key is (location, city, state, postal_code, latitude,
    longitude) compared exactly, NULL parts included.  ``business_name`` is
    the smallest non-NULL name found at the address.
    """
    grouped = locations(businesses).groupBy(*LOCATION_COLUMNS).agg(F.min("business_name").alias("business_name"))
    return grouped.select(keys.of("dim_location").alias("location_id"), *LOCATION_COLUMNS, "business_name")


def dim_tip(tip: DataFrame, keys: DimensionKeys = KEYS) -> DataFrame:
    """Distinct cleaned tips, keyed by ``tip_id``.

    Rows with a NULL in any column (user_id included) are dropped first;
    then copies that differ only by user collapse on (business_id,
    compliment_count, date, text) as raw text.  ``date`` is the parsed
    leading day of the raw date, NULL when there is none.
    """
    distinct = tip.where(~any_missing(tip)).select(NATURAL_KEYS["dim_tip"]).distinct()
    return distinct.select(
        keys.of("dim_tip").alias("tip_id"),
        "business_id",
        "text",
        parse_date_prefix(F.col("date")).alias("date"),
        "compliment_count",
    )


def business_tip_totals(tips: DataFrame) -> DataFrame:
    """Sum of whole-number compliment counts per business over ``dim_tip`` rows.

    Counts such as ``x``, ``1.5`` or an empty string are ignored; the total
    is NULL when no tip of the business has a valid count.
    """
    return tips.groupBy("business_id").agg(
        F.sum(whole_number(F.col("compliment_count"))).cast("bigint").alias("tip_compliments_count")
    )


def elite_link(elite: DataFrame) -> DataFrame:
    """Distinct (user_id, year) pairs with a non-NULL year."""
    return (
        elite.where(F.col("user_id").isNotNull() & F.col("year").isNotNull())
        .select("user_id", "year")
        .distinct()
    )


def user_elite_link(elite: DataFrame, keys: DimensionKeys = KEYS) -> DataFrame:
    """Every user with their elite years and the ``elite_id`` of each, users without reviews included."""
    return elite_link(elite).withColumn("elite_id", keys.of("dim_elite"))


def dim_elite(elite: DataFrame, keys: DimensionKeys = KEYS) -> DataFrame:
    """One row per elite year, keyed by ``elite_id``."""
    years = elite.where(F.col("year").isNotNull()).select("year").distinct()
    return years.select("year", keys.of("dim_elite").alias("elite_id"))


def dim_time(reviewers: DataFrame, keys: DimensionKeys = KEYS) -> DataFrame:
    """One row per sign-up day with its year, month and day, keyed by ``date_id``."""
    days = reviewers.where(F.col("member_since").isNotNull()).select("member_since").distinct()
    d = F.col("member_since")
    return days.select(
        d,
        F.year(d).alias("member_year"),
        F.month(d).alias("member_month"),
        F.dayofmonth(d).alias("member_day"),
        keys.of("dim_time").alias("date_id"),
    )


def authored(reviews: DataFrame) -> DataFrame:
    """Unique reviews that have an author."""
    return reviews.where(F.col("user_id").isNotNull())


def dim_review(reviews: DataFrame) -> DataFrame:
    """Review dimension shared by both marts: id, text and day of authored reviews."""
    return authored(reviews).select("review_id", "text", "date")


def review_bus(reviews: DataFrame) -> DataFrame:
    """Authored reviews with both entity keys, conforming the two marts."""
    return authored(reviews).select("review_id", "business_id", "user_id")
