"""Declared schemas of the six raw sources."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

HOURS = StructType([StructField(day, StringType()) for day in WEEKDAYS])

BUSINESS = StructType(
    [
        StructField("business_id", StringType()),
        StructField("name", StringType()),
        StructField("address", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("postal_code", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("categories", StringType()),
        StructField("hours", HOURS),
    ]
)

CHECKIN = StructType(
    [StructField("business_id", StringType()), StructField("date", StringType())]
)

TIP = StructType(
    [
        StructField("text", StringType()),
        StructField("date", StringType()),
        StructField("compliment_count", StringType()),
        StructField("business_id", StringType()),
        StructField("user_id", StringType()),
    ]
)

REVIEW = StructType(
    [
        StructField("review_id", StringType()),
        StructField("user_id", StringType()),
        StructField("business_id", StringType()),
        StructField("stars", IntegerType()),
        StructField("useful", LongType()),
        StructField("funny", LongType()),
        StructField("cool", LongType()),
        StructField("text", StringType()),
        StructField("date", DateType()),
        StructField("spark_partition", IntegerType()),
    ]
)

REVIEWER = StructType(
    [
        StructField("user_id", StringType()),
        StructField("name", StringType()),
        StructField("member_since", DateType()),
        StructField("fans", LongType()),
        StructField("average_stars", DoubleType()),
        StructField("review_count", LongType()),
    ]
)

ELITE = StructType([StructField("user_id", StringType()), StructField("year", IntegerType())])

SOURCE_SCHEMAS = {
    "business": BUSINESS,
    "checkin": CHECKIN,
    "tip": TIP,
    "review": REVIEW,
    "reviewer": REVIEWER,
    "elite": ELITE,
}
