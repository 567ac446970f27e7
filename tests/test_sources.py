"""Round trips through CSV, JSON lines and an in-memory Derby database."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from reviewmart.sources import files
from reviewmart.sources.schemas import BUSINESS, TIP

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def derby_url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"


def test_tip_csv_round_trip(spark, tmp_path):
    rows = [
        ('He said "great", twice', "2020-01-06 09:30:00", " 2", "b1", "u1"),
        ("line one\nline two, with comma", "2020-1-6 9:30", "x", "b1", None),
        ("", "junk", "", "b2", "u2"),
        (None, None, None, None, None),
        ("  padded  ", "2020-01-06 09:30:00", "1.5", "b3", "u3"),
        ("same", "2020-01-06 09:30:00", "1", "b4", "u4"),
        ("same", "2020-01-06 09:30:00", "1", "b4", "u4"),
    ]
    df = spark.createDataFrame(rows, TIP)
    path = str(tmp_path / "tips")
    files.write_csv_text(df.select("user_id", F.lit("?").alias("extra"), "business_id", "text", "date",
                                   "compliment_count").repartition(3), path)
    back = files.read_tip_csv(spark, path)
    assert back.columns == [f.name for f in TIP.fields]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_business_json_round_trip(spark, tmp_path):
    hours = ("8:0-17:0", None, "", None, None, None, "0:0-0:0")
    rows = [
        ("b1", "Café ☕ " + "x" * 210, "1 Main St", "Dijon ", "BF", "", 47.25, 5.0, "Food, Cafes", hours),
        ("b1", "Cafe", None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, BUSINESS)
    path = str(tmp_path / "business")
    files.write_json_lines(df.withColumn("extra_key", F.lit(1)), path)
    back = files.read_business_json(spark, path)
    assert back.schema == BUSINESS
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
