"""Column functions and operators on small rows built here, odd rows included."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from reviewmart.functions import parse_date_prefix, surrogate_key, weekday_name, whole_number
from reviewmart.functions.nulls import missing_count
from reviewmart.operators import keep_most_complete, top_k, top_k_per_group, unpivot_struct
from reviewmart.sources.schemas import BUSINESS


def test_parse_date_prefix(spark):
    cases = [
        ("2020-01-06 09:00:00", dt.date(2020, 1, 6)),
        ("  2019-3-4 9:05", dt.date(2019, 3, 4)),
        ("2020-1-6", dt.date(2020, 1, 6)),
        ("2019-02-30 10:00:00", None),
        ("n/a", None),
        ("", None),
        (None, None),
        ("20200106", None),
        ("2020-01-061", None),
    ]
    df = spark.createDataFrame(cases, "s string, want date")
    got = df.select(parse_date_prefix(F.col("s")).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_whole_number(spark):
    cases = [("2", 2), (" 2", 2), ("+3", 3), ("-1", -1), ("x", None), ("1.5", None), ("", None), (None, None),
             ("99999999999999999999", None)]
    df = spark.createDataFrame(cases, "s string, want long")
    got = df.select(whole_number(F.col("s")).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_weekday_names(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 7),)], "d date")
    rows = df.select(weekday_name(F.col("d")), weekday_name(F.col("d"), upper=True)).collect()
    assert [tuple(r) for r in rows] == [("Monday", "MONDAY"), ("Sunday", "SUNDAY")]


def test_surrogate_key_is_injective_and_stable(spark):
    # Parts chosen so that naive concatenation would make them collide.
    rows = [("a|b", "c"), ("a", "b|c"), ("ab", "c"), ("a", "bc"), (None, "c"), ("N", "c"), ("", "c"), ("1:a", "")]
    df = spark.createDataFrame(rows, "x string, y string")
    keys = df.select(surrogate_key(F.col("x"), F.col("y")).alias("k")).collect()
    assert len({r.k for r in keys}) == len(rows)
    again = df.repartition(3).select(surrogate_key(F.col("x"), F.col("y")).alias("k")).collect()
    assert sorted(r.k for r in keys) == sorted(r.k for r in again)


def test_surrogate_key_normalises_negative_zero(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,)], "x double")
    keys = df.select(surrogate_key((F.col("x"), DoubleType())).alias("k")).collect()
    assert keys[0].k == keys[1].k


def test_missing_count_counts_struct_fields(spark):
    hours = (None, "9:0-17:0", None, None, None, None, None)
    rows = [
        ("b1", "n", None, None, None, None, 1.0, float("nan"), None, None),
        ("b2", "n", "a", "c", "s", "p", 1.0, 2.0, "x", hours),
    ]
    df = spark.createDataFrame(rows, BUSINESS)
    got = df.select(missing_count(df).alias("m")).collect()
    assert [r.m for r in got] == [7, 6]


def test_keep_most_complete_is_order_independent(spark):
    rows = [
        ("r1", "u", 5, "text"),
        ("r1", "u", 6, None),       # an edited copy missing its text loses
        ("r1", "u", 5, "text"),     # an exact copy collapses
        ("r2", None, 1, "b"),
        ("r2", "v", 1, "b"),        # fewer NULLs wins
        ("r3", "w", 2, "b"),
        ("r3", "w", 2, "a"),        # tie on NULLs: smallest row wins
        (None, "x", 1, "z"),        # NULL id is dropped
    ]
    expected = {("r1", "u", 5, "text"), ("r2", "v", 1, "b"), ("r3", "w", 2, "a")}
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, "id string, u string, n int, t string").repartition(3)
        got = {tuple(r) for r in keep_most_complete(df, "id").collect()}
        assert got == expected


def test_keep_most_complete_puts_nan_last(spark):
    rows = [("u", 2.0), ("u", float("nan")), ("v", float("nan"))]
    df = spark.createDataFrame(rows, "id string, x double")
    got = {r.id: r.x for r in keep_most_complete(df, "id").collect()}
    assert got["u"] == 2.0


def test_top_k_breaks_ties_on_all_columns(spark):
    rows = [("b", 5), ("a", 5), (None, 5), ("c", 4)]
    df = spark.createDataFrame(rows, "name string, n int")
    got = [tuple(r) for r in top_k(df, [("n", "desc")], 2).collect()]
    assert got == [("a", 5), ("b", 5)]


def test_top_k_per_group_matches_brute_force(spark):
    rows = [(g, f"id{i}", (i * 7) % 5) for g, i in itertools.product(["x", "y", None], range(12))]
    df = spark.createDataFrame(rows, "g string, id string, v int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 3).collect()
    want = []
    for g in ["x", "y", None]:
        members = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:3]
        want += [(*m, i + 1) for i, m in enumerate(members)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_unpivot_keeps_nulls(spark):
    hours = ("8:0-17:0", None, None, None, None, None, "")
    rows = [("b1", *([None] * 8), hours), ("b2", *([None] * 8), None)]
    df = spark.createDataFrame(rows, BUSINESS)
    days = [f.name for f in BUSINESS["hours"].dataType.fields]
    out = unpivot_struct(df, ["business_id"], "hours", days, "day", "hour").collect()
    assert len(out) == 14
    b1 = {r.day: r.hour for r in out if r.business_id == "b1"}
    assert b1["Monday"] == "8:0-17:0" and b1["Sunday"] == "" and b1["Tuesday"] is None
    assert all(r.hour is None for r in out if r.business_id == "b2")


def test_top_k_with_offset(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(20)], "id int, g int")
    got = [r.id for r in top_k(df, [("id", "desc")], 5, offset=3).collect()]
    assert got == [16, 15, 14, 13, 12]
