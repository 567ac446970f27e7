"""Streams and incremental merges against brute-force batch results.

Review rows here are made up for the test: late rows, re-deliveries and an
edited copy with one more useful vote and no text.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from reviewmart.plans.cleaning import clean_reviews, dedup_reviews
from reviewmart.plans.dimensions import business_tip_totals, checkin_days, dim_review, dim_tip
from reviewmart.sources.schemas import CHECKIN, REVIEW, TIP
from reviewmart.streaming.checkins_tips import run_checkin_days_stream, run_tip_compliments_stream
from reviewmart.streaming.incremental import ReviewStore
from reviewmart.streaming.review_totals import run_review_totals_stream


def review_rows():
    rnd = random.Random(7)
    rows = []
    for i in range(60):
        day = dt.date(2020, 1, 1) + dt.timedelta(days=i)
        rows.append((f"r{i}", f"u{i % 5}", f"b{i % 4}", 1 + i % 5, i % 3, i % 2, 0, f"text {i}", day, i % 100))
    rows.append(("r1", "u1", "b1", 2, 2, 1, 0, None, dt.date(2020, 1, 2), 1))    # edited copy, loses
    rows.append(("r2", "u2", "b2", 3, 2, 0, 0, "text 2", dt.date(2020, 1, 3), 2))  # exact re-delivery
    rows.append(("r7", "u2", "b3", 3, 1, 1, 0, "text 7", None, 7))               # incomplete copy, loses
    rows.append(("r90", None, "b0", 4, 0, 0, 0, "t", dt.date(2018, 1, 1), 5))    # late, no author
    rows.append(("r91", "u9", "b9", None, 0, 0, 0, "t", dt.date(2017, 1, 1), 5))  # late, not clean
    rnd.shuffle(rows)
    return rows


def expected_totals(spark, df):
    clean = clean_reviews(dedup_reviews(df))
    return clean.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("stars"), F.sum("useful").alias("useful"),
        F.sum("funny").alias("funny"), F.sum("cool").alias("cool"),
    )


def as_set(df):
    return {tuple(r) for r in df.collect()}


def write_parts(spark, rows, schema, folder, cuts):
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        spark.createDataFrame(rows[a:b], schema).coalesce(1).write.parquet(f"{folder}/part={i:03d}")


def test_review_totals_stream_resumes_without_double_counting(spark, tmp_path):
    rows = review_rows()
    src, state = str(tmp_path / "in"), str(tmp_path / "state")
    cuts = [0, 10, 25, 40, 52, len(rows)]
    write_parts(spark, rows, REVIEW, src, cuts[:3])
    run_review_totals_stream(spark, f"{src}/*", state, max_files_per_trigger=1)
    write_parts(spark, rows[cuts[2]:], REVIEW, src + "_later", [0, 15, 27, len(rows) - cuts[2]])
    for p in range(3):  # new files arrive after the restart
        spark.read.parquet(f"{src}_later/part={p:03d}").coalesce(1).write.parquet(f"{src}/part={3 + p:03d}")
    got = run_review_totals_stream(spark, f"{src}/*", state, max_files_per_trigger=1)
    want = expected_totals(spark, spark.createDataFrame(rows, REVIEW))
    assert as_set(got) == as_set(want)
    assert as_set(run_review_totals_stream(spark, f"{src}/*", state, max_files_per_trigger=1)) == as_set(want)  # rerun changes nothing


def test_checkin_and_tip_streams(spark, tmp_path):
    checkins = [("b1", "2020-01-06 09:00:00, 2020-01-06 18:00:00"), ("b1", "2020-01-07 1:00:00, junk"),
                ("b2", None), ("b1", "2020-01-06 09:00:00, 2020-01-06 18:00:00"), ("b3", "2019-02-30 10:00:00, ")]
    src = str(tmp_path / "c")
    write_parts(spark, checkins, CHECKIN, src, [0, 2, 5])
    got = run_checkin_days_stream(spark, f"{src}/*", str(tmp_path / "cs"), max_files_per_trigger=1)
    days = checkin_days(spark.createDataFrame(checkins, CHECKIN))
    want = days.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"), F.min("date"), F.max("date"))
    assert as_set(got) == as_set(want)

    tips = [("good", "2020-01-06", "2", "b1", "u1"), ("good", "2020-01-06", "2", "b1", "u2"),
            ("x", "2020-01-06", "x", "b2", "u1"), ("y", "2020-01-07", " 3", "b1", None),
            ("z", "2020-01-08", "1", "b1", "u3")]
    src = str(tmp_path / "t")
    write_parts(spark, tips, TIP, src, [0, 1, 3, 5])
    got = run_tip_compliments_stream(spark, f"{src}/*", str(tmp_path / "ts"), max_files_per_trigger=1)
    d = dim_tip(spark.createDataFrame(tips, TIP))
    want = d.groupBy("business_id").count().join(business_tip_totals(d), "business_id")
    assert as_set(got) == as_set(want)


def test_incremental_merges_do_not_depend_on_the_cut(spark, tmp_path):
    rows = review_rows()
    df = spark.createDataFrame(rows, REVIEW)
    want_dim = as_set(dim_review(dedup_reviews(df)))
    want_totals = as_set(expected_totals(spark, df))
    for n, cuts in enumerate([[0, len(rows)], [0, 7, 30, 31, len(rows)], [0, 50, len(rows)]]):
        store = ReviewStore(spark, str(tmp_path / f"store{n}"))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            batch = spark.createDataFrame(rows[a:b], REVIEW)
            assert store.merge(batch, i)
            assert not store.merge(batch, i)  # a rerun of a merged batch changes nothing
            if n == 1 and i == 1:
                assert store.compact()
                assert not store.compact()
        assert as_set(store.dim_review()) == want_dim
        assert as_set(store.totals.latest()) == want_totals


def test_merges_in_any_order_of_batch_ids_lose_nothing(spark, tmp_path):
    rows = review_rows()
    df = spark.createDataFrame(rows, REVIEW)
    cuts = [0, 12, 33, 50, len(rows)]
    for n, ids in enumerate([[0, 2, 1, 3], [3, 1, 0, 2]]):
        store = ReviewStore(spark, str(tmp_path / f"store{n}"))
        for i in ids:
            assert store.merge(spark.createDataFrame(rows[cuts[i]:cuts[i + 1]], REVIEW), i)
            if i == 2 - n:
                assert store.compact()
        assert as_set(store.dim_review()) == as_set(dim_review(dedup_reviews(df)))
        assert as_set(store.totals.latest()) == as_set(expected_totals(spark, df))


def test_merge_stopped_before_its_commit_leaves_no_totals(spark, tmp_path, monkeypatch):
    rows = review_rows()
    store = ReviewStore(spark, str(tmp_path / "store"))
    first, second = spark.createDataFrame(rows[:40], REVIEW), spark.createDataFrame(rows[20:], REVIEW)

    def stop(frame, *_):
        frame.count()
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(store.totals, "commit", stop)
        with pytest.raises(InterruptedError):
            store.merge(first, 0)
    assert store.merge(second, 1) and store.merge(first, 0)
    df = spark.createDataFrame(rows, REVIEW)
    assert as_set(store.dim_review()) == as_set(dim_review(dedup_reviews(df)))
    assert as_set(store.totals.latest()) == as_set(expected_totals(spark, df))


def test_a_merge_reads_stored_reviews_only_for_repeated_ids(spark, tmp_path):
    rows, store = review_rows(), ReviewStore(spark, str(tmp_path / "store"))
    for i, (a, b) in enumerate([(0, 40), (35, 60)]):
        assert store.merge(spark.createDataFrame(rows[a:b], REVIEW), i)
    read = spark.read.parquet(f"{store.root}/changes/batch_id=1/*/current")
    repeated = {r[0] for r in rows[:40]} & {r[0] for r in rows[35:60]} - {None}
    assert sorted(r["review_id"] for r in read.collect()) == sorted(repeated)


def shuffled_rows(df):
    """Rows that the exchanges of a collected query wrote, without adaptive execution."""
    df.collect()
    plans, n = [df._jdf.queryExecution().executedPlan()], 0
    while plans:
        plan = plans.pop()
        written = plan.metrics().get("shuffleRecordsWritten")
        n += written.get().value() if written.isDefined() else 0
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return n


def test_review_store_shuffles_whole_reviews_only_where_an_id_repeats(spark, tmp_path):
    df = spark.createDataFrame(review_rows(), REVIEW)
    store = ReviewStore(spark, str(tmp_path / "store"))
    for i in range(2):
        store.merge(df.where(F.col("spark_partition") % 2 == i), i)
    store.merge(df.where("review_id in ('r3', 'r4')").withColumn("stars", F.lit(0)), 2)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = store.rows()
        assert shuffled_rows(rows) == 4
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    better = F.when(F.col("review_id").isin("r3", "r4"), 0).otherwise(F.col("stars"))
    assert as_set(rows) == as_set(dedup_reviews(df.withColumn("stars", better)))
