"""Approximate reports against exact answers; the star model on held-out reviews."""

from pyspark.sql import functions as F

from conftest import data
from reviewmart.plans import approx, jobs, stars_model


def test_distinct_reviewers_within_bounds(spark):
    b = jobs.builder(spark, data("sf0.01"))
    got = approx.approx_distinct_reviewers_per_city(b.reviews, b.businesses)
    exact = (
        b.reviews.where(F.col("user_id").isNotNull())
        .join(b.businesses.select("business_id", "city"), "business_id")
        .groupBy("city")
        .agg(F.count_distinct("user_id").alias("exact"))
    )
    joined = got.join(exact, got["city"].eqNullSafe(exact["city"]), "full").collect()
    assert len(joined) == exact.count()
    assert all(abs(r.reviewers - r.exact) <= 0.06 * r.exact for r in joined)


def test_length_quantiles_rank_error(spark):
    b = jobs.builder(spark, data("sf0.01"))
    got = {r.category: r for r in approx.approx_review_length_quantiles(b.clean_reviews, b.dim_category).collect()}
    lengths = (
        b.clean_reviews.select("business_id", F.length("text").alias("n"))
        .join(b.dim_category, "business_id")
        .groupBy("category")
        .agg(F.sort_array(F.collect_list("n")).alias("ns"))
        .collect()
    )
    for r in lengths:
        ns, q = r.ns, got[r.category]
        assert q.reviews == len(ns)
        for value, target in [(q.p50, 0.5), (q.p90, 0.9)]:
            below = sum(1 for n in ns if n < value)
            at_most = sum(1 for n in ns if n <= value)
            rank = target * len(ns)
            assert below - 0.01 * len(ns) - 1 <= rank <= at_most + 0.01 * len(ns) + 1


def test_busiest_businesses_brute_force(spark):
    b = jobs.builder(spark, data("odd"))
    rows = b.reviews.select("business_id").collect()
    counts = {}
    for r in rows:
        counts[r.business_id] = counts.get(r.business_id, 0) + 1
    want = {k: v for k, v in counts.items() if k is not None and v >= 0.01 * len(rows)}
    got = {r.business_id: r.reviews for r in approx.approx_busiest_businesses(b.reviews).collect()}
    assert got == want


def test_star_model_beats_median_baseline(spark, tmp_path):
    clean = jobs.builder(spark, data("sf0.01")).clean_reviews.cache()
    path = str(tmp_path / "model")
    pred = stars_model.review_stars_from_text(clean, path)
    scored = pred.join(clean.select("review_id", "stars", "date"), "review_id")
    assert scored.where(F.col("date") < F.lit(stars_model.SPLIT_DATE).cast("date")).count() == 0
    assert pred.where((F.col("predicted_stars") < 1) | (F.col("predicted_stars") > 5)).count() == 0
    median = clean.where(F.col("date") < F.lit(stars_model.SPLIT_DATE).cast("date")).agg(
        F.percentile("stars", 0.5)).first()[0]
    r = scored.agg(
        F.avg(F.abs(F.col("predicted_stars") - F.col("stars"))).alias("mae"),
        F.avg(F.abs(F.lit(median) - F.col("stars"))).alias("base"),
    ).first()
    assert r.mae <= 0.8 * r.base
    from pyspark.ml import PipelineModel
    assert PipelineModel.load(path) is not None


def test_star_model_prepares_each_review_once(spark):
    # Reviews made up for the test.
    rows = [(f"r{i}", "good food" if i % 2 else "bad food", 5 if i % 2 else 1, f"{2018 + i % 3}-05-01") for i in range(30)]
    prepared = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            prepared.add(len(frame))
            yield frame

    reviews = spark.createDataFrame(rows, "review_id string, text string, stars int, date string").withColumn("date", F.to_date("date"))
    got = stars_model.review_stars_from_text(reviews.mapInPandas(count, reviews.schema)).collect()
    assert {r.review_id: r.predicted_stars for r in got} == {r[0]: r[2] for r in rows if r[3] >= stars_model.SPLIT_DATE}
    assert prepared.value == len(rows)
