"""Predicting a review's star rating from its text with Spark ML.

Text is lower-cased and split into word tokens, hashed into a sparse term
vector, weighted by inverse document frequency and fed to a multinomial
logistic regression.  Because the quality that matters is the absolute
error in stars, the prediction is the median of the predicted distribution
rather than its most likely class.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.session import written

# Reviews dated before this day train the model; the others are scored.
SPLIT_DATE = "2019-01-01"
HASH_FEATURES = 1 << 16


def term_counts() -> PipelineModel:
    """Text to a sparse vector of term counts; nothing is learned here."""
    return PipelineModel([
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{M}\p{N}_]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_FEATURES),
    ])


def stars_pipeline() -> Pipeline:
    """What is learned from term counts."""
    return Pipeline(
        stages=[
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(
                featuresCol="features", labelCol="label", family="multinomial", maxIter=40, regParam=0.01,
                elasticNetParam=0.0,
            ),
        ]
    )


def counted(clean: DataFrame) -> DataFrame:
    """Stored term counts of clean reviews, with ``review_id``, ``date`` and ``label``.

    Fitting reads its rows several times, so they are cleaned and split into terms only once.
    """
    texts = clean.select("review_id", "date", F.col("stars").cast("double").alias("label"), F.coalesce("text", F.lit("")).alias("text"))
    return written(term_counts().transform(texts).select("review_id", "date", "label", "tf"), "review_terms")


def fit_stars_model(counts: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Fit on the ``counted`` reviews dated before the split day; save to ``model_path`` if given.

    The model takes texts: it holds the steps that count terms, too.
    """
    learned = stars_pipeline().fit(counts.where(F.col("date") < F.lit(SPLIT_DATE).cast("date")).select("tf", "label"))
    model = PipelineModel([*term_counts().stages, *learned.stages])
    if model_path is not None:
        model.write().save(model_path)
    return model


def median_class(probability: F.Column) -> F.Column:
    """Index of the median of a class-probability vector."""
    probs = vector_to_array(probability)
    cumulative = F.transform(
        probs, lambda _, i: F.aggregate(F.slice(probs, 1, i + 1), F.lit(0.0), lambda acc, p: acc + p)
    )
    return F.array_position(F.transform(cumulative, lambda c: c >= 0.5), True) - 1


def score_stars(model: PipelineModel, counts: DataFrame) -> DataFrame:
    """Predicted stars (1..5) for ``counted`` reviews dated on or after the split day."""
    test = counts.where(F.col("date") >= F.lit(SPLIT_DATE).cast("date")).select("review_id", "tf")
    scored = PipelineModel(model.stages[len(term_counts().stages):]).transform(test)
    predicted = F.least(F.greatest(median_class(F.col("probability")), F.lit(1)), F.lit(5))
    return scored.select("review_id", predicted.cast("int").alias("predicted_stars"))


def review_stars_from_text(clean: DataFrame, model_path: str | None = None) -> DataFrame:
    """Fit on older clean reviews, save the model, score the newer ones."""
    counts = counted(clean)
    return score_stars(fit_stars_model(counts, model_path), counts)
