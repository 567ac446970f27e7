"""The words that reviews of each category use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters with their combining marks; all else separates words.
WORD = r"[\p{L}\p{M}]+"


def category_review_words(clean: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category and word, the number of reviews that contain the word and their mean stars.

    Reviews are counted per business and word first, combined before the shuffle and dealt out by both, so a busy
    business is spread over tasks and brings no more rows to its categories than it has different words.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    per_business = clean.select("business_id", "stars", F.explode(words).alias("word")).groupBy("business_id", "word")
    counts = per_business.agg(F.count("*").alias("reviews"), F.sum("stars").alias("stars"))
    totals = counts.join(categories.select("business_id", "category"), "business_id").groupBy("category", "word")
    return totals.agg(F.sum("reviews").alias("reviews"), (F.sum("stars") / F.sum("reviews")).alias("average_stars"))
