"""Source cleaning: unique ids, complete rows and a data-quality report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.functions.nulls import any_missing
from reviewmart.operators.dedup import keep_most_complete
from reviewmart.sources.catalog import Sources


def dedup_reviews(review: DataFrame) -> DataFrame:
    """Reviews made unique on review_id, keeping the most complete copy.

    Re-delivered reviews collapse; an edited copy with a NULL text loses to
    the complete one.
    """
    return keep_most_complete(review, "review_id")


def dedup_businesses(business: DataFrame) -> DataFrame:
    """Businesses made unique on business_id, keeping the most complete record."""
    return keep_most_complete(business, "business_id")


def dedup_reviewers(reviewer: DataFrame) -> DataFrame:
    """Reviewers made unique on user_id, keeping the most complete record."""
    return keep_most_complete(reviewer, "user_id")


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Unique reviews with no NULL in any column: the business mart's reviews.

    An empty text is not NULL and is kept; any spark_partition is kept.
    """
    return reviews.where(~any_missing(reviews))


# Which id columns each source has, for the quality report.
QUALITY_COLUMNS = {
    "business": {"id": "business_id", "business": None, "user": None},
    "checkin": {"id": None, "business": "business_id", "user": None},
    "tip": {"id": None, "business": "business_id", "user": "user_id"},
    "review": {"id": "review_id", "business": "business_id", "user": "user_id"},
    "reviewer": {"id": "user_id", "business": None, "user": None},
    "elite": {"id": None, "business": None, "user": "user_id"},
}


REPORT_COLUMNS = ["rows", "repeated_ids", "null_rows", "unknown_business", "unknown_user"]


def _metric_row(source: str, values: dict) -> list:
    """Select list naming ``source`` and the given metrics, other metrics NULL."""
    return [F.lit(source).alias("source")] + [
        (values[m] if m in values else F.lit(None)).cast("bigint").alias(m) for m in REPORT_COLUMNS
    ]


def _unknown_refs(df: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """One row: how many rows have a non-NULL ``column`` absent from ``known``.

    Rows are counted per id before the anti-join, so a hot id is combined
    on the map side and the join sees one row per distinct id.
    """
    per_id = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return per_id.join(known, column, "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("unknown")
    )


def source_quality_report(sources: Sources) -> DataFrame:
    """Rows, repeated ids, rows with a missing value and dangling references per source.

    ``repeated_ids`` is rows minus distinct non-NULL ids; ``null_rows`` counts
    rows with a NULL or NaN anywhere (a NULL hours struct or day included);
    ``unknown_business`` / ``unknown_user`` count rows whose non-NULL id is
    absent from business / reviewer.  Ids compare exactly.  Metrics that do
    not apply to a source are NULL.
    """
    known_business = sources.business.where(F.col("business_id").isNotNull()).select("business_id").distinct()
    known_user = sources.reviewer.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    parts = []
    for name, cols in QUALITY_COLUMNS.items():
        df = sources.table(name)
        metrics = {
            "rows": F.count(F.lit(1)),
            "null_rows": F.coalesce(F.sum(any_missing(df).cast("bigint")), F.lit(0)),
        }
        if cols["id"]:
            metrics["repeated_ids"] = F.count(F.lit(1)) - F.count_distinct(F.col(cols["id"]))
        counted = df.agg(*[v.alias(k) for k, v in metrics.items()])
        parts.append(counted.select(*_metric_row(name, {k: F.col(k) for k in metrics})))
        if cols["business"]:
            ub = _unknown_refs(df, cols["business"], known_business)
            parts.append(ub.select(*_metric_row(name, {"unknown_business": F.col("unknown")})))
        if cols["user"]:
            uu = _unknown_refs(df, cols["user"], known_user)
            parts.append(uu.select(*_metric_row(name, {"unknown_user": F.col("unknown")})))
    merged = reduce(DataFrame.unionByName, parts)
    return merged.groupBy("source").agg(*[F.max(m).alias(m) for m in REPORT_COLUMNS])
