"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.session import written

__all__ = ["one_row_per_id", "written"]


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """``doc_id`` (long, not null) and ``text``; of rows that share an id, the smallest text stays.

    Ids are counted first, so texts are shuffled only where an id repeats.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    twice = written(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated_ids")
    if twice.isEmpty():
        return docs
    return docs.join(twice, "doc_id", "left_anti").unionByName(docs.join(twice, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text")))
