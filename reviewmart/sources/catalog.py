"""The six raw sources as one bundle of DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.sources.schemas import SOURCE_SCHEMAS


@dataclass(frozen=True)
class Sources:
    """Raw business, checkin, tip, review, reviewer and elite tables."""

    business: DataFrame
    checkin: DataFrame
    tip: DataFrame
    review: DataFrame
    reviewer: DataFrame
    elite: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project a source onto its declared columns and types."""
    schema = SOURCE_SCHEMAS[name]
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source stored as ``<folder>/<name>.parquet``, in its declared schema."""
    return conform(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"), name)


def read_sources(spark: SparkSession, folder: str) -> Sources:
    """All six sources from a folder of Parquet tables named after them."""
    return Sources(**{name: read_parquet_source(spark, folder, name) for name in SOURCE_SCHEMAS})
