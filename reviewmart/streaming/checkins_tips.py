"""Check-in days and tip totals per business, maintained over streams.

Both are Structured Streaming aggregations over a streaming de-duplication:
the state store holds the distinct (business, day) pairs or distinct
cleaned tips, so a repeated record changes nothing.  Each trigger's complete
result is committed as a snapshot, keyed by batch id, so a replayed batch
after a restart is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from reviewmart.functions.dates import parse_date_prefix
from reviewmart.functions.nulls import any_missing
from reviewmart.functions.numbers import whole_number
from reviewmart.sources.schemas import CHECKIN, TIP
from reviewmart.streaming.snapshots import SnapshotTable, file_limit

CHECKIN_DAYS_SCHEMA = StructType(
    [
        StructField("business_id", StringType()),
        StructField("visit_days", LongType()),
        StructField("first_day", DateType()),
        StructField("last_day", DateType()),
    ]
)

TIP_TOTALS_SCHEMA = StructType(
    [
        StructField("business_id", StringType()),
        StructField("tips", LongType()),
        StructField("compliments", LongType()),
    ]
)


def checkin_day_counts(checkins: DataFrame) -> DataFrame:
    """Distinct valid check-in days per business, with the first and last day."""
    days = F.array_distinct(
        F.filter(
            F.transform(F.split(F.col("date"), ","), lambda item: parse_date_prefix(item)),
            lambda d: d.isNotNull(),
        )
    )
    pairs = (
        checkins.where(F.col("date").isNotNull() & F.col("business_id").isNotNull())
        .select("business_id", F.explode(days).alias("day"))
        .dropDuplicates(["business_id", "day"])
    )
    return pairs.groupBy("business_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("visit_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def tip_totals(tips: DataFrame) -> DataFrame:
    """Distinct cleaned tips and their whole-number compliments per business."""
    natural = ["business_id", "compliment_count", "date", "text"]
    distinct = tips.where(~any_missing(tips)).dropDuplicates(natural)
    return distinct.groupBy("business_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("tips"),
        F.sum(whole_number(F.col("compliment_count"))).cast("bigint").alias("compliments"),
    )


def _run_complete(
    spark: SparkSession,
    result: DataFrame,
    snapshot: SnapshotTable,
    state_root: str,
) -> DataFrame:
    def sink(batch: DataFrame, batch_id: int) -> None:
        snapshot.commit(batch, batch_id)

    query = (
        result.writeStream.outputMode("complete")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{state_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return snapshot.latest()


def run_checkin_days_stream(
    spark: SparkSession,
    input_path: str,
    state_root: str,
    max_files_per_trigger: int | None = None,
    input_format: str = "parquet",
) -> DataFrame:
    """Process all check-in files under ``input_path``; return days per business."""
    stream = (
        spark.readStream.schema(CHECKIN)
        .format(input_format)
        .options(**file_limit(max_files_per_trigger))
        .load(input_path)
    )
    snapshot = SnapshotTable(spark, f"{state_root}/checkin_days", CHECKIN_DAYS_SCHEMA)
    return _run_complete(spark, checkin_day_counts(stream), snapshot, state_root)


def run_tip_compliments_stream(
    spark: SparkSession,
    input_path: str,
    state_root: str,
    max_files_per_trigger: int | None = None,
    input_format: str = "parquet",
) -> DataFrame:
    """Process all tip files under ``input_path``; return tips and compliments per business."""
    stream = (
        spark.readStream.schema(TIP)
        .format(input_format)
        .options(**file_limit(max_files_per_trigger))
        .load(input_path)
    )
    snapshot = SnapshotTable(spark, f"{state_root}/tip_totals", TIP_TOTALS_SCHEMA)
    return _run_complete(spark, tip_totals(stream), snapshot, state_root)
