"""Per-business review totals kept current over a stream of review records.

Reviews can be re-delivered, edited (a later copy with one more useful vote
and no text) or arrive late.  The totals must equal those over the clean
reviews of the whole table: one best copy per review_id, kept only when complete.

Each micro-batch is merged into a :class:`~reviewmart.streaming.incremental.ReviewStore`, which
holds the best copies and corrects the totals by what changes.  Nothing is dropped for
lateness, and the result does not depend on batch sizes or arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewmart.sources.schemas import REVIEW
from reviewmart.streaming.incremental import ReviewStore
from reviewmart.streaming.snapshots import file_limit


def run_review_totals_stream(
    spark: SparkSession,
    input_path: str,
    state_root: str,
    max_files_per_trigger: int | None = None,
    input_format: str = "parquet",
) -> DataFrame:
    """Process every review file available under ``input_path``; return the totals.

    ``state_root`` holds the stream checkpoint and the review store; run
    again with the same root to resume after a stop, or later to pick up new
    files.  A batch that Spark replays after a stop was merged before and changes nothing.
    Columns: business_id, reviews, stars, useful, funny, cool.
    """
    store = ReviewStore(spark, f"{state_root}/reviews")
    stream = (
        spark.readStream.schema(REVIEW)
        .format(input_format)
        .options(**file_limit(max_files_per_trigger))
        .load(input_path)
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, batch_id)

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{state_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.totals.latest()
