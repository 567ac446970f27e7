"""Tables maintained batch by batch, one committed snapshot per batch id.

Streaming sinks and incremental jobs write each batch's result to a new
attempt folder and then record the batch in a commit log.  Readers only see
committed batches, so a batch that failed part-way is invisible, and a batch
that is replayed after a restart (Structured Streaming may replay the last
batch) finds its commit and is skipped: no row is counted twice and nothing
has to be deleted.

Layout under the table root::

    data/batch_id=<n>/attempt=<uuid>/     snapshot written by one attempt
    commits/batch_id=<n>/attempt=<uuid>/  one row naming the committed attempt and its place in the order of commits

Batch ids only tell batches apart; they may come in any order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def file_limit(max_files_per_trigger: int | None) -> dict[str, int]:
    """Reader options for at most so many new files per micro-batch; None takes all there are."""
    return {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}


class SnapshotTable:
    """A small table (one row per business, say) kept as per-batch snapshots."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/commits")
        except Exception as err:  # nothing committed yet
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def latest_commit(self) -> tuple[int, str] | None:
        """(place in the order of commits, snapshot path) of the last commit."""
        commits = self.commits()
        if commits is None:
            return None
        row = commits.orderBy(F.col("place").desc()).select("place", "path").first()
        return (int(row["place"]), row["path"]) if row else None

    def is_committed(self, batch_id: int) -> bool:
        commits = self.commits()
        return commits is not None and commits.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def latest(self) -> DataFrame:
        """The snapshot committed last (empty before the first commit)."""
        commit = self.latest_commit()
        if commit is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(commit[1])

    def commit(self, df: DataFrame, batch_id: int, merge: str | None = None) -> bool:
        """Store ``df`` as the snapshot of ``batch_id``; False if it was already committed.

        ``merge`` names rows stored by the same batch, which thus become visible together with the snapshot.
        """
        if self.is_committed(batch_id):
            return False
        attempt = uuid.uuid4().hex
        path = f"{self.root}/data/batch_id={batch_id}/attempt={attempt}"
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode(
            "errorifexists"
        ).parquet(path)
        last = self.latest_commit()
        marker = self.spark.createDataFrame([(path, last[0] + 1 if last else 0, merge)], "path string, place long, merge string")
        marker.coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/commits/batch_id={batch_id}/attempt={attempt}"
        )
        return True
