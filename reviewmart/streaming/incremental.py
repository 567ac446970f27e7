"""Incremental maintenance of the review dimension and of business totals.

Review batches are merged by review_id: a new copy replaces the stored one
only when it is the better copy (fewest NULLs, then smallest by columns, as
in :func:`reviewmart.operators.keep_most_complete`).  Because that
preference is a total order, the stored result does not depend on how the
rows were cut into batches.

Each merge appends only the winning copies of the batch to a new folder, stores the
totals that follow from them and then commits both with one marker; the table is the best committed copy per id, so no
merge rewrites earlier data, a failed merge is invisible and a rerun of a
committed batch does nothing.  ``compact`` folds the merges into a new base
table so that reads stop growing with the number of merges.  Business totals are kept as snapshots updated
by signed deltas: the winner's contribution is added and the displaced
copy's contribution removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from reviewmart.functions.nulls import any_missing, missing_count
from reviewmart.operators.dedup import _order_terms, best_copies, keep_most_complete
from reviewmart.plans.dimensions import dim_review
from reviewmart.sources.schemas import REVIEW
from reviewmart.streaming.snapshots import SnapshotTable

MEASURES = ["reviews", "stars", "useful", "funny", "cool"]
TOTALS_SCHEMA = StructType([StructField("business_id", StringType()), *[StructField(m, LongType()) for m in MEASURES]])


def _digest() -> F.Column:
    """Tells ids apart at 8 bytes each; reviews whose ids share one are only compared needlessly."""
    return F.xxhash64("review_id").alias("digest")


def _preference(df: DataFrame) -> F.Column:
    return F.struct(missing_count(df).alias("missing"), *_order_terms(df))


class ReviewStore:
    """Best copy per review_id, kept as committed append-only merge folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.totals = SnapshotTable(spark, f"{self.root}/totals", TOTALS_SCHEMA)

    def _read_log(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{name}")
        except Exception as err:  # nothing written yet
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def _latest_base(self) -> tuple[str, set[str]] | None:
        """The newest base table and the merges that it covers."""
        bases = self._read_log("bases")
        row = None if bases is None else bases.orderBy(F.size("merges").desc()).first()
        return (row["path"], set(row["merges"])) if row else None

    def _merges(self) -> set[str]:
        commits = self.totals.commits()
        return set() if commits is None else {r["merge"] for r in commits.select("merge").collect()}  # one row per merged batch

    def _committed_paths(self) -> list[str]:
        """The latest base plus the merges that it does not cover, whatever their batch ids."""
        base, covered = self._latest_base() or (None, set())
        return ([base] if base else []) + sorted(self._merges() - covered)

    def compact(self) -> bool:
        """Write the current best copies as a new base covering every committed merge."""
        merges, base = self._merges(), self._latest_base()
        if not merges or (base is not None and merges == base[1]):
            return False
        attempt = uuid.uuid4().hex
        path = f"{self.root}/base/{attempt}"
        self.rows().write.mode("errorifexists").parquet(path)
        marker = self.spark.createDataFrame([(path, sorted(merges))], "path string, merges array<string>")
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/bases/attempt={attempt}")
        return True

    def _stored(self) -> DataFrame:
        """Every stored copy of every review."""
        paths = self._committed_paths()
        return self.spark.read.schema(REVIEW).parquet(*paths) if paths else self.spark.createDataFrame([], REVIEW)

    def rows(self) -> DataFrame:
        """The stored best copy of every review_id."""
        stored = self._stored()
        repeated = stored.groupBy(_digest()).count().where("count > 1").select("digest")
        return best_copies(stored, "review_id", self._staged(repeated, f"{self.root}/repeated/{uuid.uuid4().hex}"))

    def dim_review(self) -> DataFrame:
        """The review dimension over everything merged so far."""
        return dim_review(self.rows())

    def merge(self, batch: DataFrame, batch_id: int) -> bool:
        """Merge one batch of review rows; False if ``batch_id`` was merged before."""
        if self.totals.is_committed(batch_id):
            return False
        batch = batch.select(*[f.name for f in REVIEW.fields])
        attempt = uuid.uuid4().hex
        path = f"{self.root}/merges/batch_id={batch_id}/attempt={attempt}"
        staged = f"{self.root}/changes/batch_id={batch_id}/attempt={attempt}"
        # Only digests of ids are compared with the whole store; rows are compared where an id comes again, and others win as they are.
        stored = self._stored()
        copies = stored.select(_digest(), F.lit(0).alias("new")).unionAll(batch.select(_digest(), F.lit(1).alias("new")))
        again = copies.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.max("new").alias("new")).where("n > 1 and new = 1").select("digest")
        again = self._staged(again, f"{staged}/ids")
        current = stored.withColumn("digest", _digest()).join(again, "digest", "left_semi").select(batch.columns)
        current = self._staged(keep_most_complete(current, "review_id"), f"{staged}/current")
        delivered = batch.where(F.col("review_id").isNotNull()).withColumn("digest", _digest())
        candidates = keep_most_complete(delivered.join(again, "digest", "left_semi").select(batch.columns), "review_id")
        cand = candidates.select("*", _preference(candidates).alias("new_pref"))
        cur = current.select("review_id", _preference(current).alias("old_pref"))
        better = F.col("old_pref").isNull() | (F.col("new_pref") < F.col("old_pref"))
        chosen = self._staged(cand.join(cur, "review_id", "left").where(better).select(batch.columns), f"{staged}/chosen")
        winners = self._staged(delivered.join(again, "digest", "left_anti").select(batch.columns).unionByName(chosen), path)
        displaced = current.join(chosen.select("review_id"), "review_id", "left_semi")
        return self.totals.commit(fold_deltas(self.totals.latest(), _deltas(winners, displaced)), batch_id, path)

    def _staged(self, rows: DataFrame, path: str) -> DataFrame:
        """``rows`` written to a new folder and read back, so that later steps know their size and don't repeat the work."""
        rows.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def fold_deltas(previous: DataFrame, deltas: DataFrame) -> DataFrame:
    """Totals after adding signed deltas; businesses left with no review disappear."""
    change = deltas.groupBy("business_id").agg(*[F.sum(m).alias(m) for m in MEASURES])
    merged = previous.unionByName(change).groupBy("business_id").agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES])
    return merged.where(F.col("reviews") > 0)


def _deltas(winners: DataFrame, displaced: DataFrame) -> DataFrame:
    """Signed total changes: + each clean winner, - each clean copy it displaced."""
    def side(rows: DataFrame, sign: int) -> DataFrame:
        clean = rows.where(~any_missing(rows))
        return clean.select(
            "business_id",
            F.lit(sign).cast("bigint").alias("reviews"),
            *[(F.col(c) * sign).cast("bigint").alias(c) for c in MEASURES[1:]],
        )

    return side(winners, 1).unionByName(side(displaced, -1))


def apply_review_batches(spark: SparkSession, root: str, batches: list[DataFrame]) -> ReviewStore:
    """Merge ``batches`` in order (batch ids 0, 1, ...) into the store at ``root``."""
    store = ReviewStore(spark, root)
    for i, batch in enumerate(batches):
        store.merge(batch, i)
    return store
