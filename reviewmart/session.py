"""Session-level helpers: where jobs may write intermediate and output data."""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that need to write intermediate tables (staging, stream checkpoints,
    default warehouse roots) put them below this folder, which every executor
    can reach.  Where it is not set, a session that runs on one machine
    (master ``local``) gets a new temporary folder; on a cluster that would
    break, so there it is an error.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and re.fullmatch(r"local(\[.*\])?", sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all "
            "executors (or call sparkContext.setCheckpointDir) before running this job"
        )
    return path.rstrip("/")


def new_run_id() -> str:
    """A sortable, unique identifier for one run of a job."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder, for one run of ``purpose``."""
    return f"{shared_dir(spark)}/{purpose}/{new_run_id()}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts the lineage, so later steps reread the files instead of recomputing
    the step after an executor is lost.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
