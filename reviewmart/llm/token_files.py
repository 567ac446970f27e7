"""Token ids in ORC files that readers can skip through by document id."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewmart.llm.word_encoder import encoder

FILE_SCHEMA = "doc_id long, shard int, shard_start long, n_tokens int, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, docs_per_stripe_index: int = 1000) -> None:
    """Encode the whole ``text`` of every document and write the ids in ascending ``doc_id`` order.

    A null text counts as empty; ``end_id`` follows each document.  Documents are
    dealt out by ranges of their id, so file after file (``shard``) the ids go up.
    ORC stores the integers run-length encoded in stripes, with a row index and a
    Bloom filter on ``doc_id``: readers take stripes in parallel and skip those
    without the ids they want.  ``shard_start`` counts the ids before a document
    in its file.  Columns other than ``doc_id`` and ``text`` are not used.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, start = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for a in range(0, batch.num_rows, 256):
                ids = [encode(t.as_py() or b"") + end for t in texts[a : a + 256]]
                counts = np.array([len(i) // 4 for i in ids], np.int64)
                before = start + np.cumsum(counts) - counts
                start += int(counts.sum())
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[a : a + 256],
                    pa.array(np.full(len(ids), shard, np.int32)),
                    pa.array(before),
                    pa.array(counts.astype(np.int32)),
                    pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), np.int32)),
                ], ["doc_id", "shard", "shard_start", "n_tokens", "ids"])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        ordered.mapInArrow(encoded, FILE_SCHEMA)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", docs_per_stripe_index)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files with ``start``: how many ids stand before each one in all files together."""
    rows = spark.read.schema(FILE_SCHEMA).orc(path)
    # One row per file; the running total over files needs no more than that.
    sizes = rows.groupBy("shard").agg(F.sum("n_tokens").alias("in_shard"))
    before = F.sum("in_shard").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("shard", F.coalesce(before, F.lit(0)).alias("before_shard"))
    return rows.join(F.broadcast(starts), "shard").select(
        "doc_id", (F.col("before_shard") + F.col("shard_start")).alias("start"), F.col("n_tokens").cast("long").alias("n_tokens"), "ids"
    )


def with_checksum(tokens: DataFrame) -> DataFrame:
    """``ids_crc32`` in place of ``ids``: crc32 of the ids as little-endian unsigned 32-bit integers."""

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            sums = [zlib.crc32(np.ascontiguousarray(i.values.to_numpy(zero_copy_only=False), "<i4")) for i in ids]
            kept = [batch.column(n) for n in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(checked, "doc_id long, start long, n_tokens long, ids_crc32 long")
