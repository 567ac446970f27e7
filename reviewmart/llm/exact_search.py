"""Exact top-k search by integer inner product on a bit-sliced index.

The index keeps, for every vector component, one bitmap per bit of the quantised
value.  A query adds the slices, each times the query's own component, with
bitmap arithmetic (carry-save adders), which gives the scores' bits as bitmaps.
The best rows are picked from the most significant score bit downward.  The
lowest component bits are left out of the sum; rows that they could still lift
into the result are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewmart.llm.packed import pack, unpack
from reviewmart.llm.tables import written

DROPPED_BITS = 2
#: A block has so many components at most, which bounds what a task holds for vectors of any length.
BLOCK_COMPONENTS = 1 << 22
#: So many meetings of blocks per core keep all cores busy to the end.
MEETINGS_PER_CORE = 2


def quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``parts`` (floor of ``scale`` times each component); vectors that are null, or hold null, NaN or infinite values, are left out."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("parts")
    )


def packed_blocks(rows: DataFrame, blocks: int, name: str, other: str, others: int) -> DataFrame:
    """``rows`` in ``blocks`` blocks of like size: the block's number, ids and components, in one row for each of the ``others`` blocks that it meets.

    Each of these rows is large and leaves in a batch of its own, so a task never holds all of them.
    """

    def pack_block(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [f for f in frames if len(f)]
        if held:
            frame = pd.concat(held)
            parts = np.stack(frame["parts"].to_numpy()).ravel()
            block = pd.DataFrame({name: [TaskContext.get().partitionId()], "ids": [pack(frame["vec_id"].to_numpy())], "parts": [pack(parts)]})
            for i in range(others):
                yield block.assign(**{other: i})

    return rows.repartition(blocks).mapInPandas(pack_block, f"{name} int, ids binary, parts binary, {other} int")


def unpacked(block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    ids = unpack(block["ids"].iloc[0])
    return ids, unpack(block["parts"].iloc[0]).reshape(len(ids), -1)


class SlicedIndex:
    """Bit slices of a block of vectors, rows in ascending order of id."""

    def __init__(self, ids: np.ndarray, parts: np.ndarray):
        self.ids, self.parts = ids, parts
        self.low = parts.min(0)
        coarse = (parts - self.low) >> DROPPED_BITS
        pad = -len(ids) % 64
        #: For each component, a bitmap for each bit, the lowest first.
        self.slices = [
            [np.packbits(np.pad((c >> b & 1).astype(np.uint8), (0, pad))).view(np.uint64) for b in range(int(c.max()).bit_length())]
            for c in coarse.T
        ]
        self.valid = np.packbits(np.pad(np.ones(len(ids), np.uint8), (0, pad))).view(np.uint64)
        self.most = coarse.max(0)
        #: So many rows at most have the same id.
        self.copies = int(np.unique(ids, return_counts=True)[1].max())

    def score_bits(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of the coarse scores' bits, the lowest first, less a constant that all rows share."""
        columns: list[list[np.ndarray]] = [[] for _ in range(64)]
        for weight, slices in zip(query.tolist(), self.slices):
            for b in range(abs(weight).bit_length()):
                if abs(weight) >> b & 1:
                    for i, bitmap in enumerate(slices):
                        # A negative weight counts the bits that are not set.
                        columns[b + i].append(bitmap if weight > 0 else ~bitmap)
        out = []
        for place, column in enumerate(columns):
            while len(column) > 1:
                a, b = column.pop(), column.pop()
                half = a ^ b
                if column:
                    c = column.pop()
                    columns[place + 1].append((a & b) | (half & c))
                    column.insert(0, half ^ c)
                else:
                    columns[place + 1].append(a & b)
                    column.append(half)
            out.append(column[0] if column else np.zeros_like(self.valid))
        while out and not out[-1].any():
            out.pop()
        return out

    def search(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best ids other than ``own_id`` and the best score of each, ties to the smaller id."""
        bits = self.score_bits(query)
        own = np.packbits(np.pad((self.ids == own_id).astype(np.uint8), (0, -len(self.ids) % 64))).view(np.uint64)
        chosen, undecided, threshold = np.zeros_like(self.valid), self.valid & ~own, 0
        for place in reversed(range(len(bits))):
            above = undecided & bits[place]
            if int(np.bitwise_count(chosen | above).sum()) >= k * self.copies:  # so many rows have k ids at least
                undecided, threshold = above, threshold + (1 << place)
            else:
                chosen, undecided = chosen | above, undecided & ~bits[place]
        # The left-out bits add at most ``slack`` to one score against another.
        slack = int(np.abs(query).sum()) * ((1 << DROPPED_BITS) - 1) >> DROPPED_BITS
        rows = self.at_least(bits, max(0, threshold - slack - 1))
        rows = rows[self.ids[rows] != own_id]
        scores = self.parts[rows] @ query
        best = np.lexsort((self.ids[rows], -scores))
        best = best[np.sort(np.unique(self.ids[rows][best], return_index=True)[1])[:k]]
        return self.ids[rows][best], scores[best]

    def at_least(self, bits: list[np.ndarray], value: int) -> np.ndarray:
        """Places of the rows whose coarse score is ``value`` or more."""
        above, equal = np.zeros_like(self.valid), self.valid
        for place in reversed(range(max(len(bits), value.bit_length()))):
            bitmap = bits[place] if place < len(bits) else np.zeros_like(self.valid)
            if value >> place & 1:
                equal = equal & bitmap
            else:
                above, equal = above | (equal & bitmap), equal & ~bitmap
        return np.flatnonzero(np.unpackbits((above | equal).view(np.uint8))[: len(self.ids)])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, block_rows: int = 1 << 16, block_queries: int = 1 << 12) -> DataFrame:
    """For each id of ``queries`` the ``k`` best ids of ``vectors``: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``embedding``, all of one length.  An id is no
    answer to itself.  Rows with the same id count as one, on either side: a pair of
    ids has the best score that any of their rows reach.  Every block of queries meets every block
    of rows once; only the ``k`` best of each meeting are shuffled.  Equal scores
    go to the smaller id.  Without vectors or queries the result is empty.
    """
    spark = vectors.sparkSession
    rows = written(quantised(vectors, scale), "search_rows")
    asked = written(quantised(queries, scale).distinct(), "search_queries")
    n_asked = asked.count()
    n_rows, length = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("parts")), F.lit(0))).first()
    most = max(1, BLOCK_COMPONENTS // max(1, length))
    row_blocks = max(1, -(-n_rows // min(block_rows, most)))
    # Every block of queries costs a copy of all rows: as many as memory asks for, and more only while cores would stand idle.
    idle = -(-MEETINGS_PER_CORE * spark.sparkContext.defaultParallelism // row_blocks)
    query_blocks = max(1, -(-n_asked // min(block_queries, most)), min(idle, n_asked // 16))
    index = packed_blocks(rows, row_blocks, "row_block", "query_block", query_blocks)
    blocks = packed_blocks(asked, query_blocks, "query_block", "row_block", row_blocks)

    def search(block: pd.DataFrame, row_block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(row_block):
            held = SlicedIndex(*unpacked(row_block))
            for own, query in zip(*unpacked(block)):
                ids, scores = held.search(int(own), query, k)
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    meet = ["row_block", "query_block"]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        blocks.groupBy(*meet).cogroup(index.groupBy(*meet))
        .applyInPandas(search, "query_id long, vec_id long, score long")
        .repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
