"""Shuffles of numpy columns: many small records travel as a few binary rows.

A task deals its records out to buckets by a 64-bit key and emits one row per
bucket.  All records with one key meet in one bucket, whose rows Spark groups.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession


def pack(values: np.ndarray) -> bytes:
    """64-bit integers as bytes: the smallest one, then the distances from it in as few bytes as fit."""
    if not len(values):
        return b""
    values = values.astype("<i8", copy=False)
    low = values.min()
    width = (int(values.max()) - int(low)).bit_length() + 7 >> 3
    return bytes([width]) + low.tobytes() + len(values).to_bytes(8, "little") + (values - low).view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack(data: bytes) -> np.ndarray:
    if not data:
        return np.zeros(0, np.int64)
    low, n = np.frombuffer(data, "<i8", 2, 1)
    out = np.zeros((n, 8), np.uint8)
    out[:, : data[0]] = np.frombuffer(data, np.uint8, offset=17).reshape(n, data[0])
    return out.view("<i8")[:, 0] + low


def deal(routes: np.ndarray, columns: dict[str, np.ndarray], buckets: int) -> pd.DataFrame:
    """One row per bucket in use: ``bucket`` and one packed binary for each column.

    A record goes to the bucket that its 64-bit value in ``routes`` gives.
    """
    bucket = (routes.view(np.uint64) % np.uint64(buckets)).astype(np.uint16 if buckets <= 65536 else np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order].astype(np.int64)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)).tolist()
    columns = {name: values[order] for name, values in columns.items()}
    return pd.DataFrame({"bucket": bucket[cuts[:-1]]} | {name: [pack(v[a:b]) for a, b in zip(cuts, cuts[1:])] for name, v in columns.items()})


def gathered(blobs: Iterable[bytes]) -> np.ndarray:
    """The values of packed binaries, one after the other."""
    return np.concatenate([np.zeros(0, np.int64), *map(unpack, blobs)])


def bucket_count(spark: SparkSession, total_bytes: int, bucket_bytes: int = 8 << 20) -> int:
    """Buckets that keep a task's share near ``bucket_bytes``; several per shuffle partition evens them out."""
    return max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total_bytes // bucket_bytes))
