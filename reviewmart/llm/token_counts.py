"""Token counts of texts, without keeping the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.word_encoder import encoder


def pieces(data: bytes, most_bytes: int) -> Iterator[bytes]:
    """``data`` cut before spaces into pieces of about ``most_bytes``; a longer stretch without spaces stays whole."""
    at = 0
    while len(data) - at > most_bytes:
        cut = data.rfind(b" ", at + 1, at + most_bytes)
        cut = cut if cut > 0 else data.find(b" ", at + most_bytes)
        if cut < 0:
            break
        yield data[at:cut]
        at = cut
    yield data[at:]


def balanced(texts: list[bytes], most_bytes: int, splits: bool) -> Iterator[tuple[list[int], list[bytes]]]:
    """Batches of pieces with about ``most_bytes`` of text each, and the places of their texts."""
    rows, batch, size = [], [], 0
    for row, text in enumerate(texts):
        for piece in pieces(text, most_bytes) if splits else [text]:
            if batch and size + len(piece) > most_bytes:
                yield rows, batch
                rows, batch, size = [], [], 0
            rows.append(row)
            batch.append(piece)
            size += len(piece)
    if batch:
        yield rows, batch


def count_tokens(docs: DataFrame, tokenizer: str, batch_bytes: int = 1 << 20) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole ``text``; null counts as empty.

    The Arrow function returns lengths only.  It encodes batches of about ``batch_bytes``, short texts together and
    long ones in pieces cut at white space, where the tokenizer allows it, so memory follows the batch and not the number of rows or the
    longest text.  Repeated rows all stay.  Existing columns of the two names are replaced.
    """

    @F.pandas_udf("long")
    def lengths(texts: pd.Series) -> pd.Series:
        encode = encoder(tokenizer)
        counts = np.zeros(len(texts), np.int64)
        for rows, batch in balanced([(t or "").encode() for t in texts], batch_bytes, encode.words is not None):
            np.add.at(counts, rows, encode.lengths(batch))
        return pd.Series(counts)

    return docs.withColumns({"n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"), "n_tokens": lengths("text")})
