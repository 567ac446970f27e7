"""Removal of passages that stand elsewhere before, down to a given number of words.

Seeds are short runs of words.  Of the seeds in every window of the given length,
the one with the least hash is the window's anchor (winnowing), so equal windows
have equal anchors.  Documents meet on anchors first.  Around anchors that occur
more than once, matches are extended both ways to the windows that hold them; of
equal windows, all but the first lose their words.  Windows that overlap join up
to the whole repeated passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.hashing import mix, run_hashes, text_slices, word_hashes
from reviewmart.llm.packed import bucket_count, deal, gathered, pack, unpack
from reviewmart.llm.tables import one_row_per_id, written

SEED_WORDS = 6
LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def sliding(values: np.ndarray, length: int, best: Callable) -> np.ndarray:
    """``best`` (a minimum or maximum) of each run of ``length`` values."""
    done = 1
    while done < length:
        step = min(done, length - done)
        values, done = best(values[: len(values) - step], values[step:]), done + step
    return values


def anchors(seeds: np.ndarray, per_window: int) -> np.ndarray:
    """Places of the seeds that are the least of a window of ``per_window`` seeds."""
    least = sliding(seeds, per_window, np.minimum)
    edge = np.zeros(per_window - 1, np.uint64)
    return np.flatnonzero(sliding(np.concatenate([edge, least, edge]), per_window, np.maximum) == seeds)


def repeats(docs: DataFrame, find: Callable, with_first: bool, buckets: int) -> DataFrame:
    """Per document, the ``places`` (packed) of items that occur more than once, or only of their later occurrences.

    ``find`` gets a row and its text's word hashes and returns items' hashes and
    places.  Items that meet in one batch are settled there, and the first stands
    for all in the shuffle, so an item that most documents share costs a record per batch.
    """

    def show(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, texts in text_slices(frames):
            words, starts = word_hashes(texts)
            found = [find(row, words[a:b]) for row, a, b in zip(frame.itertuples(index=False), starts, starts[1:])]
            items = np.concatenate([f[0] for f in found])
            owners = np.repeat(frame["doc_id"].to_numpy(np.int64), [len(f[0]) for f in found])
            places = np.concatenate([f[1] for f in found])
            first, told = settle(items, owners, places)
            if len(items):
                yield deal(items[first], {"items": items[first].view(np.int64), "owners": owners[first], "places": places[first]}, buckets)
            if len(told):
                yield deal(mix(owners[told].view(np.uint64)), {"owners": owners[told], "places": places[told]}, buckets).assign(items=b"")

    def settle(items: np.ndarray, owners: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which records are an item's first, and which of all are to be reported."""
        order = np.lexsort((places, owners, items))
        is_first = np.diff(items[order], prepend=~items[order][:1]) != 0
        reported = ~is_first
        if with_first:
            reported[:-1] |= reported[1:].copy()
        return order[is_first], order[reported]

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        told = rows["items"].str.len() == 0
        owners, places = gathered(rows.loc[~told, "owners"]), gathered(rows.loc[~told, "places"])
        _, reported = settle(gathered(rows.loc[~told, "items"]).view(np.uint64), owners, places)
        owners = np.concatenate([owners[reported], gathered(rows.loc[told, "owners"])])
        places = np.concatenate([places[reported], gathered(rows.loc[told, "places"])])
        # Fewer buckets than before: what is left is small, and every task writes a row for each.
        return deal(mix(owners.view(np.uint64)), {"owners": owners, "places": places}, 1 + buckets // 8)

    def by_document(rows: pd.DataFrame) -> pd.DataFrame:
        owners, places = gathered(rows["owners"]), gathered(rows["places"])
        order = np.argsort(owners, kind="stable")
        owners, places = owners[order], places[order]
        cuts = np.flatnonzero(np.diff(owners, prepend=~owners[:1], append=~owners[-1:])).tolist()
        return pd.DataFrame({"doc_id": owners[cuts[:-1]], "places": [pack(places[a:b]) for a, b in zip(cuts, cuts[1:])]})

    shown = docs.mapInPandas(show, "bucket long, items binary, owners binary, places binary")
    met = shown.groupBy("bucket").applyInPandas(meet, "bucket long, owners binary, places binary")
    return met.groupBy("bucket").applyInPandas(by_document, "doc_id long, places binary")


def remove_repeats(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Per document: doc_id, kept_text (its other words joined by one space), n_words and n_removed.

    A word goes if a window of ``window_words`` consecutive words around it also
    starts earlier: in a document with a smaller ``doc_id``, or before it in the
    same one.  Words are runs of bytes other than space and the controls 9 to 13,
    compared as they are.  Windows are judged on the input.  A null text has no
    words.  Rows without a ``doc_id`` are left out; of rows that share one, that with the smallest text counts.
    """
    per_window = window_words - SEED_WORDS + 1
    docs = one_row_per_id(docs)
    text_bytes = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = bucket_count(docs.sparkSession, text_bytes // 2)

    def seeds_to_meet(row, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        seeds = run_hashes(words, SEED_WORDS)
        places = anchors(seeds, per_window) if len(words) >= window_words else np.zeros(0, np.int64)
        return seeds[places], places

    def windows_around(row, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        seeds = run_hashes(words, SEED_WORDS)
        shared = np.full(len(seeds), LAST)
        places = unpack(row.places)
        shared[places] = seeds[places]
        extended = np.flatnonzero(sliding(shared, per_window, np.minimum) == sliding(seeds, per_window, np.minimum))
        return run_hashes(words, window_words)[extended], extended

    @F.pandas_udf("kept_text string, n_words long, n_removed long")
    def without(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        rows = []
        for text, packed in zip(texts, places):
            words = (text or "").encode().split()
            if packed is None:
                rows.append((b" ".join(words).decode(), len(words), 0))
                continue
            starts = np.zeros(len(words) + 1, np.int64)
            begin = np.unique(unpack(packed))
            starts[begin] += 1
            starts[begin + window_words] -= 1
            gone = np.cumsum(starts)[:-1] > 0
            rows.append((b" ".join([w for w, g in zip(words, gone.tolist()) if not g]).decode(), len(words), int(gone.sum())))
        return pd.DataFrame(rows, columns=["kept_text", "n_words", "n_removed"])

    met = repeats(docs, seeds_to_meet, True, buckets)
    later = written(repeats(docs.join(met, "doc_id"), windows_around, False, buckets), "repeated_windows")
    return docs.join(later, "doc_id", "left").select("doc_id", without("text", "places").alias("_")).select("doc_id", "_.*")
