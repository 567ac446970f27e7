"""Exact ranked search: the best documents of a corpus for each of many items.

Documents and items are vectors over terms and a score is their inner product, with terms
weighted by rarity and frequencies damped by document length.  Long vectors are
compared first, so that bounds on the product rule out most of the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewmart.llm.hashing import text_slices
from reviewmart.llm.packed import gathered, pack, unpack
from reviewmart.llm.tables import written

#: A-Z in lower case, spaces for all other ASCII characters that are neither letter nor digit.
TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
HIT_SCHEMA = "item int, doc_id long, score long"


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters of a UTF-8 text."""
    return text.translate(TERM_BYTES).split()


def term_frequencies(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms ``n``, and those of the vocabulary with their frequencies, packed."""

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, texts in text_slices(frames):
            rows = []
            for text in texts:
                words = terms(text)
                found = np.array([vocabulary[w] for w in words if w in vocabulary], np.int64)
                rows.append((len(words), *map(pack, np.unique(found, return_counts=True))))
            yield pd.DataFrame(rows, columns=["n", "terms", "frequencies"]).assign(doc_id=frame["doc_id"].to_numpy())

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInPandas(counted, "n long, terms binary, frequencies binary, doc_id long")


def document_counts(frequencies: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n_terms, np.int64)
        for frame in frames:
            total += np.bincount(gathered(frame["terms"]), minlength=n_terms)
        yield pd.DataFrame({"term": np.arange(n_terms), "n": total})

    counts = np.zeros(n_terms, np.int64)
    rows = frequencies.select("terms").mapInPandas(counted, "term long, n long").groupBy("term").sum("n").toArrow()
    counts[rows[0].to_numpy()] = rows[1].to_numpy()
    return counts


@dataclass
class Bucket:
    """Documents of similar vector length; their entries follow one another, document by document."""

    doc_ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def __post_init__(self):
        self.owners = np.repeat(np.arange(len(self.doc_ids)), np.diff(self.starts))
        self.by_term = np.argsort(self.terms, kind="stable")
        self.sorted_terms = self.terms[self.by_term]

    def entries(self, term: int) -> np.ndarray:
        return self.by_term[slice(*np.searchsorted(self.sorted_terms, [term, term + 1]))]


class Item:
    """A searched item: its terms, heaviest first, and its best documents so far."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, k: int):
        self.terms = terms[np.argsort(-weights[terms], kind="stable")]
        self.weights = np.zeros_like(weights)
        self.weights[terms] = weights[terms]
        self.length = math.sqrt(self.weights.sum())
        self.k = k
        self.doc_ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> float:
        """What a document must reach; slightly less, as bounds are rounded."""
        return max(1, self.scores[-1] if len(self.scores) >= self.k else 0) * (1 - 1e-9)

    def search(self, bucket: Bucket, focus: int = 4) -> None:
        """Add the documents of a bucket that belong to the best.

        By Cauchy-Schwarz no product exceeds that of the lengths.  The products of the heaviest terms are then
        known, which leaves the bound for the rest of both vectors only.  What remains is scored in integers.
        """
        known, used, rest = np.zeros(len(bucket.doc_ids)), np.zeros(len(bucket.doc_ids)), self.length**2
        left = bucket.lengths * self.length >= self.least
        for term in self.terms[:focus]:
            entries, weight = bucket.entries(term), self.weights[term]
            owners, values = bucket.owners[entries], bucket.values[entries]
            known[owners] += math.sqrt(weight) * values
            used[owners] += values**2
            rest -= weight
        left &= known + np.sqrt(np.maximum(bucket.lengths**2 * (1 + 1e-9) - used, 0) * max(rest, 0)) >= self.least
        docs = np.flatnonzero(left)
        if len(docs):
            sizes = np.diff(bucket.starts)[docs]
            firsts = np.cumsum(sizes) - sizes
            entries = np.repeat(bucket.starts[docs] - firsts, sizes) + np.arange(sizes.sum())
            self.add(bucket.doc_ids[docs], np.add.reduceat(self.weights[bucket.terms[entries]] * bucket.impacts[entries], firsts))

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        doc_ids, scores = np.concatenate([self.doc_ids, doc_ids[scores > 0]]), np.concatenate([self.scores, scores[scores > 0]])
        best = np.lexsort((doc_ids, -scores))[: self.k]
        self.doc_ids, self.scores = doc_ids[best], scores[best]


def buckets(frame: pd.DataFrame, weights: np.ndarray, n_docs: int, n_terms: int, bucket_docs: int = 512) -> Iterator[Bucket]:
    """The documents of ``frame`` by falling length of their vectors, in buckets.

    Each side of the product holds the square root of the term's weight, so frequent terms lengthen neither.
    """
    blank = np.array([100 - 50 + 50 * n * n_docs // n_terms for n in frame["n"].tolist()], np.int64)
    terms, counts = list(map(unpack, frame["terms"])), gathered(frame["frequencies"])
    sizes = np.array(list(map(len, terms)))
    starts, terms = np.concatenate([[0], np.cumsum(sizes)]), np.concatenate(terms)
    impacts = 1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(blank, sizes))
    values = np.sqrt(weights[terms]) * impacts
    lengths = np.sqrt(np.bincount(np.repeat(np.arange(len(frame)), sizes), values**2, len(frame)))
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    for at in range(0, len(order), bucket_docs):
        docs = order[at : at + bucket_docs]
        entries = np.concatenate([np.arange(starts[d], starts[d + 1]) for d in docs])
        yield Bucket(
            frame["doc_id"].to_numpy()[docs], np.concatenate([[0], np.cumsum(sizes[docs])]), terms[entries], impacts[entries], values[entries], lengths[docs]
        )


def search_block(docs: DataFrame, items: dict, k: int) -> DataFrame:
    """The best documents for each of a bounded number of items, given as lists of terms by id."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    frequencies = written(term_frequencies(docs, vocabulary), "term_frequencies")
    n_docs, n_terms = frequencies.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    spread = document_counts(frequencies, len(vocabulary)) if vocabulary else np.zeros(0, np.int64)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in spread.tolist()], np.int64)
    wanted = [np.array([vocabulary[t] for t in found], np.int64) for found in items.values()]

    def searched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = [Item(terms, weights, k) for terms in wanted]
        for frame in frames:
            for bucket in buckets(frame, weights, n_docs, n_terms):
                for item in asked:
                    if bucket.lengths[0] * item.length >= item.least:
                        item.search(bucket)
        for i, item in enumerate(asked):
            yield pd.DataFrame({"item": i, "doc_id": item.doc_ids, "score": item.scores})

    names = docs.sparkSession.createDataFrame(list(enumerate(items)), "item int, item_id long")
    return frequencies.where("n > 0").mapInPandas(searched, HIT_SCHEMA).join(F.broadcast(names), "item")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 50, block_bytes: int = 4 << 20) -> DataFrame:
    """For each item (``item_id``, ``text``) its ``k`` documents with the highest ``score``, as ``rank`` 1 to ``k``.

    Terms come from whole texts; only A-Z are lower-cased.  With N documents that have terms, L terms
    in all, n in the document, a term that df documents hold weighs floor(1000 ln((2N + 2) / (2df + 1))).
    Found tf times, it adds that times (10^9 tf) div (1000 tf + 20 (50 + 50nN div L)), once however
    often the item repeats it.  Equal scores go by ascending ``doc_id``; documents that score 0 are left out.

    Items are searched in blocks of about ``block_bytes`` of text, each against all documents.  A task keeps ``k``
    documents per item and looks at its documents batch by batch, longest vectors first.

    A null or empty text has no terms.  Rows that share an ``item_id`` (null is one of its own) are one item with the terms
    of all.  Every row of ``docs`` is a document, so repeated ones take a rank each.  Other columns are not used.
    """
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // block_bytes)
    found = []
    for block in range(blocks):
        asked: dict = {}
        for item_id, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).selectExpr("CAST(item_id AS long)", "text").collect():
            asked[item_id] = asked.get(item_id, set()) | set(terms((text or "").encode()))
        if any(asked.values()):
            found.append(search_block(docs, asked, k))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    hits = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order))
    return hits.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
