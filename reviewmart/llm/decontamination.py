"""Finding benchmark items in documents, up to a few edits.

An item with a budget of E edits is cut into E + 1 pieces; a passage within the
budget holds at least one piece unchanged (pigeonhole).  Exact hits of pieces
come from one pass of an automaton over the text, and a bit-parallel edit
distance decides around each hit.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAK_TYPE = "array<struct<item_id: bigint, distance: int>>"


def normal(text: str | None) -> str:
    """Lower-case, white space as single spaces."""
    return " ".join((text or "").lower().split())


def nearest(pattern: str, text: str) -> int:
    """Least edit distance between ``pattern`` and any stretch of ``text`` (Myers' bit vectors, one bit a character)."""
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, len(pattern) - 1
    rises, falls, distance = full, 0, len(pattern)
    best = distance
    for c in text:
        match = where.get(c, 0)
        diagonal = (((match & rises) + rises) ^ rises) | match | falls
        right_up, right_down = falls | ~(diagonal | rises) & full, rises & diagonal
        distance += (right_up >> top & 1) - (right_down >> top & 1)
        best = min(best, distance)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        rises, falls = right_down | ~(match | falls | right_up) & full, right_up & (match | falls)
    return best


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` neither begins nor ends within a word."""
    return not any(0 < i < len(text) and text[i - 1].isalnum() and text[i].isalnum() for i in (start, end))


class LeakFinder:
    """Items by their pieces; equal items share them.  Those under ``min_chars`` have no budget and match whole words only."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float, min_chars: int):
        self.items, self.min_chars = items, min_chars
        self.pieces = ahocorasick.Automaton()
        for n, (_, text) in enumerate(items):
            budget = int(len(text) * edit_share) if len(text) >= min_chars else 0
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                self.pieces.add_word(text[a:b], [*self.pieces.get(text[a:b], []), (n, b, budget)])
        if items:
            self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int]]:
        """Items within their budget of a stretch of ``text``, with the distance."""
        text, found, tried = normal(text), {}, set()
        for end, hits in self.pieces.iter(text) if self.items else ():
            for n, piece_end, budget in hits:
                item_id, item = self.items[n]
                start = end + 1 - piece_end
                if len(item) < self.min_chars:
                    if n not in found and stands_alone(text, start, end + 1):
                        found[n] = 0
                    continue
                # Hits whose stretches start within a budget of each other are covered by one wider stretch.
                cell = start // (budget + 1)
                if found.get(n) != 0 and (n, cell) not in tried:
                    tried.add((n, cell))
                    a = max(0, cell * (budget + 1) - budget)
                    distance = nearest(item, text[a : (cell + 1) * (budget + 1) + len(item) + budget])
                    if distance <= budget:
                        found[n] = min(distance, found.get(n, distance))
        return sorted(((self.items[n][0], distance) for n, distance in found.items()), key=in_order)


def in_order(item: tuple) -> tuple:
    """Sort key of tuples that begin with an item's id, null last."""
    return item[0] is None, item[0] or 0, item[1]


def with_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.05, min_chars: int = 40, block_bytes: int = 4 << 20) -> DataFrame:
    """``docs`` with ``leaks``: the items of ``benchmark`` (item_id, text) that the whole ``text`` holds, with their edit distance.

    Compared are lower-cased texts with single spaces.  A passage may differ from an
    item in ``edit_share`` edits per character of the item.  Items shorter
    than ``min_chars`` have to stand there unchanged and as whole words, as a few edits
    would make other words of them.  Items without text are left out; one without id is reported with a null one.  Tasks get the
    items in blocks of about ``block_bytes``, so any number of items works; a null text
    has no leaks.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    names = []
    for i in range(blocks):
        held = [(r.item_id, t) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).collect() if (t := normal(r.text))]
        docs = docs.withColumn(f"_leaks{i}", leak_column(sorted(held, key=in_order), edit_share, min_chars)("text"))
        names.append(f"_leaks{i}")
    return docs.withColumn("leaks", reduce(F.concat, map(F.col, names))).drop(*names)


@lru_cache(maxsize=2)
def held_finder(items: tuple[tuple[int, str], ...], edit_share: float, min_chars: int) -> LeakFinder:
    """One automaton per set of items and worker process."""
    return LeakFinder(list(items), edit_share, min_chars)


def leak_column(items: list[tuple[int, str]], edit_share: float, min_chars: int):
    @F.pandas_udf(LEAK_TYPE)
    def leaks(batches: pd.Series) -> pd.Series:
        finder = held_finder(tuple(items), edit_share, min_chars)
        return pd.Series([[{"item_id": i, "distance": d} for i, d in finder.find(t)] for t in batches], dtype=object)

    return leaks
