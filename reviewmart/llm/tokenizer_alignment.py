"""How the tokens of two tokenizers correspond over a corpus.

Where tokens of both tokenizers end at the same byte, the text can be cut.  Between two
cuts stands a group of tokens of each side; its last two tokens end together and are linked.
"""

from __future__ import annotations

import gc
import json
import os
import re
import struct
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from reviewmart.llm.hashing import text_slices
from reviewmart.llm.packed import gathered, pack, unpack

ALIGNED_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"
#: A lone space between other characters; no token of either kind reaches over it.
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: A space beside white space of another kind.
MIXED_SPACE = re.compile(r" [^\S ]|[^\S ] ")


def cut_at_lone_spaces(text: str) -> list[str]:
    """The stretches between lone spaces; where no white space touches, a plain split gives them much sooner."""
    words = text.split(" ")
    return LONE_SPACE.split(text) if "" in words or not text.isprintable() and MIXED_SPACE.search(text) else words


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Spare Python the search for unused reference cycles over millions of small objects, among which there are none."""
    searches = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if searches:
            gc.enable()


def byte_alphabet() -> dict[str, int]:
    """The bytes that the characters of byte-level vocabularies stand for: printable Latin-1 itself, the others from U+0100 on."""
    printable = [b for b in range(256) if chr(b).isprintable() and b != 32]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevel:
    """A byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as f:
            steps = json.load(f)
        self.splits_at_spaces = steps["normalizer"] is None and steps["pre_tokenizer"].get("use_regex") is True
        alphabet = byte_alphabet()
        self.tokens = [b""] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.tokens[i] = bytes(map(alphabet.__getitem__, token)) if all(c in alphabet for c in token) else token.encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text behind a space."""
        return [e.ids for e in self.tokenizer.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]


class Pieces:
    """A sentencepiece model, which puts a space before each text by itself."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(len(self.model))]
        self.splits_at_spaces = not any("▁" in p.lstrip("▁") for p in pieces)
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> ByteLevel | Pieces:
    """One tokenizer per file and worker process."""
    return Pieces(path) if path.endswith(".model") else ByteLevel(path)


class Aligner:
    """Groups and links of texts, kept per stretch between lone spaces while the stretch is in use."""

    def __init__(self, path_a: str, path_b: str, most_stretches: int = 200_000):
        self.a, self.b = vocabulary(path_a), vocabulary(path_b)
        self.splits = self.a.splits_at_spaces and self.b.splits_at_spaces
        self.most_stretches = most_stretches
        self.known: dict[str, tuple[int, int, str, bytes] | None] = {}

    def aligned(self, text: str, a: list[int], b: list[int]) -> tuple[int, int, str, bytes] | None:
        """Numbers of tokens, groups and links (a * size of B's vocabulary + b), or nothing if a side does not give the text back."""
        in_a, in_b = self.a.tokens, self.b.tokens
        data = b" " + text.encode()
        if b"".join([in_a[i] for i in a]) != data or b"".join([in_b[i] for i in b]) != data:
            return None
        groups, links, size = [], [], len(in_b)
        from_a = from_b = j = end_b = end_a = 0
        for i, token in enumerate(a):
            end_a += len(in_a[token])
            while end_b < end_a:
                end_b += len(in_b[b[j]])
                j += 1
            if end_a == end_b:
                if from_a == i and from_b == j - 1:
                    groups.append(f"{token}|{b[from_b]}")
                else:
                    groups.append(f"{','.join(map(str, a[from_a : i + 1]))}|{','.join(map(str, b[from_b:j]))}")
                links.append(token * size + b[j - 1])
                from_a, from_b = i + 1, j
        return len(a), len(b), ";".join(groups), struct.pack(f"<{len(links)}q", *links)

    def learn(self, stretches: set[str]) -> None:
        """Have the groups of all ``stretches`` at hand; when many are kept, only those in use stay."""
        if len(self.known) > self.most_stretches:
            self.known = {s: self.known[s] for s in stretches & self.known.keys()}
        new = list(stretches - self.known.keys())
        for at in range(0, len(new), 4096):
            some = new[at : at + 4096]
            self.known |= {s: self.aligned(s, a, b) for s, a, b in zip(some, self.a.encode(some), self.b.encode(some))}

    def align(self, texts: list[str]) -> list[tuple[int, int, str, bytes]]:
        """Numbers of tokens of both sides, groups and links of each text; none if the text is empty or a side does not give it back."""
        with no_cycle_search():
            return self._align(texts)

    def _align(self, texts: list[str]) -> list[tuple[int, int, str, bytes]]:
        parts = [(cut_at_lone_spaces(t) if self.splits else [t]) if t else [] for t in texts]
        self.learn(set().union(*parts))
        out = []
        for stretches in parts:
            found = [self.known[s] for s in stretches]
            if not found or None in found:
                out.append((0, 0, "", b""))
            else:
                n_a, n_b, groups, links = zip(*found)
                out.append((sum(n_a), sum(n_b), ";".join(groups), b"".join(links)))
        return out


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Per document its groups of tokens of both tokenizers over the whole ``text`` behind a space.

    ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``.  ``links`` packs one number per group
    for its last two tokens, which end together.  A text that is null or empty, or that the joined bytes of a
    side do not give back, has no tokens.  Repeated rows stay.  Other columns of ``docs`` are not used.

    A text is cut at single spaces between other characters, where neither tokenizer joins anything;
    each distinct stretch is encoded once while it is in use, all new ones of a batch together.
    """

    def aligned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(path_a, path_b)
        for frame, texts in text_slices(frames, 2 << 20):
            found = aligner.align([t.decode() for t in texts])
            links = [np.frombuffer(f[3], "<i8") for f in found]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"],
                "n_a": [f[0] for f in found],
                "n_b": [f[1] for f in found],
                "n_groups": list(map(len, links)),
                "groups": [f[2] for f in found],
                "links": list(map(pack, links)),
            })

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInPandas(aligned, ALIGNED_SCHEMA)


def same_bytes(path_a: str, path_b: str) -> np.ndarray:
    """For each id of A the id of B with the same bytes, or -1."""
    of_b = {token: i for i, token in reversed(list(enumerate(vocabulary(path_b).tokens)))}
    return np.array([of_b.get(token, -1) for token in vocabulary(path_a).tokens])


def link_counts(aligned: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How many links of the corpus each pair of ids (``a``, ``b``) has.

    Most groups are one token of each side with the same bytes.  A task counts these in one
    vector as long as A's vocabulary, whose totals are added up by id.  Only the pairs of other groups
    are shuffled as pairs, counted per task before.  Of two linked tokens one ends with the other's bytes, so
    the vocabularies bound the number of distinct pairs whatever the size of the corpus.
    """

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        same, size_b = same_bytes(path_a, path_b), len(vocabulary(path_b).tokens)
        vector, others = np.zeros(len(same), np.int64), pd.Series(dtype="int64")
        for frame in frames:
            links = gathered(frame["links"])
            a, b = np.divmod(links, size_b)
            regular = same[a] == b
            vector += np.bincount(a[regular], minlength=len(vector))
            others = others.add(pd.Series(links[~regular]).value_counts(), fill_value=0).astype("int64")
        a = np.flatnonzero(vector)
        yield pd.DataFrame({"a": a, "b": -1, "n": vector[a]})
        yield pd.DataFrame({"a": others.index.to_numpy("int64") // size_b, "b": others.index.to_numpy("int64") % size_b, "n": others.to_numpy()})

    def named(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        same = same_bytes(path_a, path_b)
        for frame in frames:
            yield frame.assign(b=np.where(frame["b"] < 0, same[frame["a"]], frame["b"]))

    schema = "a long, b long, n long"
    return aligned.select("links").mapInPandas(counted, schema).groupBy("a", "b").sum("n").toDF("a", "b", "n").mapInPandas(named, schema)


def with_link_support(aligned: DataFrame, counts: DataFrame, path_b: str) -> DataFrame:
    """``aligned`` with the sum of its links' counts, and how many links are the most frequent of their id of B.

    ``counts`` are brought to every task; see ``link_counts`` for their bound.
    """
    rows = counts.toArrow()
    a, b, n = (rows[c].to_numpy() for c in ("a", "b", "n"))
    size_b = len(vocabulary(path_b).tokens)
    highest = np.zeros(size_b, np.int64)
    np.maximum.at(highest, b, n)
    order = np.argsort(a * size_b + b)
    pairs, n, best = (a * size_b + b)[order], n[order], (n == highest[b])[order]
    kept = [f for f in aligned.schema.fields if f.name not in ("n_best", "count_sum")]

    def supported(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            places = [np.searchsorted(pairs, unpack(links)) for links in frame["links"]]
            yield frame.assign(n_best=[int(best[p].sum()) for p in places], count_sum=[int(n[p].sum()) for p in places])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "n_best long, count_sum long"])
    return aligned.select([f.name for f in kept]).mapInPandas(supported, schema)
