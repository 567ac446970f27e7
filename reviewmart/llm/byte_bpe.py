"""Byte-level BPE by prefix dynamic programming.

For every prefix of a piece of text, the table holds the last token of the
prefix's encoding.  A token can follow another if and only if the two together
encode to just these two, so the last token of each prefix is the one whose
neighbour, the last token of the prefix before it, it can follow; exactly one
token fits.  Appending bytes therefore only adds entries, and after an edit the
entries agree with the old ones again shortly behind it.
"""

from __future__ import annotations

import base64

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.worker_tables import RecentTable, held

NEVER = 1 << 60
#: Contractions, then words, numbers and marks with a space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteBPE:
    """Encodes single pieces, that is matches of the split pattern, by the ranks of byte strings."""

    def __init__(self, ranks: dict[bytes, int], most_pairs: int = 250_000):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.most_pairs = most_pairs
        self.ids = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        #: Finds every token that ends at a byte, the longest first.
        self.finder = ahocorasick.Automaton()
        for token in ranks:
            self.finder.add_word(token.decode("latin-1"), (len(token), token))
        self.finder.make_automaton()

    def merged(self, data: bytes) -> list[bytes]:
        """``data`` by plain merging of the lowest-ranked neighbours, for short strings."""
        parts = [data[i : i + 1] for i in range(len(data))]
        rank = self.ranks.get
        while len(parts) > 1:
            found = [rank(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            if (lowest := min(found)) == NEVER:
                break
            i = found.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def follows(self, left: bytes, right: bytes) -> bool:
        """Whether ``left`` and ``right``, side by side, encode to just these two tokens (or one, if ``left`` is empty)."""
        if len(self.fits) >= self.most_pairs:
            self.fits.clear()
        self.fits[left, right] = fit = self.merged(left + right) == ([left, right] if left else [right])
        return fit

    def extend(self, last: list[bytes], data: bytes) -> list[bytes]:
        """Append to ``last`` the last token of each longer prefix of ``data``, up to all of it."""
        skip = max(0, len(last) - self.longest)
        fits, done = self.fits.get, len(last) - skip
        for end, (size, token) in self.finder.iter(data[skip:].decode("latin-1")):
            if end == done:
                pair = (last[end + skip - size] if end + skip >= size else b"", token)
                fit = fits(pair)
                if self.follows(*pair) if fit is None else fit:
                    last.append(token)
                    done += 1
        return last

    def edited(self, last: list[bytes], data: bytes, at: int, removed: int, added: bytes) -> tuple[list[bytes], bytes]:
        """The table and the bytes after ``removed`` bytes from ``at`` on are replaced by ``added``.

        Entries before the edit stay.  Behind it, once as many new entries as the
        longest token has bytes equal the old ones, all later ones do too.
        """
        new, after = data[:at] + added + data[at + removed :], at + len(added)
        table, same = last[:at], 0
        while len(table) < len(new) and same < self.longest:
            self.extend(table, new[: len(table) + 1])
            old = len(table) - 1 - len(added) + removed
            # An entry that reaches into the edit is not the old one, though its bytes may be equal.
            same = same + 1 if len(table) - len(table[-1]) >= after and table[-1] == last[old] else 0
        return table + last[len(table) - len(added) + removed :], new

    def tokens(self, last: list[bytes]) -> list[bytes]:
        """The tokens of a table's whole string, read backwards from its last entry."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(out[-1])
        return out[::-1]

    def encode(self, piece: bytes) -> bytes:
        """Ids of one piece as little-endian unsigned 32-bit integers; a piece that is a token gets that token's id."""
        if piece in self.ids:
            return self.ids[piece]
        return b"".join([self.ids[token] for token in self.tokens(self.extend([], piece))])


class SpacesMeet(Exception):
    """White space stands side by side, so a piece may reach over a space."""


def spaces_meet(stretch: bytes) -> bool:
    """Whether ``stretch`` begins with a space that no other character than white space follows."""
    return stretch[:1] == b" " and not stretch[1:5].decode(errors="ignore")[:1].strip()


class TextCodec(RecentTable):
    """Encodes and decodes whole texts: each match of the split pattern on its own.

    As a dictionary it holds the ids of stretches of text that no piece leaves, single
    pieces among them, as long as they are in use.
    """

    def __init__(self, rank_file: str, pattern: str, most_bytes: int = 160 << 20):
        super().__init__(most_bytes)
        with open(rank_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.bpe = ByteBPE(ranks)
        self.pattern = regex.compile(pattern)
        self.token = {rank: token for token, rank in ranks.items()}

    def __missing__(self, stretch: bytes) -> bytes:
        if spaces_meet(stretch):
            raise SpacesMeet
        known = self.recall(stretch)
        return self.keep(stretch, self.match(stretch)) if known is None else known

    def piece(self, piece: bytes) -> bytes:
        ids = self.get(piece) or self.recall(piece)
        if ids is None:
            ids = self.bpe.encode(piece)
            # White space alone is never kept: as a stretch it must be found to meet other space.
            if not spaces_meet(piece):
                self.keep(piece, ids)
        return ids

    def match(self, text: bytes) -> bytes:
        pieces = self.pattern.findall(text.decode())
        return self.bpe.encode(text) if len(pieces) == 1 else b"".join([self.piece(piece.encode()) for piece in pieces])

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text as little-endian unsigned 32-bit integers.

        The patterns of byte-level tokenizers let a piece hold a single space
        only as its first character.  So a text without white space side by side
        is cut before its spaces, and each distinct stretch is encoded once.
        """
        try:
            # The byte 255 is in no UTF-8 text.
            return b"".join(map(self.__getitem__, text.replace(b" ", b"\xff ").split(b"\xff")))
        except SpacesMeet:
            return self.match(text)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def codec(rank_file: str, pattern: str) -> TextCodec:
    """One codec per file, pattern and worker process."""
    return held(("codec", rank_file, pattern), lambda: TextCodec(rank_file, pattern))


def encode_texts(docs: DataFrame, rank_file: str, pattern: str) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of the whole ``text`` as little-endian unsigned 32-bit integers.

    A null text counts as empty and gets no ids.  An existing column of that name is replaced.
    """

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        encode = codec(rank_file, pattern).encode
        return pd.Series([encode((t or "").encode()) for t in texts], dtype=object)

    return docs.withColumn("token_ids", ids("text"))


def decode_ids(docs: DataFrame, rank_file: str, pattern: str) -> DataFrame:
    """``docs`` with ``decoded``, the bytes that ``token_ids`` stand for; null ids give no bytes."""

    @F.pandas_udf("binary")
    def decoded(ids: pd.Series) -> pd.Series:
        decode = codec(rank_file, pattern).decode
        return pd.Series([decode(i or b"") for i in ids], dtype=object)

    return docs.withColumn("decoded", decoded("token_ids"))
