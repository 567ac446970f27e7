"""Token ids of whole texts by a tokenizer file, word by word where that is exact."""

from __future__ import annotations

import json
import os
import re

import numpy as np

from reviewmart.llm.tokenizer_alignment import byte_alphabet
from reviewmart.llm.worker_tables import RecentTable, held

#: The character that byte-level vocabularies write for each byte.
BYTE_CHARACTERS = {byte: character for character, byte in byte_alphabet().items()}

#: A word of Latin letters, then ASCII marks other than the apostrophe and ``<``: word tokenizers always cut between the two.
LETTERS_THEN_MARKS = re.compile(rb"((?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([!-&(-;=-@\[-`{-~]+)")
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")


class WordIds(RecentTable):
    """Ids of each word met lately, as little-endian unsigned 32-bit integers."""

    def __init__(self, encode, encode_letters, most_bytes: int):
        super().__init__(most_bytes)
        self.encode, self.encode_letters = encode, encode_letters

    def __missing__(self, word: bytes) -> bytes:
        if (known := self.recall(word)) is not None:
            return known
        if parts := LETTERS_THEN_MARKS.fullmatch(word):
            ids = self[parts[1]] + self[parts[2]]
        else:
            ids = self.encode_letters(word) if LETTERS.fullmatch(word) else self.encode(word)
        return self.keep(word, ids)


class Encoder:
    """Encodes UTF-8 texts as the library does by default, without begin, end or padding tokens.

    ``path`` is a ``.json`` file of the tokenizers library or a ``.model`` file of
    sentencepiece.  Where the tokenizer lower-cases, drops white space and joins
    nothing across it, every distinct word is encoded once per process.  White
    space is then also the safe place to split a long text.
    """

    def __init__(self, path: str, most_bytes: int = 160 << 20):
        self.words = None
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._batch_ids = lambda texts: model.encode(texts, num_threads=1)
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._batch_ids = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        with open(path, encoding="utf-8") as f:
            parts = json.load(f)
        first, *others = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        added = parts["added_tokens"]
        if (
            first.get("behavior") == "Removed" and first.get("invert") and "[^\\s" in first["pattern"].get("Regex", "")
            and "Lowercase" in str(parts["normalizer"])
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in added)
        ):
            # A run of lower-case letters is one unit of such tokenizers, so the merges alone give its ids, at a third of the time.
            one_unit = "[\\p{L}]+" in first["pattern"]["Regex"] and [s["type"] for s in others] == ["ByteLevel"] and not others[0]["add_prefix_space"]
            self.merges = tokenizer.model
            self.words = WordIds(self._encode, self._encode_letters if one_unit else self._encode, most_bytes)
            self.special = [t["content"].lower().encode() for t in added]

    def _encode(self, text: bytes) -> bytes:
        return np.array(self._batch_ids([text.decode()])[0], "<u4").tobytes()

    def _encode_letters(self, word: bytes) -> bytes:
        tokens = self.merges.tokenize(word.decode().lower().encode().decode("latin-1").translate(BYTE_CHARACTERS))
        return np.array([t.id for t in tokens], "<u4").tobytes()

    def lengths(self, texts: list[bytes]) -> list[int]:
        """Numbers of ids of a batch of texts."""
        if self.words is None:
            return list(map(len, self._batch_ids([t.decode() for t in texts])))
        return [len(self.encode(t)) // 4 for t in texts]

    def encode(self, text: bytes) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self.words is None:
            return self._encode(text)
        lower = text.lower()
        # Special tokens are matched before lower-casing, so texts with one in any case stay as they are.
        kept = text if any(s in lower for s in self.special) else lower
        return b"".join(map(self.words.__getitem__, kept.split()))


def encoder(path: str) -> Encoder:
    """One encoder per file and worker process."""
    return held(("words", path), lambda: Encoder(path))
