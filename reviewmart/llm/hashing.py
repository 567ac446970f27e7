"""Vectorised hashing of words and word runs for Arrow and pandas functions.

A word is a run of bytes other than space and the controls 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def in_parts(texts: Iterable[bytes], max_bytes: int) -> Iterator[list[bytes]]:
    """Runs of consecutive ``texts`` with about ``max_bytes`` each (a text at least)."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= max_bytes:
            yield part
            part, size = [], 0
    if part:
        yield part


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts``, and where each text's words start (plus the end).

    Split words take many times the memory of their text, so only those of a small part are held at once.
    """
    hashes, counts = [np.zeros(0, np.uint64)], [0]
    for part in in_parts(texts, 1 << 20):
        words: list[bytes] = []
        for text in part:
            found = text.split()
            words += found
            counts.append(len(found))
        if words:
            column = np.empty(len(words), object)
            column[:] = words
            hashes.append(pd.util.hash_array(column, categorize=False))
    return np.concatenate(hashes), np.cumsum(counts)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by the run's first word."""
    n = max(len(words) - length + 1, 0)
    out = np.full(n, np.uint64(length))
    for j in range(length):
        out = out * MULTIPLIER + words[j : j + n]
    return mix(out)


def text_slices(frames: Iterator[pd.DataFrame], max_bytes: int = 8 << 20) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """Parts of the frames with about ``max_bytes`` of text each (a row at least), and their texts as UTF-8, null as empty."""
    for frame in frames:
        start = 0
        for texts in in_parts((b"" if t is None else t.encode() for t in frame["text"]), max_bytes):
            yield frame.iloc[start : start + len(texts)], texts
            start += len(texts)
