"""Language identification with hyperdimensional vectors.

Every letter has a fixed random vector of +1 and -1.  An n-gram's vector binds
(multiplies) its letters' vectors, each rotated by the letter's place.  A text's
vector bundles (adds) those of its n-grams; a language's prototype bundles the
vectors of its training texts.  A text gets the language whose prototype has the
largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.worker_tables import drop_held

UNKNOWN = "und"
N = 3
CHARS_AT_ONCE = 1 << 20
GRAMS_AT_ONCE = 2048


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point: itself if it is a letter, else 0."""
    return np.fromiter((i if chr(i).isalpha() else 0 for i in range(0x110000)), np.int64, 0x110000)


def letter_vectors(codes: np.ndarray, dims: int) -> np.ndarray:
    """The fixed +1/-1 vector of each code; 0 stands for anything between words."""
    return np.stack([np.random.default_rng(int(c)).integers(0, 2, dims, np.int8) * 2 - 1 for c in codes]).astype(np.float32)


def text_vectors(texts: list[str], dims: int) -> tuple[np.ndarray, np.ndarray]:
    """The bundled n-gram vector of each text, and whether the text has a letter."""
    lower = [t.lower() for t in texts]
    ends = np.cumsum([len(t) + 1 for t in lower])
    codes = letters()[np.frombuffer("\0".join([*lower, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)]
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    has_letter = np.bincount(owner, codes > 0, len(texts)) > 0
    place, alphabet = pd.factorize(np.concatenate([[0], codes, [0]]))
    grams = np.zeros(len(codes), np.int64)
    for j in range(N):
        grams = grams * len(alphabet) + place[j : j + len(codes)]
    of_letter = codes > 0  # n-grams around a letter; those around a gap say nothing
    gram, distinct = pd.factorize(grams[of_letter])
    owner = owner[of_letter]
    rotated = [np.roll(letter_vectors(alphabet, dims), N - 1 - j, axis=1) for j in range(N)]
    out = np.zeros((len(texts), dims), np.float32)
    for start in range(0, len(distinct), GRAMS_AT_ONCE):
        some = distinct[start : start + GRAMS_AT_ONCE]
        here = (gram >= start) & (gram < start + len(some))
        counts = np.bincount(owner[here] * len(some) + gram[here] - start, minlength=len(texts) * len(some))
        bound = rotated[0][some // len(alphabet) ** (N - 1)]
        for j in range(1, N):
            bound *= rotated[j][some // len(alphabet) ** (N - 1 - j) % len(alphabet)]
        out += counts.reshape(len(texts), len(some)).astype(np.float32) @ bound
    return out, has_letter


def in_steps(texts: pd.Series) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about ``CHARS_AT_ONCE`` characters, each with the place of its first."""
    start, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text or "")
        size += len(held[-1])
        if size >= CHARS_AT_ONCE:
            yield start, held
            start, held, size = i + 1, [], 0
    if held:
        yield start, held


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def learn_prototypes(labelled: DataFrame, dims: int = 1024, texts_per_language: int = 2000) -> dict[str, np.ndarray]:
    """Prototype of each ``lang`` from the rows' ``text``; rows with null in either are left out.

    About ``texts_per_language`` texts are used of a language that has more,
    chosen by a hash of the row, so that copies do not stand or fall together; at least one stays.
    Without any row there is no prototype.
    """
    draw = F.pmod(F.xxhash64(*[F.col(c) for c in ("doc_id", "text") if c in labelled.columns]), F.lit(1_000_000))
    labelled = labelled.select("text", "lang", draw.alias("draw")).dropna()
    sizes = {r.lang: (r.n, r.least) for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.min("draw").alias("least")).collect()}
    if not sizes:
        return {}
    bounds = F.create_map(*[F.lit(x) for lang, (n, least) in sizes.items() for x in (lang, max(least, min(1.0, texts_per_language / n) * 1e6))])
    chosen = labelled.where(F.col("draw") <= bounds[F.col("lang")]).select("text", "lang")

    def bundle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        drop_held()
        total: dict[str, np.ndarray] = {}
        for frame in frames:
            langs = frame["lang"].to_numpy()
            for start, texts in in_steps(frame["text"]):
                vectors = unit(text_vectors(texts, dims)[0])
                for lang in set(langs[start : start + len(texts)]):
                    total[lang] = total.get(lang, 0) + vectors[langs[start : start + len(texts)] == lang].sum(0)
        if total:
            yield pd.DataFrame({"lang": list(total), "bundle": [v.astype(np.float64) for v in total.values()]})

    prototypes: dict[str, np.ndarray] = {}
    for row in chosen.mapInPandas(bundle, "lang string, bundle array<double>").toLocalIterator():
        prototypes[row.lang] = prototypes.get(row.lang, 0) + np.array(row.bundle)
    return {lang: unit(v).astype(np.float32) for lang, v in sorted(prototypes.items())}


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with that prototype (0 to 1).

    A null text, one without letters, or any text when there is no prototype
    gets ``und`` and 0.  Ties go to the first language in order of name.
    Existing columns of the two names are replaced.
    """
    langs = list(prototypes)
    matrix = np.stack(list(prototypes.values())) if langs else None

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        drop_held()
        names, scores = [], []
        for _, held in in_steps(texts):
            if not langs:
                names += [UNKNOWN] * len(held)
                scores += [0.0] * len(held)
                continue
            vectors, has_letter = text_vectors(held, matrix.shape[1])
            cosines = unit(vectors) @ matrix.T
            names += np.where(has_letter, np.array(langs, object)[cosines.argmax(1)], UNKNOWN).tolist()
            scores += np.where(has_letter, cosines.max(1).clip(0, 1), 0).astype(float).tolist()
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return (
        docs.withColumn("_predicted", predicted("text"))
        .withColumns({"lang_pred": F.col("_predicted.lang_pred"), "score": F.col("_predicted.score")})
        .drop("_predicted")
    )
