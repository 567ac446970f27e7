"""A pipeline that turns raw documents into token ids for language-model training.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents.  All stages but the last
return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.llm import byte_bpe, language_id, secret_scan
from reviewmart.llm.decontamination import with_leaks
from reviewmart.llm.near_duplicates import near_duplicate_groups
from reviewmart.llm.queries import table, tokenizer
from reviewmart.llm.tables import written

#: A long text that resembles no prototype more than this is in none of the languages.  Few letters resemble less, so the
#: bound rises with their number (each begins an n-gram) and is half as high at the second value.
LEAST_LANGUAGE_SCORE, LETTERS_AT_HALF = 0.15, 12


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that resemble none of the languages labelled in ``lang``.

    If no document is labelled there is nothing to compare with, and all stay.
    """
    prototypes = language_id.learn_prototypes(docs)
    if not prototypes:
        return docs
    letters = F.regexp_count("text", F.lit(r"\p{L}"))
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE * letters / (letters + LETTERS_AT_HALF))
    return language_id.predict_language(docs, prototypes).where(known).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    return with_leaks(docs, table(spark, sf_dir, "benchmark")).where(F.size("leaks") == 0).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the text by a mark; every document stays."""
    masked = secret_scan.redact_secrets(docs, secret_scan.scan_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of each text (little-endian unsigned 32-bit), their number, and whether they decode to the text."""
    file = tokenizer("byte_bpe_multi_50k.tiktoken")
    docs = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, file, byte_bpe.SPLIT_PATTERN), file, byte_bpe.SPLIT_PATTERN)
    return docs.select(
        "doc_id", "lang", "source", "token_ids",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("decodes"),
    )


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("byte-level BPE", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
