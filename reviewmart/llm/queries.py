"""The corpus operators applied to whole tables.

Each function takes (spark, sf_dir), where ``sf_dir`` holds the tables as Parquet.
Tokenizer files are read from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.llm import byte_bpe, language_id, secret_scan, token_files, warc
from reviewmart.llm.decontamination import with_leaks
from reviewmart.llm.exact_search import top_k
from reviewmart.llm.near_duplicates import near_duplicate_groups
from reviewmart.llm.ranked_search import ranked_documents
from reviewmart.llm.repeated_passages import remove_repeats
from reviewmart.llm.tables import written
from reviewmart.llm.token_counts import count_tokens
from reviewmart.llm.tokenizer_alignment import align_tokens, link_counts, with_link_support
from reviewmart.llm.url_filter import RULE_SCHEMA, judge_urls, junk_host_rules
from reviewmart.session import fresh_dir

CONTEXT_TOKENS = 2048
END_OF_DOCUMENT = 2
#: Rules that decide before those for junk hosts.
SITE_RULES = [("net/", "block", 1), ("example.net/en/", "allow", 1), ("example.com/de/", "block", 1), ("org/fr/", "allow", 1)]


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A fixed quarter of the documents, kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the size of its shingle set and its group of near duplicates."""
    return near_duplicate_groups(table(spark, sf_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its number of byte-level BPE tokens, and digests of the ids and of the text decoded from them."""
    file = tokenizer("byte_bpe_multi_50k.tiktoken")
    docs = byte_bpe.encode_texts(table(spark, sf_dir, "documents").select("doc_id", "text"), file, byte_bpe.SPLIT_PATTERN).drop("text")
    return byte_bpe.decode_ids(docs, file, byte_bpe.SPLIT_PATTERN).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its predicted language, learned from the documents that are not held out."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    prototypes = language_id.learn_prototypes(docs.where(~held_out()))
    return language_id.predict_language(docs.select("doc_id", "text"), prototypes).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document its size in bytes and tokens, and whether it exceeds a context of 2048 tokens."""
    docs = count_tokens(table(spark, sf_dir, "documents").select("doc_id", "text"), tokenizer("word_bpe_49k.json"))
    return docs.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document how many words stand in passages that occur earlier, and a digest of the rest."""
    return remove_repeats(table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each benchmark item found in a document, with its edit distance."""
    docs = with_leaks(table(spark, sf_dir, "documents").select("doc_id", "text"), table(spark, sf_dir, "benchmark"))
    return docs.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def web_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives and describe the records read back from them."""
    path = fresh_dir(spark, "web_archive")
    warc.write_warc(table(spark, sf_dir, "pages"), path, "2024-01-01T00:00:00Z")
    page = lambda column: F.regexp_extract(column, "urn:page:(-?[0-9]+)", 1).try_cast("long")
    return warc.read_warc(spark, path).select(
        page("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def exact_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors with the largest integer inner product for every fiftieth vector."""
    vectors = table(spark, sf_dir, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in the documents: place, length, digest and probability, never the secret itself."""
    return secret_scan.scan_secrets(table(spark, sf_dir, "documents")).select(
        "doc_id", "start", F.length("candidate").alias("n_chars"), F.sha2(F.col("candidate").cast("binary"), 256).alias("secret_sha256"), "probability"
    )


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents to ORC files and describe each document's run read back from them."""
    path = fresh_dir(spark, "token_files")
    token_files.write_token_files(table(spark, sf_dir, "documents"), path, tokenizer("word_bpe_49k.json"), END_OF_DOCUMENT)
    return token_files.with_checksum(token_files.read_token_files(spark, path))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page may be crawled: by the site rules, or else unless its host names a junk site.

    ``rule`` names the site rule that decided.
    """
    rules = spark.createDataFrame(SITE_RULES + junk_host_rules(), RULE_SCHEMA)
    judged = judge_urls(table(spark, sf_dir, "pages").select("page_id", "url"), rules)
    site_rule = F.when(F.col("rule").isin([rule for rule, *_ in SITE_RULES]), F.col("rule"))
    return judged.select("page_id", "host", "path", site_rule.alias("rule"), "verdict")


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document how the tokens of two tokenizers correspond, and how common its links are in the corpus."""
    a, b = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    aligned = align_tokens(table(spark, sf_dir, "documents"), a, b)
    aligned = written(aligned.withColumn("groups_sha256", groups).drop("groups"), "token_alignment")
    return with_link_support(aligned, link_counts(aligned, a, b), b).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
