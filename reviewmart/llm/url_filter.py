"""Allow and block rules for URLs, looked up by their rarest word.

A rule is written as the beginning of an address, host first: ``example.net/en/``.
It fits that host and its subdomains, and every path that starts as the rule's.
In a rule ``*`` stands for any characters but ``/``, ``?`` and ``#``, and ``^`` for
a place where a word begins or ends.  A word is a run of ASCII letters and digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULE_SCHEMA = "rule string, verdict string, priority int"
WORD_EDGE = "(?:(?<![A-Za-z0-9])(?=[A-Za-z0-9])|(?<=[A-Za-z0-9])(?![A-Za-z0-9]))"
#: Words that name a junk site when they stand in its host.
JUNK_WORDS = ["adult", "ads", "bets", "casino", "escort", "pills", "poker", "porn", "spam", "viagra", "warez", "xxx"]


def junk_host_rules() -> list[tuple[str, str, int]]:
    """Rules that block hosts named by a junk word, below all rules of a higher priority."""
    return [(f"*^{word}^", "block", 0) for word in JUNK_WORDS]


def rule_pattern(rule: Column) -> Column:
    """The regular expression that finds a rule in an address, which begins with a dot."""
    escaped = F.regexp_replace(rule, r"[^A-Za-z0-9*^]", r"\\$0")
    edges = F.replace(escaped, F.lit("^"), F.lit(WORD_EDGE))
    return F.concat(F.lit(r"^[^/?#]*\."), F.replace(edges, F.lit("*"), F.lit("[^/?#]*")))


def rule_words(rule: Column) -> Column:
    """Whole words that every address has that the rule fits, or one empty text if it has none for sure."""
    words = F.array_distinct(F.regexp_extract_all(F.translate(rule, UPPER, LOWER), F.lit("(?<![a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"), F.lit(0)))
    return F.when(F.size(words) > 0, words).otherwise(F.array(F.lit("")))


def address_words(address: Column) -> Column:
    """The words of an address, and the empty text that stands for any address."""
    words = F.regexp_extract_all(F.translate(address, UPPER, LOWER), F.lit("[a-z0-9]+"), F.lit(0))
    return F.array_distinct(F.concat(words, F.array(F.lit(""))))


def indexed_rules(rules: DataFrame, words: DataFrame) -> DataFrame:
    """``rules`` with their ``pattern`` and the ``word`` of theirs that the fewest rows of ``words`` have."""
    of_rules = rules.select("rule", F.explode(rule_words(F.col("rule"))).alias("word"))
    spread = words.join(of_rules.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count("*").alias("n"))
    rarest = (
        of_rules.join(spread, "word", "left")
        .groupBy("rule")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")).alias("rarest"))
        .select("rule", F.col("rarest.word").alias("word"))
    )
    return rules.join(rarest, "rule").withColumn("pattern", rule_pattern(F.col("rule")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for their ``url``.

    The host follows the first ``://`` and ends before ``/``, ``?`` or ``#``; its A-Z are
    lower-cased.  The path follows up to ``?`` or ``#``.  A URL that is null or has no
    ``://`` has neither (empty texts), fits no rule and gets ``default``.

    ``rules`` has the columns of ``RULE_SCHEMA``.  Of the rules that fit, the one with the
    highest priority decides, then the longest, then the last in text order; repeated rules
    count once, null ones never.  Each rule is filed under its rarest word over
    all addresses.  The words of an address fetch its candidate rules by a join, and only those
    run their regular expressions.  Each distinct address is judged once, so a page that is stored
    many times costs no more.  Repeated rows all stay.  Columns of ``pages`` with the four names are replaced.

    All of ``pages`` is shuffled once: select the columns needed before.
    """
    url = F.col("page.url")
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.locate("://", url) + 3))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    # In one column, the page cannot clash with the names used here.
    placed = pages.select(F.struct("*").alias("page")).withColumns({"host": host, "path": path}).withColumn("address", F.concat(F.lit("."), "host", "path"))
    words = placed.where("address IS NOT NULL").select("address").distinct()
    words = words.select("address", F.explode(address_words(F.col("address"))).alias("word"))

    rules = rules.where("rule IS NOT NULL").groupBy("rule").agg(F.max(F.struct("priority", "verdict")).alias("of"))
    rules = indexed_rules(rules.select("rule", "of.priority", "of.verdict"), words)
    fitting = words.join(rules, "word").where(F.expr("address RLIKE pattern"))
    best = fitting.groupBy("address").agg(F.max(F.struct("priority", F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
    return placed.join(best, "address", "left").select(
        *[F.col("page").getField(c).alias(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")],
        F.coalesce("host", F.lit("")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
