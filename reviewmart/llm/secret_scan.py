"""Secret scan: long random-looking strings, with a random forest that removes false finds.

Everything runs as DataFrame expressions and Spark ML inside the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.tables import written

CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}"
CONTEXT_CHARS = 40
NAMING_WORDS = r"(?i)(?:token|secret|passw(?:or)?d|pwd|api[_-]?key|access[_-]?key|auth|bearer|credential)"
KNOWN_FORMATS = r"^(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abp]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})$"
FEATURES = [
    "length", "class_changes", "rare_pairs", "digits", "upper", "vowels", "hex", "distinct", "dictionary", "named", "assigned", "quoted", "in_path",
    "words_around",
]


def find_candidates(docs: DataFrame) -> DataFrame:
    """Each place of a long run of key characters in every whole ``text``: doc_id, start (from 1), candidate, before, after.

    ``before`` and ``after`` are the text around that place.  Null and empty texts have none.
    """
    found = docs.select(
        "doc_id",
        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("candidates"),
        F.split("text", CANDIDATE).alias("gaps"),
        F.regexp_extract_all("text", F.lit(f"(?s){CANDIDATE}(?=(.{{0,{CONTEXT_CHARS}}}))"), F.lit(1)).alias("after"),
    ).where(F.size("candidates") > 0)

    def step(done: Column, part: Column) -> Column:
        """Go on over a gap and the candidate behind it."""
        start, before = done.at + F.length(part.gaps), F.right(F.concat(done.before, part.gaps), F.lit(CONTEXT_CHARS))
        place = F.struct(start.alias("start"), part.candidates.alias("candidate"), before.alias("before"), part.after.alias("after"))
        behind = F.right(F.concat(before, part.candidates), F.lit(CONTEXT_CHARS))
        return F.struct((start + F.length(part.candidates)).alias("at"), behind.alias("before"), F.array_append(done.places, place).alias("places"))

    parts = F.slice(F.arrays_zip("gaps", "candidates", "after"), F.lit(1), F.size("candidates"))
    none = F.array().cast("array<struct<start: int, candidate: string, before: string, after: string>>")
    walked = F.aggregate(parts, F.struct(F.lit(1).alias("at"), F.lit("").alias("before"), none.alias("places")), step)
    return found.select("doc_id", F.inline(walked.places))


def share(pattern: str, column: str = "candidate") -> Column:
    """Matches of a one-character pattern per character."""
    return F.regexp_count(F.col(column), F.lit(pattern)) / F.length(column)


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """``found`` with the forest's inputs; ``dictionary`` holds words of ordinary text, lower-case."""
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace("candidate", "[a-z]", "a"), "[A-Z]", "B"), "[0-9]", "0")
    changes = F.regexp_count(classes, F.lit("(?<=a)[^a]|(?<=B)[^B]|(?<=0)[^0]|(?<=[^aB0])[aB0]"))
    covered = F.regexp_replace(F.lower("candidate"), "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)", "")
    yes = lambda condition: condition.cast("double")
    values = {
        "length": F.length("candidate"),
        "class_changes": changes / F.length("candidate"),
        "rare_pairs": share("(?i)[bcdfghjklmnpqrstvwxz](?=[bcdfghjklmnpqrstvwxz0-9]{2})"),
        "digits": share("[0-9]"),
        "upper": share("[A-Z]"),
        "vowels": share("(?i)[aeiou]"),
        "hex": yes(F.col("candidate").rlike("^[0-9a-f]+$")),
        "distinct": F.size(F.array_distinct(F.split("candidate", ""))) / F.length("candidate"),
        "dictionary": 1 - F.length(covered) / F.length("candidate"),
        "named": yes(F.col("before").rlike(NAMING_WORDS)),
        "assigned": yes(F.col("before").rlike("[=:]\\s*[\"']?$")),
        "quoted": yes(F.col("before").rlike("[\"']$") & F.col("after").rlike("^[\"']")),
        "in_path": yes(F.col("before").rlike("(?:://|[./\\\\])[^\\s]*$")),
        "words_around": F.regexp_count(F.concat_ws(" ", "before", "after"), F.lit("(?<!\\S)\\p{L}+[.,]?(?!\\S)")),
    }
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found.withColumns({k: v.cast("double") for k, v in values.items()}))


def labelled_by_rule(found: DataFrame) -> DataFrame:
    """The clear cases among ``found`` with ``label``: 1 for known key formats and values assigned to a secret's name, 0 for plain words and numbers.

    Stands in where nobody has labelled findings by hand.
    """
    secret = F.col("candidate").rlike(KNOWN_FORMATS) | (F.col("candidate").rlike("[0-9]") & F.col("before").rlike(NAMING_WORDS + "\\s*[=:]\\s*[\"']?$"))
    plain = F.col("candidate").rlike("^(?:[0-9]+|[A-Za-z/_-]+)$")
    return found.withColumn("label", F.when(secret, 1.0).when(plain, 0.0)).where("label is not null")


def common_words(found: DataFrame, most: int = 300) -> list[str]:
    """The ``most`` frequent words of four letters or more in the text around the findings."""
    words = found.select(F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit("(?<!\\S)[a-z]{4,}(?!\\S)"), F.lit(0))).alias("word"))
    return [r.word for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most).collect()]


class SecretFilter:
    """Tells secrets from other long strings, learned from labelled findings."""

    def __init__(self, model: RandomForestClassificationModel | None, dictionary: list[str]):
        self.model, self.dictionary = model, dictionary

    @classmethod
    def learn(cls, labelled: DataFrame, most_of_each: int = 10_000) -> SecretFilter:
        """Fit on at most ``most_of_each`` findings of either label (1 secret, 0 not), chosen by hash.

        With one label only there is nothing to learn, and the rules for clear cases decide.
        """
        pick = lambda label: labelled.where(F.col("label") == label).orderBy(F.xxhash64("candidate", "before"), "doc_id", "start").limit(most_of_each)
        rows = written(pick(0.0).unionByName(pick(1.0)), "secret_labels")
        dictionary = common_words(rows.where("label = 0"))
        labels = {r.label for r in rows.select("label").distinct().collect()}
        if len(labels) < 2:
            return cls(None, dictionary)
        forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=7, featuresCol="features", labelCol="label")
        return cls(forest.fit(with_features(rows, dictionary).coalesce(4)), dictionary)

    def secrets(self, found: DataFrame, threshold: float = 0.5) -> DataFrame:
        """The rows of ``found`` that are secrets, with ``probability``."""
        if self.model is None:
            return labelled_by_rule(found).where("label = 1").withColumn("probability", F.col("label")).drop("label")
        scored = self.model.transform(with_features(found, self.dictionary))
        return scored.withColumn("probability", vector_to_array("probability")[1]).where(F.col("probability") >= threshold).select(*found.columns, "probability")


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Secrets in every whole ``text``: doc_id, start, candidate, before, after, probability.

    ``labelled`` are findings with ``label``; without them the clear cases among
    the documents' own candidates are the examples.
    """
    found = written(find_candidates(docs), "secret_candidates")
    return SecretFilter.learn(labelled_by_rule(found) if labelled is None else labelled).secrets(found)


def redact_secrets(docs: DataFrame, secrets: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every place of its ``secrets`` (doc_id, candidate) in ``text`` replaced by ``mark``."""
    lists = secrets.groupBy("doc_id").agg(F.array_sort(F.collect_set("candidate"), lambda a, b: F.length(b) - F.length(a)).alias("_secrets"))
    text = F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(F.aggregate("_secrets", F.col("text"), lambda t, s: F.replace(t, s, F.lit(mark))))
    return docs.join(lists, "doc_id", "left").withColumn("text", text).select(docs.columns)
