"""Secrets in texts: known forms of keys, and other strings that look more random than any word.

Assigned passwords, access keys and long hexadecimal numbers have patterns. Keys without a known form are found by
two Markov models, one of random strings and one of ordinary identifiers. Both give the
probability of each character after the one before it. The log of their ratio, summed over a string, says how much
better the random model explains it. The models are trained on labelled strings: identifiers
from a bounded sample of documents against hashes in the usual encodings.

Everything is a Spark SQL expression on one row; a text never leaves the JVM and nothing of it is shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import unit_hash
from tessera.llm.spans import listed, matches

KINDS = ("assign", "access", "hex", "random")
# (password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+), the second group with 6 characters or more.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?+ *+[:=] *+["']?+([a-z0-9+/_.=-]++)"""
LEAST_VALUE = 6
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?$"""
# AKIA[A-Z0-9]+ with 20 characters or more; [0-9a-f]+ with 24 or more.
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}+"
HEX_KEY = r"(?<![0-9a-f])[0-9a-f]{24,}+"
# A string that may be a key: long, with a letter and a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{20})(?=[0-9+/_-]*+[A-Za-z])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]++={0,2}"

SAMPLE_DOCUMENTS = 1_000
RANDOM_STRINGS = 3_000
# In nats. Keys of 20 characters reach 90 and more, identifiers 35 at most.
LEAST_RATIO = 60.0

# Characters are numbered from the one before "+"; 0 stands for the start of a string.
FIRST, SYMBOLS = ord("+") - 1, ord("z") - ord("+") + 2


def _codes(text: Column) -> Column:
    """The characters of a string as numbers from 1; others than those of a candidate count as the last one."""
    return F.transform(F.split(text, ""), lambda char: F.least(F.greatest(F.ascii(char) - FIRST, F.lit(1)), F.lit(SYMBOLS - 1)))


@dataclass(frozen=True)
class RandomnessModel:
    """Log of the ratio of both models' probabilities for every pair of characters, as text with commas between."""

    ratios: str

    def score(self, text: Column) -> Column:
        """How much better the random model explains a string, in nats."""
        table = F.split(F.lit(self.ratios), ",").cast("array<double>")
        first = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum"))
        return F.aggregate(_codes(text), first, lambda done, code: F.struct(
            code.alias("last"), (done["sum"] + F.coalesce(F.get(table, done["last"] * SYMBOLS + code), F.lit(0.0))).alias("sum")))["sum"]


def learn(samples: DataFrame) -> RandomnessModel:
    """Train both models on strings (text) that are labelled random or not (is_random).

    Repeated strings count as often as they occur; null and empty ones are left out. A pair
    is smoothed by how frequent its second character is, so that a model without any samples finds nothing either way.
    """
    codes = samples.where(F.length("text") > 0).select("is_random", _codes(F.col("text")).alias("codes"))
    pairs = codes.select("is_random", F.explode(F.zip_with(
        F.concat(F.array(F.lit(0)), F.slice("codes", F.lit(1), F.size("codes") - 1)), "codes", lambda a, b: a * SYMBOLS + b)).alias("pair"))
    # At most two rows for each pair of characters.
    counts = {(row["is_random"], row["pair"]): row["count"] for row in pairs.groupBy("is_random", "pair").count().collect()}

    def logs(label: bool) -> list[float]:
        seen = [[counts.get((label, last * SYMBOLS + code), 0) for code in range(SYMBOLS)] for last in range(SYMBOLS)]
        alone = [sum(column) + 0.5 for column in zip(*seen)]
        return [math.log((n + share / sum(alone)) / (sum(row) + 1)) for row in seen for n, share in zip(row, alone)]

    return RandomnessModel(",".join(f"{a - b:.3f}" for a, b in zip(logs(True), logs(False))))


def labelled_strings(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, strings: int = RANDOM_STRINGS) -> DataFrame:
    """Strings to learn from: identifiers made of the words of about so many documents, and random strings.

    Documents are picked by a hash of doc_id. Every three words in a row become one of the identifiers that
    people make of words: joined by ``_``, ``-`` or ``/``, run together with capitals, or in capitals. Words with the
    form of a key are left out. The random strings are hashes in hexadecimal digits, in capitals and
    in base 64, so the model doesn't depend on secrets in the table.
    """
    share = documents / max(docs.count(), 1)
    three = F.regexp_extract_all(F.col("text").cast("string"), F.lit("[A-Za-z0-9]+(?:[^A-Za-z0-9]+[A-Za-z0-9]+){2}"), F.lit(0))
    words = (docs.where(unit_hash("identifiers", F.col("doc_id")) < share).select(F.explode(three).alias("words")).distinct()
             .where(~F.col("words").rlike(f"{ACCESS_KEY}|(?i:{HEX_KEY})")))

    def joined(words: Column, by: str) -> Column:
        return F.regexp_replace(words, "[^A-Za-z0-9]+", by)

    forms = F.array(joined(F.col("words"), "_"), joined(F.col("words"), "-"), joined(F.col("words"), "/"),
                    joined(F.initcap(joined(F.col("words"), " ")), ""), F.upper(joined(F.col("words"), "_")))
    words = words.select(F.get(forms, F.pmod(F.xxhash64("words"), F.size(forms))).alias("text"))
    hashes = docs.sparkSession.range(strings).select(F.sha2(F.col("id").cast("string"), 256).alias("hash"))
    random = hashes.select(F.explode(F.array("hash", F.upper("hash"), F.base64(F.unhex("hash")), F.translate(
        F.base64(F.unhex("hash")), "+/", "-_"))).alias("text"))
    return words.withColumn("is_random", F.lit(False)).unionByName(random.withColumn("is_random", F.lit(True)))


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Find assigned passwords, access keys, long hexadecimal numbers and other random strings in every whole text.

    Needs doc_id and text, ignores other columns. Returns one row per input row: the number of spans of each
    kind, ``spans`` as text (kind:start:end in code points, end exclusive), and a hash of those with a known form. A
    random string counts only if it has no known form and isn't an assigned value. A kind's own spans never overlap;
    a hexadecimal number that is assigned counts as both. A null text counts as empty.
    """
    text = F.col("text")
    none = F.array().cast("array<struct<start:long,kind:int,end:long>>")

    def long_values(found: Column) -> Column:
        return F.filter(found, lambda m: F.length(F.regexp_extract(m["match"], ASSIGNMENT, 2)) >= LEAST_VALUE)

    def unknown(found: Column) -> Column:
        return F.filter(found, lambda m: ~m["match"].rlike(f"{ACCESS_KEY}|{HEX_KEY}") & ~m["before"].rlike(ASSIGNED)
                        & (model.score(m["match"]) >= LEAST_RATIO))

    rows = docs.select("doc_id", F.coalesce(text.cast("string"), F.lit("")).alias("text")).select(
        "doc_id",
        F.when(text.rlike("(?i)passw|secret|token|api_?key"), _spans(long_values(matches(text, ASSIGNMENT)), "assign")).otherwise(none).alias("assign"),
        F.when(F.contains(text, F.lit("AKIA")), _spans(matches(text, ACCESS_KEY), "access")).otherwise(none).alias("access"),
        F.when(text.rlike(HEX_KEY), _spans(matches(text, HEX_KEY), "hex")).otherwise(none).alias("hex"),
        F.when(text.rlike(CANDIDATE), _spans(unknown(matches(text, CANDIDATE)), "random")).otherwise(none).alias("random"))
    return rows.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]],
                       F.sha2(listed(F.concat(*KINDS[:3]), KINDS), 256).alias("base_sha256"), listed(F.concat(*KINDS), KINDS).alias("spans"),
                       F.size("random").cast("long").alias("n_random"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in the whole ``documents`` table, with models trained on its own identifiers."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return find_secrets(docs, learn(labelled_strings(docs)))
