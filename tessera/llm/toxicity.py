"""Toxicity by a weighted finite-state grammar over the words of each sentence.

Words become symbols: an insult, a threat, someone addressed, a negation, a verb
of saying, or anything else. Small transducers rewrite the symbols: one weakens
what follows a negation, one what is only reported, one strengthens what is
aimed at somebody. They are composed into one machine, and the weights of its
output symbols make the score. A word in "nobody said he is an idiot" so counts
for less than in "you idiot".

Which words insult is learned from labelled texts of each language, as whole words or
stems. A use that the grammar finds negated or reported says nothing about its word. How much an
aimed threat weighs is learned the same way, as "they kill time" is none. A text is scored by its words alone.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import map_arrow, pieces
from tessera.llm.learning import bounded_sample, is_held_out

TEXTS_PER_LABEL = 3000
STEM_LETTERS = range(4, 9)
LEAST_EVIDENCE = 12.0  # log-likelihood ratio above which a stem's share of toxic texts is no accident
SHARPNESS = 16  # how fast a stem loses weight as more clean texts use it

# Function words of English, German, French and Spanish.
THREATS = "kill hurt destroy burn shoot stab töten umbringen verletzen tuer frapper brûler matar golpear quemar"
ADDRESSED = "you your yours he she they him her them du dich dir ihr euch sie er tu toi ton vous votre il elle tú ti usted ustedes él ella"
NEGATIONS = "not never nobody none isn't aren't nicht kein keine niemand nie pas jamais personne nunca nadie jamás"
REPORTING = "said says wrote called quoted claimed sagte schrieb nannte zitierte disait écrivait appelait dijo escribió llamó"
SYMBOLS = {word: symbol for symbol, words in (("t", THREATS), ("y", ADDRESSED), ("n", NEGATIONS), ("r", REPORTING))
           for word in words.split()}

ALPHABET = "ityr.n"
# What an output symbol adds: i an insult, t a threat; capitals are aimed at somebody;
# j and u are negated, q is reported. An aimed threat also has the weight that it has learned.
AIMED_THREAT = " threat"  # stands for it among the learned stems, where no word has a space
WEIGHTS = {"i": 1.0, "I": 1.4, "t": 0.0, "T": 1.2, "j": 0.25, "J": 0.35, "u": 0.0, "U": 0.0, "q": 0.2, "Q": 0.3}

Machine = dict[tuple[int, str], tuple[int, str]]


def within(opener: str, reach: int | None, rewrite: dict[str, str], alphabet: str) -> Machine:
    """A transducer that rewrites symbols in the ``reach`` words after an opener, or up to the sentence's end."""
    machine: Machine = {}
    for state in range((reach or 1) + 1):
        for symbol in alphabet:
            after = (reach or 1) if symbol == opener else max(0, state - 1) if reach else state
            machine[state, symbol] = after, rewrite.get(symbol, symbol) if state else symbol
    return machine


def compose(first: Machine, second: Machine) -> Machine:
    """The machine that feeds the output of the first to the second."""
    numbers, machine, waiting = {(0, 0): 0}, {}, deque([(0, 0)])
    while waiting:
        a, b = pair = waiting.popleft()
        for symbol in {s for _, s in first}:
            next_a, between = first[a, symbol]
            next_b, out = second[b, between]
            if (next_a, next_b) not in numbers:
                numbers[next_a, next_b] = len(numbers)
                waiting.append((next_a, next_b))
            machine[numbers[pair], symbol] = numbers[next_a, next_b], out
    return machine


GRAMMAR = reduce(compose, [
    within("n", 3, {"i": "j", "t": "u"}, ALPHABET),
    within("r", None, {"i": "q", "j": "q", "t": "u"}, ALPHABET + "ju"),
    within("y", 6, {"i": "I", "t": "T", "j": "J", "u": "U", "q": "Q"}, ALPHABET + "juq"),
])

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")


class Grammar:
    """The composed machine with the insults it has learned."""

    def __init__(self, by_language: dict[str, dict[str, float]]):
        self.insults: dict[str, float] = {}
        for insults in by_language.values():
            for stem, weight in insults.items():
                self.insults[stem] = max(weight, self.insults.get(stem, 0.0))
        self.threat = self.insults.pop(AIMED_THREAT, 0.0)
        known = [re.escape(word) for word in [*self.insults, *THREATS.split()]]
        self.worth_reading = "|".join(sorted(known))

    def evidence(self, text: str) -> float:
        """Summed weights of all matched patterns of one lower-case text."""
        insults, total = self.insults, 0.0
        for sentence in _SENTENCE.findall(text):
            state = 0
            for word in _WORD.findall(sentence):
                weight = max((insults.get(word[:n], 0.0) for n in STEM_LETTERS if n <= len(word)), default=0.0)
                state, out = GRAMMAR[state, "i" if weight else SYMBOLS.get(word, ".")]
                total += WEIGHTS.get(out, 0.0) * (weight or self.threat)
        return total

    def scores(self, column: pa.Array) -> list[float]:
        lower = pc.utf8_lower(column.cast(pa.large_string()).fill_null(""))
        hit = pc.match_substring_regex(lower, self.worth_reading).to_pylist()
        return [1 - math.exp(-1.2 * self.evidence(text.as_py())) if h else 0.0 for text, h in zip(lower, hit)]


def _stems(text: str) -> set[str]:
    """Stems of the words that a text uses without negating or only reporting them, and whether it threatens somebody."""
    words, threats = set(), set()
    for sentence in _SENTENCE.findall(text.lower()):
        state = 0
        for word in _WORD.findall(sentence):
            if GRAMMAR[state, "i"][1] in "iI":
                words.add(word)
            state, out = GRAMMAR[state, SYMBOLS.get(word, ".")]
            if out == "T":
                threats.add(AIMED_THREAT)
    return threats | {word[:n] for word in words for n in STEM_LETTERS if n <= len(word)}


def _count_stems(batches):
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, lang, label in zip(*(batch.column(c).to_pylist() for c in ("text", "lang", "toxic"))):
            (toxic if label else clean).update((lang, stem) for stem in _stems(text))
    found = list(toxic | clean)
    langs, stems = zip(*found) if found else ((), ())
    yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(stems, pa.string()), pa.array([toxic[s] for s in found], pa.int64()),
                                      pa.array([clean[s] for s in found], pa.int64())], ["lang", "stem", "toxic", "clean"])


def _language(docs: DataFrame) -> Column:
    return (F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")).alias("lang")


def learn(docs: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL) -> Grammar:
    """Find insulting stems in about ``per_label`` whole texts of each label.

    ``docs`` needs doc_id and text, and lang if languages are to be told apart;
    ``labels`` doc_id and toxic (0 or 1; the higher one counts if an id repeats). A
    stem weighs 1 if only toxic texts use it, and 0 if clean ones do as often. The sample is drawn from the labels alone,
    so it is small enough to broadcast and only its own texts are ever moved.
    """
    usable = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = bounded_sample(usable, "toxic", "doc_id", per_label)
    labelled = docs.select("doc_id", "text", _language(docs)).where(F.col("text").isNotNull()).join(F.broadcast(sample), "doc_id")
    # Copies of a text are no further evidence for its words.
    texts = (labelled.groupBy("lang", "toxic", F.sha2("text", 256).alias("copy"))
             .agg(F.first("text").alias("text")).select("text", "lang", "toxic").persist())
    try:
        sizes = texts.groupBy("lang").agg(F.sum("toxic").alias("n_toxic"), F.sum(1 - F.col("toxic")).alias("n_clean"))
        a, c, n_toxic, n_clean = map(F.col, ("toxic", "clean", "n_toxic", "n_clean"))
        share = n_toxic / (n_toxic + n_clean)
        plus = lambda x, expected: F.when(x > 0, x * F.log(x / expected)).otherwise(0.0)
        evidence = plus(a, (a + c) * share) + plus(c, (a + c) * (1 - share))
        precision = (a / n_toxic) / (a / n_toxic + c / n_clean)
        found = (map_arrow(texts, _count_stems, "lang string, stem string, toxic long, clean long").groupBy("lang", "stem")
                 .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                 .join(F.broadcast(sizes.where("n_toxic > 0 and n_clean > 0")), "lang")
                 .select("lang", "stem", "toxic", evidence.alias("evidence"), precision.alias("precision"))
                 .where((F.col("precision") > 0.5) & (F.col("evidence") >= LEAST_EVIDENCE))
                 .collect())  # the sample bounds their number
    finally:
        texts.unpersist()
    often = {(row["lang"], row["stem"]): row["toxic"] for row in found}
    # Of stems that mark the same texts, the longest says most; the others add nothing.
    covered = {(lang, stem[:-1]) for (lang, stem), n in often.items() if often.get((lang, stem[:-1])) == n}
    insults: dict[str, dict[str, float]] = {}
    for row in found:
        if (row["lang"], row["stem"]) not in covered:
            insults.setdefault(row["lang"], {})[row["stem"]] = (2 * row["precision"] - 1) ** SHARPNESS
    return Grammar(insults)


def score_toxicity(docs: DataFrame, grammar: Grammar, threshold: float = 0.3) -> DataFrame:
    """Score every whole text; needs doc_id and text, ignores other columns.

    Null and empty texts score 0, equal texts score the same.
    """
    def score(batches):
        for batch in pieces(batches, "text", 2 << 20):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(grammar.scores(batch.column("text")), pa.float64())],
                                             ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_arrow(rows, score, "doc_id long, score double").withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a grammar that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    grammar = learn(docs, labels)
    return score_toxicity(docs, grammar).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
