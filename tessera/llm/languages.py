"""Language identification in two steps: the family first, then the languages inside it.

A text is described by how often each hashed three-byte sequence occurs in it,
all of it. Linear support vector machines, one for every two classes, vote for
a family; those trained on the languages of that family vote for the language.
Close relatives are so told apart by a model that saw nothing else.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import map_arrow, pieces
from tessera.llm.learning import bounded_sample, is_held_out
from tessera.llm.words import utf8

UNKNOWN = "und"
FEATURES = 2048
MOST_TEXTS = 3000  # to learn from, shared equally by the languages; 8 kB each on the driver
PASSES = 15
COST = 10.0

# Language codes by family; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "fy", "lb", "yi"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl", "oc", "la"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"],
    "uralic": ["fi", "et", "hu"],
    "baltic": ["lt", "lv"],
    "turkic": ["tr", "az", "kk", "uz"],
    "indic": ["hi", "bn", "mr", "ne", "ur", "pa", "gu"],
    "semitic": ["ar", "he", "mt", "am"],
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}


def profiles(column: pa.Array) -> np.ndarray:
    """How often each hashed three-byte sequence occurs in every text, scaled to length 1; zeros for a shorter text."""
    data, bounds = utf8(pc.utf8_lower(column.cast(pa.large_string())))
    wide = data.astype(np.uint32)
    codes = (wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA77) + wide[2:] * np.uint32(0xC2B2AE3D)
             if len(wide) > 2 else wide[:0])
    codes = (codes ^ codes >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - FEATURES.bit_length() + 1)
    out = np.zeros((len(bounds) - 1, FEATURES), np.float32)
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if b - a > 2:
            counts = np.bincount(codes[a : b - 2], minlength=FEATURES)
            out[i] = counts / np.sqrt(counts @ counts)
    return out


def _features(batches):
    for batch in pieces(batches, "text", 1 << 20):
        rows = [row.tobytes() for row in profiles(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], ["lang", "features"])


def separate(rows: np.ndarray, sides: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine, by dual coordinate descent.

    ``sides`` are 1 and -1; errors beyond the margin count squared.
    """
    rows = np.concatenate([rows, np.ones((len(rows), 1), np.float32)], axis=1)
    weights, share = np.zeros(rows.shape[1]), np.zeros(len(rows))
    size = (rows * rows).sum(axis=1) + 0.5 / COST
    order = np.random.default_rng(3)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            slope = sides[i] * (weights @ rows[i]) - 1 + share[i] * 0.5 / COST
            new = max(0.0, share[i] - slope / size[i])
            weights += (new - share[i]) * sides[i] * rows[i]
            share[i] = new
    return weights[:-1], float(weights[-1])


class Voters:
    """Linear machines between every two of some classes."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, classes: list[str]):
        self.classes = classes
        self.pairs = list(combinations(range(len(classes)), 2))
        self.weights = np.zeros((len(self.pairs), FEATURES), np.float32)
        self.offsets = np.zeros(len(self.pairs), np.float32)
        for k, (a, b) in enumerate(self.pairs):
            two = np.isin(labels, [classes[a], classes[b]])
            self.weights[k], self.offsets[k] = separate(rows[two], np.where(labels[two] == classes[a], 1.0, -1.0))

    def vote(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class with most duels won, by margin on a tie, and how sure its closest duel was (0 to 1)."""
        wins = np.zeros((len(features), len(self.classes)))
        closest = np.full(wins.shape, np.inf)
        for k, margin in enumerate((features @ self.weights.T + self.offsets).T):
            for own, against in ((self.pairs[k][0], margin), (self.pairs[k][1], -margin)):
                wins[:, own] += (against > 0) + np.tanh(against) / 1000
                closest[:, own] = np.minimum(closest[:, own], against)
        best = wins.argmax(axis=1)
        return best, 1 / (1 + np.exp(-2 * np.clip(closest[np.arange(len(best)), best], -20, 20)))


class LanguageModel:
    """A family vote followed by a vote inside the winning family."""

    def __init__(self, rows: np.ndarray, languages: np.ndarray):
        families = np.array([FAMILY_OF.get(code, code) for code in languages])
        self.families = Voters(rows, families, sorted(set(families.tolist())))
        self.inside = [Voters(rows, languages, sorted(set(languages[families == family].tolist())))
                       for family in self.families.classes]

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        known = pc.match_substring_regex(column, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
        names, scores = [UNKNOWN] * len(column), np.zeros(len(column))
        if not self.inside or not known.any():
            return names, scores
        features = profiles(column)
        family, sure = self.families.vote(features)
        for k, voters in enumerate(self.inside):
            rows = np.flatnonzero(known & (family == k))
            if len(rows):
                best, inner = voters.vote(features[rows])
                scores[rows] = sure[rows] * inner
                for row, one in zip(rows, best):
                    names[row] = voters.classes[one]
        return names, scores


def train(labelled: DataFrame, most: int = MOST_TEXTS) -> LanguageModel:
    """Learn from about ``most`` whole texts, as many of each language; needs doc_id, text and lang."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    languages = usable.select("lang").distinct().count()
    texts = bounded_sample(usable, "lang", "doc_id", most // max(1, languages)).where(F.col("text").rlike(r"\p{L}"))
    sample = map_arrow(texts.select("lang", "text"), _features, "lang string, features binary").collect()
    rows = np.frombuffer(b"".join(row["features"] for row in sample), np.float32).reshape(-1, FEATURES)
    return LanguageModel(rows, np.array([row["lang"] for row in sample], dtype=object))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to doc_id and text.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model knows no language. Repeated rows get equal results.
    """
    def predict(batches):
        for batch in pieces(batches, "text", 1 << 20):
            names, scores = model.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return map_arrow(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")),
                     predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train(docs.where(~is_held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float = 0.2) -> DataFrame:
    """Documents, with all their columns, whose language the model can tell.

    Texts without a letter go, and so do those whose closest vote is hardly better than a draw for both family and language.
    """
    def keep(batches):
        for batch in pieces(batches, "text", 1 << 20):
            names, scores = model.predict(batch.column("text"))
            yield batch.filter(pa.array((np.array(names) != UNKNOWN) & (scores >= least_score)))

    return map_arrow(docs, keep, docs.schema)
