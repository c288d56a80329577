"""Quality rules whose limits adapt to each language and source.

Every text gets a few plain measures. Fixed cutoffs would punish a source for
its style, so the limits come from the data: mergeable quantile sketches of each
measure, built in every task and merged per language and source, give the upper
quartile and the spread, and a document far outside of them is dropped. Groups
too small to judge use the merged sketches of their language, then of all. No
limit may exceed the one that the sources of its language set together, each with
the same weight, so a source full of junk does not make junk normal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import Scratch, map_arrow, pieces
from tessera.llm.words import hash_words, mix, ngram_runs, utf8
from tessera.operators.joins import join_hot

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
FEWEST_ROWS = 200  # a group with fewer documents borrows the limits of a larger one
FEWEST_SOURCES = 5  # among fewer, a single source could set the upper quartile of all
SOURCE_POINTS = 20  # quantiles that stand for a source where each weighs the same
SPREADS = 4.0  # how many interquartile ranges above the upper quartile are still normal

# Shares that a clean text keeps low, with the least spread assumed for each.
SHARES = {
    "symbol_share": ("n_symbols", "word_chars", 0.01),
    "line_share": ("n_dup_lines", "n_lines", 0.1),
    "echo_share": ("n_echoes", "n_words", 0.02),
    "repeat_share": ("n_repeat_words", "n_words", 0.05),
}

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _sum_rows(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per row, how many words lie in a window of eight words that its text holds at least twice."""
    runs = ngram_runs(hashes, WINDOW_WORDS)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(runs)]
    inside = np.arange(len(runs)) + WINDOW_WORDS <= bounds[row + 1]
    at, keys = np.flatnonzero(inside), mix(runs[inside] + row[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = at[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(at) else at
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + WINDOW_WORDS, -1)
    return _sum_rows(np.cumsum(cover)[:-1] > 0, bounds)


def _lines(text: str | None) -> tuple[int, int]:
    """Lines with a word, and how many of them equal an earlier one."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    return len(lines), len(lines) - len(set(lines))


def _measure(batches):
    for batch in pieces(batches, "text", 2 << 20):
        column = batch.column("text")
        words = hash_words(column, lower=False)
        data, bounds = utf8(column)
        letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        lengths = letters[words.ends] - letters[words.starts]
        lines = np.array([_lines(text) for text in column.to_pylist()], np.int64).reshape(-1, 2)
        echoes = np.concatenate([[False], words.hashes[1:] == words.hashes[:-1]])[: len(words.hashes)]
        echoes[words.bounds[:-1][words.counts() > 0]] = False
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("lang"), batch.column("source"), pa.array(words.counts()),
            pa.array(_sum_rows(lengths, words.bounds)), pa.array(_sum_rows(_IS_SYMBOL[data], bounds)),
            pa.array(lines[:, 1]), pa.array(_repeated_words(words.hashes, words.bounds)), pa.array(lines[:, 0]),
            pa.array(_sum_rows(echoes, words.bounds)),
        ], ["doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_echoes"])


def measures(docs: DataFrame) -> DataFrame:
    """Plain measures of every whole text; null and empty texts have zeros."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *[F.col(c).cast("string").alias(c) for c in ("text", "lang", "source")])
    return map_arrow(rows, _measure, "doc_id long, lang string, source string, n_words long, word_chars long, "
                                     "n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_echoes long")


def _limits(sketches: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Upper limits per group, from the merged sketches of its rows; none for a group with too few."""
    merged = sketches.groupBy(*keys).agg(*[F.kll_merge_agg_double(c).alias(c) for c in SHARES])

    def limit(c: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(c, F.lit(q)) for q in (0.25, 0.75))
        value = high + SPREADS * F.greatest(high - low, F.lit(SHARES[c][2]))
        return F.when(F.kll_sketch_get_n_double(c) >= FEWEST_ROWS, value).alias(f"{name}_{c}")

    return merged.select(*keys, *map(limit, SHARES))


def _shared_limits(sketches: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Upper limits that the sources of a group set together, whatever their sizes; none for too few sources."""
    ranks = F.array(*[F.lit((k + 0.5) / SOURCE_POINTS) for k in range(SOURCE_POINTS)])
    quantiles = [F.when(F.kll_sketch_get_n_double(c) > 0, F.kll_sketch_get_quantile_double(c, ranks)).alias(c) for c in SHARES]
    points = sketches.select(*keys, *quantiles).select(*keys, F.inline(F.arrays_zip(*SHARES)))
    quartiles = points.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *[F.percentile_approx(c, [0.25, 0.75]).alias(c) for c in SHARES])

    def limit(c: str) -> Column:
        low, high = F.col(c)[0], F.col(c)[1]
        value = high + SPREADS * F.greatest(high - low, F.lit(SHARES[c][2]))
        return F.when(F.col("n") >= FEWEST_SOURCES * SOURCE_POINTS, value).alias(f"{name}_{c}")

    return quartiles.select(*keys, *map(limit, SHARES))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Measure every document and judge it by the limits of its language and source.

    Needs doc_id, text, lang and source; other columns are ignored. Returns one
    row per input row with its measures, base_failed (under 20 words, or over 30%
    of the words in repeated windows) and kept. A null language or source is a
    group like any other. If even all documents together are too few for
    limits, only the base rule decides.
    """
    measured = measures(docs)
    for share, (part, whole, _) in SHARES.items():
        measured = measured.withColumn(share, F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    keep = Scratch(docs.sparkSession, "quality").keep
    measured = keep(
        measured.withColumns({"base_failed": failed, "_lang": F.coalesce("lang", F.lit("")), "_source": F.coalesce("source", F.lit(""))}),
        "measures")
    # Documents that fail anyway say nothing about what is normal.
    sketches = (measured.groupBy("_lang", "_source")
                .agg(*[F.kll_sketch_agg_double(F.when(~F.col("base_failed"), F.col(c))).alias(c) for c in SHARES], F.count(F.lit(1)).alias("_rows"))
                .withColumn("_all", F.lit(1)))
    limits = (sketches.select("_lang", "_source", "_all", "_rows").join(_limits(sketches, ["_lang", "_source"], "own"), ["_lang", "_source"])
              .join(_limits(sketches, ["_lang"], "lang"), "_lang").join(_limits(sketches, ["_all"], "all"), "_all")
              .join(_shared_limits(sketches, ["_lang"], "shared"), "_lang", "left")
              .join(_shared_limits(sketches, ["_all"], "shared_all"), "_all", "left"))
    judged = join_hot(measured, keep(limits, "limits"), ["_lang", "_source"], "_rows", F.xxhash64("doc_id"), "left")
    normal = F.lit(True)
    for share in SHARES:
        first = lambda *names: F.coalesce(*[F.col(f"{name}_{share}") for name in names])
        limit = F.least(first("own", "lang", "all"), first("shared", "shared_all"))  # a missing one does not bound the other
        normal = normal & F.coalesce(F.col(share) <= limit, F.lit(True))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & normal).alias("kept"), *SHARES)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdicts for the whole ``documents`` table."""
    return quality_verdicts(spark.read.parquet(f"{root}/documents.parquet"))
