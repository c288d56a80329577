"""Find benchmark items inside documents, by SimHash over windows as long as the items.

Letter case and punctuation don't count. Wherever a document holds a five-word
shingle of an item, a window of that item's length is laid so that the two
align (a window that shares no shingle has similarity 0 and needs no look). The
window's 64-bit SimHash is looked up in a multi-index: the bits form eight
blocks, and of two fingerprints that differ in 23 bits at most, one block
differs in two at most. Every item within that radius is therefore found, and
the weighted Jaccard similarity of the full shingle sets decides.

The benchmark is broadcast in blocks of bounded size, each held against all documents.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import map_arrow, pieces
from tessera.llm.words import PUNCTUATION, Words, hash_words, mix, ngram_runs

SHINGLE_WORDS = 5
SIMILARITY = 0.75
RADIUS = 23
BLOCKS = 8
BLOCK_ITEMS = 10_000
BLOCK_CHARS = 20_000_000
FILTER_BITS = 20
SCHEMA = "doc_id long, item_id long, first_word long, n_words long, distance int, similarity double"


def _words(column: pa.Array) -> Words:
    return hash_words(pc.utf8_lower(column.cast(pa.large_string())), gaps=PUNCTUATION)


class ItemIndex:
    """Benchmark items whose shingles have the same width: five words, or all words of a shorter item."""

    def __init__(self, ids: np.ndarray, texts: list[np.ndarray], width: int):
        self.ids, self.width = ids, width
        self.lengths = np.array([len(words) for words in texts])
        runs = [ngram_runs(words, width) for words in texts]
        self.sets = [np.unique(r) for r in runs]
        item = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        offset = np.concatenate([np.arange(len(r)) for r in runs])
        order = np.argsort(np.concatenate(runs), kind="stable")
        self.run, self.item, self.offset = np.concatenate(runs)[order], item[order], offset[order]
        self.known, holders = np.unique(np.concatenate(self.sets), return_counts=True)
        # A phrase of many items says less about any of them.
        self.weights = np.log1p(len(ids) / holders)
        self.other_weight = np.log1p(len(ids))
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.known >> np.uint64(64 - FILTER_BITS)] = True
        self.prints = np.array([self.fingerprint(s) for s in self.sets], np.uint64)
        blocks = self.prints.view(np.uint8).reshape(-1, BLOCKS)
        values = np.arange(256, dtype=np.uint8)
        self.near = np.stack([np.packbits(np.bitwise_count(values[:, None] ^ blocks[None, :, b]) <= RADIUS // BLOCKS, axis=1)
                              for b in range(BLOCKS)])

    def weigh(self, shingles: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        return np.where(self.known[at] == shingles, self.weights[at], self.other_weight)

    def fingerprint(self, shingles: np.ndarray) -> np.uint64:
        bits = np.unpackbits(mix(shingles).view(np.uint8).reshape(-1, 8), axis=1)
        votes = self.weigh(shingles) @ (bits * 2.0 - 1)
        return np.packbits(votes > 0).view(np.uint64)[0]

    def hits(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places where a run equals one of an item; the first word of the window that aligns them; the item's length."""
        at = np.flatnonzero(self.filter[runs >> np.uint64(64 - FILTER_BITS)])
        first, last = np.searchsorted(self.run, runs[at]), np.searchsorted(self.run, runs[at], "right")
        often = last - first
        posting = np.repeat(first - np.concatenate([[0], np.cumsum(often)[:-1]]), often) + np.arange(often.sum()) if len(at) else at
        at = np.repeat(at, often)
        return at, at - self.offset[posting], self.lengths[self.item[posting]]

    def matches(self, window: np.ndarray) -> list[tuple[int, int, float]]:
        """Items like a window's shingle set, with Hamming distance and weighted similarity."""
        own = self.fingerprint(window)
        keys = np.array([own]).view(np.uint8)
        near = np.bitwise_or.reduce(self.near[np.arange(BLOCKS), keys])
        found = np.flatnonzero(np.unpackbits(near, count=len(self.ids)))
        distance = np.bitwise_count(self.prints[found] ^ own)
        out, total = [], self.weigh(window).sum()
        for k, d in zip(found[distance <= RADIUS], distance[distance <= RADIUS]):
            shared = self.weigh(np.intersect1d(window, self.sets[k], assume_unique=True)).sum()
            similarity = shared / (total + self.weigh(self.sets[k]).sum() - shared)
            if similarity >= SIMILARITY:
                out.append((int(self.ids[k]), int(d), float(similarity)))
        return out


def build_indexes(ids: list[int], texts: list[str | None]) -> list[ItemIndex]:
    """One index for each shingle width; items without words match nothing."""
    words = _words(pa.array(texts, pa.large_string()))
    parts = [words.hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    widths = np.minimum([len(part) for part in parts], SHINGLE_WORDS)
    return [ItemIndex(np.array(ids)[widths == width], [p for p, w in zip(parts, widths) if w == width], int(width))
            for width in np.unique(widths) if width]


def _windows(index: ItemIndex, words: Words) -> np.ndarray:
    """Distinct (row, first word, length) of all windows worth a look, kept inside their rows."""
    runs = ngram_runs(words.hashes, index.width)
    at, start, length = index.hits(runs)
    row = np.searchsorted(words.bounds, at, "right") - 1
    inside = at + index.width <= words.bounds[row + 1]
    row, start, length = row[inside], start[inside], length[inside]
    start = np.maximum(np.minimum(start, words.bounds[row + 1] - length), words.bounds[row])
    length = np.minimum(length, words.bounds[row + 1] - start)
    return np.unique(np.stack([row, start, length], axis=1), axis=0)


def _find(batches, indexes: list[ItemIndex]):
    for batch in pieces(batches, "text", 2 << 20):
        words = _words(batch.column("text"))
        best: dict[tuple[int, int], tuple] = {}
        for index in indexes:
            for row, start, length in _windows(index, words):
                window = np.unique(ngram_runs(words.hashes[start : start + length], index.width))
                for item, distance, similarity in index.matches(window):
                    found = (similarity, -int(start - words.bounds[row]), int(length), distance)
                    best[row, item] = max(best.get((row, item), found), found)
        rows = [(row, item, -found[1], found[2], found[3], found[0]) for (row, item), found in best.items()]
        columns = list(zip(*rows)) or [[]] * 6
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(columns[0], pa.int64())),
             *[pa.array(c, kind) for c, kind in zip(columns[1:], (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.float64()))]],
            ["doc_id", "item_id", "first_word", "n_words", "distance", "similarity"])


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, at weighted similarity 0.75 or more.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text. Returns only
    matches, each with its best window: first_word and n_words in the document,
    distance of the fingerprints and similarity. Null, empty or wordless texts
    match nothing. Repeated rows on either side count once.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where(
        F.col("item_id").isNotNull() & F.col("text").isNotNull())
    n, chars = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, -(-n // BLOCK_ITEMS), -(-chars // BLOCK_CHARS))
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        indexes = docs.sparkSession.sparkContext.broadcast(build_indexes([r[0] for r in part], [r[1] for r in part]) if part else [])
        found.append(map_arrow(docs, lambda rows, held=indexes: _find(rows, held.value), SCHEMA))
    best = F.max(F.struct("similarity", -F.col("first_word"), "n_words", "distance")).alias("best")
    return (reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", (-F.col("best.col2")).alias("first_word"), "best.n_words", "best.distance", "best.similarity"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in the whole ``documents`` table."""
    return find_benchmark_items(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
