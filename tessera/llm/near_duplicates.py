"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard confirmation.

Every text becomes the set of its distinct five-word shingles. Texts with the
same set form a class, and only classes are compared:

1. *Sketch.* A first permutation places each shingle on a circle of 2**22
   positions; a second one ranks the positions. Coordinate k of the signature
   is the smallest rank k steps further round, so one gather of 128
   neighbouring ranks per shingle gives all 128 coordinates.
2. *Band.* Four coordinates make a band. Two texts of similarity 0.75 miss all
   32 bands once in 200,000 times. Rows of a band bucket whose signatures agree in
   too few coordinates are parted again (five standard deviations below the threshold).
3. *Confirm.* What stays connected is a family. Its texts are read again, and
   the sizes of all intersections of full shingle sets decide the links.

Buckets and families of any size are cut into tiles (``batches.in_tiles``), and
a tile returns at most one link per row, so no group has to fit a task and no
list of all pairs is ever made. Nothing is capped or sampled.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.graph.algorithms import connected_components
from tessera.llm.batches import Scratch, in_tiles, map_arrow, pieces, star_links, whole_groups
from tessera.llm.words import hash_words, mix, ngram_sets
from tessera.operators.joins import join_hot

SHINGLE_WORDS = 5
CIRCLE_BITS = 22
COORDINATES = 128
BAND_ROWS = 4
MIN_AGREEING = 0.56  # of the coordinates; far below what texts of similarity 0.75 show
TILE_ROWS = 256
TILE_SHINGLES = 2_000_000


@cache
def _ranks() -> np.ndarray:
    """All runs of COORDINATES neighbouring ranks on the circle, as a view of one permutation."""
    order = np.random.default_rng(1).permutation(1 << CIRCLE_BITS).astype(np.int32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[:COORDINATES]]), COORDINATES)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The circulant MinHash of one set of 64-bit shingle hashes."""
    places = (mix(shingles) >> np.uint64(64 - CIRCLE_BITS)).astype(np.int64)
    lowest = np.full(COORDINATES, np.iinfo(np.int32).max, np.int32)
    for at in range(0, len(places), 2048):
        np.minimum(lowest, _ranks()[places[at : at + 2048]].min(axis=0), out=lowest)
    return lowest


def _sketch(batches):
    for batch in pieces(batches, "text"):
        shingles, bounds = ngram_sets(hash_words(batch.column("text")), SHINGLE_WORDS)
        sizes = np.diff(bounds)
        marks = np.stack([signature(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])])
        bands = marks.reshape(len(marks), -1, BAND_ROWS).astype(np.uint64)
        keys = np.full(bands.shape[:2], 1, np.uint64) * np.arange(1, bands.shape[1] + 1, dtype=np.uint64)
        for k in range(BAND_ROWS):
            keys = mix(keys ^ bands[:, :, k])
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(sizes), pa.array(_set_keys(shingles, bounds)),
            pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), keys.shape[1]).cast(pa.list_(pa.int64())),
            pa.array([row.tobytes() for row in marks.astype(np.uint8)], pa.binary()),
        ], ["doc_id", "n_shingles", "class", "bands", "marks"])


def _set_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit key of each row's whole set."""
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles ^ np.uint64(0x5DEECE66D)), out=sums[1:])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _agreeing(batches):
    """Links between rows of a bucket whose signatures agree often enough to be worth confirming."""
    for table, bounds in whole_groups(batches, "tile"):
        ids = table.column("class").to_numpy()
        marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8).reshape(-1, COORDINATES)
        found = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            own = marks[a:b]
            same = np.stack([(own == row).sum(axis=1) for row in own]) >= MIN_AGREEING * COORDINATES
            found.append(ids[a:b][star_links(same)])
        yield _links(ids[: bounds[-1]], np.concatenate(found))


def _links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["src", "dst"])


def _full_sets(batches):
    for batch in pieces(batches, "text"):
        shingles, bounds = ngram_sets(hash_words(batch.column("text")), SHINGLE_WORDS)
        right = _set_keys(shingles, bounds) == batch.column("class").to_numpy()
        sets = [shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("family"), batch.column("class"), pa.array(np.diff(bounds)), pa.array(sets, pa.binary())],
            ["family", "class", "size", "shingles"]).filter(pa.array(right))


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every two of some sets of distinct hashes."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = often > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    sizes = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        sizes += held @ held.T
    np.fill_diagonal(sizes, [len(s) for s in sets])
    return sizes


def _confirmed(batches, percent: int):
    for table, bounds in whole_groups(batches, "tile"):
        ids = table.column("class").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        found = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            both = intersections(sets[a:b])
            size = np.diag(both)
            found.append(ids[a:b][star_links(100 * both >= percent * (size[:, None] + size[None, :] - both))])
        yield _links(ids[: bounds[-1]], np.concatenate(found))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents that are linked by shingle sets of Jaccard similarity ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: doc_id, n_shingles (size of its set), component_id
    (smallest doc_id that its links reach, itself included) and kept (whether
    it is that one). Texts that are null, empty or without words have no
    shingles and link with nothing; so do rows without a doc_id. Repeated rows
    are copies of each other and are all returned.
    """
    kept = Scratch(docs.sparkSession, "near-duplicates").keep
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = kept(map_arrow(docs, _sketch, "doc_id long, n_shingles long, class long, bands array<long>, marks binary"),
                    "sketches")
    usable = sketches.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = kept(usable.groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"),
                                               F.first("marks").alias("marks")), "classes")

    # Bands often hold the very same rows; one bucket of each such kind is enough.
    banded = classes.select("class", F.explode("bands").alias("bucket"))
    buckets = (banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("class").cast("decimal(20,0)")).alias("rows"))
               .where("n > 1").groupBy("n", "rows").agg(F.min("bucket").alias("bucket")).select("bucket"))
    members = banded.join(buckets, "bucket").join(classes.select("class", "marks"), "class")
    tiles = in_tiles(members, "bucket", "class", F.ceil(F.count(F.lit(1)) / TILE_ROWS))
    near = kept(map_arrow(tiles.select("tile", "class", "marks"), _agreeing, "src long, dst long").distinct(), "near")

    nodes = near.select(F.col("src").alias("id")).union(near.select("dst")).distinct()
    families = connected_components(nodes, near).select(F.col("id").alias("class"), F.col("component").alias("family"))
    texts = families.join(classes.select("class", "doc_id"), "class").join(docs, "doc_id").select("family", "class", "text")
    sets = kept(map_arrow(texts, _full_sets, "family long, class long, size long, shingles binary")
                .dropDuplicates(["class"]), "sets")
    tiles = in_tiles(sets, "family", "class",
                     F.ceil(F.greatest(F.count(F.lit(1)) / TILE_ROWS, F.sum("size") / TILE_SHINGLES)))
    links = kept(map_arrow(tiles.select("tile", "class", "shingles"), lambda rows: _confirmed(rows, percent),
                           "src long, dst long").distinct(), "links")

    linked = connected_components(links.select(F.col("src").alias("id")).union(links.select("dst")).distinct(), links)
    groups = kept(classes.select("class", "doc_id").join(linked.withColumnRenamed("id", "class"), "class", "left")
                  .select("class", "doc_id", F.coalesce("component", "class").alias("group")), "groups")
    first = groups.groupBy("group").agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("size"))
    of_class = join_hot(groups.select("class", "group"), first, ["group"], "size", F.xxhash64("class")).select("class", "component_id")
    in_group = usable.select("doc_id", "n_shingles", "class").join(of_class, "class").drop("class")
    alone = sketches.where((F.col("n_shingles") == 0) | F.col("doc_id").isNull()).select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return in_group.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: five-word shingles, similarity 0.75."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
