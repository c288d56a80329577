"""Graph operators on a pair of DataFrames: vertices ``(id, ...)`` and edges ``(src, dst, ...)``.

Iterative algorithms run one round per loop iteration as ordinary joins and
aggregates, cut their lineage every round (``DataFrame.checkpoint()`` or a
Parquet table, both in the session's shared checkpoint folder, so a lost
executor never loses a round), and stop with an error when the round limit
is hit before convergence instead of returning a partial answer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import join_hot
from tessera.session import checkpoint_root, scratch_path, stored


class NotConverged(RuntimeError):
    """Raised when an iterative graph algorithm reaches its round limit."""


@dataclass
class PropertyGraph:
    """A directed graph with attributes: vertices need ``id``, edges ``src`` and ``dst``."""

    vertices: DataFrame
    edges: DataFrame

    def triplets(self) -> DataFrame:
        """Edges with the attributes of both end points (``src_*`` and ``dst_*`` columns)."""
        v = self.vertices
        src = v.select(*[F.col(c).alias(f"src_{c}") for c in v.columns])
        dst = v.select(*[F.col(c).alias(f"dst_{c}") for c in v.columns])
        return (self.edges.join(src, self.edges["src"] == src["src_id"])
                .join(dst, F.col("dst") == dst["dst_id"]).drop("src_id", "dst_id"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """Incoming edges per vertex; vertices without any are omitted (parallel edges count)."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def count_edges(edges: DataFrame, by: str = "relationship") -> DataFrame:
    """Edges per type, and the distinct (src, dst) pairs they link."""
    pairs = edges.select(by, "src", "dst").dropDuplicates().groupBy(by).agg(F.count(F.lit(1)).alias("pairs"))
    total = edges.groupBy(by).agg(F.count(F.lit(1)).alias("edges"))
    return total.join(pairs, by)


def leaves(links: DataFrame) -> DataFrame:
    """Vertices with a single neighbour, whatever the direction: ``(leaf, hub, leads)``.

    ``links`` holds pairs ``(src, dst)`` of different vertices. ``leads`` tells whether an edge goes from the leaf to its
    neighbour. No path between two other vertices passes a leaf, so graph
    searches can leave leaves out and add them at the end.
    """
    ends = links.select(F.col("src").alias("leaf"), F.col("dst").alias("hub"), F.lit(True).alias("leads")).union(
        links.select("dst", "src", F.lit(False)))
    return (ends.groupBy("leaf").agg(F.min("hub").alias("hub"), F.max("hub").alias("_last"), F.max("leads").alias("leads"))
            .where(F.col("hub") == F.col("_last")).drop("_last"))


def _from_hubs(hanging: DataFrame, found: DataFrame) -> DataFrame:
    """Give every leaf the columns of its hub in ``found`` (one row per ``hub``); leaves of other hubs drop out."""
    sizes = hanging.groupBy("hub").agg(F.count(F.lit(1)).alias("_leaves"))
    return join_hot(hanging, stored(found.join(sizes, "hub"), "hubs"), ["hub"], "_leaves", F.xxhash64("leaf"))


def shortest_paths(vertices: DataFrame, edges: DataFrame, landmarks: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Fewest hops from every vertex to each landmark along edge direction: ``(id, landmark, hops)``.

    Breadth-first search from all landmarks at once over reversed edges: a
    round joins the current frontier to the edges on ``dst``, keeps the
    sources not yet reached for that landmark (anti-join), and adds them at
    the next hop count.  Unreachable pairs get no row; each landmark reaches
    itself at 0 hops.  Vertices with a single neighbour take no part in the
    rounds: they are one hop further than that neighbour.
    """
    checkpoint_root(vertices.sparkSession)
    links = stored(edges.where(F.col("src") != F.col("dst")).select("src", "dst").dropDuplicates(), "links")
    frontier = landmarks.select(F.col("id"), F.col("id").alias("landmark")).join(
        vertices.select("id"), "id").withColumn("hops", F.lit(0)).checkpoint()
    hanging = stored(leaves(links).join(F.broadcast(frontier.select(F.col("id").alias("leaf"))), "leaf", "left_anti"), "leaves")
    cut = hanging.select(F.col("leaf").alias("src"), F.col("hub").alias("dst")).union(hanging.select("hub", "leaf"))
    links = stored(links.join(cut, ["src", "dst"], "left_anti"), "inner-links")
    # Each round's frontier is checkpointed once; the reached set is their union,
    # so no round rewrites the rows found by earlier rounds.
    layers = [frontier]
    for hop in range(1, max_rounds + 1):
        reached = layers[0]
        for layer in layers[1:]:
            reached = reached.unionByName(layer)
        step = (frontier.select(F.col("id").alias("dst"), "landmark").join(links, "dst")
                .select(F.col("src").alias("id"), "landmark").dropDuplicates()
                .join(reached.select("id", "landmark"), ["id", "landmark"], "left_anti")
                .withColumn("hops", F.lit(hop))).checkpoint()
        if step.isEmpty():
            routes = reached.groupBy(F.col("id").alias("hub")).agg(F.collect_list(F.struct("landmark", F.col("hops") + 1)).alias("routes"))
            further = _from_hubs(hanging.where("leads"), routes).select("leaf", F.inline("routes"))
            return reached.union(further)
        layers.append(step)
        frontier = step
    raise NotConverged(f"shortest paths still growing after {max_rounds} rounds")


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Components ignoring direction, labelled by their smallest vertex id: ``(id, component)``.

    Alternates two star operations on the edge list. The *large star* of a
    vertex ties its larger neighbours to the smallest vertex around it; the
    *small star* does so with its smaller neighbours and itself. Every round
    keeps the components and flattens them, until each vertex hangs directly
    on the smallest one of its component. Rounds grow with the logarithm of
    the longest path, and the list never holds more edges than at the start.

    Of the vertices whose only neighbour is the same one, just the smallest takes part in the rounds; the
    others get their neighbour's label at the end.

    Only the smallest neighbour per vertex is looked up. It is found by an
    aggregate that sums up hubs in every task, and a hub's edges are dealt
    to as many tasks as they need for the lookup. Each round is a Parquet table below
    the checkpoint folder, so a lost executor costs no earlier round. An edge
    with a missing end links nothing.
    """
    spark = vertices.sparkSession
    base = scratch_path(spark, "components")

    def materialize(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.write.parquet(f"{base}/{name}")
        written = spark.read.parquet(f"{base}/{name}")
        mark = written.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(20,0)"))).first()
        return written, tuple(mark)

    def ordered(pairs: DataFrame, a: str, b: str) -> DataFrame:
        return pairs.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))

    every = stored(ordered(edges.where(F.col("src") != F.col("dst")), "src", "dst").distinct(), "links")
    hanging = stored(leaves(every.select(F.col("low").alias("src"), F.col("high").alias("dst"))).drop("leads"), "leaves")
    first = stored(hanging.groupBy("hub").agg(F.min("leaf").alias("first")), "first-leaves")
    links, mark = materialize(every.join(ordered(hanging, "leaf", "hub"), ["low", "high"], "left_anti")
                              .union(ordered(first, "first", "hub").distinct()), "links-0")
    for round_no in range(1, max_rounds + 1):
        both = links.select(F.col("low").alias("at"), F.col("high").alias("to")).union(links.select("high", "low"))
        large = stored(_with_smallest(both).where(F.col("to") > F.col("at"))
                       .select(F.col("to").alias("at"), F.col("smallest").alias("to")).distinct(), "large-stars")
        small = _with_smallest(large)
        stars = (small.select(F.col("smallest").alias("low"), F.col("to").alias("high"))
                 .union(small.select("smallest", "at")).where(F.col("low") != F.col("high")).distinct())
        links, now = materialize(stars, f"links-{round_no}")
        if now == mark:
            labels = links.select(F.col("high").alias("id"), F.col("low").alias("component"))
            hubs = first.join(labels, first["hub"] == labels["id"], "left").select("hub", "first", F.coalesce("component", "hub").alias("component"))
            others = _from_hubs(hanging, hubs).where(F.col("leaf") != F.col("first")).select("leaf", "component")
            return (vertices.select("id").distinct().join(labels.union(others), "id", "left")
                    .select("id", F.coalesce("component", "id").alias("component")))
        mark = now
    raise NotConverged(f"components still changing after {max_rounds} rounds")


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """Add to each pair ``(at, to)`` the smallest vertex among ``at`` and all its ``to``."""
    smallest = pairs.groupBy("at").agg(F.least("at", F.min("to")).alias("smallest"), F.count(F.lit(1)).alias("_pairs"))
    return join_hot(pairs, smallest, ["at"], "_pairs", F.xxhash64("to")).drop("_pairs")
