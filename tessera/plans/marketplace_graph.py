"""The buyer-seller graph of the marketplace: edges, in-degrees, edge counts, landmark hops, components.

Vertices are people who buy ('b:' || customer_unique_id) and sellers
('s:' || seller_id).  Every purchased item links its buyer and seller both
ways ('bought_from' and 'sold_to'), so parallel edges record repeat
purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.graph.algorithms import PropertyGraph, connected_components, count_edges, in_degrees, shortest_paths
from tessera.plans.marketplace_tables import distinct_orders
from tessera.session import stored
from tessera.sources.tables import read_table


def marketplace_graph(spark: SparkSession, root: str) -> PropertyGraph:
    """Vertices (id, kind, state) and edges (order_id, order_item_id, src, dst, relationship, src_state, dst_state).

    Edge states come from the buyer record of that order and the seller, as
    stored; a vertex's own state is the state of one of its records.
    """
    buyers = read_table(spark, root, "buyers").dropDuplicates()
    sellers = read_table(spark, root, "sellers").dropDuplicates()
    buyer_v = buyers.select(F.concat(F.lit("b:"), "customer_unique_id").alias("id"), F.lit("buyer").alias("kind"),
                            F.col("customer_state").alias("state"))
    seller_v = sellers.select(F.concat(F.lit("s:"), "seller_id").alias("id"), F.lit("seller").alias("kind"),
                              F.col("seller_state").alias("state"))
    items = read_table(spark, root, "order_items").select("order_id", "order_item_id", "seller_id").dropDuplicates(
        ["order_id", "order_item_id"])
    orders = distinct_orders(read_table(spark, root, "shop_orders").select("order_id", "customer_id"))
    bought = (items.join(orders, "order_id")
              .join(buyers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
              .join(sellers.select("seller_id", "seller_state"), "seller_id")
              .select("order_id", "order_item_id", F.concat(F.lit("b:"), "customer_unique_id").alias("b"),
                      F.concat(F.lit("s:"), "seller_id").alias("s"), "customer_state", "seller_state"))
    edges = bought.select("order_id", "order_item_id", F.inline(F.array(
        F.struct(F.col("b").alias("src"), F.col("s").alias("dst"), F.lit("bought_from").alias("relationship"),
                 F.col("customer_state").alias("src_state"), F.col("seller_state").alias("dst_state")),
        F.struct(F.col("s").alias("src"), F.col("b").alias("dst"), F.lit("sold_to").alias("relationship"),
                 F.col("seller_state").alias("src_state"), F.col("customer_state").alias("dst_state")))))
    # A person with several buyer records appears once per record; keep one vertex per id.
    vertices = buyer_v.unionByName(seller_v).dropDuplicates(["id"])
    return PropertyGraph(vertices, edges)


def buyer_seller_edges(spark: SparkSession, root: str) -> DataFrame:
    """Every edge with its end points' states."""
    return marketplace_graph(spark, root).edges


_EDGES_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items), o AS (SELECT DISTINCT * FROM shop_orders),
b AS (SELECT DISTINCT * FROM buyers), s AS (SELECT DISTINCT * FROM sellers),
x AS (SELECT i.order_id, i.order_item_id, 'b:' || b.customer_unique_id AS bv, b.customer_state AS bs,
             's:' || s.seller_id AS sv, s.seller_state AS ss
      FROM i JOIN o USING (order_id) JOIN b ON b.customer_id = o.customer_id JOIN s ON s.seller_id = i.seller_id),
e AS (SELECT order_id, order_item_id, bv AS src, sv AS dst, 'bought_from' AS relationship, bs AS src_state,
             ss AS dst_state FROM x
      UNION ALL
      SELECT order_id, order_item_id, sv, bv, 'sold_to', ss, bs FROM x)
"""

BUYER_SELLER_EDGES_SQL = _EDGES_SQL + "SELECT * FROM e"


def marketplace_in_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Incoming edges per vertex of the buyer-seller graph; vertices without any are left out."""
    return in_degrees(marketplace_graph(spark, root).edges)


MARKETPLACE_IN_DEGREES_SQL = _EDGES_SQL + "SELECT dst AS id, count(*)::BIGINT AS in_degree FROM e GROUP BY dst"


def marketplace_edge_counts(spark: SparkSession, root: str) -> DataFrame:
    """Edges and distinct vertex pairs per relationship type."""
    return count_edges(marketplace_graph(spark, root).edges, "relationship")


MARKETPLACE_EDGE_COUNTS_SQL = _EDGES_SQL + """
SELECT relationship, count(*)::BIGINT AS edges, count(DISTINCT (src, dst))::BIGINT AS pairs FROM e GROUP BY relationship
"""


def landmarks(degrees: DataFrame) -> DataFrame:
    """The seller and the buyer vertex with the highest in-degree, ties to the smaller id."""
    kind = F.substring("id", 1, 2)
    best = F.min(F.struct(F.negative("in_degree").alias("d"), F.col("id"))).alias("_m")
    return degrees.groupBy(kind.alias("kind")).agg(best).select(F.col("_m.id").alias("id"))


def landmark_hops(spark: SparkSession, root: str, max_rounds: int = 100) -> DataFrame:
    """Fewest directed hops from every vertex to the top seller and top buyer vertex."""
    g = marketplace_graph(spark, root)
    # The edge list is built once (four joins) and feeds both the in-degrees that
    # pick the landmarks and the search itself; parallel edges are kept for the degrees.
    pairs = stored(g.edges.select("src", "dst"), "pairs")
    marks = landmarks(in_degrees(pairs))
    hops = shortest_paths(g.vertices, pairs, marks, max_rounds)
    return hops.select("id", "landmark", F.col("hops").cast("int"))


def marketplace_components(spark: SparkSession, root: str, max_rounds: int = 60) -> DataFrame:
    """Connected components of the buyer-seller graph, labelled by their smallest vertex id."""
    g = marketplace_graph(spark, root)
    return connected_components(g.vertices, g.edges, max_rounds)
