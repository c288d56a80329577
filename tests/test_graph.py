"""Graph operators against brute-force Python on small graphs, and the marketplace graph against SQL."""

from collections import defaultdict, deque

from conftest import assert_same_rows, duck

from tessera.graph import algorithms
from tessera.graph.algorithms import NotConverged, connected_components, shortest_paths
from tessera.plans import marketplace_graph as mg


def bfs_to(edges, vertices, target):
    rev = defaultdict(set)
    for s, d in edges:
        rev[d].add(s)
    dist = {target: 0} if target in vertices else {}
    q = deque(dist)
    while q:
        v = q.popleft()
        for u in rev[v]:
            if u not in dist:
                dist[u] = dist[v] + 1
                q.append(u)
    return dist


def components(edges, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: min(g) for g in groups.values() for v in g}


# Isolated vertex, self-loop, parallel edges, a cycle, a one-way edge and a long chain.
VERTS = ["a", "b", "c", "d", "e", "iso", "loop"] + [f"n{i:02d}" for i in range(30)]
EDGES = ([("a", "b"), ("a", "b"), ("b", "c"), ("c", "a"), ("d", "c"), ("e", "d"), ("loop", "loop")]
         + [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(29)] + [("n29", "a")])


def _frames(spark):
    v = spark.createDataFrame([(x,) for x in VERTS], "id string")
    e = spark.createDataFrame(EDGES, "src string, dst string")
    return v, e


def test_shortest_paths_match_bfs(spark):
    v, e = _frames(spark)
    marks = spark.createDataFrame([("a",), ("n05",), ("iso",)], "id string")
    got = {(r.id, r.landmark): r.hops for r in shortest_paths(v, e, marks).collect()}
    want = {}
    for m in ["a", "n05", "iso"]:
        for x, d in bfs_to(EDGES, set(VERTS), m).items():
            want[(x, m)] = d
    assert got == want


def test_shortest_paths_round_limit(spark):
    v, e = _frames(spark)
    marks = spark.createDataFrame([("a",)], "id string")
    try:
        shortest_paths(v, e, marks, max_rounds=3)
    except NotConverged:
        return
    raise AssertionError("expected the round limit to stop the search")


def test_components_match_union_find(spark):
    v, e = _frames(spark)
    got = {r.id: r.component for r in connected_components(v, e).collect()}
    assert got == components(EDGES, VERTS)


def test_marketplace_edges_match_sql(spark, sf001):
    assert_same_rows(mg.buyer_seller_edges(spark, sf001), duck(sf001, mg.BUYER_SELLER_EDGES_SQL))
    assert_same_rows(mg.marketplace_in_degrees(spark, sf001), duck(sf001, mg.MARKETPLACE_IN_DEGREES_SQL))
    assert_same_rows(mg.marketplace_edge_counts(spark, sf001), duck(sf001, mg.MARKETPLACE_EDGE_COUNTS_SQL))


def test_marketplace_hops_and_components(spark, sf001):
    edges = [(s, d) for s, d, *_ in duck(sf001, mg.BUYER_SELLER_EDGES_SQL.replace("SELECT * FROM e", "SELECT src, dst FROM e"))]
    verts = {r[0] for r in duck(sf001, "SELECT DISTINCT 'b:' || customer_unique_id FROM buyers UNION "
                                       "SELECT DISTINCT 's:' || seller_id FROM sellers")}
    indeg = defaultdict(int)
    for _, d in edges:
        indeg[d] += 1
    marks = [min((-c, v) for v, c in indeg.items() if v.startswith(p))[1] for p in ("s:", "b:")]
    want = {(x, m): d for m in marks for x, d in bfs_to(edges, verts, m).items()}
    got = {(r.id, r.landmark): r.hops for r in mg.landmark_hops(spark, sf001).collect()}
    assert got == want
    for (x, m), d in got.items():
        if m.startswith("s:"):
            assert d % 2 == (0 if x.startswith("s:") else 1)
    comp = {r.id: r.component for r in mg.marketplace_components(spark, sf001).collect()}
    assert comp == components(edges, verts)


# Two hubs with 50 vertices each that have no other neighbour, a link between the hubs, and a pair on its own.
STARS = [("hub1", f"a{i:02d}") for i in range(50)] + [(f"z{i:02d}", "hub2") for i in range(50)] + [("hub2", "hub1"), ("p", "q")]
STAR_VERTS = sorted({v for edge in STARS for v in edge})


def test_components_leave_out_vertices_with_one_neighbour(spark, monkeypatch):
    seen = []
    with_smallest = algorithms._with_smallest
    monkeypatch.setattr(algorithms, "_with_smallest", lambda pairs: seen.append(pairs.count()) or with_smallest(pairs))
    v, e = spark.createDataFrame([(x,) for x in STAR_VERTS], "id string"), spark.createDataFrame(STARS, "src string, dst string")
    got = sorted(map(tuple, connected_components(v, e).collect()))
    assert got == sorted(components(STARS, STAR_VERTS).items())
    assert max(seen) <= 8  # both directions of the four edges that matter


def test_shortest_paths_leave_out_vertices_with_one_neighbour(spark, monkeypatch):
    layers = []
    checkpoint = type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df: layers.append(df.count()) or checkpoint(df))
    v, e = spark.createDataFrame([(x,) for x in STAR_VERTS], "id string"), spark.createDataFrame(STARS, "src string, dst string")
    marks = ["a07", "hub1", "q"]
    got = sorted(map(tuple, shortest_paths(v, e, spark.createDataFrame([(m,) for m in marks], "id string")).collect()))
    assert got == sorted((x, m, d) for m in marks for x, d in bfs_to(STARS, STAR_VERTS, m).items())
    assert max(layers) <= 3
