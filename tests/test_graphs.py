"""Graph operators against published values and brute force on small graphs."""

from __future__ import annotations

import heapq
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from voltaic.operators import blocks
from voltaic.operators import graph as g

FOLLOWERS = [(2, 1), (4, 1), (1, 2), (6, 3), (7, 3), (7, 6), (6, 7), (3, 7)]
AWKWARD = [(1, 2), (1, 2), (1, 3), (3, 1), (3, 3), (3, 4), (5, 4)]


def graph(spark, edges, extra=()):
    e = spark.createDataFrame(edges, "src long, dst long")
    v = spark.createDataFrame([(x,) for x in extra], "id long")
    return g.vertex_ids(v, e), e


def ranks(df):
    return {r.id: round(r.rank, 6) for r in df.collect()}


def test_pagerank_matches_published_values(spark):
    ids, e = graph(spark, FOLLOWERS)
    assert ranks(g.pagerank_tolerance(ids, e)) == {1: 1.459623, 2: 1.390756, 3: 0.999852, 4: 0.150076,
                                                   6: 0.701716, 7: 1.297977}
    assert ranks(g.pagerank_static(ids, e)) == {1: 1.369004, 2: 1.480996, 3: 1.0, 4: 0.15,
                                                6: 0.701812, 7: 1.298188}
    ids, e = graph(spark, AWKWARD)
    assert ranks(g.pagerank_tolerance(ids, e)) == {1: 0.882848, 2: 1.061905, 3: 1.132838, 4: 1.360484,
                                                   5: 0.561925}
    assert ranks(g.pagerank_static(ids, e)) == {1: 0.882929, 2: 1.062239, 3: 1.13336, 4: 1.360097,
                                                5: 0.561375}


def _random_edges(seed, n=40, m=90):
    rnd = random.Random(seed)
    return [(rnd.randrange(n), rnd.randrange(n), rnd.choice([None, 1, 2, 5, 9])) for _ in range(m)]


def _components(n_ids, edges):
    parent = {v: v for v in n_ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: min(u for u in n_ids if find(u) == find(v)) for v in n_ids}


def test_components_triangles_and_paths_match_brute_force(spark):
    for seed in (1, 2):
        raw = _random_edges(seed)
        pairs = [(a, b) for a, b, _ in raw]
        extra = [100, 101]
        ids, e = graph(spark, pairs, extra)
        nodes = sorted({x for p in pairs for x in p} | set(extra))
        got = {r.id: r.component for r in g.connected_components(ids, e).collect()}
        assert got == _components(nodes, pairs)

        adj = {v: set() for v in nodes}
        for a, b in pairs:
            if a != b:
                adj[a].add(b)
                adj[b].add(a)
        want = {v: sum(1 for x, y in combinations(sorted(adj[v]), 2) if y in adj[x]) for v in nodes}
        assert {r.id: r.triangles for r in g.triangle_counts(ids, e).collect()} == want

        we = spark.createDataFrame(raw, "src long, dst long, weight int")
        dist = {v: float("inf") for v in nodes}
        dist[0] = 0.0
        heap = [(0.0, 0)]
        out = {}
        for a, b, w in raw:
            if w is not None and a != b:
                out.setdefault(a, []).append((b, w))
        while heap:
            d, u = heapq.heappop(heap)
            if d > dist[u]:
                continue
            for v, w in out.get(u, []):
                if d + w < dist[v]:
                    dist[v] = d + w
                    heapq.heappush(heap, (d + w, v))
        got = {r.id: r.distance for r in g.shortest_paths(ids, we, source=0).collect()}
        assert got == dist


def test_long_chain_components_converge(spark):
    from pyspark.sql import functions as F
    chain = spark.range(0, 300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    ids = g.vertex_ids(spark.createDataFrame([], "id long"), chain)
    labels = g.connected_components(ids, chain)
    assert [r.component for r in labels.select("component").distinct().collect()] == [0]


def test_degrees_and_max_degree_tie_to_lowest_id(spark):
    e = spark.createDataFrame([(2, 1, 7), (2, 4, 2), (3, 2, 4), (3, 6, 3), (4, 1, 1), (5, 2, 2),
                               (5, 3, 8), (5, 6, 3)], "src long, dst long, weight int")
    best = {r.kind: (r.id, r.degree) for r in g.max_degrees(g.degrees(e)).collect()}
    assert best == {"in": (1, 2), "out": (5, 3), "total": (2, 4)}


def test_lognormal_generator_is_seeded_and_bounded(spark):
    a = g.lognormal_edges(spark, 50, seed=3)
    b = g.lognormal_edges(spark, 50, seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    stats = a.groupBy("src").count().agg({"count": "max"}).first()[0]
    assert stats <= 49
    assert a.where("dst < 0 or dst >= 50").count() == 0


def test_hub_heavy_graph_matches_brute_force(spark):
    rnd = random.Random(5)
    pairs = [(h, v) for h in (1, 2) for v in range(3, 120)]
    pairs += [(rnd.randrange(3, 120), rnd.randrange(3, 120)) for _ in range(60)]
    pairs += [(1, 2), (2, 1)]
    ids, e = graph(spark, pairs)
    nodes = sorted({x for p in pairs for x in p})
    adj = {v: set() for v in nodes}
    for a, b in pairs:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    want = {v: sum(1 for x, y in combinations(sorted(adj[v]), 2) if y in adj[x]) for v in nodes}
    assert {r.id: r.triangles for r in g.triangle_counts(ids, e).collect()} == want
    deg = {r.id: r.degree for r in g.degrees(e).collect()}
    assert deg[1] == sum(1 for a, b in pairs if a == 1) + sum(1 for a, b in pairs if b == 1)
    assert {r.component for r in g.connected_components(ids, e).collect()} == {1}


def test_a_hub_is_split_without_changing_results(spark, monkeypatch):
    rng = random.Random(8)
    pairs = [(0, i) for i in range(1, 400)] + [(i, 0) for i in range(1, 300)] + [(rng.randrange(900), rng.randrange(900)) for _ in range(500)]
    edges = spark.createDataFrame([(a, b, rng.randrange(1, 9)) for a, b in pairs], "src long, dst long, weight int")
    ids = spark.range(900)

    def results():
        return [sorted((r[0], round(r[1], 9)) for r in df.collect()) for df in (
            g.pagerank_static(ids, edges), g.pagerank_tolerance(ids, edges, 0.01), g.connected_components(ids, edges))] + [
            sorted(map(tuple, g.follow_suggestions(ids, edges).collect()))]

    whole = results()
    monkeypatch.setattr(g, "FEW", 20)
    hubs, total = g.crowded(edges.select("src"), edges.count())
    assert total == len(pairs) and hubs.where("src = 0").first()["parts"] >= 20
    program = g.vertex_program(ids, edges.select("src", "dst", F.col("weight").cast("double").alias("w")))
    largest = program.edges.groupBy("src", "part").count().agg(F.max("count")).first()[0]
    assert largest < 60
    assert results() == whole


def test_ranks_travel_in_blocks_and_equal_a_plain_loop(spark, monkeypatch):
    rng = random.Random(4)
    pairs = [(0, i) for i in range(1, 250)] + [(i, 0) for i in range(1, 250)] + [(rng.randrange(250), rng.randrange(300)) for _ in range(600)]
    edges, ids = spark.createDataFrame(pairs, "src long, dst long"), spark.range(310)
    out = Counter(a for a, _ in pairs)
    rank, delta = [0.15] * 310, [0.15] * 310
    while any(d > 1e-3 for d in delta):
        received = [0.0] * 310
        for a, b in pairs:
            received[b] += delta[a] / out[a] if delta[a] > 1e-3 else 0
        delta = [0.85 * x for x in received]
        rank = [r + d for r, d in zip(rank, delta)]
    want = [r * 310 / sum(rank) for r in rank]

    monkeypatch.setattr(blocks, "BLOCK_VERTICES", 60)
    monkeypatch.setattr(blocks, "ROW_EDGES", 50)
    got = {r.id: r.rank for r in g.pagerank_tolerance(ids, edges, 1e-3).collect()}
    assert len(got) == 310 and all(abs(got[i] - want[i]) < 1e-9 for i in range(310))

    laid = blocks.block_graph(ids, g._rank_weights(edges))
    state = blocks.pass_on(blocks.start(laid, 1.0, 1.0), laid, lambda ranks, received: (ranks + received, received))
    assert state.count() == 6 and 6 < laid.edges.count() < 40
    assert g.pagerank_tolerance(ids.limit(0), edges.limit(0)).count() == 0
    assert set(ranks(g.pagerank_tolerance(ids, edges.limit(0))).values()) == {1.0}


def test_blocks_weigh_edges_by_their_share_of_those_that_leave(spark):
    edges = spark.createDataFrame([(1, 2), (1, 2), (1, 2), (1, 3), (3, 3)], "src long, dst long")
    laid = blocks.block_graph(spark.range(1, 5), edges)
    state = blocks.pass_on(blocks.start(laid, 0.0, 1.0), laid, lambda ranks, received: (received, received))
    assert {r.id: r.rank for r in blocks.ranks_by_id(state, laid).collect()} == {1: 0.0, 2: 0.75, 3: 1.25, 4: 0.0}


def test_shortest_paths_equal_a_plain_search(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(200), rng.randrange(200), rng.choice([None, 0, 1, 1, 2, 5, 30])) for _ in range(600)]
    near, todo, out = {}, [(0, 7)], {}
    for a, b, w in rows:
        out.setdefault(a, []).append((b, w))
    while todo:
        d, v = heapq.heappop(todo)
        if v not in near:
            near[v] = d
            for b, w in out.get(v, []):
                if w is not None:
                    heapq.heappush(todo, (d + w, b))
    edges = spark.createDataFrame(rows, "src long, dst long, weight int")
    got = {r.id: r.distance for r in g.shortest_paths(spark.range(200), edges, 7, edges_per_slot=10).collect()}
    assert got == {v: near.get(v, float("inf")) for v in range(200)}
    assert all(r.distance == float("inf") for r in g.shortest_paths(spark.range(5), edges.limit(0), 7).collect())


def test_a_long_chain_is_one_component(spark):
    order = list(range(3000))
    random.Random(2).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    assert {r.component for r in g.connected_components(spark.range(3000), edges).collect()} == {0}
