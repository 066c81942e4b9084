"""Property-graph operators on DataFrames: ``vertices(id, ...)`` and ``edges(src, dst, ...)``.

Iterative algorithms loop from the driver in blocks of rounds.  Within a
block, each round reads the previous state exactly once, so the plan grows
linearly; at the end of a block the state is written with a reliable
``checkpoint()`` to the session's checkpoint folder and one convergence
number is collected.  Once these algorithms converge, further rounds change
nothing, so checking per block gives exactly the per-round answer.  A lost
executor costs at most the current block.  A hub's incoming messages are
added up before they are shuffled, and its outgoing edges are split over many
tasks; nothing collects a vertex's neighbourhood into one row.  PageRank to a
tolerance takes many rounds and passes its values on in blocks of vertices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import bucketed, materialise, run_folder, stored
from ..sources.files import read_delimited
from .blocks import block_graph, pass_on, ranks_by_id, start

RESET = 0.15
DAMPING = 1.0 - RESET


ROUNDS_PER_BLOCK = 8


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage."""
    return materialise(df)


def iterate(state: DataFrame, step, done, max_rounds: int, block: int = ROUNDS_PER_BLOCK,
            what: str = "iteration") -> DataFrame:
    """Apply ``step`` until ``done(state)``, checking once per block of rounds.

    ``step`` must leave a converged state unchanged, which makes the block
    size invisible in the result.
    """
    rounds = 0
    while rounds < max_rounds:
        for _ in range(min(block, max_rounds - rounds)):
            state = step(state)
            rounds += 1
        state = cut_lineage(state)
        if done(state):
            return state
    raise RuntimeError(f"{what} did not converge within {max_rounds} rounds")


# ---------------------------------------------------------------- hubs

#: A key is split once it has more than a thousandth of all rows, so at most a thousand keys are.
SHARES = 1000
#: Keys with fewer rows than this are never split.
FEW = 1000


def crowded(keys: DataFrame, most: int) -> tuple[DataFrame, int]:
    """The keys to split, at most ``SHARES`` of them, with their number of ``parts``; and the number of rows.

    ``keys`` has one column and at most ``most`` rows.
    """
    key, rows = keys.columns[0], max(FEW, -(-most // SHARES))
    hub = F.when(F.col("n") > rows, F.struct(key, F.ceil(F.col("n") / rows).alias("parts")))
    # As their number is bounded, they pass through the driver, and each later join has them at hand.
    found = keys.groupBy(key).agg(F.count(F.lit(1)).alias("n")).agg(F.sum("n"), F.collect_list(hub)).first()
    hubs = pa.table([pa.array([row[i] for row in found[1]], pa.int64()) for i in (0, 1)], [key, "parts"])
    return keys.sparkSession.createDataFrame(hubs), found[0] or 0


def part_of(other: str) -> Column:
    """The part of its key, 0 where it has one only, that a row with this ``other`` column belongs to."""
    return F.pmod(F.xxhash64(other), F.coalesce("parts", F.lit(1)))


def join_in_parts(rows: DataFrame, values: DataFrame, key: str, other: str, hubs: DataFrame) -> DataFrame:
    """Inner join on ``key`` in which the ``rows`` of each of the ``hubs`` are spread over many tasks by ``other``.

    ``hubs`` comes from ``crowded``; their ``values`` go to every part.
    """
    hubs = F.broadcast(hubs)
    mirrored = values.join(hubs, on=key, how="left") \
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1))).drop("parts")
    return rows.join(hubs, on=key, how="left").withColumn("part", part_of(other)).drop("parts") \
        .join(mirrored, on=[key, "part"]).drop("part")


# ---------------------------------------------------------------- building


def vertex_ids(vertices: DataFrame, edges: DataFrame, id_col: str = "id") -> DataFrame:
    """Every vertex id plus every edge end point, once each."""
    return vertices.select(F.col(id_col).alias("id")) \
        .union(edges.select(F.col("src").alias("id"))) \
        .union(edges.select(F.col("dst").alias("id"))).distinct()


def with_defaults(vertices: DataFrame, edges: DataFrame, defaults: dict[str, Column],
                  id_col: str = "id") -> DataFrame:
    """All vertices; end points missing from ``vertices`` get ``defaults`` and ``is_default``."""
    ids = vertex_ids(vertices, edges, id_col)
    known = vertices.withColumnRenamed(id_col, "id").withColumn("__known", F.lit(True))
    joined = ids.join(known, on="id", how="left")
    cols = [F.when(F.col("__known"), F.col(c)).otherwise(v).alias(c) for c, v in defaults.items()]
    return joined.select("id", *cols, F.col("__known").isNull().alias("is_default"))


def load_edge_list(spark, path: str, canonical: bool = False) -> DataFrame:
    """Read whitespace-separated ``src dst`` pairs; ``#`` lines are comments; weight 1.

    Duplicates are kept.  ``canonical`` puts the lower id first, as
    undirected algorithms expect.
    """
    lines = spark.read.text(path).where(~F.col("value").startswith("#") & (F.trim("value") != ""))
    parts = F.split(F.trim(F.col("value")), r"\s+")
    e = lines.select(F.get(parts, 0).try_cast("long").alias("src"), F.get(parts, 1).try_cast("long").alias("dst"))
    if canonical:
        e = e.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    return e.withColumn("weight", F.lit(1))


#: Stands for null in vertex files; encoded text never holds a bare percent sign.
NULL_FIELD = "%"


def save_vertex_attributes(vertices: DataFrame, path: str) -> None:
    """Write ``id``, any text columns and ``attrs`` as comma-separated lines, which ``load_vertex_attributes`` reads."""
    field = lambda text: F.coalesce(F.url_encode(text), F.lit(NULL_FIELD))
    named = [field(F.col(c)) for c in vertices.columns if c not in ("id", "attrs")]
    line = F.concat(F.array(F.col("id").cast("string"), *named), F.transform("attrs", field))
    vertices.select(F.array_join(line, ",").alias("value")).write.text(path)


def load_vertex_attributes(spark, path: str, sep: str = ",", columns: Sequence[str] = (), encoded: bool = False) -> DataFrame:
    """Read ``id<sep>attr<sep>attr...`` lines into ``id``, the named text ``columns`` and an array ``attrs`` of the rest.

    ``encoded`` restores text that ``save_vertex_attributes`` wrote.
    """
    loaded = read_delimited(spark, path, ["id", *columns], ["long", *["string"] * len(columns)], sep, rest="attrs") \
        .where("id is not null or size(attrs) > 0")
    if not encoded:
        return loaded
    text = lambda field: F.when(field != NULL_FIELD, F.url_decode(F.when(field != NULL_FIELD, field)))
    return loaded.select("id", *[text(F.col(c)).alias(c) for c in columns], F.transform("attrs", text).alias("attrs"))


def save_edge_list(edges: DataFrame, path: str) -> None:
    """Write each edge as a text line ``src dst``, the form that ``load_edge_list`` reads."""
    edges.select(F.concat_ws(" ", "src", "dst").alias("value")).write.text(path)


def join_vertices(vertices: DataFrame, table: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Attach ``table`` (keyed by ``id``) to every vertex; vertices it lacks get ``defaults``."""
    joined = vertices.join(table, on="id", how="left")
    return joined.withColumns({c: F.coalesce(F.col(c), v) for c, v in defaults.items()})


def triplets(vertices: DataFrame, edges: DataFrame, attr: str, missing: Column) -> DataFrame:
    """Each edge with ``src_<attr>`` and ``dst_<attr>``; unknown end points get ``missing``."""
    v = vertices.select(F.col("id"), F.col(attr))
    s = v.select(F.col("id").alias("src"), F.col(attr).alias("src_" + attr))
    d = v.select(F.col("id").alias("dst"), F.col(attr).alias("dst_" + attr))
    out = edges.join(s, on="src", how="left").join(d, on="dst", how="left")
    return out.withColumn("src_" + attr, F.coalesce(F.col("src_" + attr), missing)) \
              .withColumn("dst_" + attr, F.coalesce(F.col("dst_" + attr), missing))


def subgraph(vertices: DataFrame, edges: DataFrame, keep: Column) -> tuple[DataFrame, DataFrame]:
    """Vertices matching ``keep`` and the edges whose two ends both match."""
    kept = vertices.where(keep)
    ids = kept.select("id")
    e = edges.join(ids.withColumnRenamed("id", "src"), on="src", how="left_semi") \
             .join(ids.withColumnRenamed("id", "dst"), on="dst", how="left_semi")
    return kept, e


# ---------------------------------------------------------------- degrees and messages


def degrees(edges: DataFrame) -> DataFrame:
    """In-, out- and total degree of every vertex with an edge, in one aggregate.

    Parallel edges count separately; a self-loop adds one to each direction.
    """
    ends = edges.select(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")) \
        .union(edges.select(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")))
    return ends.groupBy("id").agg(F.sum("i").cast("long").alias("in_degree"),
                                  F.sum("o").cast("long").alias("out_degree")) \
               .withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def max_degrees(deg: DataFrame) -> DataFrame:
    """Rows ``(kind, id, degree)`` for the largest in, out and total degree; ties to the lowest id.

    One aggregate: the minimum of (-degree, id) picks the winner without a sort.
    """
    kinds = [("in", "in_degree"), ("out", "out_degree"), ("total", "degree")]
    best = deg.agg(*[F.min(F.struct((-F.col(c)).alias("neg"), F.col("id"))).alias(k) for k, c in kinds])
    rows = [F.struct(F.lit(k).alias("kind"), F.col(f"{k}.id").alias("id"),
                     (-F.col(f"{k}.neg")).alias("degree")) for k, _ in kinds]
    return best.select(F.inline(F.array(*rows)))


def aggregate_messages(vertices: DataFrame, edges: DataFrame, attr: str, when, message: str,
                       to: str = "dst") -> DataFrame:
    """Send ``message`` (a column of the source or target attributes) along edges
    that satisfy ``when`` and reduce per receiving vertex to a count and a mean.

    ``when`` receives (source attr, target attr) columns.  Vertices that receive
    nothing have no row.
    """
    v = vertices.select("id", attr).where(F.col(attr).isNotNull())
    s = v.select(F.col("id").alias("src"), F.col(attr).alias("__s"))
    d = v.select(F.col("id").alias("dst"), F.col(attr).alias("__d"))
    t = edges.select("src", "dst").join(s, on="src").join(d, on="dst")
    t = t.where(when(F.col("__s"), F.col("__d")))
    msg = F.col("__s") if message == "src" else F.col("__d")
    return t.groupBy(F.col(to).alias("id")).agg(F.count(F.lit(1)).alias("n"),
                                                F.avg(msg).alias("mean"))


def follow_suggestions(people: DataFrame, edges: DataFrame, k: int = 5) -> DataFrame:
    """For each of ``people``, the ``k`` others followed by most of those that they follow.

    Whom a person follows already is left out; ties go to the lower id.  The
    result has ``id``, ``rank`` from 1, ``suggested`` and ``common``, the
    number of followed accounts that follow the suggested one.
    """
    follows = cut_lineage(edges.select("src", "dst").where("src != dst").distinct())
    known = people.select("id").distinct()
    mine = follows.join(known.withColumnRenamed("id", "src"), on="src", how="left_semi") \
                  .select(F.col("src").alias("id"), F.col("dst").alias("via"))
    theirs = follows.join(known.withColumnRenamed("id", "dst"), on="dst", how="left_semi") \
                    .select(F.col("src").alias("via"), F.col("dst").alias("suggested"))
    hubs, _ = crowded(mine.select("via"), follows.count())
    common = join_in_parts(mine, theirs, "via", "id", hubs).where("id != suggested") \
                 .groupBy("id", "suggested").agg(F.count(F.lit(1)).alias("common"))
    fresh = common.join(follows.toDF("id", "suggested"), on=["id", "suggested"], how="left_anti")
    best = Window.partitionBy("id").orderBy(F.col("common").desc(), "suggested")
    return fresh.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def follows_between_groups(members: DataFrame, edges: DataFrame, group: str) -> DataFrame:
    """Follows between every two groups of ``members`` (``id`` and ``group``, null being one of its own).

    The result has ``src_<group>``, ``dst_<group>``, ``n_follows``, and the
    member of the followed group that most members of the other one follow:
    ``top_id`` (ties to the lower id) with its ``top_follows``.  Parallel edges
    count once, self-loops and follows of strangers not at all.
    """
    follows = edges.select("src", "dst").where("src != dst").distinct()
    known = members.select("id", group)
    # Counted per followed member first, so that a busy one is looked up once for each group.
    counted = follows.join(known.toDF("src", f"src_{group}"), on="src").groupBy(f"src_{group}", "dst").agg(F.count(F.lit(1)).alias("n"))
    return counted.join(known.toDF("dst", f"dst_{group}"), on="dst").groupBy(f"src_{group}", f"dst_{group}").agg(
        F.sum("n").alias("n_follows"), F.min(F.struct((-F.col("n")).alias("n"), "dst")).alias("top")) \
        .select(f"src_{group}", f"dst_{group}", "n_follows", F.col("top.dst").alias("top_id"), (-F.col("top.n")).alias("top_follows"))


# ---------------------------------------------------------------- PageRank


@dataclass
class VertexProgram:
    """Out-edges laid out for supersteps, and the few vertices whose edges are spread over several keys.

    ``edges`` has ``src``, ``part``, ``dst`` and ``w``, and for every vertex one
    row without ``dst`` that stands for the vertex itself.  ``hubs`` has ``src``
    and its number of ``parts``.
    """

    edges: DataFrame
    hubs: DataFrame


def vertex_program(ids: DataFrame, w: DataFrame) -> VertexProgram:
    """Lay out weighted edges (``src``, ``dst``, ``w``) for ``send_messages``.

    Joining the vertex state to these edges once yields, from one relation,
    both the vertex's own row and its outgoing messages.  Each round therefore
    reads its state once and the plan grows linearly rather than doubling.  The
    edges are stored in buckets by ``src`` and ``part``, so no round shuffles
    them again.
    """
    w = cut_lineage(w)
    hubs, _ = crowded(w.select("src"), w.count())
    itself = ids.select(F.col("id").alias("src"), F.lit(0).cast("long").alias("part"), F.lit(None).cast("long").alias("dst"),
                        F.lit(None).cast("double").alias("w"))
    dealt = w.join(F.broadcast(hubs), on="src", how="left").select("src", part_of("dst").alias("part"), "dst", "w")
    return VertexProgram(bucketed(dealt.union(itself), ["src", "part"], "edges"), hubs)


def _rank_weights(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) with w = parallel edges / out-degree of src."""
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("__k"))
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("__out"))
    return pairs.join(out, on="src").select("src", "dst", (F.col("__k") / F.col("__out")).alias("w"))


def send_messages(state: DataFrame, program: VertexProgram, values: dict[str, tuple[Column, Column]],
                  send_if: Column) -> DataFrame:
    """One Pregel superstep's output: every vertex's own row plus its messages.

    ``state`` has ``id`` and the vertex values; ``program`` comes from
    ``vertex_program``.  ``values`` names the result's fields and gives for each
    what the vertex keeps and what it sends, as columns built from the vertex
    values (and, for messages, the edge weight ``w``); messages go only along
    edges where ``send_if`` holds.  Grouping the result by ``id`` merges messages
    and gives the next state.  ``iterate`` runs such steps to convergence.  A
    hub's state is mirrored once for each of its parts, which run in tasks of
    their own.
    """
    mirrored = state.withColumnRenamed("id", "src").join(F.broadcast(program.hubs), on="src", how="left") \
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1))).drop("parts")
    itself = F.col("dst").isNull()
    return mirrored.join(program.edges, on=["src", "part"]).where(itself | send_if).select(
        F.coalesce("dst", "src").alias("id"),
        *[F.when(itself, kept).otherwise(sent).alias(name) for name, (kept, sent) in values.items()])


def pagerank_static(ids: DataFrame, edges: DataFrame, iterations: int = 10,
                    reset: float = RESET) -> DataFrame:
    """PageRank after a fixed number of rounds, scaled so ranks sum to the vertex count.

    Start at 1; each round r(v) = reset + (1 - reset) * sum of r(u) * w(u, v),
    where w(u, v) is the share of u's out-edges that go to v.
    """
    program = vertex_program(ids, _rank_weights(edges))

    def step(ranks: DataFrame) -> DataFrame:
        sent = send_messages(ranks, program, {"c": (F.lit(0.0), F.col("rank") * F.col("w"))}, F.lit(True))
        return sent.groupBy("id").agg(
            (F.lit(reset) + F.lit(1.0 - reset) * F.sum("c")).alias("rank"))

    ranks = ids.select("id", F.lit(1.0).alias("rank"))
    done = 0
    while done < iterations:
        for _ in range(min(ROUNDS_PER_BLOCK, iterations - done)):
            ranks = step(ranks)
            done += 1
        ranks = cut_lineage(ranks)
    return _normalise(ranks)


def _normalise(ranks: DataFrame) -> DataFrame:
    total = ranks.agg(F.sum("rank").alias("t"), F.count(F.lit(1)).alias("n")).first()
    scale = (total["n"] / total["t"]) if total["t"] else 1.0
    return ranks.select("id", (F.col("rank") * F.lit(scale)).alias("rank"))


def pagerank_tolerance(ids: DataFrame, edges: DataFrame, tol: float = 1e-4,
                       reset: float = RESET, max_rounds: int = 1000) -> DataFrame:
    """PageRank iterated on rank changes until no change exceeds ``tol``.

    r = d = reset at the start; each round d'(v) = (1 - reset) * sum of
    d(u) * w(u, v) over sources with d(u) > tol, then r += d'.  Once no d
    exceeds ``tol`` nothing is sent and the ranks stay fixed.  Ranks are
    scaled to sum to the vertex count.
    """
    graph = block_graph(ids, edges)

    def update(ranks, received):
        delta = (1.0 - reset) * received
        return ranks + delta, np.where(delta > tol, delta, 0.0)

    final = iterate(start(graph, reset, reset if reset > tol else 0.0), lambda state: pass_on(state, graph, update),
                    lambda state: state.where("active").limit(1).count() == 0, max_rounds, what="PageRank")
    return _normalise(cut_lineage(ranks_by_id(final, graph)))


# ---------------------------------------------------------------- components


def _simple_undirected(edges: DataFrame) -> DataFrame:
    """Distinct undirected edges (a < b) without self-loops."""
    return edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")) \
                .where(F.col("a") != F.col("b")).distinct()


def connected_components(ids: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Weakly connected components, each labelled by its smallest vertex id.

    Alternates the large-star and small-star steps of Kiveris et al.
    ("Connected Components in MapReduce and Beyond", SoCC 2014).  These need
    O(log^2 n) rounds even on long chains, where min-label propagation would
    need as many rounds as the diameter.  At convergence every component is a
    star around its minimum.
    """
    ends = lambda e: e.select(F.explode(F.array("a", "b")).alias("u"))
    e = cut_lineage(_simple_undirected(edges))
    hubs, size = crowded(ends(e), 2 * e.count())
    for _ in range(max_rounds):
        # Large star: every larger neighbour of u links to the minimum of u's neighbourhood.
        both = e.select(F.col("a").alias("u"), F.col("b").alias("v")) \
                .union(e.select(F.col("b").alias("u"), F.col("a").alias("v")))
        m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = join_in_parts(both.where(F.col("v") > F.col("u")), m, "u", "v", hubs) \
            .select(F.col("m").alias("a"), F.col("v").alias("b")).distinct()
        # Small star: every node links itself and its smaller neighbours to their minimum.  It has no more of them than before.
        m2 = large.groupBy("b").agg(F.min("a").alias("m"))
        small = join_in_parts(large, m2, "b", "a", hubs.withColumnRenamed("u", "b")).select(F.col("m").alias("x"), F.col("a").alias("y")) \
            .union(m2.select(F.col("m").alias("x"), F.col("b").alias("y")))
        new = stored(small.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                          .where(F.col("a") != F.col("b")).distinct(), "components")
        # No step adds edges, so the size before bounds this one.
        hubs, new_size = crowded(ends(new), size)
        same = new_size == size and \
            new.join(e, on=["a", "b"], how="left_anti").limit(1).count() == 0
        e, size = new, new_size
        if same:
            break
    else:
        raise RuntimeError(f"components did not converge within {max_rounds} rounds")
    labels = e.groupBy("b").agg(F.min("a").alias("component")).withColumnRenamed("b", "id")
    return ids.join(labels, on="id", how="left") \
              .select("id", F.coalesce(F.col("component"), F.col("id")).alias("component"))


# ---------------------------------------------------------------- triangles


def triangle_counts(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Triangles through each vertex, ignoring direction, parallel edges and loops.

    Each edge is oriented from the end with lower (degree, id) to the higher
    one.  Every vertex then has at most sqrt(2m) outgoing edges, hubs
    included.  Wedges are pairs of outgoing edges of one vertex, and a wedge
    closed by an edge is a triangle, found exactly once.
    """
    e = cut_lineage(_simple_undirected(edges))
    deg = e.select(F.col("a").alias("id")).union(e.select(F.col("b").alias("id"))) \
           .groupBy("id").agg(F.count(F.lit(1)).alias("deg"))
    da = deg.select(F.col("id").alias("a"), F.col("deg").alias("da"))
    db = deg.select(F.col("id").alias("b"), F.col("deg").alias("db"))
    ranked = e.join(da, on="a").join(db, on="b")
    a_first = F.struct("da", "a") < F.struct("db", "b")
    oriented = cut_lineage(ranked.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("x"),
                                  F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("y")))
    w1 = oriented.select("x", F.col("y").alias("y1"))
    w2 = oriented.select("x", F.col("y").alias("y2"))
    wedges = w1.join(w2, on="x").where(F.col("y1") < F.col("y2"))
    closed = wedges.join(e.select(F.col("a").alias("y1"), F.col("b").alias("y2")), on=["y1", "y2"])
    per_vertex = closed.select(F.explode(F.array("x", "y1", "y2")).alias("id")) \
                       .groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    return ids.join(per_vertex, on="id", how="left") \
              .select("id", F.coalesce(F.col("triangles"), F.lit(0)).cast("long").alias("triangles"))


# ---------------------------------------------------------------- shortest paths


def shortest_paths(ids: DataFrame, edges: DataFrame, source: int, weight: str = "weight", edges_per_slot: int = 100_000,
                   max_rounds: int = 100000) -> DataFrame:
    """Least total ``weight`` along directed paths from ``source``; +Infinity if unreachable.

    Delta-stepping: vertices wait in buckets of distance, four times as wide as
    the heaviest edge, and the nearest bucket goes first.  A vertex passes its
    distance on once, and again only if it falls.  Edges lie in folders of
    about ``edges_per_slot`` (up to a thousand folders) by a hash of their
    source, and a round reads only the folders of vertices whose turn it is.
    Edges without a weight are ignored; parallel edges keep their lightest
    weight.
    """
    spark = edges.sparkSession
    slots = min(1000, max(4, edges.count() // edges_per_slot))
    slot = lambda key: F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
    w = edges.where(F.col(weight).isNotNull() & (F.col("src") != F.col("dst"))) \
             .groupBy("src", "dst").agg(F.min(weight).cast("double").alias("w")).withColumn("slot", slot("src"))
    path = run_folder(spark, "edges-by-source")
    w.repartitionByRange("slot", "src", "dst").sortWithinPartitions("slot", "src").write.partitionBy("slot").parquet(path)
    stored = spark.read.schema(w.schema).parquet(path)
    width = 4 * (stored.agg(F.max("w")).first()[0] or 1.0)

    state = cut_lineage(ids.where(F.col("id") == source).select("id", F.lit(0.0).alias("distance"), F.lit(True).alias("waiting")))
    for _ in range(max_rounds):
        # The nearest waiting vertex of each slot: at most as many rows as there are slots.
        nearest = {r["slot"]: r["least"] for r in state.where("waiting").groupBy(slot("id").alias("slot")).agg(F.min("distance").alias("least")).collect()}
        if not nearest:
            break
        end = (min(nearest.values()) // width + 1) * width
        turn = F.col("waiting") & (F.col("distance") < end)
        near = stored.where(F.col("slot").isin([s for s, least in nearest.items() if least < end]))
        reached = state.where(turn).withColumnRenamed("id", "src").join(near, on="src") \
            .select(F.col("dst").alias("id"), (F.col("distance") + F.col("w")).alias("distance"), F.lit(True).alias("waiting"))
        # Of equal distances, the one that no longer waits is the smaller.
        best = state.withColumn("waiting", F.col("waiting") & ~turn).union(reached) \
            .groupBy("id").agg(F.min(F.struct("distance", "waiting")).alias("best"))
        state = cut_lineage(best.select("id", "best.*"))
    else:
        raise RuntimeError(f"shortest paths did not converge within {max_rounds} rounds")
    return ids.join(state.select("id", "distance"), on="id", how="left") \
              .select("id", F.coalesce("distance", F.lit(float("inf"))).alias("distance"))


# ---------------------------------------------------------------- generated graphs


def lognormal_edges(spark, n: int, mu: float = 4.0, sigma: float = 1.3, seed: int = 7,
                    partitions: int | None = None) -> DataFrame:
    """Edges of a random graph on ids 0..n-1 with log-normal out-degrees below n.

    Each vertex draws its degree from exp(mu + sigma * z), z standard normal
    by Box-Muller from two seeded hashes.  A draw of n or more is redrawn once
    and then capped at n - 1.  Targets are uniform seeded hashes.  Fully
    distributed: no list of vertices or edges is built on the driver.
    """
    v = spark.range(0, n, numPartitions=partitions or spark.sparkContext.defaultParallelism)

    def uniform(*cols: Column) -> Column:
        h = F.xxhash64(F.lit(seed), *cols)
        return (F.pmod(h, F.lit(1 << 53)).cast("double") + 0.5) / float(1 << 53)

    def draw(salt: int) -> Column:
        z = F.sqrt(-2.0 * F.log(uniform(F.col("id"), F.lit(salt)))) * \
            F.cos(2.0 * 3.141592653589793 * uniform(F.col("id"), F.lit(salt + 1)))
        return F.floor(F.exp(F.lit(mu) + F.lit(sigma) * z)).cast("long")

    first, second = draw(1), draw(3)
    degree = F.least(F.when(first < n, first).otherwise(second), F.lit(n - 1))
    with_deg = v.select(F.col("id").alias("src"), degree.alias("deg"))
    ks = F.when(F.col("deg") > 0, F.sequence(F.lit(0), F.col("deg") - 1)).otherwise(F.array().cast("array<long>"))
    e = with_deg.select("src", F.explode(ks).alias("k"))
    target = F.pmod(F.xxhash64(F.lit(seed), F.col("src"), F.col("k"), F.lit(5)), F.lit(n))
    return e.select("src", target.alias("dst"), F.lit(1).alias("weight"))
