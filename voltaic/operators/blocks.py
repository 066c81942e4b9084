"""Ranks that flow along every edge of a graph, round after round, in blocks.

Vertices are dealt into blocks by a hash of their id, and a block's values lie
in one array; its outgoing edges lie in a few rows of arrays, stored once.  A
round joins the two, adds up what each row of edges sends to each vertex, and
shuffles these sums to their blocks as arrays again.  Spark thus moves a few
thousand rows per round instead of one for every edge.

No task needs more than one row of edges or one block at a time.  A hub's
edges are spread over the rows of its block, and it receives one sum from each
row.  Array columns hold the bytes of numpy arrays.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import bucketed, materialise

#: A block has about this many vertices and incoming edges at most.
BLOCK_VERTICES = 1 << 16
BLOCK_EDGES = 1 << 21
#: A row of edges has about this many at most.
ROW_EDGES = 1 << 19

STATE = "block long, pieces long, ranks binary, sent binary, active boolean"
SENT = "block long, pieces long, ranks binary, places binary, sums binary"


@dataclass
class BlockGraph:
    """``vertices`` has each ``id`` with its ``block`` and its ``place`` there; ``blocks`` has each block's number of
    vertices ``n`` and of ``pieces``, the rows that its outgoing edges take in ``edges``."""

    vertices: DataFrame
    blocks: DataFrame
    edges: DataFrame


def block_graph(ids: DataFrame, edges: DataFrame) -> BlockGraph:
    """Lay out ``edges`` (``src``, ``dst``) between ``ids`` for ``pass_on``.

    The weight from one vertex to another is the share of the edges leaving the first that go to the second.
    """
    def pack(key: tuple, edges: pa.Table) -> pa.Table:
        """Edges of one piece as one row, in the order of their targets."""
        source, target, w = (edges[c].to_numpy() for c in ("source", "target", "w"))
        order = np.argsort(target, kind="stable")
        target = target[order]
        first = np.flatnonzero(np.diff(target, prepend=-1))
        arrays = {"sources": source[order].astype(np.int32), "weights": w[order], "first": first, "targets": target[first]}
        return pa.table({"block": [key[0].as_py()], "piece": [key[1].as_py()]} | {c: [a.tobytes()] for c, a in arrays.items()})

    ids = materialise(ids.select("id"))
    pairs = materialise(edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("times")))
    n = max(1, -(-ids.count() // BLOCK_VERTICES), -(-pairs.count() // BLOCK_EDGES))
    block = lambda key: F.pmod(F.xxhash64(key), F.lit(n))
    leaving = pairs.groupBy(F.col("src").alias("id")).agg(F.sum("times").alias("out"), F.count(F.lit(1)).alias("targets"))
    vertices = materialise(ids.join(leaving, "id", "left").withColumn("block", block("id")).withColumn(
        "place", F.row_number().over(Window.partitionBy("block").orderBy("id")).cast("long") - 1))

    blocks = materialise(vertices.groupBy("block").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.ceil(F.sum("targets") / ROW_EDGES), F.lit(1)).alias("pieces")))

    # The vertices fit in memory part by part, so the edges need no sorting.
    source = vertices.select(F.col("id").alias("src"), "block", F.col("place").alias("source"), "out").hint("shuffle_hash")
    target = vertices.select(F.col("id").alias("dst"), (F.shiftleft("block", 32) + F.col("place")).alias("target")).hint("shuffle_hash")
    packed = pairs.join(source, "src").join(target, "dst").join(F.broadcast(blocks), "block") \
        .select("block", F.pmod(F.xxhash64("dst"), "pieces").alias("piece"), "source", "target", (F.col("times") / F.col("out")).alias("w")) \
        .groupBy("block", "piece").applyInArrow(
            pack, "block long, piece long, sources binary, weights binary, first binary, targets binary")
    # Blocks that nothing leaves have a row too, as every block's ranks go through its first row.
    every = blocks.select("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"))
    rows = blocks.agg(F.sum("pieces")).first()[0]
    return BlockGraph(vertices, blocks, bucketed(every.join(packed, ["block", "piece"], "left"), ["block", "piece"], "blocks", rows))


def start(graph: BlockGraph, rank: float, sent: float) -> DataFrame:
    """The state in which every vertex has ``rank`` and is about to pass on ``sent``."""
    def fill(batches):
        for batch in batches:
            rows = [{"block": r["block"], "pieces": r["pieces"], "ranks": np.full(r["n"], rank).tobytes(),
                     "sent": np.full(r["n"], sent).tobytes(), "active": sent != 0} for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("block", pa.int64()), ("pieces", pa.int64()), ("ranks", pa.binary()),
                                                              ("sent", pa.binary()), ("active", pa.bool_())]))

    return graph.blocks.mapInArrow(fill, STATE)


def pass_on(state: DataFrame, graph: BlockGraph, update: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """One round: every vertex sends its value times the edge's weight along each edge.

    ``update`` gets a block's ranks and the sums that its vertices received, and
    gives their new ranks and what they send next; ``active`` tells whether any
    of that is not zero.
    """
    def send(batches):
        """Each block's ranks, and for every block the sums that it gets from each row of edges."""
        names = ["block", "pieces", "ranks", "places", "sums"]
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        batch_of = lambda *columns: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
        for batch in batches:
            for row in batch.to_pylist():
                if row["piece"] == 0:
                    yield batch_of([row["block"]], [row["pieces"]], [row["ranks"]], [None], [None])
                if not row["active"] or not row["targets"]:
                    continue
                passed = np.frombuffer(row["sent"])[np.frombuffer(row["sources"], np.int32)] * np.frombuffer(row["weights"])
                sums = np.add.reduceat(passed, np.frombuffer(row["first"], np.int64))
                some = np.flatnonzero(sums)
                targets, sums = np.frombuffer(row["targets"], np.int64)[some], sums[some]
                blocks, places = targets >> 32, (targets & 0xFFFFFFFF).astype(np.int32)
                at = np.flatnonzero(np.diff(blocks, prepend=-1))
                cuts = list(zip(at, [*at[1:], len(blocks)]))
                none = [None] * len(cuts)
                yield batch_of(blocks[at], none, none, [places[a:b].tobytes() for a, b in cuts], [sums[a:b].tobytes() for a, b in cuts])

    def receive(rows: pa.Table) -> pa.Table:
        own = rows.filter(rows["ranks"].is_valid()).to_pylist()[0]
        ranks = np.frombuffer(own["ranks"])
        received = np.zeros(len(ranks))
        for places, sums in zip(rows["places"], rows["sums"]):
            if places.is_valid:
                received[np.frombuffer(places.as_buffer(), np.int32)] += np.frombuffer(sums.as_buffer())
        ranks, sent = update(ranks, received)
        return pa.table({"block": [own["block"]], "pieces": [own["pieces"]], "ranks": [ranks.tobytes()], "sent": [sent.tobytes()],
                         "active": [bool(sent.any())]})

    mirrored = state.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
    return graph.edges.join(mirrored.hint("shuffle_hash"), ["block", "piece"]).mapInArrow(send, SENT) \
        .groupBy("block").applyInArrow(receive, STATE)


def ranks_by_id(state: DataFrame, graph: BlockGraph) -> DataFrame:
    """Each vertex's ``id`` and ``rank``."""
    def unpack(batches):
        for batch in batches:
            for block, ranks in zip(batch["block"].to_pylist(), batch["ranks"].to_pylist()):
                ranks = np.frombuffer(ranks)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ranks), block)), pa.array(np.arange(len(ranks))), pa.array(ranks)],
                                                 ["block", "place", "rank"])

    ranks = state.select("block", "ranks").mapInArrow(unpack, "block long, place long, rank double")
    return graph.vertices.join(ranks, ["block", "place"]).select("id", "rank")
