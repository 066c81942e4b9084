"""Prefix trie of conversations: the openings they share, and what a cache of these would save.

Every turn has an id of fixed width, so a conversation is a string of bytes and
its openings are that string's beginnings.  Distinct strings are sorted into
shards; each shard builds an adaptive radix tree, whose nodes at whole turns
are the trie's.  A node's conversations lie side by side in that order, so only
nodes on the border between two shards are in several of them.  All their
figures are sums, which one small aggregate adds up; no shared opening, however
common, gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.llm.memory import lean
from voltaic.llm.storage import written

#: Bytes of a turn id, most significant first: the text's length in code points, then a digest of role and text.
LENGTH_BYTES, DIGEST_BYTES = 4, 16
TURN = LENGTH_BYTES + DIGEST_BYTES
#: Sides on which a node goes on beyond its shard.
BEFORE, AFTER = 1, 2
NODE = {"conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(),
        "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(), "node": pa.binary(), "parent": pa.binary(), "shard": pa.int64()}
NODE_TYPES = ", ".join(f"{name} {'long' if kind == pa.int64() else kind}" for name, kind in NODE.items())


class Radix:
    """A node of an adaptive radix tree: the bytes that lead to it alone, and its children by their next byte.

    Up to 16 children are found in a list of their bytes, up to 48 through a table of 256 places, and more directly.
    """

    __slots__ = ("path", "value", "index", "children")

    def __init__(self, path: bytes, value: int | None = None):
        self.path, self.value, self.index, self.children = path, value, bytearray(), []

    def child(self, byte: int) -> Radix | None:
        if self.index is None:
            return self.children[byte]
        slot = self.index[byte] - 1 if len(self.index) == 256 else self.index.find(byte)
        return self.children[slot] if slot >= 0 else None

    def add(self, byte: int, child: Radix) -> None:
        if self.index is not None and len(self.children) == 48:
            self.children = [self.children[slot - 1] if slot else None for slot in self.index]
            self.index = None
        elif self.index is not None and len(self.index) == 16:
            table = bytearray(256)
            for slot, b in enumerate(self.index, 1):
                table[b] = slot
            self.index = table
        if self.index is None:
            self.children[byte] = child
            return
        self.children.append(child)
        if len(self.index) == 256:
            self.index[byte] = len(self.children)
        else:
            self.index.append(byte)

    def insert(self, key: bytes, value: int) -> None:
        node, at = self, 0
        while True:
            if not key.startswith(node.path, at):
                node.split(_shared(node.path, key, at))
            at += len(node.path)
            if at == len(key):
                node.value = value
                return
            below = node.child(key[at])
            if below is None:
                node.add(key[at], Radix(key[at + 1:], value))
                return
            node, at = below, at + 1

    def split(self, at: int) -> None:
        """End this node after ``at`` bytes of its path and put the rest below it."""
        rest = Radix(self.path[at + 1:], self.value)
        rest.index, rest.children = self.index, self.children
        byte, self.path, self.value, self.index, self.children = self.path[at], self.path[:at], None, bytearray(), []
        self.add(byte, rest)


def _shared(path: bytes, key: bytes, at: int) -> int:
    """How many bytes of ``path`` are in ``key`` from ``at`` on."""
    low, high = 0, min(len(path), len(key) - at)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if path[:middle] == key[at: at + middle] else (low, middle - 1)
    return low


def _prefix_digests(key: bytes) -> list[bytes]:
    """A name for each beginning of ``key`` that ends with a turn, the empty one included."""
    so_far = blake2b(digest_size=16)
    names = [so_far.digest()]
    for at in range(0, len(key), TURN):
        so_far.update(key[at: at + TURN])
        names.append(so_far.digest())
    return names


def shard_nodes(shard: pa.Table) -> pa.Table:
    """The trie's nodes in one shard, with sums over the shard alone for those that go on in another one."""
    keys, convs, counts, ends, sides = (shard[c].to_pylist() for c in ("key", "conv_id", "n_convs", "ends_sha256", "side"))
    root = Radix(b"")
    for row, key in enumerate(keys):
        root.insert(key, row)
    names = {side: _prefix_digests(key) for key, side in zip(keys, sides) if side}
    order = [(root, -1, -1, 0)]
    for at, (node, _, _, end) in enumerate(order):
        order.extend((below, at, end, end + 1 + len(below.path)) for below in node.children if below is not None)
    # Of what lies below each node: conversations, the smallest, childless nodes, savings, new children, their rows, sides, any key.
    below = [[0, None, 0, 0, 0, [], 0, None] for _ in order]
    out = {name: [] for name in NODE if name != "shard"}
    for at in range(len(order) - 1, -1, -1):
        node, up, start, end = order[at]
        n, least, leaves, saved, children, rows, side, key = below[at]
        below[at] = None
        ended = node.value
        if ended is not None:
            key, side = keys[ended], side | sides[ended]
            if not sides[ended]:
                n, least = n + counts[ended], convs[ended] if least is None else min(least, convs[ended])
        childless = not node.children
        for p in range(end - end % TURN, start, -TURN):
            new = not side & BEFORE
            if n:
                length = int.from_bytes(key[p - TURN: p - DIGEST_BYTES]) if p else 0
                saved += (n - new) * length
                leaves += childless
                name = names[side & BEFORE or AFTER][p // TURN] if side else None
                for row in rows:
                    out["parent_conv_id" if name is None else "parent"][row] = least if name is None else name
                rows = [len(out["depth"])]
                last = ends[ended] if ended is not None and p == end else None
                for column, value in zip(out.values(), (least, p // TURN, None, n, children, leaves, saved, last, name, None)):
                    column.append(value)
            children, childless = int(new and n > 0), False
        if up >= 0:
            sums = below[up]
            if n:
                sums[0] += n
                sums[1] = least if sums[1] is None else min(sums[1], least)
                sums[2] += leaves
                sums[3] += saved
                sums[4] += children
                sums[5] += rows
            sums[6] |= side
            sums[7] = key
    out["shard"] = [shard["shard"][0].as_py()] * len(out["depth"])
    return pa.table([pa.array(out[name], kind) for name, kind in NODE.items()], list(NODE))


def _members(keyed: DataFrame) -> DataFrame:
    """One row per distinct key with its number of conversations, the smallest, and a digest of all their ids in order.

    Ids are first joined in blocks, so that a key that many conversations share passes through its last task as few rows.
    """
    blocks = keyed.groupBy("key", F.expr("conv_id div 10000").alias("block")).agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "conv_id", "n_convs", "ends_sha256"]
        key, ids, rows = None, None, []
        for batch in batches:
            for k, n, least, some in zip(*(batch.column(c).to_pylist() for c in ("key", "n", "least", "ids"))):
                if k == key:
                    ids.update(b"," + some.encode())
                    rows[-1][2] += n
                    continue
                if rows:
                    rows[-1][3] = ids.hexdigest()
                key, ids = k, sha256(some.encode())
                rows.append([k, least, n, None])
            # The last key may go on in the next batch.
            if len(rows) > 1:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[:-1])], names)
                rows = rows[-1:]
        if rows:
            rows[-1][3] = ids.hexdigest()
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    return blocks.repartition("key").sortWithinPartitions("key", "block") \
        .mapInArrow(lean(digest), "key binary, conv_id long, n_convs long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, shards: int | None = None) -> DataFrame:
    """Every distinct opening of ``conversations``, from the empty one on, as a node of their prefix trie.

    ``conversations`` has ``conv_id`` and ``turns``, an array of (role, text) in order.  The result has per node:

    - ``conv_id``: the smallest of its conversations, and ``n_convs``, their number.
    - ``depth``: its number of turns.  ``parent_conv_id``: the ``conv_id`` of the node one turn shorter (root: null).
    - ``n_children``, and ``n_leaves``, the childless nodes in its subtree, itself included.
    - ``saved_tokens``: over its subtree, the code points of each node's last text times its conversations but one.
    - ``ends_sha256``: SHA-256 of the ids of conversations that end here, ascending, joined by commas.

    Null roles and texts are empty, null ``turns`` are none; conversations without turns count at the root, and repeated
    rows count as conversations of their own.  No conversations give no nodes.  Other columns are ignored.  Their number
    of ``shards`` follows the data unless given.
    """
    role, text = (lambda t, name=name: F.coalesce(t[name], F.lit("")) for name in ("role", "text"))
    ids = F.transform(F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType)), lambda t: F.concat(
        F.lpad(F.hex(F.length(text(t))), 2 * LENGTH_BYTES, "0"),
        F.substring(F.sha2(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t)), 256), 1, 2 * DIGEST_BYTES)))
    keyed = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(ids, "")).alias("key"))
    members = _members(keyed)
    ranged = members.repartitionByRange(shards, "key") if shards else members.repartitionByRange("key")
    own = written(ranged.select("*", F.spark_partition_id().alias("shard"), F.lit(0).alias("side")), "trie-keys")

    # Each shard also gets the keys on either side of it: one row per shard goes through this window.
    order = Window.orderBy("shard")
    borders = own.groupBy("shard").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    beside = borders.select("shard", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    halo = beside.select("shard", F.inline(F.array(
        F.struct(F.col("before").alias("key"), F.lit(BEFORE).alias("side")), F.struct(F.col("after").alias("key"), F.lit(AFTER).alias("side"))))) \
        .where("key is not null")
    nodes = written(own.unionByName(halo, allowMissingColumns=True).groupBy("shard").applyInArrow(lean(shard_nodes), NODE_TYPES), "trie-nodes")

    # Nodes of several shards, added up; each of these shards then learns their conv_id for the children it holds.
    parts = nodes.where("node is not null")
    shared = parts.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256"), F.first("parent").alias("parent"), F.min("shard").alias("shard"))
    parents = parts.select("shard", "node").join(shared.select("node", F.col("conv_id").alias("__parent")), "node") \
        .withColumnRenamed("node", "parent")
    below_shared = nodes.where("node is null and parent is not null").unionByName(shared).join(parents, ["shard", "parent"], "left") \
        .withColumn("parent_conv_id", F.col("__parent"))
    columns = [c for c in NODE if c not in ("node", "parent", "shard", "ends_sha256")]
    return nodes.where("node is null and parent is null").unionByName(below_shared.drop("__parent")) \
        .select(*columns, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
