"""The prefix trie against a plain count of all openings, on conversations made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from voltaic.llm.prefixes import Radix, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def plain(conversations):
    """All nodes by listing every opening of every conversation."""
    members, ends = {}, {}
    for conv, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv)
        ends.setdefault(turns, []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    saved, leaves = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        saved[node] = sum(saved[c] for c in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        leaves[node] = sum(leaves[c] for c in below) or 1
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children.get(node, [])), leaves[node], saved[node],
                   sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()) for node, m in members.items())


def found(spark, conversations, shards):
    rows = prefix_trie(spark.createDataFrame([(c, t, "x") for c, t in conversations], SCHEMA), shards).collect()
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens,
                   r.ends_sha256) for r in rows)


@pytest.mark.parametrize("shards", [None, 1, 9])
def test_nodes_equal_all_openings(spark, shards):
    rng = random.Random(shards or 0)
    said = [("user", "hi"), ("assistant", "😀 hello"), ("user", None), (None, "hi"), ("a", "bc"), ("ab", "c"), ("user", "x" * 300)]
    # A third of all conversations are equal, and nearly all share their first turn.
    conversations = [(i, [said[0], said[1]]) for i in range(0, 30_000, 300)]
    conversations += [(i, [said[0], *rng.choices(said, k=rng.randrange(6))]) for i in range(1, 200)]
    conversations += [(-5, None), (-6, []), (-7, []), (7, [said[2]] * 400), (8, [said[2]] * 399), (8, [said[3]])]
    assert found(spark, conversations, shards) == plain(conversations)


def test_few_conversations(spark):
    assert found(spark, [], None) == []
    for some in ([(3, [])], [(3, [("user", "a")])], [(3, [("user", "a")]), (2, [("user", "a"), ("user", "a")])]):
        assert found(spark, some, 4) == plain(some)


def test_radix_tree_holds_every_key():
    rng = random.Random(2)
    keys = list({bytes([rng.randrange(256), rng.randrange(40), rng.choice([0, rng.randrange(256)]), 7]) for _ in range(5000)})
    root = Radix(b"")
    for i, key in enumerate(keys):
        root.insert(key, i)
    widths = set()

    def walk(node, so_far):
        if node.value is not None:
            assert keys[node.value] == so_far
            yield node.value
        widths.add(None if node.index is None else len(node.index) > 16)
        for byte in range(256):
            below = node.child(byte)
            if below is not None:
                yield from walk(below, so_far + bytes([byte]) + below.path)

    assert sorted(walk(root, b"")) == list(range(len(keys)))
    assert widths == {None, False, True}
