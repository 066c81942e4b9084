"""Conversation repair against a search of all edits, on conversations made up for the test."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from voltaic.llm.repair import Edits, cheapest_edits, repair_conversations


def all_edits(rows, inserted=2):
    """Every way to edit ``rows`` with at most ``inserted`` insertions in one place: cost, edits and roles."""
    gaps = [w for n in range(inserted + 1) for w in product("ua", repeat=n)]
    for first in gaps:
        ways = [(3 * len(first), "I" * len(first), "".join(first))]
        for initial, fault in rows:
            more = 3 if fault == "t" else 0
            here = [(4, "D", "")]
            if fault not in ("b", "d"):
                here += [(more, "K", initial or "?"), (3 + more, "R", "u"), (3 + more, "R", "a")]
            ways = [(c + d + 3 * len(g), e + f + "I" * len(g), r + s + "".join(g)) for c, e, r in ways for d, f, s in here for g in gaps]
        yield from ways


def test_edits_are_the_cheapest_and_then_the_first():
    rng = random.Random(5)
    for n in (0, 1, 2, 3):
        for _ in range(1 if n == 0 else 60 // n):
            rows = [(rng.choice(["s", "u", "a", "u", "a", "x", ""]), rng.choice(["", "", "", "t", "b", "d"])) for _ in range(n)]
            want = min((c, e) for c, e, r in all_edits(rows) if re.fullmatch("(s?(ua)+)?", r))
            assert cheapest_edits(rows) == want, rows


@pytest.mark.parametrize("collide", [False, True])
def test_order_of_shared_edits(collide):
    rng, edits = random.Random(4), Edits()
    spelt = {"": 0}
    for _ in range(3000):
        parent = rng.choice(sorted(spelt)[-50:])
        edit = rng.choice("DIKR")
        if parent + edit not in spelt:
            spelt[parent + edit] = edits.add(spelt[parent], edit)
    if collide:
        edits.hash = [0] * len(edits.hash)
    for _ in range(5000):
        a, b = rng.sample(sorted(spelt), 2)
        assert edits.less(spelt[a], spelt[b]) == (a < b)
        assert edits.spelt(spelt[a]) == a


def test_a_long_conversation_takes_little_memory():
    cost, audit = cheapest_edits([("u", "t"), ("u", ""), ("a", "d")] * 30_000)
    assert len(audit) >= 90_000 and cost > 0


def test_repaired_conversations(spark):
    # Damaged on purpose for the test.
    rows = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Yes?")],
        2: [(0, "user", "Hi!"), (0, "user", "Hi!"), (4, "assistant", "cut off"), (None, "user", " \t")],
        3: [(1, "user", "One."), (2, "user", "Two.")],
        4: [], 5: None,
        6: [(None, None, None)],
    }
    table = spark.createDataFrame([(k, v, 0) for k, v in rows.items()], "conv_id long, turns array<struct<turn:long,role:string,text:string>>, cost int")
    got = {r.conv_id: tuple(r)[1:-1] + ([tuple(t) for t in r.repaired],) for r in repair_conversations(table).collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Yes?")])
    assert got[2] == (3, 1, 1, 1, 1, 11, "KDKD", [("user", "Hi!"), ("assistant", "cut off")])
    assert got[3] == (0, 0, 0, 0, 1, 3, "KR", [("user", "One."), ("assistant", "Two.")])
    assert got[4] == got[5] == (0, 0, 0, 0, 0, 0, "", [])
    assert got[6] == (0, 1, 0, 0, 0, 4, "D", [])
    assert repair_conversations(table.limit(0)).count() == 0
