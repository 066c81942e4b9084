"""Repair of conversations whose turns are blank, repeated, cut short or said by the wrong role.

A well-formed conversation is an optional system turn and then pairs of a user's
and an assistant's turn.  The cheapest edits that make one are found row by row,
with the best way to each state of that pattern.  Ways share their beginnings as
linked nodes, so a conversation of n turns needs O(n) of them.  Of two equally
cheap ways, the first place where they differ decides; rolling hashes of their
beginnings and pointers far up the links find it in O(log n) steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
#: What may come next, by the initial of its role: at the start, after a system, a user's and an assistant's turn.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
#: The role that an insertion or a changed role takes in each of these states.
ROLE = ("user", "user", "assistant", "user")
LEGAL = {"su", "ua", "au"}
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED = 3
AUDIT = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, kept array<struct<row:int,role:string>>"


class Edits:
    """Sequences of edits that share their beginnings; node 0 is the empty one."""

    def __init__(self):
        self.edit, self.parent, self.length, self.hash = [""], [0], [0], [0]
        # An ancestor further up: its distance doubles with every second step, so any ancestor is O(log n) jumps away.
        self.jump = [0]

    def add(self, parent: int, edit: str) -> int:
        near = self.jump[parent]
        far = self.jump[near]
        even = self.length[parent] - self.length[near] == self.length[near] - self.length[far]
        self.edit.append(edit)
        self.parent.append(parent)
        self.length.append(self.length[parent] + 1)
        self.hash.append((self.hash[parent] * 1_000_003 + ord(edit)) % (2**61 - 1))
        self.jump.append(far if even else parent)
        return len(self.edit) - 1

    def ancestor(self, node: int, length: int) -> int:
        while self.length[node] > length:
            node = self.jump[node] if self.length[self.jump[node]] >= length else self.parent[node]
        return node

    def less(self, a: int, b: int) -> bool:
        """Whether the edits of ``a`` come before those of ``b`` in the order of the alphabet.

        The search ends where both leave one shared node, so equal hashes of unequal edits only make it longer.
        """
        length = min(self.length[a], self.length[b])
        x, y = self.ancestor(a, length), self.ancestor(b, length)
        if x == y:
            return self.length[a] < self.length[b]
        while self.parent[x] != self.parent[y]:
            up = self.parent if self.hash[self.jump[x]] == self.hash[self.jump[y]] else self.jump
            x, y = up[x], up[y]
        return self.edit[x] < self.edit[y]

    def spelt(self, node: int) -> str:
        found = []
        while node:
            found.append(self.edit[node])
            node = self.parent[node]
        return "".join(reversed(found))


def cheapest_edits(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of ``rows``, ties going to the first in the order of the alphabet.

    A row is its role's initial and its fault: ``b`` or ``d`` (it must go), ``t`` (keeping it costs more) or none.
    """
    edits = Edits()
    best: dict[int, tuple[int, int]] = {0: (0, 0)}

    def offer(to: dict[int, tuple[int, int]], state: int, cost: int, node: int, edit: str) -> None:
        if state not in to or cost < to[state][0]:
            to[state] = cost, edits.add(node, edit)
        elif cost == to[state][0]:
            other = edits.add(node, edit)
            if edits.less(other, to[state][1]):
                to[state] = cost, other

    def insert(to: dict[int, tuple[int, int]]) -> None:
        left = set(range(4))
        while reached := left & to.keys():
            state = min(reached, key=lambda s: to[s][0])
            left.remove(state)
            after = NEXT[state][ROLE[state][0]]
            if after in left:
                offer(to, after, to[state][0] + COST[INSERT], to[state][1], INSERT)

    insert(best)
    for initial, fault in rows:
        new: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in best.items():
            offer(new, state, cost + COST[DELETE], node, DELETE)
            if fault not in ("b", "d"):
                cost += TRUNCATED if fault == "t" else 0
                if initial in NEXT[state]:
                    offer(new, NEXT[state][initial], cost + COST[KEEP], node, KEEP)
                offer(new, NEXT[state][ROLE[state][0]], cost + COST[REROLE], node, REROLE)
        insert(new)
        best = new
    cost, node = best[COMPLETE[0]] if COMPLETE[0] in best else best[COMPLETE[1]]
    other = best.get(COMPLETE[1], (cost, node))
    if other[0] < cost or other[0] == cost and edits.less(other[1], node):
        cost, node = other
    return cost, edits.spelt(node)


def _audit(initials: list[str], faults: list[str], said: list[bytes]) -> tuple:
    """Faults of one conversation, its cheapest edits, and for each turn left its row and its new role, if any."""
    seen, rows = set(), []
    for initial, fault, what in zip(initials, faults, said):
        rows.append((initial, "d" if what in seen and fault != "b" else fault))
        seen.add(what)
    found = [fault for _, fault in rows]
    cost, audit = cheapest_edits(rows)
    kept, state, row = [], 0, 0
    for edit in audit:
        if edit != DELETE:
            role = None if edit == KEEP else ROLE[state]
            state = NEXT[state][role[0] if role else initials[row]]
            kept.append((None if edit == INSERT else row, role))
        row += edit != INSERT
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
    return found.count("b"), found.count("d"), found.count("t"), illegal, cost, audit, kept


def _gaps(turns: Column) -> Column:
    numbers = F.array_distinct(F.filter(turns, lambda n: n.isNotNull()))
    return F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that make it well-formed.

    ``conversations`` has ``conv_id`` and ``turns``, an array of (turn, role, text) in order.  Roles are told apart by
    their initials: s, u or a.  The result has per row:

    - ``gaps``: numbers missing between the lowest and the highest ``turn``; nulls do not count.
    - ``blank``, ``duplicate`` (role and text as in an earlier turn), ``truncated`` (no final ``.``, ``!`` or ``?``): turns
      by their first such fault.  ``illegal``: neighbours whose roles may not follow each other.
    - ``cost`` and ``audit``: one letter per edit, in order.  K keeps a turn (0), R makes it the user's or the
      assistant's (3), D deletes it (4; blank and duplicate turns must go), I inserts an empty one (3).  Keeping a
      truncated turn costs 3 more.  Of equally cheap edits, the first in the order of the alphabet are taken.
    - ``repaired``: the turns left, as (role, text).

    Null roles and texts are empty.  A turn whose role has no such initial cannot stay without a new one.  Conversations
    without turns have no faults and need no edits.  Repeated rows stay; other columns are ignored.  A conversation is
    repaired as one row, whatever its length.
    """
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    said = F.transform(turns, lambda t: F.struct(t["turn"].alias("turn"), F.coalesce(t["role"], F.lit("")).alias("role"),
                                                 F.coalesce(t["text"], F.lit("")).alias("text")))

    def fault(turn: Column) -> Column:
        end = F.right(F.rtrim(turn["text"], F.lit(BLANKS)), F.lit(1))
        return F.when(end == "", "b").when(end.isin(".", "!", "?"), "").otherwise("t")

    def digest(turn: Column) -> Column:
        return F.unhex(F.sha2(F.concat(F.length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"]), 256))

    audit = F.udf(_audit, AUDIT, useArrow=True)
    audited = conversations.select("conv_id", said.alias("said")).select(
        "conv_id", "said", _gaps(F.col("said.turn")).alias("gaps"),
        audit(F.transform("said", lambda t: F.left(t["role"], F.lit(1))), F.transform("said", fault), F.transform("said", digest)).alias("found"))
    repaired = F.transform("found.kept", lambda k: F.struct(
        F.coalesce(k["role"], F.get("said", k["row"])["role"]).alias("role"), F.coalesce(F.get("said", k["row"])["text"], F.lit("")).alias("text")))
    names = ["blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    return audited.select("conv_id", "gaps", *[F.col(f"found.{n}").alias(n) for n in names], repaired.alias("repaired"))


def repair_digests(conversations: DataFrame) -> DataFrame:
    """``repair_conversations`` with a digest of ``role:text`` per line in place of the repaired turns."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair_conversations(conversations).withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
