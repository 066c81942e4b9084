"""Removal of lines that are equal or nearly equal to an earlier line.

An edit join by segments: of two lines within t edits, at least one of t + 1
segments of the shorter one stands unchanged in the other, not far from its
place.  Lines meet on the hashes of such segments, together with the length
they belong to, and the edit distance decides.  Short lines are too alike for
that: they are compared for equality, together with the lines around them.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.memory import lean
from voltaic.llm.similar import borders, groups
from voltaic.llm.storage import written
from voltaic.llm.words import BYTE_BASE, WORD_BASE, RangeHashes, mix, slices, text_bytes
from voltaic.session import read_table

#: Per batch and bucket: segment keys, whether each is of the line's own index, the line and its letter parities.
PACKED = "bucket int, keys binary, own binary, lines binary, parities binary"
LINES = "line long, doc_id long, number int, short boolean"
#: A segment that more lines share, or that would take a task past so many pairs, is dealt out to many tasks.
CROWD, MOST_PAIRS = 200, 5_000_000
SPACES = np.array([i for i in range(0x3001) if chr(i).isspace()], np.uint32)
#: Ideographs, kana and Hangul: each says about as much as three letters.
DENSE = ((0x2E80, 0xA000), (0xAC00, 0xD7B0), (0xF900, 0xFB00), (0x20000, 0x40000))


def within(a: str, b: str, most: int) -> bool:
    """Whether ``a`` becomes ``b`` by at most ``most`` insertions, deletions and substitutions.

    Myers' bit-parallel distance on what lies between the common start and end, a band of ``2 * most + 1`` rows at a time.
    """
    start = len(commonprefix((a, b)))
    a, b = a[start:], b[start:]
    end = len(commonprefix((a[::-1], b[::-1])))
    a, b = a[: len(a) - end], b[: len(b) - end]
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > most or not a:
        return len(b) <= most
    # reach[e] has bit d set when row i of ``a`` can stand at column i + d - most of ``b`` after up to e edits.
    band, width = (1 << (2 * most + 1)) - 1, len(b)
    places: dict[str, int] = {}
    for j, c in enumerate(b):
        places[c] = places.get(c, 0) | 1 << (j + most)

    def inserted(reach: list[int], room: int) -> list[int]:
        for e in range(1, most + 1):
            reach[e] |= (reach[e - 1] | reach[e - 1] << 1) & room
        return reach

    room = lambda i: band & ((1 << max(0, width - i + most + 1)) - 1)
    reach = inserted([1 << most] + [0] * most, room(0))
    for i, c in enumerate(a):
        equal = places.get(c, 0) >> i & band
        reach = inserted([reach[e] & equal | (reach[e - 1] | reach[e - 1] >> 1 if e else 0) for e in range(most + 1)], room(i + 1))
        if not reach[most] & room(i + 1):
            return False
        reach = [r & room(i + 1) for r in reach]
    return bool(reach[most] >> (width - len(a) + most) & 1)


def all_within(letters: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray, most: int) -> np.ndarray:
    """``within`` for many pairs of texts at once.

    Each text is a column of ``letters``, with ``most`` zeros before it and at least as many after it.
    """
    band = np.arange(-most, most + 1)
    cost = np.repeat(np.where(band < 0, most + 1, band).astype(np.int8)[:, None], len(left), axis=1)
    close, pair = np.zeros(len(left), bool), np.arange(len(left))
    for i in range(int(sizes.max(initial=0)) + 1):
        end = np.flatnonzero(sizes[left] == i)
        apart = sizes[right[end]] - i
        near = np.abs(apart) <= most
        end, apart = end[near], apart[near]
        close[pair[end]] = cost[apart + most, end] <= most
        live = (sizes[left] > i) & (cost.min(axis=0) <= most)
        if live.sum() < 0.7 * len(live):
            left, right, pair, cost = left[live], right[live], pair[live], cost[:, live]
        if not live.any():
            break
        new = cost + (letters[i: i + len(band)][:, right] != letters[i + most, left])
        new[:-1] = np.minimum(new[:-1], cost[1:] + 1)
        for d in range(1, len(band)):
            new[d] = np.minimum(new[d], new[d - 1] + 1)
        cost = np.minimum(new, most + 1)
    return close


def near_earlier(texts: list[str], own: np.ndarray, side: np.ndarray, most: int, pairs: int = 1 << 16) -> np.ndarray:
    """Which texts are within ``most`` edits of one before them.

    One of the two has to be its ``own``, and if there are two sides, they have to be of different ones.  A text is
    compared no further once an earlier one is found.
    """
    # What all texts begin or end with changes no distance.
    start = len(commonprefix(texts))
    texts = [t[start:][::-1] for t in texts]
    start = len(commonprefix(texts))
    texts = [t[start:] for t in texts]
    sizes = np.array([len(t) for t in texts])
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    ends = np.cumsum(sizes)
    rows = np.repeat(np.arange(len(texts)), sizes)
    letters = np.zeros((int(sizes.max()) + 2 * most, len(texts)), np.uint32)
    letters[np.arange(len(points)) - (ends - sizes)[rows] + most, rows] = points + np.uint32(1)
    bits = np.append(np.uint64(1) << (mix(points.astype(np.uint64)) & np.uint64(63)), np.uint64(0))
    parity = np.where(sizes > 0, np.bitwise_xor.reduceat(bits, np.column_stack((ends - sizes, ends)).ravel())[::2], np.uint64(0))
    across = side.min() != side.max()
    found, waiting, apart = np.zeros(len(texts), bool), np.arange(1, len(texts)), 1
    while len(waiting):
        steps = max(1, pairs // len(waiting))
        right = np.repeat(waiting, steps)
        left = right - np.tile(np.arange(apart, apart + steps), len(waiting))
        left, right = left[left >= 0], right[left >= 0]
        ok = (own[left] | own[right]) & (np.bitwise_count(parity[left] ^ parity[right]) <= 2 * most)
        ok &= (side[left] != side[right]) if across else True
        left, right = left[ok], right[ok]
        found[right[all_within(letters, sizes, left, right, most)]] = True
        apart += steps
        waiting = waiting[(waiting >= apart) & ~found[waiting]]
    return found


def crowded_repeats(crowds: DataFrame, texts: DataFrame, edits: int, block: int = 1000) -> DataFrame:
    """The lines among ``crowds`` (``key``, ``line``, ``own``, ``n``) that are within ``edits`` of an earlier one with their key.

    The lines of a key are compared block by block in many tasks, and only those found leave a task.
    """
    parts = F.ceil(F.col("n") / block)
    dealt = crowds.join(texts, "line").withColumn("side", F.pmod(F.xxhash64("line"), parts)) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))) \
        .select("key", F.least("side", "other").alias("a"), F.greatest("side", "other").alias("b"), "side", "own", "at", "line", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["key", "a", "b"]):
            key, a, b, side, own = (table.column(c).to_numpy() for c in ("key", "a", "b", "side", "own"))
            text, edge = table.column("text").to_pylist(), borders(key, a, b)
            found = np.zeros(len(text), bool)
            for i, j in zip(edge[:-1], edge[1:], strict=True):
                # Two blocks that meet without lines of one of them have nothing to compare.
                if a[i] == b[i] or side[i:j].min() != side[i:j].max():
                    found[i:j] = near_earlier(text[i:j], own[i:j], side[i:j], edits)
            yield pa.RecordBatch.from_arrays([table.column("line").combine_chunks().filter(pa.array(found))], ["line"])

    return dealt.repartition("key", "a", "b").sortWithinPartitions("key", "a", "b", "at").drop("at").mapInArrow(lean(compare), "line long")


def line_spans(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all texts in a row, and the start, end and row of every line."""
    data, _ = text_bytes(part.column("text"))
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    sizes = pc.utf8_length(pc.fill_null(part.column("text"), "")).to_numpy(zero_copy_only=False)
    edges = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
    breaks = np.flatnonzero(points == 10)
    # A line starts where its text does and after every line break.
    starts = np.concatenate((edges[:-1], breaks + 1))
    rows = np.concatenate((np.arange(len(part)), np.searchsorted(edges, breaks, side="right") - 1))
    order = np.lexsort((starts, rows))
    starts, rows = starts[order], rows[order]
    ends = np.concatenate((starts[1:] - 1, edges[-1:]))
    last = np.concatenate((rows[1:] != rows[:-1], [True]))[: len(rows)]
    ends[last] = edges[rows[last] + 1]
    return points, starts, ends, rows


def segment_keys(hashes: RangeHashes, starts: np.ndarray, ends: np.ndarray, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """(line numbers, keys, whether they are the line's own segments) for every segment a line is found by or looks for."""
    size = ends - starts
    for less in range(edits + 1):
        length = size - less
        for i in range(edits + 1):
            a, b = i * length // (edits + 1), (i + 1) * length // (edits + 1)
            for shift in range(max(-i, less - edits + i), min(i, less + edits - i) + 1):
                ok = np.flatnonzero((a + shift >= 0) & (b + shift <= size) & (b > a))
                key = hashes(starts[ok] + a[ok] + shift, starts[ok] + b[ok] + shift) ^ mix((length[ok] * 16 + i).astype(np.uint64))
                yield ok, key, less == shift == 0


def short_runs(line: np.ndarray, rows: np.ndarray, letters: np.ndarray, short: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of short lines within the runs of lines around them, and the indexes of those lines.

    A run is as few whole lines as have ``least`` letters, from a line onwards or up to it, or all lines of a text that has
    fewer.  Equal keys are of equal lines at the same place of equal runs.
    """
    upto, shorts = (np.concatenate(([0], np.cumsum(x))) for x in (letters, short))
    at, n = np.arange(len(line)), len(line)
    ends = np.searchsorted(upto, upto[:-1] + least)
    starts = np.searchsorted(upto, upto[1:] - least, side="right") - 1
    onward, back = ends <= n, starts >= 0
    onward[onward] = rows[ends[onward] - 1] == rows[at[onward]]
    back[back] = rows[starts[back]] == rows[at[back]]
    runs = np.unique(np.concatenate((np.column_stack((at, ends))[onward], np.column_stack((starts, at + 1))[back])), axis=0)
    names, first = np.unique(rows, return_index=True)
    texts = np.column_stack((first, np.append(first[1:], n)[: len(names)]))
    texts = texts[upto[texts[:, 1]] - upto[texts[:, 0]] < least]
    whole = np.repeat(np.array([0, 1], np.uint64), (len(runs), len(texts)))
    runs = np.concatenate((runs, texts))
    some = shorts[runs[:, 1]] > shorts[runs[:, 0]]
    runs, whole = runs[some], whole[some]
    key = mix(RangeHashes(line, WORD_BASE)(runs[:, 0], runs[:, 1]) + whole)
    size = runs[:, 1] - runs[:, 0]
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    member = np.repeat(runs[:, 0], size) + place
    return mix(np.repeat(key, size) ^ mix(place.astype(np.uint64) + np.uint64(1)))[short[member]], member[short[member]]


def beside_removed(lines: list[str], gone: set[int], repeated: set[int]) -> set[int]:
    """``gone`` and the ``repeated`` lines next to it or to each other; lines without text do not part them."""
    gone = set(gone)
    for order in (range(len(lines)), range(len(lines) - 1, -1, -1)):
        after = False
        for k in order:
            if k in gone or (after and k in repeated):
                gone.add(k)
                after = True
            elif lines[k].strip():
                after = False
    return gone


def line_tables(documents: DataFrame, edits: int, min_chars: int, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Every line with text, as (hash, document, number, whether short), and pairs of line hashes (``a``, ``b``) that may be similar.

    A short line is there again, not as short, for each run that holds it.  Of a segment that many lines share, the pairs
    are not listed: ``a`` is its key and ``b`` one of its ``n`` lines, with ``own``.
    """
    least = max(min_chars, edits + 1)

    def judged(part: pa.RecordBatch):
        points, starts, ends, rows = line_spans(part)
        use = ends - starts >= least
        hashes = RangeHashes(points.astype(np.uint64) + np.uint64(1), BYTE_BASE)
        starts, ends = starts[use], ends[use]
        return points, hashes, starts, ends, hashes(starts, ends)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                points, starts, ends, rows = line_spans(part)
                number = np.arange(len(rows)) - np.searchsorted(rows, rows)
                inked, dense = (np.concatenate(([0], np.cumsum(x))) for x in (
                    ~np.isin(points, SPACES), np.any([(points >= a) & (points < b) for a, b in DENSE], axis=0)))
                use = (ends - starts >= least) | (inked[ends] > inked[starts])
                starts, ends, rows, number = starts[use], ends[use], rows[use], number[use]
                line, short = RangeHashes(points.astype(np.uint64) + np.uint64(1), BYTE_BASE)(starts, ends), ends - starts < least
                held, member = short_runs(line, rows, ends - starts + 2 * (dense[ends] - dense[starts]), short, least)
                at = np.concatenate((np.arange(len(line)), member))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate((line, held)).view(np.int64)), part.column("doc_id").take(pa.array(rows[at])),
                     pa.array(number[at], pa.int32()), pa.array(np.concatenate((short, np.zeros(len(held), bool))))],
                    ["line", "doc_id", "number", "short"])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, seen = [], np.zeros(0, np.uint64)
            for part in slices(batch, "text"):
                points, hashes, starts, ends, line = judged(part)
                # A line that a batch repeats is looked up once.
                _, once = np.unique(line, return_index=True)
                once = once[~np.isin(line[once], seen)]
                seen = np.concatenate((seen, line[once]))
                starts, ends, line = starts[once], ends[once], line[once]
                if not len(line):
                    continue
                bits = np.uint64(1) << (mix(points.astype(np.uint64)) & np.uint64(63))
                order = np.argsort(starts)
                cuts = np.column_stack((starts[order], ends[order])).ravel()
                parity = np.empty(len(line), np.uint64)
                parity[order] = np.bitwise_xor.reduceat(np.append(bits, np.uint64(0)), cuts)[::2]
                for ok, key, own in segment_keys(hashes, starts, ends, edits):
                    out.append((key, np.full(len(ok), own), line[ok], parity[ok]))
            if not out:
                continue
            columns = [np.concatenate(x) for x in zip(*out, strict=True)]
            bucket = (columns[0] >> np.uint64(33)).astype(np.int64) % buckets
            order = np.argsort(bucket, kind="stable")
            names, first = np.unique(bucket[order], return_index=True)
            parts = [np.split(c[order], first[1:]) for c in columns]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), *(pa.array([x.tobytes() for x in p], pa.binary()) for p in parts)],
                                             ["bucket", "keys", "own", "lines", "parities"])

    def meet(table: pa.Table) -> pa.Table:
        kinds = {"keys": np.uint64, "own": bool, "lines": np.uint64, "parities": np.uint64}
        keys, own, lines, parity = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in kinds.items())
        order = np.lexsort((~own, lines, keys))
        keys, own, lines, parity = keys[order], own[order], lines[order], parity[order]
        new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (lines[1:] != lines[:-1])))
        keys, own, lines, parity = keys[new], own[new], lines[new], parity[new]
        edge = borders(keys)
        sizes = np.diff(edge)
        smallest = np.argsort(sizes, kind="stable")
        few = np.zeros(len(sizes), bool)
        few[smallest] = np.cumsum((sizes * (sizes - 1) // 2)[smallest]) <= MOST_PAIRS
        few &= sizes <= CROWD
        # Lines that all only look for a segment are not alike by it.
        crowd = np.flatnonzero(np.repeat(~few & np.logical_or.reduceat(own, edge[:-1]), sizes))
        crowds = [keys[crowd], lines[crowd], own[crowd], np.repeat(sizes, sizes)[crowd]]
        few = np.repeat(few, sizes)
        keys, own, lines, parity = keys[few], own[few], lines[few], parity[few]
        left, apart, found = np.arange(len(keys) - 1), 1, []
        while len(left):
            left = left[left + apart < len(keys)]
            left = left[keys[left] == keys[left + apart]]
            right = left + apart
            # An edit changes the parity of two letters at most.
            ok = (own[left] | own[right]) & (np.bitwise_count(parity[left] ^ parity[right]) <= 2 * edits)
            found.append(np.column_stack((lines[left[ok]], lines[right[ok]])))
            apart += 1
        pairs = np.unique(np.concatenate([np.zeros((0, 2), np.uint64), *found]), axis=0)
        a, b = (np.concatenate((pairs[:, i], crowds[i])).view(np.int64) for i in (0, 1))
        own, n = (pa.concat_arrays([pa.nulls(len(pairs), t), pa.array(x, t)]) for x, t in zip(crowds[2:], (pa.bool_(), pa.int64()), strict=True))
        return pa.table({"a": a, "b": b, "own": own, "n": n})

    keyed = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    pairs = keyed.mapInArrow(lean(segments), PACKED).groupBy("bucket").applyInArrow(lean(meet), "a long, b long, own boolean, n long").distinct()
    return written(keyed.mapInArrow(lean(places), LINES), "lines"), written(pairs, "line-pairs")


def repeated_lines(documents: DataFrame, edits: int, min_chars: int, chars_per_bucket: int = 12_000_000) -> DataFrame:
    """``doc_id`` and the ``numbers`` (from 0) of its lines that repeat an earlier one, and of ``short`` ones that may by chance."""
    chars = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    lines, met = line_tables(documents, edits, min_chars, int(max(1, -(-chars // chars_per_bucket))))
    pairs, crowds = met.where("n is null").select("a", "b"), met.where("n > 0").select(F.col("a").alias("key"), F.col("b").alias("line"), "own", "n")
    place = F.struct("doc_id", "number")
    firsts = written(lines.groupBy("line").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")), "first-lines")
    wanted = written(pairs.select(F.explode(F.array("a", "b")).alias("line")).union(crowds.select("line")).distinct().join(firsts, "line")
                     .select("line", "first.*"), "compared-lines")
    text = F.split(F.col("text"), "\n", -1)[F.col("number")]
    texts = written(documents.select(F.col("doc_id").cast("long"), "text").join(wanted.hint("shuffle_hash"), "doc_id")
                    .select("line", F.struct("doc_id", "number").alias("at"), text.alias("text")).dropDuplicates(["line"]), "compared-texts") \
        if wanted.take(1) else wanted.select("line", F.struct("doc_id", "number").alias("at"), F.lit("").alias("text"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = [within(a, b, edits) for a, b in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True)]
            yield batch.select(["line"]).filter(pa.array(same, pa.bool_()))

    side = lambda name, text: texts.select(F.col("line").alias(name), F.col("at").alias(f"{name}_at"), F.col("text").alias(text))
    near = pairs.join(side("a", "x"), "a").join(side("b", "y"), "b") \
        .select(F.when(F.col("a_at") > F.col("b_at"), F.col("a")).otherwise(F.col("b")).alias("line"), "x", "y") \
        .mapInArrow(lean(verify), "line long").union(crowded_repeats(crowds, texts, edits)).distinct().withColumn("near", F.lit(True))
    # Only lines that repeat or resemble an earlier one can lose a place.
    judged = written(firsts.join(near, "line", "left").where("n > 1 or near"), "repeated-lines")
    later = lines.join(judged, "line").where(F.col("near") | (F.col("first") != place))
    return later.groupBy("doc_id").agg(F.collect_set(F.when(~F.col("short"), F.col("number"))).alias("numbers"),
                                       F.collect_set(F.when(F.col("short"), F.col("number"))).alias("short")).where(F.size("numbers") > 0)


def remove_repeated_lines(documents: DataFrame, edits: int = 2, min_chars: int = 20) -> DataFrame:
    """Documents without the lines that are within ``edits`` edits of an earlier line.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same one, judged on the input.  Lines end
    at ``\\n``.  A line of fewer than ``min_chars`` characters can be equal to another by chance.  It goes if it equals an
    earlier line and stands beside a removed one, or if lines of ``min_chars`` letters around it, or its whole text, are
    repeated with it; an ideograph counts as three letters.  Short lines without text stay.  All columns stay; ``text``
    loses the lines, and ``n_lines`` and ``n_removed`` are added in place of any columns of those names.  A null text has
    no lines and stays null.  Rows without ``doc_id`` stay as they are, and rows that repeat one are one document.
    """
    documents = documents.drop("n_lines", "n_removed")
    names = documents.columns
    repeated = written(repeated_lines(documents, edits, min_chars), "removed-lines")\
        .withColumnsRenamed({"doc_id": "__doc_id", "numbers": "__numbers", "short": "__short"})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = batch.column("text").to_pylist(), [], []
            for i, (numbers, short) in enumerate(zip(batch.column("__numbers").to_pylist(), batch.column("__short").to_pylist(), strict=True)):
                counts.append(0 if texts[i] is None else texts[i].count("\n") + 1)
                gone = set(numbers or ())
                if gone:
                    lines = texts[i].split("\n")
                    gone = beside_removed(lines, gone, set(short)) if short else gone
                    texts[i] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
                removed.append(len(gone))
            columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], [*names, "n_lines", "n_removed"])

    joined = documents.join(repeated.hint("shuffle_hash"), documents["doc_id"] == repeated["__doc_id"], "left").drop("__doc_id")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return joined.mapInArrow(lean(cut), f"{schema}, n_lines long, n_removed long")


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier line equals or nearly equals."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
