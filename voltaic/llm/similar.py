"""Near-duplicate documents: a Jaccard join of word n-gram sets by chosen paths.

Sets are split recursively on sampled tokens that their members share.  Sets
that agree on a whole path of samples meet in a small bucket and are compared
there.  One run finds a pair of the wanted similarity with a known chance, so
runs are repeated until the target recall.  What the buckets link is then
compared exactly, shingle by shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.memory import lean
from voltaic.llm.storage import written
from voltaic.llm.words import mix, slices, text_bytes, window_hashes, word_hashes
from voltaic.operators.graph import connected_components
from voltaic.session import read_table

COORDINATES = 64
SALTS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingles(part: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and row of every ``size``-word shingle, and the words' hash of each row; shorter texts are one shingle."""
    words, rows = word_hashes(*text_bytes(part.column("text")))
    hashes, first = window_hashes(words, rows, size)
    owners = rows[first]
    borders = np.searchsorted(rows, np.arange(len(part) + 1))
    whole = np.zeros(len(part), np.uint64)
    full = np.flatnonzero(np.diff(borders))
    if len(full):
        place = np.arange(len(words), dtype=np.uint64) - borders[rows].astype(np.uint64)
        whole[full] = np.add.reduceat(mix(words + place * np.uint64(0x9E3779B97F4A7C15)), borders[full])
    short = np.flatnonzero((np.diff(borders) > 0) & (np.diff(borders) < size))
    hashes, owners = np.concatenate((hashes, mix(whole[short]))), np.concatenate((owners, short))
    order = np.argsort(owners, kind="stable")
    return hashes[order], owners[order], whole


def sketch(documents: DataFrame, size: int) -> DataFrame:
    """Per document with words: a key of its word sequence and one minimum hash per coordinate."""

    def minima(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, owners, whole = shingles(part, size)
                if not len(owners):
                    continue
                rows, first = np.unique(owners, return_index=True)
                least = np.column_stack([np.minimum.reduceat((hashes * s) >> np.uint64(32), first) for s in SALTS]).astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows)), pa.array(whole[rows].view(np.int64)), pa.array([r.tobytes() for r in least])],
                    ["doc_id", "words_key", "sketch"])

    keyed = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    return keyed.mapInArrow(lean(minima), "doc_id long, words_key long, sketch binary")


def runs_needed(depth: int, recall: float) -> int:
    """Runs after which a pair at the threshold has shared a path of ``depth`` samples with a chance of ``recall``."""
    survives = 1.0
    for _ in range(depth):
        survives = 1 - math.exp(-survives)
    return math.ceil(math.log(1 - recall) / math.log(1 - survives))


def chosen_paths(texts: DataFrame, similarity: float, depth: int, recall: float) -> DataFrame:
    """The (path, id) pairs of every text: on average 1 / ``similarity`` branches for each sample of a path."""
    runs, limit = runs_needed(depth, recall), np.uint64(2 ** 64 / (similarity * COORDINATES))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint32).reshape(-1, COORDINATES).astype(np.uint64)
            rows = np.tile(np.arange(len(batch)), runs)
            nodes = np.repeat(mix(np.arange(1, runs + 1, dtype=np.uint64)), len(batch))
            for _ in range(depth):
                new = []
                for i, salt in enumerate(SALTS):
                    chosen = np.flatnonzero(mix(nodes ^ salt) < limit)
                    new.append((mix((nodes[chosen] + salt) ^ mix(least[rows[chosen], i] + np.uint64(i << 32))), rows[chosen]))
                nodes, rows = (np.concatenate(x) for x in zip(*new, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), batch.column("id").take(pa.array(rows))], ["path", "id"])

    return texts.select("id", "sketch").mapInArrow(lean(walk), "path long, id long")


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut rows sorted by ``keys`` into tables that hold whole groups."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        values = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
        joined = held and all(held[-1].column(k)[-1] == batch.column(k)[0] for k in keys)
        if held and not joined:
            yield pa.Table.from_batches(held)
            held = []
        if len(change):
            yield pa.Table.from_batches([*held, batch.slice(0, change[-1])])
            held = [batch.slice(change[-1])]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def borders(*keys: np.ndarray) -> np.ndarray:
    """Where each group of equal keys starts, and the end."""
    return np.concatenate(([0], np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1, [len(keys[0])]))


def linked(n: int, similar) -> np.ndarray:
    """For each of ``n`` rows the first row of its component; ``similar(i, rows)`` says which ``rows`` are like ``i``.

    Each row is compared with those not reached yet, so a group of near copies takes one comparison a row.
    """
    first, left = np.arange(n), np.arange(n)
    while len(left):
        queue, left = [left[0]], left[1:]
        start = queue[0]
        while queue and len(left):
            hit = similar(queue.pop(), left)
            first[left[hit]] = start
            queue += left[hit].tolist()
            left = left[~hit]
    return first


def bucket_links(members: DataFrame, agreement: float) -> DataFrame:
    """Edges that join the similar texts of every bucket (``path``, ``part``), at most one fewer than it has texts."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["path", "part"]):
            ids = table.column("id").to_numpy()
            marks = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint32).reshape(-1, COORDINATES)
            edge = borders(table.column("path").to_numpy(), table.column("part").to_numpy())
            size, out = np.diff(edge), []
            two = edge[:-1][size == 2]
            alike = (marks[two] == marks[two + 1]).mean(axis=1) >= agreement
            out.append((ids[two[alike]], ids[two[alike] + 1]))
            for a, b in zip(edge[:-1][size > 2], edge[1:][size > 2], strict=True):
                own = marks[a:b]
                first = linked(b - a, lambda i, rows, own=own: (own[rows] == own[i]).mean(axis=1) >= agreement)
                more = first != np.arange(b - a)
                out.append((ids[a:b][first[more]], ids[a:b][more]))
            src, dst = (np.concatenate(x) for x in zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

    return members.repartition("path", "part").sortWithinPartitions("path", "part").mapInArrow(lean(compare), "src long, dst long")


def candidate_groups(texts: DataFrame, similarity: float, depth: int, recall: float, bucket_rows: int) -> DataFrame:
    """Groups (``id``, ``component``) that hold every pair found by chosen paths, and some looser ones."""
    paths = written(chosen_paths(texts, similarity, depth, recall), "chosen-paths")
    shared = written(paths.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-paths")
    parts = F.ceil(F.col("n") / bucket_rows)
    members = paths.join(shared, "path").join(texts.select("id", "sketch"), "id") \
        .select("path", F.pmod(F.xxhash64("id", "path"), parts).cast("long").alias("part"), "n", "id", "sketch")
    # Four standard deviations of the estimate below the threshold, so that no real pair is missed here.
    loose = similarity - 4 * math.sqrt(similarity * (1 - similarity) / COORDINATES)
    edges = written(bucket_links(members.drop("n"), loose).distinct(), "bucket-links")
    # A path that more texts share than one bucket takes: the parts' first members meet as well.
    large = members.where(F.col("n") > bucket_rows).join(edges.select(F.col("dst").alias("id")).distinct(), "id", "left_anti")
    edges = edges.union(bucket_links(large.withColumn("part", F.lit(0).cast("long")).drop("n"), loose))
    linked_ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return connected_components(linked_ids, edges)


def exact_links(sets: DataFrame, similarity: float, block: int = 1024) -> DataFrame:
    """Compare all members of each group exactly: ``id``, ``first`` (a linked member or itself) and ``links``.

    ``sets`` has ``component``, ``size``, ``id``, ``copies`` and ``shingles``.  Large groups are compared block by block
    in many tasks.
    """
    n = F.ceil(F.col("size") / block)
    own = F.pmod(F.xxhash64("id"), n)
    dealt = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), n - 1))) \
        .select("component", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "id", "copies", "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["component", "a", "b"]):
            ids, copies, own, a, b, group = (table.column(c).to_numpy() for c in ("id", "copies", "own", "a", "b", "component"))
            sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
            first, links, edge = ids.copy(), np.zeros(len(ids), np.int64), borders(group, a, b)
            for i, j in zip(edge[:-1], edge[1:], strict=True):
                if j - i == 1:
                    continue
                sizes = np.array([len(s) for s in sets[i:j]])
                flat, rows = np.concatenate(sets[i:j]), np.repeat(np.arange(j - i), sizes)
                _, column, times = np.unique(flat, return_inverse=True, return_counts=True)
                common = np.full((j - i, j - i), 0, np.float32)
                places = np.cumsum(times > 1) - 1
                keep = times[column] > 1
                rows, column = rows[keep], places[column[keep]]
                # The shingles that several members have, a few thousand at a time.
                for low in range(0, int(places[-1]) + 1, 4096):
                    inside = (column >= low) & (column < low + 4096)
                    has = np.zeros((j - i, 4096), np.float32)
                    has[rows[inside], column[inside] - low] = 1
                    common += has @ has.T
                alike = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
                np.fill_diagonal(alike, False)
                if a[i] != b[i]:
                    alike &= own[i:j, None] != own[i:j]
                links[i:j] = alike @ copies[i:j]
                first[i:j] = ids[i:j][linked(j - i, lambda x, rows, alike=alike: alike[x, rows])]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(first), pa.array(links)], ["id", "first", "links"])

    return dealt.repartition("component", "a", "b").sortWithinPartitions("component", "a", "b").mapInArrow(lean(compare), "id long, first long, links long")


def similar_documents(documents: DataFrame, shingle: int = 5, similarity: float = 0.8, depth: int = 3, recall: float = 0.999,
                      bucket_rows: int = 2000) -> DataFrame:
    """Class and links of every document: ``doc_id``, ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their sets of ``shingle``-word sequences is at least
    ``similarity``; ``n_links`` counts a document's links, exact copies included, and ``class_id`` is the smallest id that
    links lead to.  A pair right at the threshold is found with a chance of ``recall``, closer ones with a higher one.
    Texts with the same words are compared once.  A text of fewer words than ``shingle`` is a shingle of its own.  A
    document without words, or with null text, has no links.  Rows without ``doc_id`` are left out; rows that repeat one
    count as copies.  Other columns are ignored.
    """
    sketches = written(sketch(documents, shingle), "sketches").withColumn("check", F.xxhash64("sketch"))
    key = ["words_key", "check"]
    texts = written(sketches.groupBy(*key).agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"),
                                               F.first("sketch").alias("sketch")), "distinct-texts")
    found = candidate_groups(texts, similarity, depth, recall, bucket_rows)
    size = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = written(found.join(size, "component").join(texts.select("id", "copies"), "id"), "candidate-groups")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, owners, _ = shingles(part, shingle)
                edge = np.searchsorted(owners, np.arange(len(part) + 1))
                sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(edge[:-1], edge[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("component", "size", "id", "copies")), pa.array(sets, pa.binary())],
                                                 ["component", "size", "id", "copies", "shingles"])

    text = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    sets = text.join(members.hint("shuffle_hash"), "id").mapInArrow(lean(sets_of), "component long, size long, id long, copies long, shingles binary")
    links = written(exact_links(sets, similarity), "exact-links")
    classes = connected_components(links.select("id").distinct(), links.select(F.col("id").alias("src"), F.col("first").alias("dst")))
    summed = links.groupBy("id").agg(F.sum("links").alias("links"))
    judged = written(texts.select(*key, "id", "copies").join(classes, "id", "left").join(summed, "id", "left")
                     .select(*key, F.coalesce("component", "id").alias("class_id"),
                             (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "judged-texts")
    known = sketches.select("doc_id", *key).join(judged, key).select("doc_id", "class_id", "n_links")
    empty = documents.where(F.col("doc_id").isNotNull() & ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    own = F.col("doc_id").cast("long")
    return known.union(empty.select(own.alias("doc_id"), own.alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def one_of_each(documents: DataFrame, **options) -> DataFrame:
    """The documents without those that have a near copy with a smaller id, by ``similar_documents``."""
    others = similar_documents(documents, **options).where("class_id <> doc_id").select("doc_id").distinct()
    return documents.join(others.hint("shuffle_hash"), "doc_id", "left_anti").select(*documents.columns)
