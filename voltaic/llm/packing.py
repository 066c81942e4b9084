"""Best-fit packing of tokenised documents into training sequences of a fixed length.

Packing plans over a histogram of lengths, not over documents: at most one
count per length decides where everything goes.  Documents then take the
planned places by their rank within their length.
"""

from __future__ import annotations

import bisect
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.llm.memory import kept, lean
from voltaic.llm.storage import written
from voltaic.session import read_table

PIECE = "piece int, start long, length long, ids binary"
#: A word whose ids do not depend on its case or its neighbours, and perhaps one mark after it.
PLAIN = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"


def _load(path: str) -> tuple:
    """The tokenizer of a file and the ids of words it has encoded."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path), {}


def _word_ids(path: str, words: list[str], most: int = 600_000) -> list[bytes]:
    """Token ids of each word as little-endian 32-bit integers; up to ``most`` words are remembered."""
    tokenizer, known = kept(path, lambda: _load(path))
    new = [w for w in words if w not in known]
    if len(known) + len(new) > most:
        known.clear()
        new = words
    for i in range(0, len(new), 4096):
        part = new[i: i + 4096]
        for word, e in zip(part, tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
            known[word] = np.array(e.ids, "<u4").tobytes()
    return [known[w] for w in words]


def token_ids(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row and where each text's ids begin and end.

    For tokenizers that drop white space: a text's ids are those of its words in order, so every distinct word is
    encoded once.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary
    plain = pc.match_substring_regex(distinct, PLAIN)
    # Plain words share the ids of their lower-case stem; the mark after it is a token of its own.
    mark = pc.if_else(plain, pc.if_else(pc.ends_with(distinct, "."), 1, pc.if_else(pc.ends_with(distinct, ","), 2, 0)), 0)
    stems = pc.if_else(plain, pc.utf8_lower(pc.utf8_rtrim(distinct, ".,")), distinct).dictionary_encode()
    ids = _word_ids(path, [*stems.dictionary.to_pylist(), "", ".", ","])
    tails, ids = ids[-3:], ids[:-3]
    per_word = [ids[s] + tails[m] if m else ids[s] for s, m in zip(stems.indices.to_pylist(), mark.to_pylist(), strict=True)]
    lengths = np.fromiter(map(len, per_word), np.int64, len(per_word)) // 4
    flat, first = np.frombuffer(b"".join(per_word), "<u4"), np.concatenate(([0], np.cumsum(lengths)))
    used = coded.indices.to_numpy(zero_copy_only=False)
    each = lengths[used]
    ends = np.concatenate(([0], np.cumsum(each)))
    out = flat[np.repeat(first[used] - ends[:-1], each) + np.arange(ends[-1])]
    offsets = np.asarray(words.offsets)
    return out, ends[offsets - offsets[0]]


def token_pieces(documents: DataFrame, tokenizer_path: str, sequence_length: int, end_id: int = 0) -> DataFrame:
    """Token ids of every document, ended by ``end_id`` and cut into pieces of ``sequence_length``.

    Returns ``doc_id`` with ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers).  Only documents above that length have several pieces.  An empty or null
    text has the end id alone.  Other columns are ignored, and repeated rows stay.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 2000):
                batch = whole.slice(at, 2000)
                ids, ends = token_ids(batch.column("text"), tokenizer_path)
                ends = ends + np.arange(len(ends))
                ids = np.insert(ids, ends[1:] - np.arange(1, len(ends)), end_id).astype("<u4") if len(ids) else np.full(len(batch), end_id, "<u4")
                sizes = np.diff(ends)
                n = -(-sizes // sequence_length)
                row = np.repeat(np.arange(len(sizes)), n)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                start = piece * sequence_length
                length = np.minimum(sizes[row] - start, sequence_length)
                borders = np.concatenate(([0], np.cumsum(length) * 4))
                data = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(borders), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), data.cast(pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    return documents.select("doc_id", "text").mapInArrow(lean(cut), f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {PIECE}")


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Each row says: of length ``length``, the ranks from ``first`` up to ``last`` (excluded) go to the sequences from
    ``sequence`` on, ``each`` of them side by side in one, from ``offset`` on.  Sequences with the same room are handled
    together, so the work depends on the number of lengths, not of documents.
    """
    room: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    seats, sequences = [], 0

    def put(left: int, first: int, n: int) -> None:
        if left and n:
            if left not in room:
                room[left] = []
                bisect.insort(sizes, left)
            room[left].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                new = -(-left // (capacity // length))
                put(capacity, sequences, new)
                sequences += new
                continue
            free = sizes[at]
            first, n = room[free].pop()
            if not room[free]:
                del room[free], sizes[at]
            each = free // length
            full = min(n, left // each)
            taken, used = (full * each, full) if full else (left, 1)
            seats.append((length, rank, rank + taken, first, each, capacity - free))
            put(free, first + used, n - used)
            put(free - length * (each if full else taken), first, used)
            rank, left = rank + taken, left - taken
    return seats


def pack(pieces: DataFrame, sequence_length: int, group_rows: int = 5_000) -> DataFrame:
    """Give every row a place: ``sequence_id`` and ``offset`` in a sequence of at most ``sequence_length``.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (from 1 to ``sequence_length``); its other columns stay, but for
    earlier ones named like the two new ones.  Sequences are gapless from 0.  A length that many rows have is ranked in
    groups of about ``group_rows``, so that a task holds few of them.
    """
    spark = pieces.sparkSession
    pieces = written(pieces.drop("sequence_id", "offset"), "packing-pieces")
    # One count per length: as many rows as a sequence has tokens, whatever the corpus.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    groups = spark.createDataFrame([(length, -(-n // group_rows)) for length, n in counts.items()], "length long, __groups long")
    keyed = pieces.join(F.broadcast(groups), "length").withColumn("__group", F.pmod(F.xxhash64("doc_id", "piece"), "__groups")).drop("__groups")
    before = Window.partitionBy("length").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy("length", "__group").agg(F.count(F.lit(1)).alias("__n")) \
        .select("length", "__group", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    rank = F.row_number().over(Window.partitionBy("length", "__group").orderBy("doc_id", "piece"))
    ranked = keyed.withColumn("__rank", rank - 1).join(offsets, ["length", "__group"]).withColumn("__rank", F.col("__rank") + F.col("__before"))
    seats = spark.createDataFrame(plan(counts, sequence_length),
                                  "length long, __first long, __last long, __sequence long, __each long, __offset long")
    place = F.col("__rank") - F.col("__first")
    # The plan's size is bounded by the number of lengths.
    return ranked.join(F.broadcast(seats), (ranked["length"] == seats["length"]) & F.col("__rank").between(F.col("__first"), F.col("__last") - 1)) \
        .select(*[ranked[c] for c in pieces.columns],
                (F.col("__sequence") + F.floor(place / F.col("__each"))).alias("sequence_id"),
                (F.col("__offset") + place % F.col("__each") * ranked["length"]).alias("offset"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, sequence_length: int = 2048) -> DataFrame:
    """Where each document's tokens go in sequences of 2048, with a checksum of the ids.

    The tokenizer file defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), path, sequence_length)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), sequence_length)
