"""Removal of passages that occur earlier in the corpus.

Every window of a fixed number of words is hashed (Rabin-Karp) and counted
across all documents.  Words in windows whose sequence starts earlier somewhere
else are removed, as maximal intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.memory import lean
from voltaic.llm.storage import written
from voltaic.llm.words import slices, text_bytes, window_hashes, word_hashes, word_spans
from voltaic.session import read_table

#: One row per chunk of text and bucket: document ids, how many windows of each, their first words and their hashes.
#: Windows without hashes are known to repeat.
PACKED = "bucket int, docs binary, counts binary, starts binary, hashes binary"
SPANS = "doc_id long, spans array<int>"
#: Base of a second hash of every window, which chooses its bucket.
BUCKET_BASE = 0xA0761D6478BD642F


def _squeeze(values: np.ndarray) -> bytes:
    """Compressed bytes, all low bytes first, then all higher ones."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T) if len(values) else values
    return len(values).to_bytes(4, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _stretch(data: bytes, dtype: type) -> np.ndarray:
    n, size = int.from_bytes(data[:4], "little"), np.dtype(dtype).itemsize
    raw = np.frombuffer(pa.decompress(data[4:], n * size, "zstd", asbytes=True), np.uint8) if n else np.zeros(0, np.uint8)
    return np.ascontiguousarray(raw.reshape(size, n).T).view(dtype).ravel()


def _rows(buckets: np.ndarray, docs: np.ndarray, starts: np.ndarray, hashes: np.ndarray | None) -> pa.RecordBatch:
    """Pack windows, given in order of document and start, by bucket."""
    order = np.argsort(buckets, kind="stable")
    buckets, docs, starts = buckets[order], docs[order], starts[order]
    hashes = None if hashes is None else hashes[order]
    keys, first = np.unique(buckets, return_index=True)
    out = {name: [] for name in ("docs", "counts", "starts", "hashes")}
    for a, b in zip(first, np.append(first[1:], len(buckets))[: len(first)], strict=True):
        at = np.flatnonzero(np.concatenate(([True], docs[a + 1: b] != docs[a: b - 1])))
        out["docs"].append(_squeeze(docs[a:b][at]))
        out["counts"].append(_squeeze(np.diff(np.append(at, b - a)).astype(np.uint32)))
        out["starts"].append(_squeeze(starts[a:b].astype(np.uint32)))
        out["hashes"].append(None if hashes is None else hashes[a:b].tobytes())
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int32()), *(pa.array(v, pa.binary()) for v in out.values())],
                                      ["bucket", *out])


def _later(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray, others: np.ndarray | None = None) -> np.ndarray:
    """Which windows have the hash of one that starts earlier.  Ties in document and start are the same window.

    With ``others``, a second hash of each window, that has to be equal as well.
    """
    if not len(hashes):
        return np.zeros(0, bool)
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    same = np.concatenate(([False], ranked[1:] == ranked[:-1]))
    shared = same | np.concatenate((same[1:], [False]))[: len(same)]
    order = order[shared]
    order = order[np.lexsort((starts[order], docs[order], hashes[order]))]
    h, d, s = hashes[order], docs[order], starts[order]
    new = np.concatenate(([True], h[1:] != h[:-1]))[: len(h)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(h)), 0))
    later = np.zeros(len(hashes), bool)
    later[order] = (d != d[first]) | (s != s[first])
    if others is not None:
        later[order] &= others[order] == others[order][first]
    return later


def _home(docs: np.ndarray, buckets: int) -> np.ndarray:
    return (docs * 0x9E3779B1 >> 7) % buckets


def repeated_spans(documents: DataFrame, window: int, chars_per_bucket: int = 12_000_000) -> DataFrame:
    """Word intervals of each document that windows seen earlier cover: ``doc_id`` and ``spans``, start and end by turns."""
    # The size of the text sets how many parts the windows are dealt to, so that one part fits a task.
    chars = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = int(max(1, -(-chars // chars_per_bucket)))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in slices(batch, "text", 12 << 20)):
            chunk = chunk.take(pc.sort_indices(chunk.column("doc_id")))
            found = []
            for part in slices(chunk, "text"):
                hashes, rows = word_hashes(*text_bytes(part.column("text")))
                keys, first = window_hashes(hashes, rows, window)
                others, _ = window_hashes(hashes, rows, window, BUCKET_BASE)
                begins = np.searchsorted(rows, rows[first])
                found.append((keys, part.column("doc_id").to_numpy()[rows[first]], first - begins, others))
            if not found:
                continue
            hashes, docs, starts, others = (np.concatenate(x) for x in zip(*found, strict=True))
            # Repeats within the chunk need no counting elsewhere, so a hot passage leaves each chunk once.
            later = _later(hashes, docs, starts, others)
            # Windows meet only where the second hash agrees on the bucket, so more text makes the comparison stricter.
            yield _rows((others[~later] >> np.uint64(1)).astype(np.int64) % buckets, docs[~later], starts[~later], hashes[~later])
            yield _rows(_home(docs[later], buckets), docs[later], starts[later], None)

    def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        cols = [table.column(c).to_pylist() for c in ("docs", "counts", "starts")]
        docs = [np.repeat(_stretch(d, np.int64), _stretch(n, np.uint32)) for d, n in zip(*cols[:2], strict=True)]
        return np.concatenate([np.zeros(0, np.int64), *docs]), np.concatenate([np.zeros(0, np.int64), *(_stretch(s, np.uint32) for s in cols[2])])

    def count(table: pa.Table) -> pa.Table:
        known = table.filter(pc.is_null(table.column("hashes")))
        table = table.filter(pc.is_valid(table.column("hashes")))
        docs, starts = unpack(table)
        hashes = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(h, np.uint64) for h in table.column("hashes").to_pylist())])
        later = _later(hashes, docs, starts)
        docs, starts = docs[later], starts[later]
        order = np.lexsort((starts, docs))
        return pa.concat_tables([known, pa.Table.from_batches([_rows(_home(docs, buckets)[order], docs[order], starts[order], None)]).cast(known.schema)])

    def merge(table: pa.Table) -> pa.Table:
        docs, starts = unpack(table)
        order = np.lexsort((starts, docs))
        docs, starts = docs[order], starts[order]
        new_doc = np.concatenate(([True], docs[1:] != docs[:-1]))[: len(docs)]
        new = np.flatnonzero(new_doc | np.concatenate(([True], starts[1:] > starts[:-1] + window))[: len(docs)])
        last = np.append(new[1:], len(docs)) - 1 if len(new) else new
        pairs = np.column_stack((starts[new], starts[last] + window)).astype(np.int32).ravel()
        owner, n = np.unique(docs[new], return_counts=True)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(2 * n))), pa.int32()), pa.array(pairs))
        return pa.table({"doc_id": pa.array(owner, pa.int64()), "spans": lists})

    keyed = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    return keyed.mapInArrow(lean(windows), PACKED).groupBy("bucket").applyInArrow(lean(count), PACKED) \
        .groupBy("bucket").applyInArrow(lean(merge), SPANS)


def remove_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """Documents without the passages of ``window`` or more words that also start earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same one, judged on the input.  All
    columns stay; ``text`` loses the repeated words and the white space after each, and ``n_words`` and ``n_removed`` are
    added in place of any columns of those names.  A null text counts as empty and stays null.  A row without ``doc_id``
    stays as it is.  Rows that repeat a ``doc_id`` are one document, so exact repeats both stay.  Two different passages
    are taken for equal with a chance of about n**2 / (b * 2**65) for n windows in b buckets of 12 million characters:
    two hashes have to agree, the second one on the bucket.
    """
    documents = documents.drop("n_words", "n_removed")
    spans = written(repeated_spans(documents, window), "repeated-spans").select(F.col("doc_id").alias("__doc_id"), F.col("spans").alias("__spans"))
    names = documents.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                starts, _, rows = word_spans(data, offsets)
                first = np.searchsorted(rows, np.arange(len(part) + 1))
                removed, texts = np.zeros(len(part), np.int64), part.column("text").to_pylist()
                for i, spans in enumerate(part.column("__spans").to_pylist()):
                    if spans:
                        at, kept = int(offsets[i]), []
                        for a, b in zip(spans[::2], spans[1::2], strict=True):
                            kept.append(data[at: starts[first[i] + a]].tobytes())
                            at = int(starts[first[i] + b]) if first[i] + b < first[i + 1] else int(offsets[i + 1])
                            removed[i] += b - a
                        texts[i] = b"".join([*kept, data[at: offsets[i + 1]].tobytes()]).decode()
                columns = [pa.array(texts, pa.string()) if c == "text" else part.column(c) for c in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(first)), pa.array(removed)], [*names, "n_words", "n_removed"])

    joined = documents.join(spans.hint("shuffle_hash"), documents["doc_id"] == spans["__doc_id"], "left").drop("__doc_id")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return joined.mapInArrow(lean(cut), f"{schema}, n_words long, n_removed long")


def kept_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to earlier passages of 20 words, and a digest of the rest."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"), window=20)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
