"""Token counts by byte-pair merging, for budgets and length filters that need no token ids.

A word starts as one symbol per character.  A heap holds the neighbouring pairs
that form a piece; the pair of the lowest rank, then the leftmost, merges, and a
linked list joins its neighbours.  Every merge takes one symbol away, so the
count is known without naming a single token.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.memory import kept, lean
from voltaic.llm.words import slices, text_bytes
from voltaic.session import read_table

SPACE = "▁"
#: Bits of a heap entry that hold the pair's place; the rank is above them.
PLACE = 40


class PieceTable:
    """Ranks of a SentencePiece byte-pair model's pieces, and where no merge can cross.

    For models with byte fallback, a space put before each text and no other normalisation.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        with open(model_file, "rb") as f:
            model = sentencepiece.SentencePieceProcessor(model_proto=f.read())
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        ids.sort(key=lambda i: (-model.get_score(i), i))
        pieces = [model.id_to_piece(i).replace(SPACE, " ") for i in ids]
        self.ranks = {p: rank for rank, p in enumerate(pieces)}
        self.sizes = [len(p) for p in pieces]
        self.longest = max(self.sizes, default=1)
        self.characters = {p for p in pieces if len(p) == 1}
        # Bytes that stand side by side in some piece, and those inside one character.
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True
        for piece in pieces:
            spelt = np.frombuffer(piece.encode(), np.uint8)
            self.joined[spelt[:-1], spelt[1:]] = True

    def count(self, word: str) -> int:
        """Tokens of ``word``; a character without a piece counts once per byte."""
        ranks, sizes, n = self.ranks, self.sizes, len(word)
        # ends[i] is where the symbol that starts at i ends, or i itself once it has merged into the one before it.
        ends, before = [*range(1, n + 1), 0], list(range(-1, n))
        heap = [ranks[pair] << PLACE | i for i in range(n - 1) if (pair := word[i: i + 2]) in ranks]
        heapify(heap)
        symbols = n
        while heap:
            top = heappop(heap)
            i = top & (1 << PLACE) - 1
            middle = ends[i]
            end = ends[middle]
            if end - i != sizes[top >> PLACE]:
                continue  # one of the two has merged otherwise since
            symbols -= 1
            ends[i], ends[middle], before[end] = end, middle, i
            left = before[i]
            if left >= 0 and (rank := ranks.get(word[left:end])) is not None:
                heappush(heap, rank << PLACE | left)
            if end < n and (rank := ranks.get(word[i: ends[end]])) is not None:
                heappush(heap, rank << PLACE | i)
        if not self.characters.issuperset(word):
            symbols += sum(len(c.encode()) - 1 for i, c in enumerate(word) if ends[i] == i + 1 and c not in self.characters)
        return symbols

    def count_all(self, texts: pa.Array, known: dict[str, int], most: int = 400_000) -> np.ndarray:
        """Tokens of each text, nulls as empty ones.  Every distinct word is counted once.

        ``known`` carries the counts of up to ``most`` words of at most 40 characters from one call to the next.
        """
        texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), SPACE, " ")
        texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " "))
        data, offsets = text_bytes(texts)
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = ~self.joined[data[:-1], data[1:]]
        cut[offsets] = True
        borders = np.flatnonzero(cut)
        words = pa.LargeStringArray.from_buffers(len(borders) - 1, pa.py_buffer(borders), pa.py_buffer(data)).dictionary_encode()
        counts = []
        for word in words.dictionary.to_pylist():
            n = known.get(word)
            if n is None:
                n = self.count(word)
                if len(word) <= 40:
                    if len(known) >= most:
                        known.clear()
                    known[word] = n
            counts.append(n)
        up_to = np.concatenate(([0], np.cumsum(np.array(counts, np.int64)[np.asarray(words.indices)])))
        return np.diff(up_to[np.searchsorted(borders, offsets)])


def count_tokens(documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    ``documents`` has ``doc_id`` and ``text``; the result has one row for each of its rows, repeated ones too, with
    ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.  A null text counts as an empty one, which has no
    tokens.  Texts are counted whole, whatever their length.  Other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = kept(model_file, lambda: (PieceTable(model_file), {}))
        for batch in batches:
            for part in slices(batch, "text"):
                sizes = pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), sizes, pa.array(table.count_all(part.column("text"), known))],
                                                 ["doc_id", "n_bytes", "n_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(lean(count), f"doc_id {kind}, n_bytes long, n_tokens long") \
        .withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Token counts of all documents, flagging those above 4,096 tokens.

    The model defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, tables_dir, "documents"), path)
