"""SentencePiece encoding and decoding over a lattice of pieces.

Each task looks up all substrings of its new words, up to the longest piece's
length, in the piece table.  The matches are the edges of the word's lattice, and
a fold over its positions keeps the best way to each.  In a byte-pair model that
way is the one whose neighbouring pieces would not have merged otherwise, and
there is exactly one, so the ids are those of the SentencePiece library.  The
lattice stays inside the task: as joined tables, the edges and the words of all
documents would be shuffled, several times the size of the text.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.memory import kept, lean
from voltaic.llm.words import BYTE_BASE, mix
from voltaic.session import read_table

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class Lattice:
    """The piece table of a byte-pair model, and the words encoded so far (at most ``most`` at a time)."""

    def __init__(self, model_file: str, most: int = 250_000):
        import sentencepiece

        with open(model_file, "rb") as f:
            model = sentencepiece.SentencePieceProcessor(model_proto=f.read())
        kinds = [(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]
        self.bytes = {int(p[3:5], 16): i for i, p in kinds if model.is_byte(i)}
        self.pieces = {p: i for i, p in kinds if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.scores = {p: model.get_score(i) for p, i in self.pieces.items()}
        self.most = most
        self.words: dict[str, bytes] = {}
        # One id more stands for any character without a piece; nothing merges with it.
        self.other = len(kinds)
        self.names = {i: p for p, i in self.pieces.items()} | {self.other: "\0"}
        # The piece table by length: hashes of all beginnings of pieces, with the id of those that are whole pieces.
        begun: list[dict[int, int]] = [{} for _ in range(max(map(len, self.pieces)))]
        for piece, i in self.pieces.items():
            h = 0
            for at, c in enumerate(piece):
                h = (h * BYTE_BASE + ord(c) + 1) % 2**64
                begun[at].setdefault(h, -1)
            begun[-1 + len(piece)][h] = i
        self.table = [(np.array(sorted(t), np.uint64), np.array([t[h] for h in sorted(t)])) for t in begun]
        # Pairs of pieces judged so far.  A slot keeps the last pair that fell on it.
        self.pairs, self.apart = np.full(1 << 21, -1), np.zeros(1 << 21, bool)

    def merged(self, text: str) -> list[str]:
        """``text`` after all merges, best score first and then from the left."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
            score = max(scores)
            if score == -math.inf:
                break
            at = scores.index(score)
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which pairs of neighbouring pieces byte-pair merging would leave as they are."""
        pairs = left * (self.other + 1) + right
        slots = (mix(pairs.astype(np.uint64)) & np.uint64(len(self.pairs) - 1)).astype(np.int64)
        apart, new = self.apart[slots], np.flatnonzero(self.pairs[slots] != pairs)
        if len(new):
            found, back = np.unique(pairs[new], return_inverse=True)
            names = [(self.names[x // (self.other + 1)], self.names[x % (self.other + 1)]) for x in found.tolist()]
            apart[new] = np.array([self.merged(a + b) == [a, b] for a, b in names])[back]
            self.pairs[slots[new]], self.apart[slots[new]] = pairs[new], apart[new]
        return apart

    def edges(self, chars: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and id of every piece within the words; ``left`` counts each character to its word's end."""
        starts, hashes, found = np.arange(len(chars)), np.zeros(len(chars), np.uint64), []
        for size, (table, ids) in enumerate(self.table, 1):
            fits = left[starts] >= size
            starts = starts[fits]
            hashes = hashes[fits] * np.uint64(BYTE_BASE) + chars[starts + size - 1] + np.uint64(1)
            at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
            begun = table[at] == hashes
            if size == 1:
                found.append((starts, np.ones(len(starts), np.int64), np.where(begun & (ids[at] >= 0), ids[at], self.other)))
            starts, hashes, at = starts[begun], hashes[begun], at[begun]
            if size > 1:
                whole = ids[at] >= 0
                found.append((starts[whole], np.full(whole.sum(), size), ids[at][whole]))
        return tuple(map(np.concatenate, zip(*found)))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Each word's ids as little-endian 32-bit integers; characters without a piece become their bytes.

        The fold goes through the positions of all words at once and tries longer pieces first.
        """
        chars = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
        sizes = np.array([len(w) for w in words])
        ends = np.cumsum(sizes)
        first, left = np.repeat(ends - sizes, sizes), np.repeat(ends, sizes) - np.arange(len(chars))
        starts, lengths, ids = self.edges(chars, left)
        turn = (starts - first[starts] + lengths) * (len(self.table) + 1) - lengths
        order = np.argsort(turn.astype(np.min_scalar_type(turn.max())), kind="stable")
        starts, lengths, ids, turn = starts[order], lengths[order], ids[order], turn[order]
        # The piece that ends at each character on the best way there, and its length.
        best, size = np.full(len(chars), -1), np.zeros(len(chars), np.int64)
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(turn)) + 1, [len(turn)])).tolist()
        for a, b in zip(cuts, cuts[1:]):
            start, length, piece = starts[a:b], lengths[a], ids[a:b]
            opens = start == first[start]
            open_ends = (best[start + length - 1] < 0) & (opens | (best[start - 1] >= 0))
            start, piece, opens = start[open_ends], piece[open_ends], opens[open_ends]
            if len(start):
                if not opens[0]:
                    good = self.stay_apart(best[start - 1], piece)
                    start, piece = start[good], piece[good]
                best[start + length - 1], size[start + length - 1] = piece, length
        on, at = np.zeros(len(chars), bool), ends - 1
        while len(at):
            on[at] = True
            before = at - size[at]
            at = before[before >= first[at]]
        path, spelt = best[on], chars[on]
        others = path == self.other
        text = "".join(map(chr, spelt[others].tolist()))
        n_ids = np.ones(len(path), np.int64)
        n_ids[others] = [len(c.encode()) for c in text]
        flat = np.repeat(path, n_ids).astype("<u4")
        flat[np.repeat(others, n_ids)] = [self.bytes[x] for x in text.encode()]
        up_to = np.concatenate(([0], np.cumsum(n_ids)))[np.concatenate(([0], np.cumsum(on)))[np.concatenate(([0], ends))]] * 4
        data, up_to = flat.tobytes(), up_to.tolist()
        return [data[a:b] for a, b in zip(up_to, up_to[1:])]

    def encode(self, texts: list[str | None]) -> list[bytes | None]:
        """Each text's ids, as ``encode_words`` gives them."""
        split = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.words) >= self.most:
            self.words.clear()
        new = list({w for words in split for w in words if w not in self.words})
        for at in range(0, len(new), 20_000):
            some = new[at: at + 20_000]
            self.words.update(zip(some, self.encode_words(some)))
        return [None if t is None else b"".join(map(self.words.__getitem__, words)) for t, words in zip(texts, split)]


def encode_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """Add ``piece_ids``, the text's SentencePiece ids, in place of any column of that name.

    The ids are those of the library for byte-pair models with byte fallback and no normalisation.  A null text gives
    null, an empty one no ids; other columns and repeated rows stay.
    """
    documents = documents.drop("piece_ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = kept(model_file, lambda: Lattice(model_file))
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, len(whole), 1000)):
            ids = lattice.encode(batch.column("text").to_pylist())
            ends = np.concatenate(([0], np.cumsum([len(i or b"") // 4 for i in ids]))).astype(np.int32)
            flat = pa.array(np.frombuffer(b"".join(i or b"" for i in ids), "<i4"))
            lists = pa.ListArray.from_arrays(pa.array(ends), flat, mask=pa.array([i is None for i in ids]))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "piece_ids"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(lean(encode), f"{schema}, piece_ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that ``piece_ids`` stand for, in place of any column of that name.

    This gives back every encoded text exactly, but for the character U+2581, which reads as a space.
    """
    encoded = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = kept(model_file, lambda: Lattice(model_file))
        spelt = {i: p.replace(SPACE, " ").encode() for p, i in lattice.pieces.items()} | {i: bytes([b]) for b, i in lattice.bytes.items()}
        table = pa.array([spelt.get(i) for i in range(lattice.other)], pa.large_binary())
        for batch in (whole.slice(at, 200) for whole in batches for at in range(0, len(whole), 200)):
            ids = batch.column("piece_ids")
            sizes = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
            _, offsets, data = table.take(ids.flatten()).buffers()
            # The spelt pieces lie end to end, so texts are cut from them; each begins with the space put before it.
            cuts = np.frombuffer(offsets, np.int64)[sizes].tolist()
            texts = [None if null else data[a + 1: b].to_pybytes().decode() if b > a else ""
                     for a, b, null in zip(cuts, cuts[1:], ids.is_null().to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(lean(decode), f"{schema}, decoded string")


def encoded_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids and whether decoding them gives the text back.

    The model defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(read_table(spark, tables_dir, "documents").select("doc_id", "text"), path)
    return decode_pieces(encoded, path).select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids",
                                               F.col("decoded").eqNullSafe(F.replace("text", F.lit(SPACE), F.lit(" "))).alias("round_trip"))
