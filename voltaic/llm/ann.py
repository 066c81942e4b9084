"""Approximate nearest neighbours by multi-index hashing.

Vectors get binary codes from learned rotations.  A code is split into
substrings and each substring is indexed.  By the pigeonhole principle a code
within Hamming radius r of the query has a substring within r / m of the
query's, so probing those finds every code within the radius.  What is found
is ranked by the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.vectors import first_k, pack_vectors, search_blocks
from voltaic.session import read_table

BITS_OF = np.array([bin(i).count("1") for i in range(1 << 16)], np.uint8)


def learn_rotations(sample: np.ndarray, rotations: int, rounds: int = 30, seed: int = 7) -> np.ndarray:
    """Rotations that bring the sample's vectors close to the corners of a cube, side by side (dims x bits).

    Iterative quantisation: alternate between rounding to signs and the rotation that fits those signs best.
    """
    rng, out = np.random.default_rng(seed), []
    for _ in range(rotations):
        turn = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0]
        for _ in range(rounds):
            u, _, vt = np.linalg.svd(sample.T @ np.where(sample @ turn >= 0, 1.0, -1.0))
            turn = u @ vt
        out.append(turn)
    return np.hstack(out)


def codes(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """Binary codes as 16-bit substrings, one column each."""
    bits = np.packbits(vectors @ rotations >= 0, axis=1)
    return np.ascontiguousarray(np.pad(bits, ((0, 0), (0, bits.shape[1] % 2)))).view(np.uint16)


def choose_radius(sample: np.ndarray, rotations: np.ndarray, k: int, recall: float) -> int:
    """The smallest Hamming radius that holds a share ``recall`` of the sample's true ``k`` nearest."""
    coded, near = codes(sample, rotations), []
    for i in range(min(200, len(sample))):
        scores = sample @ sample[i]
        scores[i] = -np.inf
        top = np.argsort(-scores)[:min(k, len(sample) - 1)]
        near.append(BITS_OF[coded[top] ^ coded[i]].sum(axis=1))
    return int(np.quantile(np.concatenate(near), recall, method="higher")) if len(sample) > 1 else rotations.shape[1]


class SubstringIndex:
    """For each substring, its distinct values and the codes that have each."""

    def __init__(self, coded: np.ndarray):
        self.coded, self.tables = coded, []
        for column in coded.T:
            order = np.argsort(column, kind="stable")
            values, starts = np.unique(column[order], return_index=True)
            self.tables.append((values, np.append(starts, len(order)), order))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Row numbers of every code within ``radius`` of ``code``."""
        seen = np.zeros(len(self.coded), bool)
        for part, (values, starts, order) in zip(code, self.tables, strict=True):
            hit = BITS_OF[values ^ part] <= radius // len(self.tables)
            seen[order[np.repeat(hit, np.diff(starts))]] = True
        rows = np.flatnonzero(seen)
        return rows[BITS_OF[self.coded[rows] ^ code].sum(axis=1, dtype=np.int64) <= radius]


def nearest(vectors: DataFrame, is_query: Column, k: int, rotations: int = 4, recall: float = 0.97, sample_rows: int = 5000,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest found of every query among all other vectors, by inner product in double precision.

    The rotations and the search radius are fitted on at most ``sample_rows`` vectors, chosen by a hash of their id;
    every vector is indexed.  Where a block holds fewer than ``k`` codes within the radius, the radius grows until it
    does.  Rows without id, and vectors that are null, empty, zero or hold null or non-finite components, take no part;
    vectors meet only those of their own length, and other lengths than the sample's first are searched in full.  Ties
    go to the smaller id.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    usable = vectors.where(F.exists(vector_col, lambda x: x != 0))
    same = lambda m: np.ascontiguousarray(m, dtype=np.float64)
    chosen = usable.where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col).limit(sample_rows)
    packed = [(r["dims"], np.frombuffer(r["data"]).reshape(-1, r["dims"])) for r in
              pack_vectors(chosen, id_col, vector_col, sample_rows, same).collect()]
    dims = packed[0][0] if packed else 0
    turn, radius = np.zeros((0, 0)), 0
    if packed:
        sample = np.vstack([m for d, m in packed if d == dims])
        sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        turn = learn_rotations(sample, rotations)
        radius = choose_radius(sample, turn, k, recall)

    def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, block: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        known = queries.shape[1] == dims
        if known:
            index, coded = SubstringIndex(codes(block, turn)), codes(queries, turn)
        for i, query in enumerate(queries):
            rows, reach = np.arange(len(ids)), radius
            while known:
                rows = index.within(coded[i], reach)
                if len(rows) > k or reach >= turn.shape[1]:
                    break
                reach = min(turn.shape[1], reach + max(1, reach // 8))
            rows = rows[ids[rows] != query_ids[i]]
            yield first_k(ids[rows], (block[rows] * query).sum(axis=1), k)

    return search_blocks(pack_vectors(usable.where(is_query), id_col, vector_col, 1024, same),
                         pack_vectors(usable, id_col, vector_col, 8192, same), k, "double", np.float64, best)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest embeddings found for every twentieth one."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
