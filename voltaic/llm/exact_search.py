"""Exact top-k search by inner product with block-at-a-time pruning.

A vector's components are the weights of its terms.  Each range of documents
keeps every term's largest and smallest weight, which bounds what any document
in it can score.  A query scores ranges from the highest bound down, through
their forward index, and stops at the first bound below its k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.vectors import first_k, pack_vectors, search_blocks
from voltaic.session import read_table

EXACT = 2.0 ** 53


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` over integers: in floating point where that is exact, and so much faster."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[-1] < EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def pruned_search(k: int, range_rows: int):
    """A function for ``search_blocks`` that scores ranges of ``range_rows`` documents while their bounds allow."""

    def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts = np.arange(0, len(ids), range_rows)
        highest, lowest = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
        bounds = product(np.maximum(queries, 0), highest.T) + product(np.minimum(queries, 0), lowest.T)
        for query_id, query, bound in zip(query_ids, queries, bounds, strict=True):
            order = np.argsort(-bound, kind="stable")
            got, scores, at, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 1
            while at < len(order) and (len(got) < k or bound[order[at]] >= scores[-1]):
                rows = (starts[order[at: at + step], None] + np.arange(range_rows)).ravel()
                rows = rows[rows < len(ids)]
                rows = rows[ids[rows] != query_id]
                got, scores = first_k(np.concatenate((got, ids[rows])), np.concatenate((scores, product(vectors[rows], query))), k)
                at, step = at + step, step * 2
            yield got, scores

    return best


def exact_top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 1024, range_rows: int = 64,
                id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest integer inner products of every query with all other vectors.

    Components are taken as ``floor(scale * x)``.  Rows without id, and vectors that are null, empty or hold null or
    non-finite components, take no part; vectors meet only those of their own length.  Ties go to the smaller id.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; an empty table gives no rows.
    """
    weights = lambda m: np.floor(m * scale).astype(np.int64)
    blocks = pack_vectors(vectors, id_col, vector_col, 4096, weights)
    queries = pack_vectors(vectors.where(is_query), id_col, vector_col, 1024, weights)
    return search_blocks(queries, blocks, k, "long", np.int64, pruned_search(k, range_rows))


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-scoring vectors for every hundredth one."""
    return exact_top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)
