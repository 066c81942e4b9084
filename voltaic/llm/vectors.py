"""Searches of a query set against all vectors, block by block.

Vectors travel as packed blocks.  Every block of queries meets every block of
candidates once; only the best few of each meeting go on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.llm.memory import lean
from voltaic.llm.storage import written

BLOCK = "block long, dims int, ids binary, data binary"


def pack_vectors(vectors: DataFrame, id_col: str, vector_col: str, rows: int,
                 prepare: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Blocks of up to ``rows`` vectors of equal length, in order of id within each partition.

    ``prepare`` turns a float64 matrix into the stored 8-byte numbers and may leave out rows by setting them to NaN
    beforehand.  Rows without id, and vectors that are null, empty or hold null or non-finite components, are left out.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.and_(pc.is_valid(batch.column(0)), pc.is_valid(batch.column(1))))
            batch = batch.take(pc.sort_indices(batch.column(0)))
            dims = pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False)
            for d in np.unique(dims[dims > 0]):
                part = batch.filter(pa.array(dims == d))
                values = part.column(1).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, d)
                whole = np.isfinite(values).all(axis=1)
                ids, values = part.column(0).to_numpy(zero_copy_only=False)[whole].astype(np.int64), values[whole]
                for i in range(0, len(ids), rows):
                    data = prepare(values[i: i + rows])
                    yield pa.RecordBatch.from_pydict({"block": pa.array([int(ids[i])], pa.int64()), "dims": pa.array([d], pa.int32()),
                                                      "ids": [ids[i: i + rows].tobytes()], "data": [data.tobytes()]})

    return vectors.select(F.col(id_col).cast("long"), vector_col).mapInArrow(lean(packed), BLOCK)


def search_blocks(queries: DataFrame, candidates: DataFrame, k: int, score_type: str, dtype: type,
                  best: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """The ``k`` best candidates of every query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both inputs are ``BLOCK`` tables of ``dtype``.  ``best(query_ids, queries, ids, vectors)`` yields for each query the
    ids and scores of its best candidates in one block, at least ``k`` where there are as many.  Equal scores rank by
    smaller id.
    """
    candidates = written(candidates, "search-blocks")
    slots = max(1, candidates.count())
    numbered: Column = F.pmod(F.xxhash64("block", "dims"), F.lit(slots))
    left = candidates.select(numbered.alias("slot"), "dims", "ids", "data")
    right = queries.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))).alias("slot"), "dims",
                           F.col("ids").alias("query_ids"), F.col("data").alias("queries"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                dims, qi, q, ci, c = (batch.column(n)[i].as_py() for n in ("dims", "query_ids", "queries", "ids", "data"))
                query_ids, ids = np.frombuffer(qi, np.int64), np.frombuffer(ci, np.int64)
                found = list(best(query_ids, np.frombuffer(q, dtype).reshape(-1, dims), ids, np.frombuffer(c, dtype).reshape(-1, dims)))
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat(query_ids, [len(x) for x, _ in found]),
                    "vec_id": np.concatenate([x for x, _ in found]), "score": np.concatenate([s for _, s in found]).astype(dtype)})

    pairs = left.join(right, ["slot", "dims"]).drop("slot").mapInArrow(lean(meet), f"query_id long, vec_id long, score {score_type}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def first_k(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, equal ones by smaller id."""
    if len(ids) > k:
        keep = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[keep], scores[keep]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]
