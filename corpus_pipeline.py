"""From raw documents to packed training sequences.

Each stage takes what the one before it kept.  ``run`` writes every stage's
result to shared storage and reads it back, so a failure later on never repeats
the stages before it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.lines import remove_repeated_lines
from voltaic.llm.packing import pack, token_pieces
from voltaic.llm.quality import score_documents
from voltaic.llm.similar import one_of_each
from voltaic.llm.storage import written
from voltaic.llm.substrings import remove_repeats
from voltaic.session import read_table

SEQUENCE_LENGTH = 2048


def _with_text_left(cleaned: DataFrame, columns: list[str]) -> DataFrame:
    """Without the documents that lost all their text; ``n_chars`` follows the text."""
    left = cleaned.where((F.col("n_removed") == 0) | F.coalesce("text", F.lit("")).rlike(r"\S"))
    return left.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text"))).select(*columns)


def keep_fit(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop noise and abuse."""
    return score_documents(docs, read_table(spark, sf_dir, "labels")).where("unfit < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier line equals or nearly equals, and documents of nothing else."""
    return _with_text_left(remove_repeated_lines(docs), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop passages of 20 words or more that occur earlier, and documents of nothing else."""
    return _with_text_left(remove_repeats(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and their place in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, tokenizer, SEQUENCE_LENGTH), SEQUENCE_LENGTH)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_fit),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", drop_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
