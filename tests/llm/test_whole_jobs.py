"""Packing against brute force, the corpus pipeline from end to end, and operators on empty tables."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from voltaic.llm import ann, chat, exact_search, lines, packing, pieces, quality, warc

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


@pytest.mark.parametrize("group_rows", [7, 5000])
def test_packed_pieces_lie_side_by_side(spark, group_rows):
    rng = random.Random(group_rows)
    lengths = [rng.choice([1, 3, 10, 10, 10, rng.randrange(1, 11)]) for _ in range(400)]
    table = spark.createDataFrame([(i // 2, i % 2, n, "x") for i, n in enumerate(lengths)], "doc_id long, piece int, length long, offset string")
    rows = packing.pack(table, 10, group_rows).collect()
    assert sorted((r.doc_id, r.piece, r.length) for r in rows) == sorted((i // 2, i % 2, n) for i, n in enumerate(lengths))
    filled = {}
    for r in rows:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for seats in filled.values():
        seats.sort()
        assert [a for a, _ in seats] == [sum(n for _, n in seats[:i]) for i in range(len(seats))] and sum(n for _, n in seats) <= 10
    # No two sequences could be one, and few are more than the tokens need.
    rest = sorted(sum(n for _, n in seats) for seats in filled.values())
    assert len(rest) < 2 or rest[0] + rest[1] > 10
    assert len(filled) <= -(-sum(lengths) // 10) + 2


def test_pipeline_keeps_one_clean_copy_of_everything(spark, tmp_path):
    rng = random.Random(5)
    known = [f"{a}{b}{c}" for a in ("ba", "do", "fi", "lu") for b in ("ra", "mi", "no") for c in ("", "ta", "s", "ly")]
    prose = lambda n: " ".join(rng.choice(known) + str(rng.randrange(10 ** 4)) * (rng.random() < 0.5) for _ in range(n)) + "."
    texts = [f"{prose(40)}\n{prose(40)}" for _ in range(60)]
    passage = prose(30)
    texts += [texts[0], texts[1] + " more", None, "", f"{passage} {prose(20)}", f"{prose(20)} {passage}"]
    # Noise made up for the test.
    texts += ["$$$ *** ### " * 30 + str(i) for i in range(6)]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in packed}
    assert set(range(60)) <= kept and {64, 65} <= kept
    assert not kept & {60, *range(66, 72)}
    assert all(r.offset + r.length <= corpus_pipeline.SEQUENCE_LENGTH for r in packed)
    # The shared passage stays where it stands first.
    size = {r.doc_id: r.length for r in packed}
    assert size[65] < 0.7 * size[64]
    assert all(len(np.frombuffer(r.ids, "<u4")) == r.length for r in packed)


def test_empty_tables_give_empty_results(spark):
    texts = spark.createDataFrame([], "doc_id long, text string, unfit string, n_lines string, piece_ids string, sequence_id string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    pages = spark.createDataFrame([], "record_id long, url string, payload binary")
    every = F.col("vec_id") % 2 == 0
    for made in (chat.chat_digests(turns), warc.read_records(warc.write_archives(pages)),
                 packing.pack(packing.token_pieces(texts, os.path.join(TOKENIZERS, "word_bpe_49k.json"), 64), 64),
                 ann.nearest(vectors, every, 3), quality.score_documents(texts), pieces.decode_pieces(pieces.encode_pieces(texts, model), model),
                 exact_search.exact_top_k(vectors, every, 3)):
        assert made.count() == 0


def test_columns_named_like_results_are_replaced(spark):
    texts = spark.createDataFrame([(1, "some plain text of a few words here\n" * 2, "x", "x", "x")],
                                  "doc_id long, text string, unfit string, n_lines string, piece_ids string")
    assert quality.score_documents(texts).first().unfit < 0.5
    assert lines.remove_repeated_lines(texts).first().n_lines == 3
    row = pieces.encode_pieces(texts, os.path.join(TOKENIZERS, "piece_bpe_32k.model")).first()
    assert len(row.piece_ids) > 5 and row.n_lines == "x"
