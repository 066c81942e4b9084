"""Token counts against the SentencePiece library, on texts made up for the test."""

from __future__ import annotations

import os
import random

import sentencepiece

from voltaic.llm.token_counts import PieceTable, count_tokens

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
ODD = ["Hello,  world\n\tof   words", "日本 😀 é", " ", "", None, "x" * 70, "a▁b ▁ c", "<s>hi</s><unk><0x0A>", "\0a\0b", "  lead", "trail  ",
       "\r\n\r\n", "a" * 5000 + "あ" * 3000, "one two", "one two", "word " * 300_000]


def test_counts_equal_the_library(spark):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("abcdeé日😀 ▁\n.,1<>́tion") for _ in range(rng.randrange(60))) for _ in range(3000)]
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    want = [(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(texts)]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    rows = count_tokens(table, MODEL).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_bytes, r.n_tokens) for r in rows] == want
    assert [r.over_limit for r in rows] == [n > 4096 for _, _, n in want]
    assert count_tokens(table.limit(0), MODEL).count() == 0


def test_few_remembered_words_change_nothing():
    import pyarrow as pa

    table, texts = PieceTable(MODEL), pa.array([f"some words {i} and {i * 7919}er words" for i in range(200)])
    assert (table.count_all(texts, {}, 3) == table.count_all(texts, {})).all()
