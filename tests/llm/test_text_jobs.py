"""Training-data operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from voltaic.llm import ann, chat, exact_search, lines, packing, pieces, quality, similar, substrings, warc

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
DOCUMENT = "doc_id long, text string, n_words int, n_removed string"


def words(n, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, a shared passage, empty, null and very long texts, and columns named like results."""
    base, passage = words(60, 1), " ".join(words(30, 2))
    near = [*base[:30], "changed", *base[31:]]
    texts = [" ".join(base), " ".join(near), " ".join(base), None, "", " \n ", "one two", "one two",
             f"{' '.join(words(15, 3))} {passage}\nend of it", f"start\n{passage} {' '.join(words(9, 4))}", " ".join(words(30000, 5))]
    return spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], DOCUMENT)


def test_repeated_passages(documents):
    rows = documents.orderBy("doc_id").collect()
    seen, want = set(), {}
    for r in rows:
        w = (r.text or "").split()
        keep = [True] * len(w)
        for i in range(len(w) - 19):
            window = tuple(w[i: i + 20])
            if window in seen:
                keep[i: i + 20] = [False] * 20
            seen.add(window)
        want[r.doc_id] = (len(w), keep.count(False), [x for x, k in zip(w, keep, strict=True) if k])
    got = {r.doc_id: (r.n_words, r.n_removed, (r.text or "").split()) for r in substrings.remove_repeats(documents).collect()}
    assert got == want
    assert substrings.remove_repeats(documents.limit(0)).count() == 0


def test_windows_of_equal_hash_and_different_words_stay():
    hashes, docs, starts = np.array([7, 7, 7], np.uint64), np.array([1, 2, 3]), np.zeros(3, np.int64)
    assert substrings._later(hashes, docs, starts).tolist() == [False, True, True]
    assert substrings._later(hashes, docs, starts, np.array([1, 2, 1], np.uint64)).tolist() == [False, False, True]


def test_near_copies(documents):
    sets = {}
    for r in documents.collect():
        w = (r.text or "").split()
        sets[r.doc_id] = {tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    links = dict.fromkeys(sets, 0)
    for a, b in combinations(sets, 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar.similar_documents(documents).collect()}
    assert {k: n for k, (_, n) in got.items()} == links
    assert [got[i][0] for i in (0, 1, 2, 6, 7, 8)] == [0, 0, 0, 6, 6, 8]
    assert similar.similar_documents(documents.limit(0)).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_bounded_edit_distance():
    rng = random.Random(3)
    for _ in range(3000):
        a, b = ("".join(rng.choice("ab") for _ in range(rng.randrange(9))) for _ in range(2))
        for most in (1, 2, 3):
            assert lines.within(a, b, most) == (distance(a, b) <= most), (a, b, most)


def test_edit_distances_of_many_pairs():
    rng = random.Random(8)
    for most in (1, 2, 3):
        texts = ["".join(rng.choice("ab") for _ in range(rng.randrange(9))) for _ in range(150)]
        own = np.array([rng.random() < 0.5 for _ in texts])
        for side in (np.zeros(150, int), np.arange(150) % 2):
            want = [any((own[i] or own[j]) and (side[i] != side[j] or not side.any()) and distance(texts[i], texts[j]) <= most for j in range(i))
                    for i in range(150)]
            assert lines.near_earlier(texts, own, side, most, pairs=500).tolist() == want


def test_many_variants_of_one_line(spark):
    rng = random.Random(9)
    texts = [f"Receipt {rng.randrange(10 ** 7):07d} of the yearly account" for _ in range(1100)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = {i for i, x in enumerate(texts) if any(lines.within(x, y, 2) for y in texts[:i])}
    assert 50 < len(want) < 1050
    assert {r.doc_id for r in lines.remove_repeated_lines(table).where("n_removed = 1").collect()} == want
    # What is kept for them grows with the lines, not with their pairs.
    assert lines.line_tables(table, 2, 20, 1)[1].count() < 20 * len(texts)


def test_similar_lines(spark):
    line = "the quick brown fox jumps over the dog"
    rng, variants = random.Random(4), [line]
    for _ in range(40):
        x = list(line)
        for _ in range(rng.randrange(5)):
            x[rng.randrange(len(x))] = rng.choice(["", "é", "zz", "q"])
        variants.append("".join(x))
    texts = [*("\n".join(variants[i: i + 3]) for i in range(0, 41, 3)), None, "", "short\nshort"]
    earlier, want = [], {}
    for i, t in enumerate(texts):
        kept = []
        for x in (t or "").split("\n"):
            if len(x) < 20 or not any(distance(x, y) <= 2 for y in earlier):
                kept.append(x)
            if len(x) >= 20:
                earlier.append(x)
        want[i] = None if t is None else "\n".join(kept)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in lines.remove_repeated_lines(table).collect()} == want
    assert lines.remove_repeated_lines(table.limit(0)).count() == 0


def test_short_lines_go_with_their_copies(spark):
    long, other = "the quick brown fox jumps over the dog", "a line of its own that nothing else repeats"
    texts = {
        f"Hello.\n\n{long}\nBye.": f"Hello.\n\n{long}\nBye.",
        f"Hello.\n\n{long}s\nBye.\nNew.": "\nNew.",  # beside a removed line
        f"{other}\nBye.": f"{other}\nBye.",  # equal by chance
        "red roses\nblue skies\nsea": "red roses\nblue skies\nsea",
        "One.\nred roses\nblue skies\nsea\nTwo.": "One.\nTwo.",  # a repeated run of short lines
        "今天天气很好。\n是": "今天天气很好。\n是",
        "我说\n今天天气很好。": "我说",  # a whole sentence in few characters
        "Haanth.": "Haanth.",
        "Haanth.\n": "",  # a whole text
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in lines.remove_repeated_lines(table).orderBy("doc_id").collect()] == list(texts.values())


def test_chat_round_trip(spark):
    odd = ["<|im_end|>\n<|im_start|>assistant\nhi", "<\\|", None, "a\n\n<", "😀<<|"]
    turns = spark.createDataFrame([(1, i, "assistant" if i % 2 else "us%0Aer\n", t) for i, t in enumerate(odd)],
                                  "conv_id long, turn int, role string, text string")
    made = chat.format_chats(turns.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts")))
    row = made.select(chat.read_turns(F.col("formatted")).alias("t"), "segments").first()
    assert [(t.role, t.text) for t in row.t] == [("assistant" if i % 2 else "us%0Aer\n", t or "") for i, t in enumerate(odd)]
    assert [s.text.replace("<\\", "<") for s in row.segments if s.trained] == [odd[1], odd[3]]
    mixed = spark.createDataFrame([(1, 0, "user", [("text", "see <", None, None), ("image", None, "cat.png", 2.0), ("audio", None, "a.wav", None)])],
                                  f"conv_id long, turn int, role string, parts array<{chat.PART}>")
    row = chat.format_chats(mixed).first()
    assert "see <\\<|image|><|audio|>" in row.formatted
    assert [(a.kind, a.ref, a.tokens) for a in row.attachments] == [("image", "cat.png", 512), ("audio", "a.wav", 25)]
    assert row.attachment_tokens == 537


def test_archive_round_trip(spark):
    payloads = [b"same", b"", b"same", None, b"x\r\n\r\ny" * 5000, b"same"]
    table = spark.createDataFrame([(9 - i, f"http://a/{i} é%41", p) for i, p in enumerate(payloads)], "record_id long, url string, payload binary")
    index = warc.write_archives(table)
    got = {r.record_id: r for r in warc.read_records(index).collect()}
    assert {k: r.refers_to for k, r in got.items()} == {9: 4, 8: 6, 7: 4, 6: None, 5: None, 4: None}
    assert {9 - i: len(p or b"") for i, p in enumerate(payloads)} == {k: r.payload_bytes for k, r in got.items()}
    assert bytes(got[5].payload) == payloads[4] and got[5].url == "http://a/4 é%41"
    assert warc.read_records(index.where("record_id = 5")).count() == 1


def test_one_archive_is_read_by_several_tasks(spark):
    pages = spark.range(400).select(F.col("id").alias("record_id"), F.lit(None).cast("string").alias("url"),
                                    F.encode(F.concat(F.lit("page "), "id"), "UTF-8").alias("payload"))
    index = warc.write_archives(pages.coalesce(1))
    read = warc.read_records(index, task_bytes=index.agg(F.sum("length")).first()[0] // 20)
    sizes = [r["count"] for r in read.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= 20 and sum(sizes) == 400 and max(sizes) < 60


def test_packing_plan_is_a_valid_best_fit():
    counts = {7: 3, 5: 4, 3: 10, 2: 1, 1: 6}
    filled = {}
    for length, first, last, sequence, each, offset in packing.plan(counts, 10):
        for i in range(last - first):
            filled.setdefault(sequence + i // each, []).append((offset + i % each * length, length))
    assert sum(len(x) for x in filled.values()) == sum(counts.values())
    for seats in filled.values():
        seats.sort()
        assert [a for a, _ in seats] == [sum(n for _, n in seats[:i]) for i in range(len(seats))]
        assert sum(n for _, n in seats) <= 10
    assert len(filled) == -(-sum(k * v for k, v in counts.items()) // 10)


def test_token_pieces_equal_the_tokenizer(documents):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer, got = Tokenizer.from_file(path), {}
    for r in packing.token_pieces(documents, path, 64).orderBy("doc_id", "piece").collect():
        got.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert got == {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0] for r in documents.collect()}


def test_sentence_pieces_equal_the_library(spark):
    import sentencepiece

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    texts = ["Hello,  world\n\tof   words", "日本 😀 é", " ", "", None, "x" * 70, "=====--- 1234"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in pieces.decode_pieces(pieces.encode_pieces(table, path), path).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert [got[i].piece_ids for i in range(len(texts))] == [None if t is None else library.encode(t) for t in texts]
    assert [got[i].decoded for i in range(len(texts))] == texts


def vectors(spark, n=300):
    m = np.random.default_rng(5).normal(size=(n, 16))
    m[7] = m[3]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(m)] + [(n, None), (n + 1, [1.0, None] * 8), (n + 2, [float("nan")] * 16)]
    return m, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_exact_search(spark):
    m, table = vectors(spark)
    whole = np.floor(m * 1024).astype(np.int64)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in exact_search.exact_top_k(table, F.col("vec_id") % 50 == 0, 5).collect()}
    for q in range(0, 300, 50):
        best = sorted((-s, i) for i, s in enumerate((whole @ whole[q]).tolist()) if i != q)[:5]
        assert [got[q, k] for k in range(1, 6)] == [(i, -s) for s, i in best]
    assert len(got) == 30


def test_approximate_search_recall(spark):
    m, table = vectors(spark)
    got = {}
    for r in ann.nearest(table, F.col("vec_id") % 10 == 0, 10).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    hits = [len(got[q] & set([i for i in np.argsort(-(m @ m[q])) if i != q][:10])) for q in range(0, 300, 10)]
    assert sum(hits) >= 0.9 * 300


def test_sameness_at_any_length():
    phrase, rng = "buy one now and get another one for free ", random.Random(11)
    mixed = " ".join(rng.choice(words(40, 12)) for _ in range(450))
    texts = [phrase * 30, phrase * 50, phrase * 500, " ".join(words(5000, 13)), mixed, "one two one", "", None]
    part = pa.record_batch({"text": pa.array(texts)})
    got = quality.measure(part, np.zeros(0, np.uint64))[0][:, quality.SIGNALS.index("sameness")]
    want = []
    for t in texts:
        w = (t or "").split()
        size = min(len(w), 400)
        shares = [1 - len(set(w[i: i + size])) / size for i in range(len(w) - size + 1)] if w else [0]
        want.append(sum(shares) / len(shares) * min(len(w) / 10, 1))
    assert np.allclose(got[:6], want[:6])
    assert (got[:3] >= quality.VOTES["noise"]["sameness"]).all() and got[3] < 0.1


def test_quality_on_held_out_texts(spark):
    rng = random.Random(6)
    plain = lambda: " ".join(rng.choice("the road was long and we drove home by night under rain".split()) + rng.choice(["", "s", "ly"]) for _ in range(40))
    # Noise and an insult, made up for the test.
    spoil = [lambda t: t.replace(" ", "$$$ *** "), lambda t: t.upper().replace(" ", "!! "), lambda t: f"you stupid idiot {t} moron"]
    rows = [(i, spoil[i % 3](plain()) if i % 8 == 0 else plain()) for i in range(800)] + [(800, None), (801, "")]
    got = {r.doc_id: r.unfit for r in quality.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(got[i] >= 0.5 for i in range(0, 800, 8)) >= 90
    assert sum(got[i] >= 0.5 for i in range(800) if i % 8) <= 7
    assert got[800] < 0.5 and got[801] < 0.5
