"""A quality classifier that learns from heuristics instead of hand labels.

Several overlapping heuristics vote on every document.  Expectation-maximisation
estimates how far each can be trusted, from how they agree, and so how likely
each pattern of votes means an unfit document.  A hashed linear model trained on
those likelihoods then scores all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.memory import lean
from voltaic.llm.storage import written
from voltaic.llm.words import BYTE_BASE, RangeHashes, mix, slices, text_bytes, word_spans
from voltaic.session import read_table

#: English words that are mostly used to insult.
INSULTS = ("bastard clown coward creep disgusting dumb fool freak garbage idiot imbecile jerk liar loser moron pathetic pig "
           "scum stupid trash ugly vermin worthless").split()
#: Signals and the value from which each votes against a document, by what they judge.
VOTES = {
    "noise": {"symbols": 0.15, "capitals": 0.4, "repeats": 0.15, "sameness": 0.7, "oddities": 0.4},
    "abuse": {"insults": 1, "more_insults": 2, "cues": 1, "more_cues": 2},
}
SIGNALS = [name for group in VOTES.values() for name in group]
FEATURES = 1 << 18
#: Words over which sameness is judged, as longer texts repeat more words anyway.
STRETCH = 400
SYMBOLS, UPPER, LOWER = (np.zeros(256, np.int32) for _ in range(3))
SYMBOLS[np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~", np.uint8)] = 1
UPPER[65:91] = 1
LOWER[97:123] = LOWER[128:] = 1
FOLD = np.arange(256, dtype=np.uint64) + 1
FOLD[65:91] += 32
ENDS = np.zeros(256, bool)
ENDS[np.frombuffer(b".,;:!?)\"'", np.uint8)] = True


def folded_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end, row and hash of every word, in lower case and without marks at its end."""
    starts, ends, rows = word_spans(data, offsets)
    for _ in range(2):
        ends = ends - (ENDS[data[ends - 1]] & (ends - starts > 1)) if len(ends) else ends
    return starts, ends, rows, RangeHashes(FOLD[data], BYTE_BASE)(starts, ends)


def known_words(words: list[str]) -> np.ndarray:
    data = " ".join(words).encode()
    return np.unique(folded_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[3])


def distinct_words(word: np.ndarray, rows: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each distinct word of each text, and per text the mean share of distinct words over all its stretches."""
    key = word ^ mix(rows.astype(np.uint64))
    order = np.argsort(key, kind="stable")
    again = np.concatenate(([False], key[order][1:] == key[order][:-1]))[: len(order)]
    # How far back the same word stands; a word counts for the stretches that start after that.
    back = np.full(len(word), STRETCH)
    back[order[again]] = np.diff(order, prepend=0)[again]
    size = np.minimum(total, STRETCH)
    place = np.arange(len(word)) - np.searchsorted(rows, rows)
    first = np.maximum(place - np.minimum(back, size[rows]) + 1, 0)
    stretches = np.maximum(np.minimum(place, (total - size)[rows]) - first + 1, 0)
    return np.sort(order[~again]), np.bincount(rows, stretches, len(total)) / (total - size + 1) / size


def measure(part: pa.RecordBatch, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The signals of each text (rows x ``SIGNALS``), and row and number of its distinct features."""
    data, offsets = text_bytes(part.column("text"))
    starts, ends, rows, word = folded_words(data, offsets)
    n = len(part)
    total = np.maximum(np.bincount(rows, minlength=n), 1)
    share = lambda hit: np.bincount(rows, hit, n) / total
    # Sums over bytes, so that a count for any range is one subtraction.
    upto = lambda kind: np.concatenate(([0], np.cumsum(kind[data])))
    upper, lower, symbols = upto(UPPER), upto(LOWER), upto(SYMBOLS)
    per_text = lambda sums: sums[offsets[1:]] - sums[offsets[:-1]]
    again = np.concatenate(([False], (word[1:] == word[:-1]) & (rows[1:] == rows[:-1])))[: len(rows)]
    distinct, variety = distinct_words(word, rows, total)
    inside = np.maximum(ends - starts - 1, 0)
    plain = (lower[ends] - lower[np.minimum(starts + 1, ends)] == inside) & ((UPPER + LOWER)[data[starts]] > 0) if len(ends) else again
    insults, marked = (np.bincount(rows, np.isin(word, x), n) for x in (known_words(INSULTS), cues))
    signals = np.column_stack((
        per_text(symbols) / total, per_text(upper) / np.maximum(per_text(upper) + per_text(lower), 1), share(again),
        (1 - variety) * np.minimum(total / 10, 1), share(~plain),
        insults, insults, marked, marked))
    # Each signal's level is a feature too, beside the words and their beginnings.
    levels = np.floor(signals / np.array([v for g in VOTES.values() for v in g.values()]) * 2).clip(0, 5).astype(np.uint64)
    level = mix(levels + np.arange(len(SIGNALS), dtype=np.uint64) * np.uint64(16) + np.uint64(1))
    features = np.concatenate((level.ravel(), word[distinct])) % np.uint64(FEATURES)
    owners = np.concatenate((np.repeat(np.arange(n), len(SIGNALS)), rows[distinct]))
    return signals, owners, features.astype(np.int64)


def cast_votes(signals: np.ndarray) -> np.ndarray:
    """Each text's votes as the bits of one number."""
    against = signals >= np.array([v for g in VOTES.values() for v in g.values()])
    return against @ (1 << np.arange(len(SIGNALS)))


def trust(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely each pattern of votes (rows of 0 and 1) means an unfit text.

    Expectation-maximisation for labellers that err independently.  It starts from, and is held near, labellers that find
    half of the unfit texts and accuse one fit text in a hundred.
    """
    hits, false, unfit = np.full(patterns.shape[1], 0.5), np.full(patterns.shape[1], 0.01), 0.05
    weight = counts.sum() * 0.05 + 1
    for _ in range(rounds):
        likely = lambda p: np.prod(np.where(patterns == 1, p, 1 - p), axis=1)
        a, b = unfit * likely(hits), (1 - unfit) * likely(false)
        belief = a / (a + b)
        yes, no = belief * counts, (1 - belief) * counts
        hits = (yes @ patterns + 0.5 * weight) / (yes.sum() + weight)
        false = (no @ patterns + 0.01 * weight) / (no.sum() + weight)
        unfit = (yes.sum() + 0.05 * weight) / (counts.sum() + weight)
    return belief


def train(owners: np.ndarray, features: np.ndarray, target: np.ndarray, share: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Weights of a logistic model over binary features, by gradient steps scaled per feature.

    ``share`` says how many texts each sampled one stands for.
    """
    weights, past = np.zeros(FEATURES), np.full(FEATURES, 1e-6)
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.bincount(owners, weights[features], len(target)).clip(-30, 30)))
        step = np.bincount(features, ((guess - target) * share)[owners], FEATURES) + 0.5 * weights
        past += step ** 2
        weights -= 0.3 * step / np.sqrt(past)
    return weights


def abuse_cues(documents: DataFrame, labels: DataFrame, most: int = 4000) -> np.ndarray:
    """Words that at least one in a hundred labelled abusive texts share and other labelled texts lack.

    Read from at most ``most`` labelled documents of each kind, chosen by a hash of their id.
    """
    chosen = labels.where("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) \
        .union(labels.where("toxic = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, _, rows, word = folded_words(*text_bytes(part.column("text")))
                pairs = np.unique(np.column_stack((rows.astype(np.uint64), word)), axis=0) if len(rows) else np.zeros((0, 2), np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 1].copy().view(np.int64)),
                                                  part.column("toxic").take(pa.array(pairs[:, 0].astype(np.int64)))], ["word", "toxic"])

    # The sample is bounded, so it can go to every task.
    texts = written(documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", F.col("toxic").cast("int"))), "doc_id")
                    .dropDuplicates(["text"]), "labelled-texts")
    least = max(4, texts.where("toxic = 1").count() / 100)
    counted = texts.select("text", "toxic").mapInArrow(lean(words_of), "word long, toxic int").groupBy("word") \
        .agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n")).where(f"bad >= {least} and bad >= 0.95 * n")
    return np.unique(np.array([r["word"] for r in counted.select("word").collect()], np.int64).view(np.uint64))


def score_documents(documents: DataFrame, labels: DataFrame | None = None, sample_rows: int = 8_000) -> DataFrame:
    """Add ``unfit``, the likelihood from 0 to 1 that a document is noise or abuse.

    The votes of all documents are counted; the linear models are trained on at most ``sample_rows`` documents, chosen by
    a hash of their id, half of them among those with any vote against them.  ``labels`` (``doc_id``, ``toxic``) is
    optional and gives the voters words that mark abuse.  All columns stay, an earlier ``unfit`` aside.  A null or empty
    text has no signals and so a low likelihood; null ids and repeated rows are scored like others.
    """
    documents = documents.drop("unfit")
    cues = np.zeros(0, np.uint64) if labels is None else abuse_cues(documents, labels)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(cast_votes(measure(part, cues)[0]))], ["doc_id", "votes"])

    def list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, owners, features = measure(part, cues)
                order = np.argsort(owners, kind="stable")
                features, edge = features[order], np.searchsorted(owners[order], np.arange(len(part) + 1))
                packed = [features[a:b].astype(np.int32).tobytes() for a, b in zip(edge[:-1], edge[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("votes"), pa.array(packed, pa.binary())], ["votes", "features"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    text = documents.select("doc_id", "text")
    votes = written(text.mapInArrow(lean(vote), f"doc_id {id_type}, votes long"), "votes")
    # As many rows as there are patterns of votes.
    counted = votes.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).orderBy("votes").collect()
    models = []
    if counted:
        patterns = np.array([[r["votes"] >> i & 1 for i in range(len(SIGNALS))] for r in counted])
        counts, first = np.array([r["n"] for r in counted]), 0
        some = lambda kind: votes.where(kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows // 2)
        chosen = some("votes = 0").union(some("votes > 0")).dropDuplicates(["doc_id"])
        # The sample is bounded, so it can go to every task.
        sample = text.join(F.broadcast(chosen), "doc_id").select("text", "votes").mapInArrow(lean(list_features), "votes long, features binary").collect()
        features = [np.frombuffer(r["features"], np.int32) for r in sample]
        owners, flat = np.repeat(np.arange(len(sample)), [len(f) for f in features]), np.concatenate([np.zeros(0, np.int32), *features])
        # A feature of one or two texts says nothing about others, if there are others.
        common = np.bincount(flat, minlength=FEATURES)[flat] > min(2, len(sample) - 1)
        owners, flat = owners[common], flat[common]
        quiet = np.array([r["votes"] == 0 for r in sample])
        silent = counts[[r["votes"] == 0 for r in counted]].sum()
        share = np.where(quiet, silent / max(1, quiet.sum()), (counts.sum() - silent) / max(1, (~quiet).sum()))
        share = share / max(1e-9, share.min(initial=np.inf)) if len(share) else share
        for group in VOTES.values():
            belief = dict(zip((r["votes"] for r in counted), trust(patterns[:, first: first + len(group)], counts), strict=True))
            models.append(train(owners, flat, np.array([belief[r["votes"]] for r in sample]), share))
            first += len(group)
    weights = np.array(models, np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, owners, features = measure(part, cues)
                sums = np.array([np.bincount(owners, w[features], len(part)) for w in weights])
                unfit = 1 / (1 + np.exp(-sums.max(axis=0).clip(-30, 30)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(unfit)], [*part.schema.names, "unfit"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(lean(score), f"{schema}, unfit double")


def fit_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents worth training on, with their likelihood of being unfit (below a half)."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_documents(documents, read_table(spark, tables_dir, "labels")).where("unfit < 0.5").select("doc_id", "unfit")
