"""A topic model whose words and documents live in tables of any size.

Expectation-maximisation for latent Dirichlet allocation.  The state has one row
per word and one per document, each with its occurrences by topic.  Documents
and their state are stored in the same buckets, so a round shuffles neither.
The words' state goes to every task while it is small; a larger vocabulary is
joined by shuffling.  Only sums over all words, one per topic, and the top
terms reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import bucketed, stored
from .graph import crowded, join_in_parts

#: How evenly documents mix topics and topics mix words before any text is seen, less one.
MIXING, SPREAD = 50.0, 0.1
#: The state of up to this many words is sent to every task.
AT_HAND = 100_000


@dataclass
class TopicModel:
    """``terms`` (``word``, ``weights``) and ``documents`` (``doc``, ``weights``): shares by topic, as arrays of length k.

    A term's weights are its share of each topic, a document's weights the topics' shares of it.
    """

    terms: DataFrame
    documents: DataFrame
    log_likelihood: float
    tokens: int


def fit_topics(counts: DataFrame, k: int, rounds: int, seed: int, at_hand: int = AT_HAND) -> TopicModel:
    """Fit ``k`` topics to ``counts``: the number ``n`` of times that a ``doc`` has a ``word``, once per pair."""
    texts = bucketed(counts.groupBy("doc").agg(F.collect_list(F.struct("word", "n")).alias("items")), ["doc"], "texts")
    pairs = texts.select("doc", F.inline("items"))
    topics = range(k)

    def seen_by(key: str, shares: DataFrame) -> DataFrame:
        """Occurrences by topic of every ``key``, from each pair's share ``s0``, ``s1``... of every topic."""
        return shares.groupBy(key).agg(*[F.sum(F.col("n") * F.col(f"s{i}")).alias(f"t{i}") for i in topics])

    def state(shares: DataFrame) -> tuple[DataFrame, DataFrame]:
        return stored(seen_by("word", shares), "topics"), bucketed(seen_by("doc", shares), ["doc"], "mixtures")

    first = F.pmod(F.xxhash64(F.lit(seed), "doc", "word"), F.lit(k))
    words, documents = state(pairs.select("*", *[(first == i).cast("double").alias(f"s{i}") for i in topics]))
    size, tokens = words.count(), pairs.agg(F.sum("n")).first()[0] or 0
    few = size <= at_hand
    hubs = None if few else crowded(pairs.select(F.xxhash64("word").alias("key")), tokens)[0]

    def in_topics() -> DataFrame:
        """Each word's share ``w0``, ``w1``... of every topic."""
        totals = [x or 0.0 for x in words.agg(*[F.sum(f"t{i}") for i in topics]).first()]
        return words.select("word", *[((F.col(f"t{i}") + SPREAD) / (totals[i] + SPREAD * size)).alias(f"w{i}") for i in topics])

    def in_documents() -> DataFrame:
        """Every topic's share ``d0``, ``d1``... of each document."""
        mixed = [F.col(f"t{i}") + MIXING / k for i in topics]
        return documents.withColumn("whole", reduce(add, mixed)).select("doc", *[(mixed[i] / F.col("whole")).alias(f"d{i}") for i in topics])

    def likely() -> DataFrame:
        """The pairs with their likelihood in each topic, ``l0``, ``l1``..., and in all, ``whole``."""
        mine = texts.join(in_documents().hint("shuffle_hash"), "doc").select("doc", *[f"d{i}" for i in topics], F.inline("items"))
        if few:
            both = mine.join(F.broadcast(in_topics()), "word")
        else:
            keyed = in_topics().withColumn("key", F.xxhash64("word")).withColumnRenamed("word", "__word")
            both = join_in_parts(mine.withColumn("key", F.xxhash64("word")), keyed, "key", "doc", hubs).where("word = __word")
        found = both.select("doc", "word", "n", *[(F.col(f"w{i}") * F.col(f"d{i}")).alias(f"l{i}") for i in topics])
        return found.withColumn("whole", reduce(add, [F.col(f"l{i}") for i in topics]))

    for _ in range(rounds):
        words, documents = state(likely().select("doc", "word", "n", *[(F.col(f"l{i}") / F.col("whole")).alias(f"s{i}") for i in topics]))
    fit = likely().agg(F.sum(F.col("n") * F.log("whole"))).first()[0] or 0.0
    return TopicModel(in_topics().select("word", F.array(*[f"w{i}" for i in topics]).alias("weights")),
                      in_documents().select("doc", F.array(*[f"d{i}" for i in topics]).alias("weights")), fit, tokens)


def top_terms(model: TopicModel, most: int) -> DataFrame:
    """The ``most`` heaviest terms of each topic: ``topic``, ``terms`` and ``weights``, heaviest first."""
    weights = model.terms.select("word", F.posexplode("weights").alias("topic", "weight"))
    heaviest = Window.partitionBy("topic").orderBy(F.col("weight").desc(), "word")
    top = weights.withColumn("rank", F.row_number().over(heaviest)).where(F.col("rank") <= most)
    ranked = top.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("rank", "word", "weight"))).alias("t"))
    return ranked.select("topic", F.col("t.word").alias("terms"), F.col("t.weight").alias("weights"))
