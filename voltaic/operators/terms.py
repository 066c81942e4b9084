"""Bags of words over a vocabulary of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialise

WORD_BREAK = r"[ \t\n\r]+"


def numbered(df: DataFrame, order: list, name: str = "number") -> DataFrame:
    """Number the rows from 0 in ``order``, sorted across tasks instead of in one.

    Rows are numbered within each range of the sort; the sizes of the earlier ranges, one row each, are then added.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    local = materialise(ranges.withColumns({"__range": F.spark_partition_id(),
                                            "__at": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))}))
    sizes = local.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("__range", F.coalesce(before, F.lit(0)).alias("__start"))
    return local.join(starts, on="__range").select(*df.columns, (F.col("__start") + F.col("__at")).alias(name))


def term_counts(documents: DataFrame, key: str, text: str) -> DataFrame:
    """How many times, ``n``, each document has each ``word``.

    A document's words are sorted and counted inside its row, so nothing is shuffled.
    """
    words = documents.select(key, F.sort_array(F.filter(F.split(text, WORD_BREAK), lambda w: w != "")).alias("words")) \
        .where(F.size("words") > 0)
    at = lambda i: F.get("words", i)
    firsts = words.withColumn("firsts", F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: (i == 0) | (at(i) != at(i - 1))))
    runs = F.zip_with("firsts", F.slice("firsts", F.lit(2), F.size("firsts")), lambda i, following: F.struct(
        at(i).alias("word"), (F.coalesce(following, F.size("words")) - i).cast("long").alias("n")))
    return firsts.select(key, F.inline(runs))


def write_term_counts(documents: DataFrame, key: str, text: str, vocabulary_path: str, vectors_path: str) -> None:
    """Write the vocabulary (``word``, ``n``, ``number``) as Parquet and each document's word counts as LIBSVM text.

    Words are runs of anything but space, tab, line feed and carriage return.
    They are numbered from 0 by falling number of occurrences, ties in
    code-point order; the text counts from 1, as its format wants.  ``key``
    must be whole numbers, unique among the documents.  A document without
    words has a line with its label only.
    """
    spark = documents.sparkSession
    words = documents.select(F.explode(F.split(text, WORD_BREAK)).alias("word")).where("word != ''")
    totals = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    numbered(totals, [F.col("n").desc(), F.col("word")]).write.parquet(vocabulary_path)
    numbers = spark.read.parquet(vocabulary_path).select("word", "number")
    # Dealt by document once, the counts of rows that share a key are added up and listed without another shuffle.
    numbered_counts = term_counts(documents, key, text).join(numbers, on="word").repartition(key) \
        .groupBy(key, "number").agg(F.sum("n").alias("n"))
    items = numbered_counts.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct((F.col("number") + 1).alias("i"), "n"))).alias("items"))
    cells = F.transform("items", lambda x: F.concat_ws(":", x["i"], x["n"]))
    lines = documents.select(key).join(items, on=key, how="left").select(
        F.concat_ws(" ", F.col(key).cast("string"), cells).alias("value"))
    lines.write.text(vectors_path)
