"""Per-interval counts over streams, exact under lateness, restarts and replays.

Each micro-batch is aggregated on its own, inside ``foreachBatch``, into
partial counts per key.  The partials are written to ``<table>/epoch=<id>``,
overwriting that folder, so a batch that is re-run after a failure replaces
its own output instead of adding to it.  Source offsets live in the query's
checkpoint, so a restart resumes where the last committed batch ended.
Reading the table sums the partials per key.  A record that arrives late
simply adds to its key's count, so it is never dropped.

Copies of a record count once, whenever they arrive.  For that, each batch
also stores which record numbers it held, as one bit each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import space_tokens

#: What identifies a captured record; rows that agree in it are copies.
RECORD = ("topic", "partition", "offset")


def word_rows(stream: DataFrame, value: str = "value") -> DataFrame:
    """One row per space-separated token of each record, other columns kept."""
    return stream.select("*", F.explode(space_tokens(F.col(value))).alias("word"))


def _stored(spark: SparkSession, table: str) -> DataFrame | None:
    """The Parquet table, or None while it holds no batch yet."""
    try:
        return spark.read.parquet(table)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def seen_numbers(records: DataFrame, record: Sequence[str]) -> DataFrame:
    """The numbers of ``records`` as bitmaps, each for a range of 32,768 of them.

    ``record`` names the columns that identify a record, its number last.
    """
    *log, number = record
    return records.groupBy(*log, F.bitmap_bucket_number(number).alias("range")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("seen"))


def not_seen(records: DataFrame, seen: DataFrame, record: Sequence[str]) -> DataFrame:
    """The ``records`` whose numbers are not in the bitmaps of ``seen``."""
    *log, number = record
    merged = seen.groupBy(*log, "range").agg(F.bitmap_or_agg("seen").alias("seen"))
    bit = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substr("seen", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return records.withColumn("range", F.bitmap_bucket_number(number)).join(merged, [*log, "range"], "left") \
        .where(F.col("seen").isNull() | (F.getbit(byte, (bit % 8).cast("int")) == 0)).drop("range", "seen")


def start_partial_counts(stream: DataFrame, keys: Callable[[DataFrame], list[Column]],
                         table: str, checkpoint: str, trigger: dict | None = None,
                         name: str | None = None, record: Sequence[str] = (),
                         rows: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    """Start a query writing per-batch partial counts of ``keys(batch)`` to ``table``.

    ``rows`` turns a batch's records into the rows to count.  With ``record``,
    the columns that identify a record, copies count once, in whatever order
    and batch they arrive.  Its last column is the record's number in its log;
    where that is text, every record is new.

    ``keys`` maps a micro-batch DataFrame to the grouping columns.  The
    default trigger processes what is available and stops; pass
    ``{"processingTime": "3 seconds"}`` to keep running.
    """
    numbered = bool(record) and dict(stream.dtypes)[record[-1]] != "string"

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        if numbered:
            earlier = _stored(batch.sparkSession, f"{table}-seen")
            seen_numbers(batch, record).write.mode("overwrite").parquet(f"{table}-seen/epoch={epoch_id}")
            batch = batch.dropDuplicates([*record])
            if earlier is not None:
                batch = not_seen(batch, earlier.where(F.col("epoch") < epoch_id), record)
        found = rows(batch)
        counts = found.groupBy(*keys(found)).agg(F.count(F.lit(1)).alias("n"))
        counts.write.mode("overwrite").parquet(f"{table}/epoch={epoch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_counts(spark: SparkSession, table: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Merge the partial counts of ``table``: total ``n`` per key.

    ``schema`` gives the key columns and ``n`` for a table that holds no
    batch yet.
    """
    parts = _stored(spark, table)
    if parts is None:
        return spark.createDataFrame([], schema)
    return parts.groupBy(*keys).agg(F.sum("n").cast("long").alias("n"))


def interval_start(ts: str, seconds: int) -> Column:
    """Start of the ``seconds``-long interval holding ``ts``, intervals aligned to the epoch."""
    return F.window(F.col(ts), f"{seconds} seconds").start


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_through(query) -> None:
    """Let a ``processingTime`` query process all there is, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
