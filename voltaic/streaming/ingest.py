"""Idempotent stream ingest that keeps the first delivery of every record id.

Each micro-batch keeps, per id, its earliest copy and writes it to
``<table>/epoch=<id>``, overwriting that folder.  A re-run batch therefore
replaces its own output, and no batch reads what others wrote.  Reading the
table keeps the earliest copy per id, so the result is exact whatever the batch
boundaries, the order of the staged files, or the number of restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A task sorts about this many rows.
TASK_ROWS = 250_000


def earliest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the smallest ``order`` per ``key``; ties fall to the other columns.

    Minima of whole rows need rows sorted by ``key``.  They are dealt out before
    that, to more tasks the more rows there are, so a task's memory depends
    neither on the size of the table nor on that of its files.
    """
    others = [c for c in df.columns if c not in (key, order)]
    dealt = df.repartition(max(1, -(-df.count() // TASK_ROWS)), key)
    best = dealt.groupBy(key).agg(F.min(F.struct(order, *others)).alias("__r"))
    return best.select(key, *[F.col(f"__r.{c}").alias(c) for c in [order, *others]]).select(*df.columns)


def start_dedup_ingest(stream: DataFrame, table: str, checkpoint: str, key: str = "id",
                       order: str = "received_at", trigger: dict | None = None):
    """Start the ingest query of ``stream`` into ``table``."""
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        earliest_per_key(batch, key, order).write.mode("overwrite").parquet(f"{table}/epoch={epoch_id}")

    return stream.writeStream.foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint) \
        .trigger(**(trigger or {"availableNow": True})).start()


def read_ingested(spark: SparkSession, table: str, columns: list[str], key: str = "id",
                  order: str = "received_at") -> DataFrame:
    """The ingested table: one row per id, its earliest delivery."""
    stored = spark.read.parquet(table).select(*columns)
    return earliest_per_key(stored, key, order)
