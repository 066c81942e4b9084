"""A live table of the newest row per key, exact whatever the order of arrival.

Each micro-batch adds its own newest row per key to the table, as the folder
``<table>/epoch=<id>``, which a re-run of the batch overwrites.  Reading takes
the newest per key over all batches.  A late row therefore never replaces a
newer one, and repeated rows and restarts change nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``keys`` and the largest values of ``order``, compared from its first column on.

    One aggregate with map-side partial maxima, so a busy key is never gathered in one place.
    """
    return df.groupBy(*keys).agg(F.max(F.struct(*order)).alias("__r")).select(*keys, "__r.*")


def start_latest(stream: DataFrame, usable: Callable[[DataFrame], DataFrame], table: str, checkpoint: str,
                 keys: Sequence[str], order: Sequence[str], trigger: dict | None = None):
    """Start a query that keeps ``table`` up to date with the ``usable`` rows of ``stream``."""
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        newest_per_key(usable(batch), keys, order).write.mode("overwrite").parquet(f"{table}/epoch={epoch_id}")

    return stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint) \
        .trigger(**(trigger or {"availableNow": True})).start()


def read_latest(spark: SparkSession, table: str, schema: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The table as of the last finished batch: one row per key."""
    return newest_per_key(spark.read.schema(schema).parquet(table), keys, order)
