"""Replay of a stored log as a stream, in order of arrival.

The stream carries one row per micro-batch: a range of the log's order column.
Each batch reads the rows of its range from the table itself, so nothing is
copied, and a log stored in order of arrival is read once.  The checkpoint holds
the end of the last range, where a restarted query goes on.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader


class RangeReader(SimpleDataSourceStreamReader):
    """Hands out the ranges between ``ends``, an ascending list, one per call."""

    def __init__(self, ends: list[int]):
        self.ends = ends

    def initialOffset(self) -> dict:
        return {"upto": None}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        done = start["upto"]
        end = {"upto": next((e for e in self.ends if done is None or e > done), done)}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter([] if start == end else [(start["upto"], end["upto"])])


class LogRanges(DataSource):
    """The stream source ``log_ranges``; its option ``ends`` is a JSON list."""

    @classmethod
    def name(cls) -> str:
        return "log_ranges"

    def schema(self) -> str:
        return "after long, upto long"

    def simpleStreamReader(self, schema) -> RangeReader:
        return RangeReader(json.loads(self.options["ends"]))


def replay(log: DataFrame, order: str, batches: int) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """A stream that replays ``log`` in about ``batches`` ranges of ``order``, and the function that reads a range.

    ``order`` is a whole number or a timestamp.  Inside ``foreachBatch``, the function turns the batch into the log's
    rows of that range.  Ranges hold about the same number of rows; equal values stay together, and rows without a
    value come first.  A query restarted on a longer log reads what lies after its last range, so rows added to a log
    must come later than those read before.  Run the query with a ``processingTime`` trigger.
    """
    spark, timed = log.sparkSession, dict(log.dtypes)[order] == "timestamp"
    number = F.unix_micros(order) if timed else F.col(order).cast("long")
    shares = [i / batches for i in range(1, batches)]
    told = log.agg(F.percentile_approx(number, shares or [1.0]).alias("ends"), F.max(number).alias("last"),
                    F.count(F.lit(1)).alias("n")).first()
    # A log whose rows all lack a value is one range as well.
    ends = sorted({*(told["ends"] or []), told["last"] or 0}) if told["n"] else []
    spark.dataSource.register(LogRanges)
    ranges = spark.readStream.format("log_ranges").option("ends", json.dumps(ends)).load()

    def rows(batch: DataFrame) -> DataFrame:
        value = lambda n: F.timestamp_micros(F.lit(n)) if timed else F.lit(n)
        found = batch.first()  # a micro-batch is one range, or none for an empty log
        if found is None:
            return log.where(F.lit(False))
        after, upto = found
        wanted = F.col(order) <= value(upto)
        return log.where(F.col(order).isNull() | wanted if after is None else wanted & (F.col(order) > value(after)))

    return ranges, rows
