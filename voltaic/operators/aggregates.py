"""User-defined aggregates that stay mergeable.

Spark's Python aggregate UDFs have no partial step: every row of a group
travels to one task.  The aggregates here therefore run in phases.  Each
partition first reduces its rows to one small buffer per key, inside the
partition's own task.  Buffers are then merged per key and hash bucket, and
finally per key.  No task ever receives more than a bounded number of
buffers for a key, however hot the key is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf
from pyspark.sql.types import DoubleType, LongType


def mergeable_aggregate(df: DataFrame, keys: Sequence[str], buffer_schema: str,
                        reduce: Callable[[pd.DataFrame], pd.DataFrame],
                        merge: Callable[[pd.DataFrame], pd.DataFrame],
                        finish: Callable[[pd.DataFrame], pd.DataFrame],
                        output_schema: str, fan_in: int = 512) -> DataFrame:
    """Aggregate whole records per key with user functions, in bounded pieces.

    ``reduce`` turns the rows of one key into buffer rows (keys plus buffer
    columns); ``merge`` turns buffers of one key into one buffer of the same
    schema and must be associative; ``finish`` turns a key's final buffer
    into output rows.  Each partition first folds its rows into one buffer
    per key.  Buffers are then merged per (key, hash bucket) and finally per
    key, so no merge sees more than ``fan_in`` buffers of a key per task,
    however hot the key.
    """
    keys = list(keys)

    def partial(batches):
        held = []
        for pdf in batches:
            if len(pdf):
                held.append(pd.concat([reduce(g) for _, g in pdf.groupby(keys, dropna=False, sort=False)],
                                      ignore_index=True))
        if held:
            both = pd.concat(held, ignore_index=True)
            yield pd.concat([merge(g) for _, g in both.groupby(keys, dropna=False, sort=False)],
                            ignore_index=True)

    buffers = df.mapInPandas(partial, buffer_schema)
    names = buffers.columns
    salted = buffers.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in names]), F.lit(fan_in)))
    level = salted.groupBy(*keys, "__salt").applyInPandas(lambda g: merge(g.drop(columns="__salt")),
                                                         buffer_schema)

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        return finish(merge(pdf))

    return level.groupBy(*keys).applyInPandas(final, output_schema)


def register_mean_of_partials(spark: SparkSession, mean_name: str = "mean_of_partials",
                              count_name: str = "count_of_partials") -> tuple[str, str]:
    """Register SQL aggregates ``mean_name(partial_sum, partial_count)`` and ``count_name(partial_count)``.

    They merge (sum, count) buffers into a mean (null when the count is 0,
    never NaN) and into the number of values averaged.  Callers feed them
    buffers from a built-in ``sum``/``count`` pre-aggregation, so each call
    sees a bounded number of rows.
    """
    def mean_of_partials(partial_sum: pd.Series, partial_count: pd.Series) -> float:
        n = partial_count.fillna(0).sum()
        return float(partial_sum.fillna(0).sum() / n) if n > 0 else None

    def count_of_partials(partial_count: pd.Series) -> int:
        return int(partial_count.fillna(0).sum())

    spark.udf.register(mean_name, pandas_udf(mean_of_partials, DoubleType()))
    spark.udf.register(count_name, pandas_udf(count_of_partials, LongType()))
    return mean_name, count_name
