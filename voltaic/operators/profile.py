"""Column profiles: extremes and moments of one or many columns in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import decimal_text

PROFILE_STATS = ["max", "min", "avg", "stddev", "variance", "skewness", "kurtosis"]


def _moments(x: Column, prefix: str) -> list[Column]:
    """Mean, sample deviation and variance, population skewness and excess kurtosis."""
    return [F.avg(x).alias(prefix + "avg"),
            F.stddev_samp(x).alias(prefix + "stddev"),
            F.var_samp(x).alias(prefix + "variance"),
            F.skewness(x).alias(prefix + "skewness"),
            F.kurtosis(x).alias(prefix + "kurtosis")]


def profile_column(df: DataFrame, col: str) -> DataFrame:
    """One row: max, min, mean, sample stddev and variance, skewness, kurtosis, column name.

    Nulls are skipped; with one value the sample statistics are null, and
    skewness and kurtosis are null when all values are equal.
    """
    x = F.col(col)
    stats = df.agg(F.max(x).alias("max"), F.min(x).alias("min"), *_moments(x, ""))
    return stats.withColumn("ColnumName", F.lit(col))


def profile_table(df: DataFrame, types: Sequence[str] = ("double", "string")) -> DataFrame:
    """The column profile of every column of the given types, one row per column.

    One aggregate computes every statistic of every column in a single scan.
    The wide result row is then turned into one row per column.  Extremes are
    text: doubles in shortest round-trip decimal form, strings in code-point order.
    Moments read each value as a number, so text that is not a number is
    skipped.
    """
    wanted = set(types)
    cols = [f for f in df.schema.fields if f.dataType.simpleString() in wanted]
    aggs = []
    for i, f in enumerate(cols):
        x = F.col(f.name)
        num = x if isinstance(f.dataType, T.NumericType) else x.try_cast("double")
        aggs += [F.max(x).alias(f"c{i}_max"), F.min(x).alias(f"c{i}_min"), *_moments(num, f"c{i}_")]
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(cols):
        is_double = isinstance(f.dataType, T.DoubleType)

        def extreme(stat: str) -> Column:
            c = F.col(f"c{i}_{stat}")
            return c.cast("double") if is_double else F.lit(None).cast("double")

        def text(stat: str) -> Column:
            c = F.col(f"c{i}_{stat}")
            return F.lit(None).cast("string") if is_double else c.cast("string")

        rows.append(F.struct(F.lit(f.name).alias("ColnumName"),
                             extreme("max").alias("max_num"), extreme("min").alias("min_num"),
                             text("max").alias("max_text"), text("min").alias("min_text"),
                             *[F.col(f"c{i}_{s}").alias(s) for s in PROFILE_STATS[2:]]))
    long = wide.select(F.inline(F.array(*rows)))
    return long.select("ColnumName",
                       F.coalesce(decimal_text(F.col("max_num")), F.col("max_text")).alias("max"),
                       F.coalesce(decimal_text(F.col("min_num")), F.col("min_text")).alias("min"),
                       *PROFILE_STATS[2:])
