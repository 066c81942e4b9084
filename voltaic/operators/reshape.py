"""Reshaping: long to wide, and transposing a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_sum(df: DataFrame, keys: Sequence[str], name: str, value: str,
              values: Sequence[str] | None = None, fill: float | None = None) -> DataFrame:
    """Long to wide, summing ``value`` per (keys, name); an empty cell is null.

    Give ``values`` to avoid the extra scan that discovers them; ``fill``
    replaces empty cells with a number.
    """
    grouped = df.groupBy(*keys)
    wide = (grouped.pivot(name, list(values)) if values is not None else grouped.pivot(name)) \
        .agg(F.sum(value))
    return wide.na.fill(fill) if fill is not None else wide


def pivot_dense(df: DataFrame, keys: Sequence[str], name: str, value: str,
                values: Sequence[str]) -> DataFrame:
    """Long to wide after removing repeated rows; a value absent from a group gives 0.

    One aggregate of conditional sums, so every listed value costs one
    column of the same pass and no extra scan discovers the values.
    """
    distinct = df.select(*keys, name, value).distinct()
    sums = [F.sum(F.when(F.col(name) == v, F.col(value)).otherwise(F.lit(0))).alias(str(v)) for v in values]
    return distinct.groupBy(*keys).agg(*sums)


def transpose(df: DataFrame, index: str, label: str = "vals",
              value_type: str = "double") -> DataFrame:
    """Values of ``index`` become column headers; the other columns become rows.

    Each row of the result is named in ``label`` by the column it came from.
    Headers are sorted.  Cells are cast to ``value_type``, so every column
    must cast to it.  Every index value becomes a column of the schema, so
    choose an index that does not grow with the data, such as a month.  An
    index value that repeats keeps its largest cell.
    """
    found = [r[0] for r in df.select(index).distinct().collect()]
    headers = sorted(str(v) for v in found)
    others = [c for c in df.columns if c != index]
    long = df.select(F.col(index).cast("string").alias(index),
                     *[F.col(c).cast(value_type).alias(c) for c in others]) \
             .unpivot([index], others, label, "__cell")
    return long.groupBy(label).pivot(index, headers).agg(F.max("__cell"))
