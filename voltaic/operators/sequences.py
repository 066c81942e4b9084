"""Ordered-series operators: neighbour rows, rule-table labels, start/end pairing.

A series is the set of rows sharing ``key`` (a vehicle), ordered by
``order`` (ascending, nulls first).  One vehicle may hold a large share of all
rows, so nothing here sorts a whole series in one task.  Each series is cut
into buckets by a column that never decreases along the order (the minute of
the sample time).  Work runs per (key, bucket).  What crosses a bucket edge
(the neighbour of a bucket's first or last row, or the count of earlier
markers) comes from at most two rows per bucket, windowed per series.

Each operator starts with one shuffle on (key, bucket).  Both branches of a
step read that same exchange, which Spark reuses, so the input is computed
once per step, however long the chain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sorted(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def with_neighbours(df: DataFrame, key: Sequence[str], order: Sequence[str],
                    values: Sequence[str], bucket: str, *,
                    previous: bool = True, following: bool = True,
                    prev_prefix: str = "prev_", next_prefix: str = "next_",
                    partitioned: bool = False) -> DataFrame:
    """Attach the previous and/or next row's ``values`` within each series.

    Same result as ``lag``/``lead`` over ``Window.partitionBy(key).orderBy(order)``.
    ``order`` must make rows unique within a series, or ties are broken
    arbitrarily.  ``bucket`` is a column of ``df`` that never decreases along
    ``order``.  The output has the input columns plus ``prev_<v>`` and
    ``next_<v>``, null where the row has no such neighbour.

    Neighbours are first taken within each (key, bucket).  Only a bucket's
    first and last rows can lack one.  Those edge rows, at most two per
    bucket, get theirs from a window over the edge rows of the whole series.
    Inner and edge rows are
    then put back together with a union, without a join.  Pass
    ``partitioned=True`` when ``df`` was just shuffled on (key, bucket), so
    that its exchange is shared instead of adding another.
    """
    key = list(key)
    part = key + [bucket]
    vals = F.struct(*[F.col(v) for v in values])
    w = Window.partitionBy(*part).orderBy(*_sorted(order))
    d = (df if partitioned else df.repartition(*part)).withColumn("__in_prev", F.lag(vals).over(w)) \
                             .withColumn("__in_next", F.lead(vals).over(w))
    edge = F.col("__in_prev").isNull() | F.col("__in_next").isNull()
    we = Window.partitionBy(*key).orderBy(F.col(bucket).asc_nulls_first(), *_sorted(order))
    edges = d.where(edge).withColumn("__e_prev", F.lag(vals).over(we)) \
                         .withColumn("__e_next", F.lead(vals).over(we))
    inner = d.where(~edge).withColumn("__e_prev", F.lit(None).cast(edges.schema["__e_prev"].dataType)) \
                          .withColumn("__e_next", F.lit(None).cast(edges.schema["__e_next"].dataType))
    both = inner.unionByName(edges)

    out = [F.col(c) for c in df.columns]
    if previous:
        prev = F.coalesce(F.col("__in_prev"), F.col("__e_prev"))
        out += [prev[v].alias(prev_prefix + v) for v in values]
    if following:
        nxt = F.coalesce(F.col("__in_next"), F.col("__e_next"))
        out += [nxt[v].alias(next_prefix + v) for v in values]
    return both.select(*out)


def label_by_rules(prev: Column, cur: Column, nxt: Column,
                   rules: Sequence[tuple[object, object, object, str]],
                   default: str | None = None) -> Column:
    """First matching (previous, current, next) pattern wins.

    A pattern element of ``None`` matches anything; a null value never
    matches a concrete element.
    """
    expr = None
    for p, c, n, label in rules:
        cond = F.lit(True)
        for column, want in ((prev, p), (cur, c), (nxt, n)):
            if want is not None:
                cond = cond & F.coalesce(column == F.lit(want), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def with_ordinal(df: DataFrame, key: Sequence[str], order: Sequence[str],
                 bucket: str, name: str = "ordinal") -> DataFrame:
    """1-based position of each row within its series, as ``row_number`` gives.

    Rows are numbered per (key, bucket) and offset by the row counts of the
    series' earlier buckets.
    """
    key = list(key)
    part = key + [bucket]
    w = Window.partitionBy(*part).orderBy(*_sorted(order))
    d = df.repartition(*part).withColumn("__local", F.row_number().over(w))
    counts = d.groupBy(*part).agg(F.count(F.lit(1)).alias("__n"))
    wb = Window.partitionBy(*key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(wb), F.lit(0)))
    d = d.join(counts.select(*part, "__offset"), on=part, how="inner")
    return d.withColumn(name, (F.col("__offset") + F.col("__local")).cast("long")) \
            .drop("__local", "__offset")


def with_run_number(df: DataFrame, key: Sequence[str], order: Sequence[str], label: str, values: Sequence[str],
                    bucket: str) -> DataFrame:
    """Number the unbroken runs of rows with the same ``label`` within each series.

    Adds ``run``, whether a row is its run's ``first`` and ``last``, and
    ``next_<v>`` of the next row for each of ``values``.  ``label`` must not be
    null.  Rows that start a run are counted per bucket, and the counts of
    earlier buckets are added, so a long series is never sorted as a whole.
    """
    key = list(key)
    part = key + [bucket]
    near = with_neighbours(df, key, order, [label, *values], bucket)
    near = near.withColumns({"first": ~F.col("prev_" + label).eqNullSafe(F.col(label)), "last": ~F.col("next_" + label).eqNullSafe(F.col(label))})
    so_far = Window.partitionBy(*part).orderBy(*_sorted(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = near.repartition(*part).withColumn("__local", F.sum(F.col("first").cast("long")).over(so_far))
    earlier = Window.partitionBy(*key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    counts = d.groupBy(*part).agg(F.max("__local").alias("__n")) \
        .select(*part, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    return d.join(counts, on=part).select(*df.columns, *["next_" + v for v in values], "first", "last",
                                          (F.col("__offset") + F.col("__local")).alias("run"))


def pair_by_ordinal(df: DataFrame, key: Sequence[str], order: Sequence[str],
                    marker: str, start: str, end: str, carry: Sequence[str],
                    bucket: str) -> DataFrame:
    """Pair the n-th ``start`` row with the n-th ``end`` row of each series.

    Starts and ends are numbered separately in series order, even when the
    n-th end comes before the n-th start; unpaired rows are dropped.  The
    result has ``key``, then ``start_<c>`` and ``end_<c>`` for each carried
    column.
    """
    key = list(key)
    marked = df.where(F.col(marker).isin(start, end))
    numbered = with_ordinal(marked, key + [marker], order, bucket, "__ordinal")

    def side(label: str, prefix: str) -> DataFrame:
        return numbered.where(F.col(marker) == label).select(
            *key, "__ordinal", *[F.col(c).alias(prefix + c) for c in carry])

    return side(start, "start_").join(side(end, "end_"), on=key + ["__ordinal"], how="inner") \
                                .drop("__ordinal")


def forward_delta(df: DataFrame, key: Sequence[str], order: Sequence[str], cols: Sequence[str],
                  bucket: str, prefix: str = "delta_") -> DataFrame:
    """Next row's value minus this row's for each of ``cols``; null on a series' last row."""
    n = with_neighbours(df, key, order, cols, bucket, previous=False, next_prefix="__next_")
    return n.select(*df.columns, *[(F.col("__next_" + c) - F.col(c)).alias(prefix + c) for c in cols])


def pair_adjacent(df: DataFrame, key: Sequence[str], order: Sequence[str], marker: str,
                  start: str, end: str, carry: Sequence[str], bucket: str) -> DataFrame:
    """Pair each ``start`` row with the next marker row of its series when that row is an ``end``.

    Unlike ordinal pairing, an unmatched start or end (a series that opens
    mid-episode, a lost marker) drops only itself instead of shifting every
    later pair.  The result has ``key``, ``start_<c>`` and ``end_<c>``.
    """
    marked = df.where(F.col(marker).isin(start, end))
    n = with_neighbours(marked, key, order, [marker, *carry], bucket, previous=False,
                        next_prefix="__next_")
    paired = n.where((F.col(marker) == start) & (F.col("__next_" + marker) == end))
    return paired.select(*key, *[F.col(c).alias("start_" + c) for c in carry],
                         *[F.col("__next_" + c).alias("end_" + c) for c in carry])


def label_runs(df: DataFrame, key: Sequence[str], order: Sequence[str], label: str,
               carry: Sequence[str], bucket: str) -> DataFrame:
    """One row per longest unbroken series of rows with the same ``label``.

    The result has ``key``, ``label``, ``start_<c>`` and ``end_<c>`` of the
    run's first and last row, and ``n_rows``.  ``label`` must not be null.
    Only the rows at either end of a run are compared across buckets, so a
    long run is never gathered.
    """
    at = with_ordinal(df.select(*{*key, *order, label, *carry, bucket}), key, order, bucket, "__at")
    n = with_neighbours(at.select(*key, label, *carry, bucket, "__at"), key, ["__at"], [label], bucket,
                        prev_prefix="__prev_", next_prefix="__next_")
    first = ~F.col("__prev_" + label).eqNullSafe(F.col(label))
    last = ~F.col("__next_" + label).eqNullSafe(F.col(label))
    ends = n.withColumns({"__first": first, "__last": last}).where(F.col("__first") | F.col("__last")) \
            .select(*key, label, *carry, bucket, "__at", "__first", "__last")
    paired = with_neighbours(ends, key, ["__at"], [*carry, "__at"], bucket, previous=False, next_prefix="__end_")

    def end(c: str) -> Column:
        return F.when(F.col("__last"), F.col(c)).otherwise(F.col("__end_" + c))

    return paired.where("__first").select(*key, label, *[F.col(c).alias("start_" + c) for c in carry],
                                          *[end(c).alias("end_" + c) for c in carry],
                                          (end("__at") - F.col("__at") + 1).alias("n_rows"))
