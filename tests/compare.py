"""Compare a Spark result with a DuckDB result as multisets of rounded rows."""

from __future__ import annotations

import math
from datetime import timezone
from collections import Counter

import os

import duckdb
from pyspark.sql import functions as F


def tables_dir(scale: str) -> str:
    """Folder of one scale of the test tables, below the TEST_DATA_DIR folder."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str, sql: str, tables) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    return [tuple(r) for r in rel.fetchall()]


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits) + 0.0
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(spark_rows, duck_rows, digits: int = 6) -> tuple[bool, str]:
    a = Counter(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in duck_rows)
    if a == b:
        return True, ""
    only_a = list((a - b).items())[:5]
    only_b = list((b - a).items())[:5]
    return False, f"spark {sum(a.values())} rows, duckdb {sum(b.values())}; only spark {only_a}; only duckdb {only_b}"


def staged(df, folder: str, parts: int, order: str) -> str:
    """``df`` as files that arrived one after another: ``parts`` folders below ``folder``, in ascending ``order``."""
    ranged = df.repartitionByRange(parts, order).withColumn("__range", F.spark_partition_id()).checkpoint()
    for i in range(parts):
        ranged.where(F.col("__range") == i).drop("__range").coalesce(1).write.parquet(f"{folder}/part-{i:05d}")
    return folder
