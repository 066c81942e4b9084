"""Tables that an operator writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from voltaic.session import run_folder


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a Parquet table in a fresh folder of the cluster's shared storage.

    Later steps read the files, so a lost executor never repeats the work
    behind them, and adaptive execution can split a skewed join on them.
    """
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
