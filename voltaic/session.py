"""Session defaults and the shared folders jobs write into.

Every job in this package is a function from DataFrames to DataFrames; the
session only has to run with UTC time (all telemetry times are UTC) and ANSI
casts left on (the operators use ``try_*`` functions wherever input can be
malformed).  Jobs that must persist a table write it below the cluster's
shared checkpoint folder, ``spark.checkpoint.dir``, so that the data survives
the loss of any executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "voltaic", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    ``master`` is left to the launcher unless given; ``conf`` overrides the
    defaults.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    context).  Only a local-mode session without that setting gets a private
    folder of its own; on a cluster a missing setting is an error, because a
    machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return os.path.dirname(current.rstrip("/"))
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="voltaic-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark).rstrip('/')}/voltaic/{job}/{uuid.uuid4().hex}"


def materialise(df):
    """Write ``df`` as a reliable checkpoint in the shared folder and drop its lineage.

    Used between the steps of long chains: later steps plan against a
    small, fixed input, and a lost executor never forces recomputation of
    earlier steps.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, job: str):
    """``df`` written as a Parquet table in the shared folder and read back.

    For loops that join their state to itself: a checkpoint hands on the
    planner's size estimate, which such joins square in every round, while a
    table has the size of its files.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df, keys: list[str], job: str, most: int | None = None):
    """Write ``df`` in sorted buckets by ``keys``; joins on exactly these keys read it without a shuffle.

    There are as many buckets as shuffle partitions, or ``most`` if that is less.
    The files lie in the shared folder.  The catalog knows them only while they
    are written, so nothing there is left behind.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = min(buckets, most or buckets)
    name = f"voltaic_{job}_{uuid.uuid4().hex}"
    df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys) \
        .option("path", run_folder(spark, job)).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one named Parquet table from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
