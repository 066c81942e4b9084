"""Stream sources: arriving files, sockets and a message bus.

File sources read the files already present as well as new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of Parquet files under ``path`` (and its sub-folders) as a stream.

    Files already present are read as well as new ones, oldest first.
    """
    schema = spark.read.option("recursiveFileLookup", "true").parquet(path).schema
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of text files arriving in ``folder`` (column ``value``)."""
    return spark.readStream.text(folder)


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket, for development feeds, with the columns that the counts use.

    A socket numbers nothing, so every line gets an identity of its own.
    """
    lines = spark.readStream.format("socket").option("host", host).option("port", str(port)) \
        .option("includeTimestamp", "true").load()
    return lines.select(F.lit(f"{host}:{port}").alias("topic"), F.lit(0).alias("partition"), F.expr("uuid()").alias("offset"),
                        "value", F.col("timestamp").alias("arrived_at"))


def bus_stream(spark: SparkSession, servers: str, topics: str,
               starting_offsets: str = "earliest") -> DataFrame:
    """Messages of the comma-separated ``topics`` from a Kafka-protocol bus.

    Keys are discarded; see ``bus_records`` for the columns.
    """
    return bus_records(spark.readStream.format("kafka") \
        .option("kafka.bootstrap.servers", servers) \
        .option("subscribe", topics) \
        .option("startingOffsets", starting_offsets).load())


def bus_records(raw: DataFrame) -> DataFrame:
    """Records as the bus connector gives them, with the columns that the counts use.

    Values become text.  Record coordinates (topic, partition, offset) and the
    log append time are kept, so downstream de-duplication and event-time
    windows work as on the captured log.
    """
    return raw.select("topic", "partition", "offset", F.col("value").cast("string").alias("value"),
                      F.col("timestamp").alias("sent_at"), F.col("timestamp").alias("arrived_at"))


def start_preview(stream: DataFrame, rows: int = 10, name: str | None = None, to_memory: bool = False):
    """Show the head of every micro-batch on the console, or keep it in a memory table.

    The memory form (queried as ``name``) is for checks and notebooks; both
    keep everything on the driver, so they are for previews only.
    """
    writer = stream.writeStream.outputMode("append")
    if to_memory:
        writer = writer.format("memory").queryName(name or "preview")
    else:
        writer = writer.format("console").option("numRows", str(rows)).option("truncate", "false")
    return writer.start()
