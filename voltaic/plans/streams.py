"""Streaming jobs over the captured message log and the telemetry feed.

Each query function reads its table as a stream, runs the streaming query
until the available input is consumed, and returns the resulting table.
Output tables and checkpoints live in a fresh run folder below the session's
checkpoint root.  Live deployments swap the file source
for ``bus_stream`` or ``socket_stream`` and keep the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import utc_date
from ..operators.telemetry import clean_signals
from ..session import read_table, run_folder, table_path
from ..streaming import counts
from ..streaming.alerts import read_alerts, start_alerts
from ..streaming.ingest import read_ingested, start_dedup_ingest
from ..streaming.latest import read_latest, start_latest
from ..streaming.replay import replay
from ..streaming.sources import parquet_stream

MESSAGE_TOPICS = "fleet.words,fleet.digits"
REPLAY_BATCHES = 8
#: One micro-batch after the other without a pause.
AT_ONCE = {"processingTime": "0 seconds"}


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log as a stream of its files.  The counts do not depend on their order."""
    return parquet_stream(spark, table_path(tables_dir, "stream_messages"))


def interval_word_counts(spark: SparkSession, stream: DataFrame, seconds: int, folder: str) -> DataFrame:
    """Word counts per ``seconds``-long arrival interval, counted afresh in each interval."""
    q = counts.start_partial_counts(
        stream, lambda b: [counts.interval_start("arrived_at", seconds).alias("batch_start"), F.col("word")],
        f"{folder}/counts", f"{folder}/checkpoint", record=counts.RECORD, rows=counts.word_rows)
    counts.run_to_end(q)
    return counts.read_counts(spark, f"{folder}/counts", ["batch_start", "word"],
                              "batch_start timestamp, word string, n bigint")


def file_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of arriving message lines per three-second interval."""
    folder = run_folder(spark, "file_word_count")
    return interval_word_counts(spark, _messages(spark, tables_dir), 3, folder)


def socket_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of text lines per one-second interval.

    The captured message log stands in for the socket feed here; in a live
    deployment ``socket_stream(spark, host, port)`` gives the same columns
    once an arrival time is attached.
    """
    folder = run_folder(spark, "socket_word_count")
    return interval_word_counts(spark, _messages(spark, tables_dir), 1, folder)


def sliding_counts(spark: SparkSession, stream: DataFrame, folder: str, topics: str = MESSAGE_TOPICS,
                   size: int = 120, slide: int = 10) -> DataFrame:
    """Word counts over sliding windows of the send time, state kept across restarts.

    Windows are ``size`` seconds long, a multiple of ``slide``.  Words are
    counted once, per pane of ``slide`` seconds, and neighbouring windows share
    their panes.  Every record counts in each window that contains its send
    time, however late it arrives.  Windows without words have no row.
    """
    wanted = [t.strip() for t in topics.split(",") if t.strip()]
    q = counts.start_partial_counts(
        stream.where(F.col("topic").isin(*wanted)), lambda b: [counts.interval_start("sent_at", slide).alias("pane"), F.col("word")],
        f"{folder}/counts", f"{folder}/checkpoint", record=counts.RECORD, rows=counts.word_rows)
    counts.run_to_end(q)
    panes = counts.read_counts(spark, f"{folder}/counts", ["pane", "word"], "pane timestamp, word string, n bigint")
    seconds = lambda n: F.make_dt_interval(secs=F.lit(n))
    starts = F.sequence(F.col("pane") - seconds(size - slide), F.col("pane"), seconds(slide))
    return panes.select(F.explode(starts).alias("window_start"), "word", "n").groupBy("window_start", "word") \
        .agg(F.sum("n").alias("n")).select("window_start", (F.col("window_start") + seconds(size)).alias("window_end"), "word", "n")


def sliding_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-minute windows sliding every ten seconds over both message topics."""
    folder = run_folder(spark, "sliding_word_count")
    return sliding_counts(spark, _messages(spark, tables_dir), folder)


def bucket_counts(spark: SparkSession, readings: DataFrame, folder: str, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay stored ``readings`` in order of arrival and count them per twenty seconds and id bucket (id mod 10).

    A second run on the same ``folder`` counts only what arrived since.
    """
    ranges, rows = replay(readings, "received_at", batches)
    q = counts.start_partial_counts(
        ranges, lambda b: [counts.interval_start("received_at", 20).alias("batch_start"),
                           F.pmod(F.col("id"), F.lit(10)).cast("int").alias("bucket")],
        f"{folder}/counts", f"{folder}/checkpoint", AT_ONCE, rows=rows)
    counts.run_through(q)
    return counts.read_counts(spark, f"{folder}/counts", ["batch_start", "bucket"],
                              "batch_start timestamp, bucket int, n bigint")


def signal_bucket_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per twenty-second arrival interval and id bucket, from the telemetry log replayed in order."""
    return bucket_counts(spark, read_table(spark, tables_dir, "signal_readings"), run_folder(spark, "signal_bucket_count"))


READING_COLUMNS = ["SystemNo", "Longitude", "Latitude", "Speed", "Direction", "Elevation", "Acc",
                   "IsLocation", "Mileage", "CurrentTime", "id", "SignalName", "CurrentValue",
                   "received_at"]


def ingest_readings(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Run the de-duplicating ingest of ``stream`` into ``folder`` and return the table."""
    q = start_dedup_ingest(stream, f"{folder}/table", f"{folder}/checkpoint")
    counts.run_to_end(q)
    return read_ingested(spark, f"{folder}/table", READING_COLUMNS)


def stream_ingest_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long telemetry ingested as a stream, each reading id once at its first delivery."""
    folder = run_folder(spark, "stream_ingest_signals")
    return ingest_readings(spark, parquet_stream(spark, table_path(tables_dir, "signal_readings")), folder)


def digit_records(stream: DataFrame, out_topic: str = "digits-out") -> DataFrame:
    """Bus records for digit messages: the topic, a null key and the value unchanged.

    The header ``source`` names the captured record, so that readers can drop
    copies and what a retried batch publishes again.
    """
    source = F.struct(F.lit("source").alias("key"), F.concat_ws("/", *counts.RECORD).cast("binary").alias("value"))
    return stream.where(F.col("topic") == "fleet.digits") \
        .select(F.lit(out_topic).alias("topic"), F.lit(None).cast("string").alias("key"), F.col("value"),
                F.array(source).alias("headers"))


def start_bus_sink(records: DataFrame, servers: str, checkpoint: str):
    """Publish ``(topic, key, value, headers)`` records to a Kafka-protocol bus.

    The checkpoint records which batches were committed.  A batch that fails
    half-way is published again; its records have the same headers.
    """
    return records.writeStream.format("kafka").option("includeHeaders", "true").option("kafka.bootstrap.servers", servers) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def relay_digit_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digit messages re-published as bus records, written here to a checkpointed file sink.

    Without a broker, the exactly-once Parquet sink receives the records that
    ``start_bus_sink`` would publish, and reading takes each source record once.
    """
    folder = run_folder(spark, "relay_digit_messages")
    records = digit_records(_messages(spark, tables_dir))
    q = records.writeStream.format("parquet").option("path", f"{folder}/published") \
        .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    counts.run_to_end(q)
    return spark.read.parquet(f"{folder}/published").dropDuplicates(["headers"]).select("topic", "key", "value")


def latest_values(spark: SparkSession, readings: DataFrame, folder: str) -> DataFrame:
    """Bring the table in ``folder`` up to date with a stream of readings and return it.

    One row per vehicle and signal: its usable reading with the latest sample
    time, ties going to the higher id and then the larger value.
    """
    keys, order = ["SystemNo", "SignalName"], ["CurrentTime", "id", "value"]
    q = start_latest(readings, lambda batch: clean_signals(batch, positive_only=False), f"{folder}/table",
                     f"{folder}/checkpoint", keys, order)
    counts.run_to_end(q)
    return read_latest(spark, f"{folder}/table", "SystemNo string, SignalName string, CurrentTime timestamp, id long, value double",
                       keys, order)


def latest_signal_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle's newest usable value per signal, from the telemetry read as a stream."""
    stream = parquet_stream(spark, table_path(tables_dir, "signal_readings"))
    return latest_values(spark, stream, run_folder(spark, "latest_signal_values"))


def rising_words(daily: DataFrame, k: int = 10) -> DataFrame:
    """For each ``day``, the ``k`` words whose count ``n`` rose most since the day before; ties in code-point order."""
    before = daily.select(F.date_add("day", 1).alias("day"), "word", F.col("n").alias("n_before"))
    rises = daily.join(before, on=["day", "word"], how="left").withColumn("n_before", F.coalesce("n_before", F.lit(0).cast("long"))) \
        .withColumn("rise", F.col("n") - F.col("n_before")).where("rise > 0")
    best = Window.partitionBy("day").orderBy(F.col("rise").desc(), "word")
    return rises.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("day", "rank", "word", "n", "n_before", "rise")


def daily_word_counts(spark: SparkSession, stream: DataFrame, folder: str, topics: str) -> DataFrame:
    """Word counts per UTC day of the send time, kept across restarts; empty words do not count."""
    wanted = [t.strip() for t in topics.split(",") if t.strip()]
    q = counts.start_partial_counts(
        stream.where(F.col("topic").isin(*wanted)), lambda b: [utc_date(F.col("sent_at")).alias("day"), F.col("word")],
        f"{folder}/counts", f"{folder}/checkpoint", record=counts.RECORD, rows=lambda b: counts.word_rows(b).where("word <> ''"))
    counts.run_to_end(q)
    return counts.read_counts(spark, f"{folder}/counts", ["day", "word"], "day date, word string, n bigint")


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words of each day whose use on the message bus rose most since the day before."""
    folder = run_folder(spark, "trending_words")
    return rising_words(daily_word_counts(spark, _messages(spark, tables_dir), folder, "fleet.words"))


def _usable_charges(readings: DataFrame) -> DataFrame:
    return clean_signals(readings.where("SignalName = 'BMS_SOC'"), positive_only=False)


def charge_alerts(spark: SparkSession, readings: DataFrame, folder: str, below: float = 20.0) -> DataFrame:
    """Bring the alerts in ``folder`` up to date with a stream of readings in order of arrival, and return them."""
    counts.run_to_end(start_alerts(readings, _usable_charges, below, folder))
    return read_alerts(spark, folder)


def low_charge_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert each time a vehicle's battery charge falls below 20 percent, from the telemetry log replayed in order."""
    folder = run_folder(spark, "low_charge_alerts")
    charges = read_table(spark, tables_dir, "signal_readings").where("SignalName = 'BMS_SOC'")
    ranges, rows = replay(charges, "received_at", REPLAY_BATCHES)
    counts.run_through(start_alerts(ranges, lambda batch: _usable_charges(rows(batch)), 20.0, folder, AT_ONCE))
    return read_alerts(spark, folder)
