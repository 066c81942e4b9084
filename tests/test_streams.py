"""Streams: the same answer as a batch job, and restarts that neither lose nor repeat rows."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

import pytest
from compare import staged as stage_files, tables_dir
from voltaic.plans import streams
from voltaic.streaming import counts, ingest
from voltaic.streaming.replay import replay
from voltaic.streaming.sources import bus_records, parquet_stream, socket_stream


def test_interval_counts_survive_a_restart(spark, tmp_path):
    # Two made-up message batches arriving one after the other.
    first = [("t", 0, 1, "a b a", "2024-03-01 00:00:01", "2024-03-01 00:00:01"),
             ("t", 0, 1, "a b a", "2024-03-01 00:00:01", "2024-03-01 00:00:01")]
    second = [("t", 0, 2, "a c", "2024-03-01 00:00:04", "2024-03-01 00:00:04")]
    inbox = tmp_path / "inbox"

    def drop(rows, name):
        df = spark.createDataFrame(rows, "topic string, partition int, offset long, value string, "
                                         "sent_at string, arrived_at string")
        df.select("topic", "partition", "offset", "value", F.to_timestamp("sent_at").alias("sent_at"),
                  F.to_timestamp("arrived_at").alias("arrived_at")).write.parquet(str(inbox / name))

    drop(first, "b1")
    folder = str(tmp_path / "job")
    def stream():
        return parquet_stream(spark, str(inbox), max_files_per_trigger=1)

    streams.interval_word_counts(spark, stream(), 3, folder)
    drop(second, "b2")
    out = streams.interval_word_counts(spark, stream(), 3, folder)
    got = {(str(r.batch_start), r.word): r.n for r in out.collect()}
    assert got == {("2024-03-01 00:00:00", "a"): 2, ("2024-03-01 00:00:00", "b"): 1,
                   ("2024-03-01 00:00:03", "a"): 1, ("2024-03-01 00:00:03", "c"): 1}


def test_ingest_restart_keeps_one_row_per_id(spark, tmp_path):
    folder = tables_dir("sf0.001")
    readings = spark.read.parquet(f"{folder}/signal_readings.parquet")
    staged = stage_files(readings, str(tmp_path / "all"), 4, "received_at")
    parts = sorted(os.listdir(staged))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = str(tmp_path / "job")
    for p in parts[:2]:
        shutil.copytree(os.path.join(staged, p), inbox / p)
    streams.ingest_readings(spark, parquet_stream(spark, str(inbox), 1), job)
    for p in parts[2:]:
        shutil.copytree(os.path.join(staged, p), inbox / p)
    table = streams.ingest_readings(spark, parquet_stream(spark, str(inbox), 1), job)
    assert table.count() == readings.select("id").distinct().count()
    assert table.groupBy("id").count().where("count > 1").count() == 0
    earliest = readings.groupBy("id").agg(F.min("received_at").alias("m"))
    assert table.join(earliest, "id").where(F.col("received_at") != F.col("m")).count() == 0


def test_missing_count_table_reads_as_empty(spark, tmp_path):
    empty = counts.read_counts(spark, str(tmp_path / "nothing"), ["word"], "word string, n bigint")
    assert empty.count() == 0


def test_ingest_is_exact_when_files_arrive_out_of_order(spark, tmp_path):
    folder = tables_dir("sf0.001")
    readings = spark.read.parquet(f"{folder}/signal_readings.parquet")
    staged = stage_files(readings, str(tmp_path / "all"), 3, "received_at")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = str(tmp_path / "job")
    for p in sorted(os.listdir(staged), reverse=True):
        shutil.copytree(os.path.join(staged, p), inbox / p)
        table = streams.ingest_readings(spark, parquet_stream(spark, str(inbox), 1), job)
    earliest = readings.groupBy("id").agg(F.min("received_at").alias("m"))
    assert table.count() == earliest.count()
    assert table.join(earliest, "id").where(F.col("received_at") != F.col("m")).count() == 0


def test_ingest_sorts_more_rows_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ingest, "TASK_ROWS", 100)
    twice = spark.range(0, 2000, 1, 1).select((F.col("id") % 1000).alias("id"), F.col("id").alias("received_at"))
    first = ingest.earliest_per_key(twice, "id", "received_at")
    assert first.rdd.getNumPartitions() == 20
    assert first.count() == 1000 and first.where("id <> received_at").count() == 0


def test_counts_do_not_depend_on_arrival_order(spark, tmp_path):
    """Files that each span the whole period: every record still counts, and once."""
    log = spark.read.parquet(f"{tables_dir('sf0.001')}/stream_messages.parquet")
    log.repartition(4).write.parquet(str(tmp_path / "inbox"))

    def stream():
        return parquet_stream(spark, str(tmp_path / "inbox"), max_files_per_trigger=1)

    whole = word_counts_of(log)
    counted = streams.interval_word_counts(spark, stream(), 3, str(tmp_path / "job"))
    assert {r.word: r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()} == whole


def word_counts_of(log):
    """Word counts of the distinct records, in one batch."""
    words = counts.word_rows(log.dropDuplicates(["topic", "partition", "offset"]))
    return {r.word: r["count"] for r in words.groupBy("word").count().collect()}


def test_late_and_repeated_readings_do_not_spoil_the_latest_values(spark, tmp_path):
    def drop(rows, name):
        spark.createDataFrame(rows, "SystemNo string, SignalName string, CurrentTime string, id long, CurrentValue string") \
            .withColumn("CurrentTime", F.to_timestamp("CurrentTime")).write.parquet(str(tmp_path / "in" / name))

    def latest():
        stream = parquet_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
        return {(r.SystemNo, r.SignalName): (r.id, r.value) for r in streams.latest_values(spark, stream, str(tmp_path / "job")).collect()}

    # Made-up readings: the second delivery is late, the third newer but unusable.
    drop([("v", "s", "2024-03-02 00:00:00", 5, "-2'kW"), ("v", "s", "2024-03-02 00:00:00", 4, "9")], "b1")
    assert latest() == {("v", "s"): (5, -2.0)}
    drop([("v", "s", "2024-03-01 00:00:00", 9, "7"), ("v", "s", "2024-03-03 00:00:00", 10, "abc"), ("w", "s", "2024-03-01 00:00:00", 1, "0")], "b2")
    assert latest() == {("v", "s"): (5, -2.0), ("w", "s"): (1, 0.0)}


def test_socket_lines_have_the_columns_that_the_counts_use(spark):
    lines = socket_stream(spark, "localhost", 9)  # not started, so nothing connects
    assert {*counts.RECORD, "value", "arrived_at"} <= {*lines.columns}


def test_late_copies_count_once_and_storage_follows_the_words(spark, tmp_path):
    # Made-up messages: the second batch repeats records of the first one and adds one of a far offset.
    first = [("t", p, i, "hot hot", "2024-03-01 00:00:05") for p in (0, 1) for i in range(500)]
    batches = [first, [*first[::3], ("t", 0, 10**12, "hot", "2024-03-01 00:00:15")], first[::7]]

    def run():
        return streams.sliding_counts(spark, parquet_stream(spark, str(tmp_path / "in"), 1), str(tmp_path / "job"), "t")

    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "topic string, partition int, offset long, value string, sent_at string") \
            .withColumn("sent_at", F.to_timestamp("sent_at")).coalesce(1).write.parquet(str(tmp_path / "in" / f"b{i}"))
        out = {str(r.window_start): r.n for r in run().collect()}
    assert len(out) == 13 and out["2024-03-01 00:00:00"] == 2001 and out["2024-02-29 23:58:10"] == 2000 and out["2024-03-01 00:00:10"] == 1
    # One row per pane and word of each batch, not one per record.
    assert spark.read.parquet(str(tmp_path / "job" / "counts")).count() == 2


def test_bus_records_have_the_columns_that_the_counts_use(spark):
    # Made-up records in the form of a bus connector.
    raw = spark.createDataFrame([(b"k", b"a b", "t", 0, 5, "2024-03-01 00:00:00", 0)],
                                "key binary, value binary, topic string, partition int, offset long, timestamp string, timestampType int")
    row = bus_records(raw.withColumn("timestamp", F.to_timestamp("timestamp"))).first()
    assert (row.topic, row.partition, row.offset, row.value, str(row.arrived_at)) == ("t", 0, 5, "a b", "2024-03-01 00:00:00")
    assert {*counts.RECORD, "value", "sent_at", "arrived_at"} <= {*row.asDict()}


def test_alerts_survive_restarts_and_late_readings(spark, tmp_path):
    day = "2024-03-01 00:0"
    # Made-up readings in order of arrival: (minute, id, value).  The third batch is late, repeated or not usable.
    batches = [[(1, 1, "50'%"), (2, 2, "19.5"), (3, 3, "10")], [(4, 4, "20"), (5, 5, "5")], [(2, 6, "90"), (5, 5, "5"), (6, 7, "abc")], [(7, 8, "3"), (8, 9, "30"), (9, 10, "1")]]
    seen = []
    for i, rows in enumerate(batches):
        table = spark.createDataFrame([("v", "BMS_SOC", f"{day}{m}:00", f"2024-03-02 00:0{i}:{j:02d}", id, value) for j, (m, id, value) in enumerate(rows)],
                                      "SystemNo string, SignalName string, CurrentTime string, received_at string, id long, CurrentValue string")
        table.withColumns({c: F.to_timestamp(c) for c in ("CurrentTime", "received_at")}).coalesce(1).write.parquet(str(tmp_path / "in" / f"b{i}"))
        out = streams.charge_alerts(spark, parquet_stream(spark, str(tmp_path / "in"), 1), str(tmp_path / "job"))
        seen.append(sorted(r.id for r in out.collect()))
    assert seen == [[2], [2, 5], [2, 5], [2, 5, 10]]


def test_replay_keeps_its_order_over_a_failure_and_a_longer_log(spark, tmp_path):
    # Made-up log: 1,000 rows in no order, some with equal times and some without any.
    def write(first, last):
        at = F.when(F.col("id") % 50 != 0, F.timestamp_seconds(F.floor(F.col("id") * 7919 % 1000 / 3) + first))
        spark.range(first, last).select("id", at.alias("at")).repartition(3).write.mode("append").parquet(str(tmp_path / "log"))

    seen = []

    def run(fail_after=None):
        ranges, rows = replay(spark.read.parquet(str(tmp_path / "log")), "at", 4)

        def take(batch, epoch):
            if epoch == fail_after:
                raise ValueError("made-up failure")
            seen.append([(r["at"] is not None, r["at"], r["id"]) for r in rows(batch).collect()])

        q = ranges.writeStream.foreachBatch(take).option("checkpointLocation", str(tmp_path / "checkpoint")) \
            .trigger(**streams.AT_ONCE).start()
        counts.run_through(q)

    write(0, 1000)
    with pytest.raises(Exception, match="made-up failure"):
        run(fail_after=2)
    assert len(seen) == 2
    run()
    assert len(seen) == 4 and all(150 < len(part) < 350 for part in seen)
    assert all(max(a)[:2] < min(b)[:2] for a, b in zip(seen, seen[1:]))
    assert sorted(i for part in seen for *_, i in part) == list(range(1000))
    run()
    assert len(seen) == 4
    write(1001, 1050)
    run()
    assert sorted(i for part in seen[4:] for *_, i in part) == list(range(1001, 1050))


def test_replayed_counts_equal_a_batch_count(spark, tmp_path):
    # Made-up readings; the second run adds only what came since the first.
    log = spark.range(500).select("id", F.timestamp_seconds(F.col("id") % 90).alias("received_at"))
    for upto in (40, 90, 90):
        part = log.where(F.col("received_at") < F.timestamp_seconds(F.lit(upto)))
        got = {(r.batch_start.second + 60 * r.batch_start.minute, r.bucket): r.n for r in streams.bucket_counts(spark, part, str(tmp_path / "job"), 3).collect()}
        want = {}
        for i in range(500):
            if i % 90 < upto:
                key = (i % 90 // 20 * 20, i % 10)
                want[key] = want.get(key, 0) + 1
        assert got == want
    assert streams.bucket_counts(spark, log.limit(0), str(tmp_path / "empty")).count() == 0
