"""Alerts from a stream of readings: one each time a vehicle's value falls below a threshold.

A reading is current when its time is later than that of every reading of its
vehicle before it, so late and repeated readings are passed over.  Each
micro-batch starts from the last current reading of each vehicle, as the
batches before it left it, and writes its alerts and its own last readings to
folders of its own.  A batch that is run again overwrites them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

READING = "SystemNo string, CurrentTime timestamp, id long, value double"
ARRIVAL = ["received_at", "id", "CurrentTime", "value"]


def current_readings(readings: DataFrame, last: DataFrame) -> DataFrame:
    """The current ones of ``readings`` in order of arrival, with ``before``, the value of the current one before each.

    ``last`` has the last current reading of each vehicle so far.
    """
    told = readings.select("SystemNo", *ARRIVAL, F.lit(True).alias("new")) \
        .unionByName(last.withColumn("new", F.lit(False)), allowMissingColumns=True)
    arrival = Window.partitionBy("SystemNo").orderBy("new", *ARRIVAL)
    latest = F.max("CurrentTime").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    current = told.withColumn("latest", latest).where(F.col("latest").isNull() | (F.col("CurrentTime") > F.col("latest")))
    # Times of current readings only rise, so they give the same order.
    return current.withColumn("before", F.lag("value").over(Window.partitionBy("SystemNo").orderBy("CurrentTime"))).where("new")


def start_alerts(stream: DataFrame, usable: Callable[[DataFrame], DataFrame], below: float, folder: str, trigger: dict | None = None):
    """Start a query that adds to ``folder`` an alert for each fall below ``below``.

    ``usable`` turns a batch into readings with a numeric ``value``.  The stream
    has to deliver them in order of ``received_at``.
    """

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        last = F.max(F.struct("CurrentTime", "id", "value")).alias("last")
        so_far = spark.createDataFrame([], READING)
        if epoch_id:
            earlier = spark.read.schema(f"{READING}, epoch long").parquet(f"{folder}/last").where(F.col("epoch") < epoch_id)
            so_far = earlier.groupBy("SystemNo").agg(last).select("SystemNo", "last.*")
        current = current_readings(usable(batch), so_far).persist()
        falls = current.where((F.col("value") < below) & (F.col("before").isNull() | (F.col("before") >= below)))
        falls.select("SystemNo", "CurrentTime", "id", "value").write.mode("overwrite").parquet(f"{folder}/alerts/epoch={epoch_id}")
        current.groupBy("SystemNo").agg(last).select("SystemNo", "last.*").write.mode("overwrite").parquet(f"{folder}/last/epoch={epoch_id}")
        current.unpersist()

    return stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{folder}/checkpoint") \
        .trigger(**(trigger or {"availableNow": True})).start()


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts so far."""
    return spark.read.schema(READING).parquet(f"{folder}/alerts").drop("epoch")
