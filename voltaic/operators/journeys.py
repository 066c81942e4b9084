"""Trips cut from the vehicle timeline: their energy, what it says about batteries, and the places they join.

A trip is an unbroken driving phase over which the mileage rises.  A sample's
motor power holds until the next sample of the trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import finite
from ..functions.time import utc_wall
from .graph import pagerank_tolerance
from .sequences import with_run_number
from .telemetry import BUCKET, SERIES_ORDER, VEHICLE

PLACE = "struct<x:bigint,y:bigint>"


def trip_energy(phases: DataFrame) -> DataFrame:
    """One row per trip of ``phases`` (from ``sample_phases``).

    ``energy_drawn`` and ``energy_recovered`` are kWh at positive and at
    negative power; ``unknown_seconds`` add to neither.  ``start_``/``end_``
    columns come from the trip's first and last sample; ``origin`` and
    ``destination`` are the places of the first and last sample with a position.
    """
    rows = with_run_number(phases, VEHICLE, SERIES_ORDER, "phase", ["CurrentTime"], BUCKET).where("phase = 'drive'")
    seconds = F.when(~F.col("last"), (F.unix_micros("next_CurrentTime") - F.unix_micros("CurrentTime")) / 1e6)
    power = F.col("Motor_OutputPower")
    known = finite(power)
    located = finite(F.col("Longitude")) & finite(F.col("Latitude"))
    position = F.when(located, F.struct(*SERIES_ORDER))

    def total(part: Column, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, part)), F.lit(0.0))

    def end(column: str, side: str) -> Column:
        return F.max(F.when(F.col(side), F.col(column)))

    trips = rows.withColumn("__place", place(F.col("Longitude"), F.col("Latitude"))).groupBy("SystemNo", "run").agg(
        F.min("CurrentTime").alias("start_CurrentTime"), F.max("CurrentTime").alias("end_CurrentTime"),
        *[end(c, side).alias(f"{name}_{c}") for c in ("Mileage", "BMS_SOC") for side, name in (("first", "start"), ("last", "end"))],
        total(seconds * power / 3600, known & (power > 0)).alias("energy_drawn"),
        total(-seconds * power / 3600, known & (power < 0)).alias("energy_recovered"),
        total(seconds, ~known).alias("unknown_seconds"),
        F.min_by("__place", position).alias("origin"), F.max_by("__place", position).alias("destination"))
    rises = finite(F.col("start_Mileage")) & finite(F.col("end_Mileage")) & (F.col("end_Mileage") > F.col("start_Mileage"))
    return trips.where(rises).withColumn("delta_milige", F.col("end_Mileage") - F.col("start_Mileage")).drop("run")


def place(longitude: Column, latitude: Column) -> Column:
    """The square of a tenth of a degree that holds a position."""
    return F.struct(F.floor(10 * longitude).alias("x"), F.floor(10 * latitude).alias("y"))


def consumption(trips: DataFrame) -> DataFrame:
    """The trips with the share of their energy won back and the energy drawn per 100 kilometres."""
    return trips.select("SystemNo", "start_CurrentTime", "end_CurrentTime", "delta_milige", "energy_drawn", "energy_recovered", "unknown_seconds",
                        F.try_divide("energy_recovered", "energy_drawn").alias("recovered_share"),
                        (100 * F.col("energy_drawn") / F.col("delta_milige")).alias("drawn_per_100km"))


def battery_capacity(trips: DataFrame) -> DataFrame:
    """Usable capacity in kWh per vehicle and month (UTC): net energy per percent of charge over all its trips.

    Trips count where the power is known throughout and the charge falls, in the month of their start.
    """
    falls = finite(F.col("start_BMS_SOC")) & finite(F.col("end_BMS_SOC")) & (F.col("end_BMS_SOC") < F.col("start_BMS_SOC"))
    wall = utc_wall(F.col("start_CurrentTime"))
    months = trips.where(falls & (F.col("unknown_seconds") == 0)) \
        .groupBy("SystemNo", F.year(wall).alias("year"), F.month(wall).alias("month")).agg(
            F.count(F.lit(1)).alias("n_trips"), (F.sum("energy_drawn") - F.sum("energy_recovered")).alias("energy"),
            F.sum(F.col("start_BMS_SOC") - F.col("end_BMS_SOC")).alias("soc_used"))
    return months.withColumn("capacity", 100 * F.col("energy") / F.col("soc_used"))


def place_ranks(trips: DataFrame, tol: float = 1e-4) -> DataFrame:
    """Departures, arrivals and PageRank of every place that a trip joins.

    Each trip is an edge from its origin to its destination, unless these are the same place.
    """
    key = lambda p: F.shiftleft(F.col(f"{p}.x"), 32) + F.col(f"{p}.y")
    ends = trips.where("origin is not null").select(key("origin").alias("src"), key("destination").alias("dst"), "origin", "destination")
    stops = ends.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.col("origin").alias("at"), F.lit(1).alias("leaves")),
        F.struct(F.col("dst").alias("id"), F.col("destination").alias("at"), F.lit(0).alias("leaves")))))
    places = stops.groupBy("id", "at").agg(F.sum("leaves").alias("n_departures"), F.sum(1 - F.col("leaves")).alias("n_arrivals"))
    ranks = pagerank_tolerance(places.select("id"), ends.select("src", "dst").where("src <> dst"), tol)
    return places.join(ranks, "id").select("at.x", "at.y", "n_departures", "n_arrivals", "rank")
