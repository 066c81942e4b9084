"""Telemetry jobs: read the fleet tables, run the chain, write each stage.

Job functions take explicit input and output paths.  The query functions
(``(spark, tables_dir) -> DataFrame``) run a job on the tables of one folder
and write below a fresh run folder in the session's checkpoint root.  Every
written stage is read back before the next one runs.  That cuts the lineage
and keeps a finished stage safe if an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_date
from ..operators import journeys
from ..operators import telemetry as tm
from ..session import materialise, read_table, run_folder, table_path
from ..sources.files import read_csv, write_csv, write_parquet


def _persist(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_parquet(tm.public(df), path, mode="error")
    return spark.read.parquet(path)


# ---------------------------------------------------------------- jobs with paths

def widen_signals_job(spark: SparkSession, input_path: str, output_path: str,
                      positive_only: bool = True) -> DataFrame:
    """Long readings at ``input_path`` -> wide samples written to ``output_path``."""
    long = spark.read.parquet(input_path)
    wide = tm.widen_signals(tm.clean_signals(long, positive_only=positive_only))
    return _persist(spark, wide.select(*tm.WIDE_COLUMNS), output_path)


def charge_status_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Wide samples -> labelled samples, written as Parquet; prints the unknown ratio."""
    status = _persist(spark, tm.label_charge_status(spark.read.parquet(input_path)), output_path)
    row = tm.unknown_ratio(status).first()
    print(f"unknow ratio: {row['ratio']} ({row['n_unknown']} of {row['n_samples']} samples)")
    return status


def drive_status_job(spark: SparkSession, status_path: str, output_path: str) -> DataFrame:
    """Labelled samples -> drive status table, written as Parquet."""
    status = spark.read.parquet(status_path)
    stops = materialise(tm.stop_flags(status))
    return _persist(spark, tm.drive_status(stops), output_path)


def trips_job(spark: SparkSession, drive_path: str, output_path: str) -> DataFrame:
    """Drive status -> trip table, written as Parquet."""
    return _persist(spark, tm.trips(spark.read.parquet(drive_path)), output_path)


def regen_episodes_job(spark: SparkSession, drive_path: str, output_path: str) -> DataFrame:
    """Drive status -> regeneration episodes, written as Parquet."""
    markers = materialise(tm.regen_markers(tm.power_mode(spark.read.parquet(drive_path))))
    return _persist(spark, tm.regen_episodes(markers), output_path)


def recovery_ratio_job(spark: SparkSession, trips_path: str, episodes_path: str,
                       output_path: str) -> DataFrame:
    """Trips and episodes -> recovery ratios, written as Parquet."""
    ratio = tm.recovery_ratio(spark.read.parquet(trips_path), spark.read.parquet(episodes_path))
    return _persist(spark, ratio, output_path)


# ---------------------------------------------------------------- queries on a tables folder

def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vehicle_samples")


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "signal_readings")


def clean_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable positive numeric readings, noise rows removed."""
    return tm.clean_signals(_readings(spark, tables_dir))


def widen_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide samples built from the long readings (the fleet's entry job)."""
    out = run_folder(spark, "widen_signals")
    return widen_signals_job(spark, table_path(tables_dir, "signal_readings"), f"{out}/wide")


def charge_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charge status of every distinct wide sample, written and read back."""
    out = run_folder(spark, "charge_status")
    return charge_status_job(spark, table_path(tables_dir, "vehicle_samples"), f"{out}/status")


def _status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled samples, materialised: every later step starts from them."""
    return materialise(tm.label_charge_status(_samples(spark, tables_dir)))


def unknown_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of samples the charge rules leave unlabelled."""
    return tm.unknown_ratio(tm.label_charge_status(_samples(spark, tables_dir)))


def charge_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charging sessions: charge gained and minutes taken."""
    return tm.charge_sessions(_status(spark, tables_dir))


def charge_sessions_adjacent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charging sessions pairing each start with an immediately following end only."""
    return tm.charge_sessions_adjacent(_status(spark, tables_dir))


def stop_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stopped or moving flag of every non-charging sample."""
    return tm.public(tm.stop_flags(_status(spark, tables_dir)))


def _stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialise(tm.stop_flags(_status(spark, tables_dir)))


def _drive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drive-status rows, each neighbour step materialised before the next."""
    return materialise(tm.drive_status(_stops(spark, tables_dir)))


def _modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tm.power_mode(_drive(spark, tables_dir))


def drive_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip-boundary labels, written as Parquet and read back."""
    out = run_folder(spark, "drive_status")
    return _persist(spark, tm.drive_status(_stops(spark, tables_dir)), f"{out}/drive")


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with charge used, distance and minutes, written and read back."""
    out = run_folder(spark, "trips")
    return _persist(spark, tm.trips(_drive(spark, tables_dir)), f"{out}/trips")


def power_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driving or energy-recovery mode of every moving sample."""
    return tm.public(_modes(spark, tables_dir))


def regen_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples bounding each regenerative-braking run."""
    markers = tm.regen_markers(_modes(spark, tables_dir))
    return markers.select(*tm.MARKER_COLUMNS)


def regen_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regeneration episodes, written as Parquet for the recovery job."""
    out = run_folder(spark, "regen_episodes")
    episodes = tm.regen_episodes(materialise(tm.regen_markers(_modes(spark, tables_dir))))
    return _persist(spark, episodes, f"{out}/episodes")


def recovery_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recovery-to-driving ratios, each stage written and passed on by path."""
    out = run_folder(spark, "recovery_ratio")
    drive = _persist(spark, _drive(spark, tables_dir), f"{out}/drive")
    _persist(spark, tm.trips(drive), f"{out}/trips")
    markers = materialise(tm.regen_markers(tm.power_mode(drive)))
    _persist(spark, tm.regen_episodes(markers), f"{out}/episodes")
    return recovery_ratio_job(spark, f"{out}/trips", f"{out}/episodes", f"{out}/ratio")


def recovery_ratio_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recovery-to-driving ratios per vehicle and calendar start and end date (UTC).

    The same totals and filter as ``recovery_ratio``, but grouped by date,
    so the same day of different months is no longer merged.
    """
    drive = _drive(spark, tables_dir)
    dated = {"start_date": utc_date(F.col("start_CurrentTime")), "end_date": utc_date(F.col("end_CurrentTime"))}
    trip_table = tm.trips(drive).withColumns(dated)
    episodes = tm.regen_episodes(materialise(tm.regen_markers(tm.power_mode(drive)))).withColumns(dated)
    return tm.recovery_ratio(trip_table, episodes, keys=("SystemNo", "start_date", "end_date"))


def signals_to_charge_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings -> wide -> charge status -> sessions, writing each table."""
    out = run_folder(spark, "signals_to_charge_sessions")
    widen_signals_job(spark, table_path(tables_dir, "signal_readings"), f"{out}/wide")
    status = charge_status_job(spark, f"{out}/wide", f"{out}/status")
    return tm.charge_sessions(status)


def signals_to_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole chain from raw readings to recovery ratios.

    Zero and negative readings are kept so that energy recovery (negative
    motor power) is visible; every stage is written as Parquet.
    """
    out = run_folder(spark, "signals_to_recovery")
    widen_signals_job(spark, table_path(tables_dir, "signal_readings"), f"{out}/wide",
                      positive_only=False)
    charge_status_job(spark, f"{out}/wide", f"{out}/status")
    drive_status_job(spark, f"{out}/status", f"{out}/drive")
    trips_job(spark, f"{out}/drive", f"{out}/trips")
    regen_episodes_job(spark, f"{out}/drive", f"{out}/episodes")
    return recovery_ratio_job(spark, f"{out}/trips", f"{out}/episodes", f"{out}/ratio")


def signal_pivot_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-vehicle sums of every allow-listed signal."""
    return tm.signal_pivot_sums(_readings(spark, tables_dir))


def union_wide_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide samples from the long readings followed by the second fleet's samples."""
    built = tm.widen_signals(tm.clean_signals(_readings(spark, tables_dir)))
    return built.select(*tm.WIDE_COLUMNS).union(_samples(spark, tables_dir).select(*tm.WIDE_COLUMNS))


def vehicle_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and calendar day (UTC): samples, time span, distance, charge and power use.

    Exact repeated samples count once.  Distance is the mileage span of the
    day; charging and recovering samples are those with the charge flag 1
    and with negative motor power.  One aggregate with map-side partial
    results, so a very busy vehicle costs one partial row per task and day.
    """
    samples = _samples(spark, tables_dir).select(*tm.WIDE_COLUMNS).distinct()
    return samples.groupBy("SystemNo", utc_date(F.col("CurrentTime")).alias("date")).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.min("CurrentTime").alias("first_time"),
        F.max("CurrentTime").alias("last_time"),
        (F.max("Mileage") - F.min("Mileage")).alias("distance_km"),
        F.min("BMS_SOC").alias("min_soc"),
        F.max("BMS_SOC").alias("max_soc"),
        F.avg("BMS_SOC").alias("mean_soc"),
        F.count_if(F.col("BMS_ChargeSt") == 1).alias("charging_samples"),
        F.count_if(F.col("Motor_OutputPower") < 0).alias("recovering_samples"),
        F.avg("Speed").alias("mean_speed"))


def sample_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct vehicles, top mileage and summed motor power, in one pass."""
    return _samples(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("SystemNo").alias("n_vehicles"),
        F.max("Mileage").alias("max_mileage"),
        F.sum("Motor_OutputPower").alias("sum_power"))


def signal_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per signal, the readings that cleaning drops and why, repeats, and the longest delay."""
    return tm.signal_quality(_readings(spark, tables_dir))


def vehicle_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's unbroken driving, standing and charging phases."""
    return tm.vehicle_timeline(materialise(tm.sample_phases(_samples(spark, tables_dir))))


def monthly_distance_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kilometres per vehicle and month, passed on as CSV and spread into one column per month."""
    path = f"{run_folder(spark, 'monthly_distance')}/csv"
    write_csv(tm.monthly_distance(_samples(spark, tables_dir)), path)
    return tm.months_as_columns(read_csv(spark, path, "SystemNo string, year int, month int, kilometres double"))


def _journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialise(journeys.trip_energy(materialise(tm.sample_phases(_samples(spark, tables_dir)))))


def trip_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy drawn and won back on every trip, and its consumption per 100 kilometres."""
    return journeys.consumption(_journeys(spark, tables_dir))


def battery_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable battery capacity of every vehicle per month, from the energy its trips draw per percent of charge."""
    return journeys.battery_capacity(_journeys(spark, tables_dir))


def trip_place_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places that trips join, ranked by PageRank over the network of trips."""
    return journeys.place_ranks(_journeys(spark, tables_dir))
