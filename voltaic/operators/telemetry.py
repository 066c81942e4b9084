"""Vehicle telemetry: from raw signal readings to charging, trips and energy recovery.

The chain is::

    long readings -> clean -> wide samples -> charge status -+-> charge sessions
                                                             +-> stop flags -> drive status -+-> trips
                                                                                             +-> power mode
                                                                  -> regen markers -> regen episodes
    trips + regen episodes -> recovery ratio

Each step is a DataFrame function.  Neighbour lookups and start/end pairing
run per vehicle and minute (see ``operators.sequences``), so one very busy
vehicle is spread over many tasks.  The status labels keep their established
spellings (``unknow``, ``stoping``, ``driver_end``, ``delta_milige``) because
downstream consumers match on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import before_first, finite, minutes_between, reading_value
from ..functions.time import utc_day, utc_hour, utc_minute, utc_month, utc_wall
from .reshape import pivot_sum
from .sequences import forward_delta, label_by_rules, label_runs, pair_adjacent, pair_by_ordinal, with_neighbours

# The ten columns that identify one telemetry sample.
SAMPLE_KEY = ["SystemNo", "Longitude", "Latitude", "Speed", "Direction", "Elevation",
              "Acc", "IsLocation", "Mileage", "CurrentTime"]

# Signals of the wide sample table, in column order.
WIDE_SIGNALS = ["BMS_SOC", "BMS_ChargeSt", "Motor_OutputPower", "VCU_CruisingRange",
                "Motor_Temperature", "BMS_ChargeFS", "Motor_Revolution", "IC_Odmeter"]

# Signals accepted from the long readings, in their listed order.
ALLOWED_SIGNALS = ["HCL_PTC_Temp", "VCU_PTCSwitch", "VCU_PTC_Run_Stop", "VCU_ACSwitch",
                   "BMS_SOC", "IC_Odmeter", "VCU_CruisingRange", "BMS_BatteryChargingTimes",
                   "BMS_ChargeFS", "BMS_ChargingTime", "BMS_ChargeSt",
                   "BMS_RemainingChargingTime", "Motor_OutputPower", "Motor_Revolution",
                   "MotorTorque", "Motor_Temperature"]

# Text that marks a reading row as noise from the battery-pack and CAN loggers.
NOISE_NEEDLES = ["BatteryPack1MonomerVoltage", "BatteryPack1Probe", "CANNetworkFailure"]

WIDE_COLUMNS = SAMPLE_KEY + WIDE_SIGNALS

# Order of samples within a vehicle: time, then mileage, charge and speed; the
# remaining columns only make the order total so reruns give equal results.
SAMPLE_ORDER = ["CurrentTime", "Mileage", "BMS_SOC", "Speed"]
TIE_BREAK = [c for c in WIDE_COLUMNS if c not in SAMPLE_ORDER and c != "SystemNo"]
SERIES_ORDER = SAMPLE_ORDER + TIE_BREAK
VEHICLE = ["SystemNo"]

# Charge status from the charge flag of the previous, current and next sample.
CHARGE_RULES = [
    (0, 0, 0, "driving"),
    (0, 0, 1, "driver_end"),
    (0, 1, 1, "charge_start"),
    (1, 1, 1, "charging"),
    (1, 1, 0, "charge_end"),
    (1, 0, 1, "drive_start"),
]
CHARGE_DEFAULT = "unknow"

# Drive status from the stop flag of the previous, current and next sample (None: any).
DRIVE_RULES = [
    (None, "stoping", None, "stoping"),
    ("stoping", "drive", "drive", "drive_start"),
    ("drive", "drive", "drive", "drive"),
    ("drive", "drive", "stoping", "drive_end"),
]

# Regeneration run boundaries from the power mode of the previous, current and next sample.
REGEN_RULES = [
    ("driving", "driving", "recycle", "recycle_start"),
    ("recycle", "driving", "driving", "recycle_end"),
    ("recycle", "driving", "drive_end", "recycle_end"),
    ("recycle", "drive_end", "drive_start", "recycle_end"),
]

CHARGING_STATES = ["charging", "charge_start", "charge_end"]
MOVING_STATES = ["drive", "drive_start", "drive_end"]
SESSION_MAX_MINUTES = 735


BUCKET = "_bucket"

# Width of the time buckets that split a vehicle's series.  An hour keeps
# every in-bucket sort as small as a logger's samples per hour, and every
# cross-bucket window as small as two rows per hour of a vehicle's history,
# however many rows the fleet as a whole produces.
BUCKET_UNIT = "hour"


def series_bucket(time_col: str = "CurrentTime") -> Column:
    """The time bucket (UTC) of a sample: the unit that splits a vehicle's series."""
    return F.coalesce(F.date_trunc(BUCKET_UNIT, F.col(time_col)),
                      F.lit("0001-01-01 00:00:00").cast("timestamp"))


def with_bucket(df: DataFrame) -> DataFrame:
    """Add the hidden time bucket that the chain partitions on, unless present."""
    return df if BUCKET in df.columns else df.withColumn(BUCKET, series_bucket())


def public(df: DataFrame) -> DataFrame:
    """Drop the hidden bucket column before a table leaves the chain."""
    return df.drop(BUCKET)


def _text_can_contain(data_type: T.DataType, needle: str) -> bool:
    """Whether the text form of a value of ``data_type`` could contain ``needle``."""
    if isinstance(data_type, T.NumericType):
        alphabet = set("0123456789.-+E") | set("NaN") | set("Infinity")
    elif isinstance(data_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        alphabet = set("0123456789-:. T")
    elif isinstance(data_type, T.BooleanType):
        alphabet = set("truefals")
    else:
        return True
    return set(needle) <= alphabet


#: What cleaning makes of a reading.
FATES = ["noise", "unreadable", "not_positive", "kept"]


def row_contains(df: DataFrame, needles: Sequence[str], cols: Sequence[str] | None = None) -> Column:
    """Whether the text of any column contains any needle.

    Case-sensitive substring test; a null contains nothing.  Columns whose
    type cannot print a needle's characters are not cast or scanned.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    hit = F.lit(False)
    for name in cols or df.columns:
        for needle in needles:
            if not _text_can_contain(fields[name], needle):
                continue
            text = F.col(name) if isinstance(fields[name], T.StringType) else F.col(name).cast("string")
            hit = hit | F.coalesce(text.contains(needle), F.lit(False))
    return hit


def exclude_rows_containing(df: DataFrame, needles: Sequence[str],
                            cols: Sequence[str] | None = None) -> DataFrame:
    """Remove every row in which the text of any column contains any needle."""
    return df.where(~row_contains(df, needles, cols))


def signal_quality(long: DataFrame, needles: Sequence[str] = NOISE_NEEDLES) -> DataFrame:
    """Per signal: what cleaning does with its readings, how many repeat an id, and the longest delay in seconds.

    Every row is noise, unreadable (no finite number), not positive or kept.
    """
    value, noise = reading_value(F.col("CurrentValue")), row_contains(long, needles)
    fate = F.when(noise, "noise").when(~finite(value), "unreadable").when(value <= 0, "not_positive").otherwise("kept")
    delay = (F.unix_micros("received_at") - F.unix_micros("CurrentTime")) / 1e6
    # Counting per id first spreads a frequent signal over many tasks.
    per_id = long.select("SignalName", "id", fate.alias("fate"), delay.alias("delay")).groupBy("SignalName", "id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("delay").alias("delay"),
        *[F.count_if(F.col("fate") == f).alias(f"n_{f}") for f in FATES])
    return per_id.groupBy("SignalName").agg(
        F.sum("n_rows").alias("n_rows"), (F.sum("n_rows") - F.count(F.lit(1))).alias("n_repeats"),
        *[F.sum(f"n_{f}").alias(f"n_{f}") for f in FATES], F.max("delay").alias("max_delay"))


def clean_signals(long: DataFrame, needles: Sequence[str] = NOISE_NEEDLES,
                  positive_only: bool = True) -> DataFrame:
    """Keep usable numeric readings.

    ``value_text`` is the reading up to its first apostrophe and ``value`` its
    number.  Rows mentioning a noise needle, rows without a finite number and
    (by default) rows not above zero are removed.  ``CurrentValue`` is
    replaced by the two new columns.
    """
    kept = exclude_rows_containing(long, needles)
    rest = [c for c in long.columns if c not in ("CurrentValue", "received_at")]
    tail = ["received_at"] if "received_at" in long.columns else []
    out = kept.select(*rest,
                      before_first(F.col("CurrentValue"), "'").alias("value_text"),
                      reading_value(F.col("CurrentValue")).alias("value"),
                      *tail)
    ok = finite(F.col("value"))
    if positive_only:
        ok = ok & (F.col("value") > 0)
    return out.where(ok)


def widen_signals(clean: DataFrame, signals: Sequence[str] = WIDE_SIGNALS) -> DataFrame:
    """One row per sample, one double column per signal.

    Repeats of (sample, signal, reading text) count once; differing readings
    of one signal add up; a signal absent from a sample gives 0.0.  A sample
    with only other signals still gives a row.  The data are shuffled once,
    on the sample key, and both the de-duplication and the pivot reuse that
    partitioning.
    """
    by_sample = clean.repartition(*SAMPLE_KEY)
    distinct = by_sample.dropDuplicates(SAMPLE_KEY + ["SignalName", "value_text"])
    sums = [F.sum(F.when(F.col("SignalName") == s, F.col("value")).otherwise(F.lit(0.0))).alias(s)
            for s in signals]
    return distinct.groupBy(*SAMPLE_KEY).agg(*sums)


def label_charge_status(wide: DataFrame, rules=CHARGE_RULES,
                        default: str = CHARGE_DEFAULT) -> DataFrame:
    """Label each distinct sample from its own and its neighbours' charge flag.

    Adds ``month`` and ``day`` of the sample time and ``status``.
    """
    # Shuffle once on (vehicle, bucket); the de-duplication and the
    # neighbour step share that exchange.
    rows = with_bucket(wide.select(*WIDE_COLUMNS)).repartition("SystemNo", BUCKET)
    distinct = rows.dropDuplicates([*WIDE_COLUMNS, BUCKET])
    n = with_neighbours(distinct, VEHICLE, SERIES_ORDER, ["BMS_ChargeSt"], BUCKET, partitioned=True)
    status = label_by_rules(F.col("prev_BMS_ChargeSt"), F.col("BMS_ChargeSt"),
                            F.col("next_BMS_ChargeSt"), rules, default)
    return n.select(*WIDE_COLUMNS,
                    utc_month(F.col("CurrentTime")).alias("month"),
                    utc_day(F.col("CurrentTime")).alias("day"),
                    status.alias("status"), BUCKET)


def unknown_ratio(status: DataFrame, unknown: str = CHARGE_DEFAULT) -> DataFrame:
    """Share of labelled samples left ``unknow``, in one aggregate."""
    n_unknown = F.count_if(F.col("status") == unknown)
    n = F.count(F.lit(1))
    return status.agg(n_unknown.alias("n_unknown"), n.alias("n_samples"),
                      F.try_divide(n_unknown.cast("double"), n).alias("ratio"))


def charge_sessions(status: DataFrame, max_minutes: int = SESSION_MAX_MINUTES) -> DataFrame:
    """Pair the n-th charge start with the n-th charge end of each vehicle.

    Keeps sessions that gained charge and lasted between 0 and
    ``max_minutes`` minutes, both exclusive.
    """
    pairs = pair_by_ordinal(with_bucket(status), VEHICLE, SERIES_ORDER, "status", "charge_start",
                            "charge_end", ["CurrentTime", "BMS_SOC"], BUCKET)
    out = pairs.select(
        "SystemNo", "start_CurrentTime", "end_CurrentTime",
        (F.col("end_BMS_SOC") - F.col("start_BMS_SOC")).alias("delta_Soc"),
        minutes_between(F.col("start_CurrentTime"), F.col("end_CurrentTime")).alias("delta_time"))
    return out.where((F.col("delta_Soc") > 0) & (F.col("delta_time") > 0)
                     & (F.col("delta_time") < max_minutes))


def charge_sessions_adjacent(status: DataFrame, max_minutes: int = SESSION_MAX_MINUTES) -> DataFrame:
    """Charging sessions where a start pairs only with an immediately following end.

    Same output and filters as ``charge_sessions``.  A start whose next
    charge marker is another start, or an end without a preceding start,
    is left unpaired instead of shifting the later sessions.
    """
    pairs = pair_adjacent(with_bucket(status), VEHICLE, SERIES_ORDER, "status", "charge_start",
                          "charge_end", ["CurrentTime", "BMS_SOC"], BUCKET)
    out = pairs.select(
        "SystemNo", "start_CurrentTime", "end_CurrentTime",
        (F.col("end_BMS_SOC") - F.col("start_BMS_SOC")).alias("delta_Soc"),
        minutes_between(F.col("start_CurrentTime"), F.col("end_CurrentTime")).alias("delta_time"))
    return out.where((F.col("delta_Soc") > 0) & (F.col("delta_time") > 0)
                     & (F.col("delta_time") < max_minutes))


def stop_flags(status: DataFrame) -> DataFrame:
    """Flag non-charging samples ``stoping`` or ``drive``.

    Charging rows go first; a sample is stopped when its speed is 0 and the
    next remaining sample of the vehicle is at the same position and mileage.
    """
    rest = with_bucket(status).where(~F.col("status").isin(*CHARGING_STATES)
                                     | F.col("status").isNull()).drop("status")
    compared = ["Longitude", "Latitude", "Mileage"]
    n = with_neighbours(rest, VEHICLE, SERIES_ORDER, compared, BUCKET, previous=False)
    same = F.lit(True)
    for c in compared:
        same = same & F.coalesce(F.col("next_" + c) == F.col(c), F.lit(False))
    stopped = F.coalesce(F.col("Speed") == 0, F.lit(False)) & same
    return n.select(*rest.columns,
                    F.when(stopped, F.lit("stoping")).otherwise(F.lit("drive")).alias("stop"))


def drive_status(stops: DataFrame) -> DataFrame:
    """Label trip boundaries from the stop flags of neighbouring samples."""
    stops = with_bucket(stops)
    n = with_neighbours(stops, VEHICLE, SERIES_ORDER, ["stop"], BUCKET)
    status = label_by_rules(F.col("prev_stop"), F.col("stop"), F.col("next_stop"), DRIVE_RULES)
    base = [c for c in stops.columns if c not in ("stop", BUCKET)]
    return n.select(*base, utc_hour(F.col("CurrentTime")).alias("hour"),
                    utc_minute(F.col("CurrentTime")).alias("minute"), status.alias("status"), BUCKET)


def trips(drive: DataFrame) -> DataFrame:
    """Pair drive starts with drive ends; charge used, distance and minutes per trip."""
    pairs = pair_by_ordinal(with_bucket(drive), VEHICLE, SERIES_ORDER, "status", "drive_start",
                            "drive_end", ["CurrentTime", "BMS_SOC", "Mileage"], BUCKET)
    out = pairs.select(
        "SystemNo", "start_CurrentTime", "end_CurrentTime",
        utc_day(F.col("start_CurrentTime")).alias("start_day"),
        utc_day(F.col("end_CurrentTime")).alias("end_day"),
        (F.col("end_BMS_SOC") - F.col("start_BMS_SOC")).alias("delta_Soc"),
        (F.col("end_Mileage") - F.col("start_Mileage")).alias("delta_milige"),
        minutes_between(F.col("start_CurrentTime"), F.col("end_CurrentTime")).alias("delta_time"))
    return out.where((F.col("delta_Soc") < 0) & (F.col("delta_time") > 0))


def power_mode(drive: DataFrame) -> DataFrame:
    """Mark moving samples ``driving`` or ``recycle`` by the sign of motor power."""
    drive = with_bucket(drive)
    moving = drive.where(F.col("status").isin(*MOVING_STATES))
    power = F.col("Motor_OutputPower")
    mode = (F.when(F.col("status") != "drive", F.col("status"))
             .when(power < 0, F.lit("recycle"))
             .when(power >= 0, F.lit("driving")))
    base = [c for c in drive.columns if c not in ("status", BUCKET)]
    return moving.select(*base, mode.alias("mode"), BUCKET)


def regen_markers(modes: DataFrame) -> DataFrame:
    """Keep the samples just outside each regenerative-braking run.

    Returns every power-mode column plus ``recy_status``; callers that
    publish the markers select the columns they need.
    """
    modes = with_bucket(modes)
    n = with_neighbours(modes, VEHICLE, SERIES_ORDER, ["mode"], BUCKET)
    marker = label_by_rules(F.col("prev_mode"), F.col("mode"), F.col("next_mode"), REGEN_RULES)
    return n.select(*modes.columns, marker.alias("recy_status")) \
            .where(F.col("recy_status").isNotNull())


MARKER_COLUMNS = ["SystemNo", "Longitude", "Latitude", "Mileage", "CurrentTime", "BMS_SOC",
                  "month", "day", "hour", "minute", "recy_status"]


def regen_episodes(markers: DataFrame) -> DataFrame:
    """Pair regeneration markers into episodes with both end points and deltas."""
    carried = ["Longitude", "Latitude", "Mileage", "CurrentTime", "BMS_SOC"]
    pairs = pair_by_ordinal(with_bucket(markers), VEHICLE, SERIES_ORDER, "recy_status",
                            "recycle_start", "recycle_end", carried, BUCKET)
    ends = [p + c for p in ("start_", "end_") for c in ["Longitude", "Latitude", "Mileage", "CurrentTime"]]
    out = pairs.select(
        "SystemNo", *ends,
        utc_day(F.col("start_CurrentTime")).alias("start_day"),
        utc_day(F.col("end_CurrentTime")).alias("end_day"),
        (F.col("end_BMS_SOC") - F.col("start_BMS_SOC")).alias("delta_Soc"),
        (F.col("end_Mileage") - F.col("start_Mileage")).alias("delta_milige"),
        minutes_between(F.col("start_CurrentTime"), F.col("end_CurrentTime")).alias("delta_time"))
    return out.where(F.col("delta_time") > 0)


def recovery_ratio(trip_table: DataFrame, episodes: DataFrame,
                   keys: Sequence[str] = ("SystemNo", "start_day", "end_day")) -> DataFrame:
    """Compare energy-recovery totals with driving totals per vehicle and (start, end) day.

    Ratios are fractions; a zero driving total gives null and drops the row,
    as does any ratio of 1 or more.
    """
    keys = list(keys)

    def totals(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("delta_Soc").alias(prefix + "Soc"),
            F.sum("delta_milige").alias(prefix + "milige"),
            F.sum("delta_time").alias(prefix + "time"))

    joined = totals(trip_table, "Drive_sum_").join(totals(episodes, "Recy_sum_"), on=keys)
    ratio = {k: F.try_divide(F.col("Recy_sum_" + s), F.col("Drive_sum_" + s).cast("double"))
             for k, s in (("soc_percent", "Soc"), ("milige_percent", "milige"),
                          ("time_percent", "time"))}
    out = joined.select(*joined.columns, *[v.alias(k) for k, v in ratio.items()])
    return out.where((F.col("soc_percent") < 1) & (F.col("milige_percent") < 1)
                     & (F.col("time_percent") < 1))


def signal_pivot_sums(long: DataFrame, signals: Sequence[str] = ALLOWED_SIGNALS) -> DataFrame:
    """Sum each vehicle's readings per signal into one wide row per vehicle.

    Every row counts; a signal a vehicle never reported is null.  One
    aggregate with map-side partial sums, so a very busy vehicle costs one
    partial row per task.
    """
    value = reading_value(F.col("CurrentValue"))
    value = F.when(finite(value), value)
    sums = [F.sum(F.when(F.col("SignalName") == s, value)).alias(s) for s in signals]
    return long.groupBy("SystemNo").agg(*sums)


def sample_phases(wide: DataFrame) -> DataFrame:
    """Every distinct sample with its ``phase``: ``charging``, ``stoping`` or ``drive``.

    A sample charges when its charge flag is 1.  Any other is stopped when its
    speed is 0 and the vehicle's next sample that does not charge has the same
    position and mileage; a null among these means ``drive``.
    """
    rows = with_bucket(wide.select(*WIDE_COLUMNS)).dropDuplicates([*WIDE_COLUMNS, BUCKET])
    charges = F.coalesce(F.col("BMS_ChargeSt") == 1, F.lit(False))
    place = ["Longitude", "Latitude", "Mileage"]
    rest = with_neighbours(rows.where(~charges), VEHICLE, SERIES_ORDER, place, BUCKET, previous=False)
    still = F.col("Speed") == 0
    for c in place:
        still = still & (F.col("next_" + c) == F.col(c))
    return rows.where(charges).withColumn("phase", F.lit("charging")).unionByName(
        rest.select(*rows.columns, F.when(still, "stoping").otherwise("drive").alias("phase")))


def vehicle_timeline(phases: DataFrame) -> DataFrame:
    """Each vehicle's history as unbroken driving, standing and charging phases.

    Phases are runs of samples rather than pairs of markers, so a lost marker
    shifts nothing later on, and every sample belongs to exactly one phase.
    """
    runs = label_runs(phases, VEHICLE, SERIES_ORDER, "phase", ["CurrentTime", "BMS_SOC", "Mileage"], BUCKET)
    return runs.select("SystemNo", "phase", "start_CurrentTime", "end_CurrentTime", F.col("n_rows").alias("n_samples"),
                       (F.col("end_BMS_SOC") - F.col("start_BMS_SOC")).alias("delta_Soc"),
                       (F.col("end_Mileage") - F.col("start_Mileage")).alias("delta_milige"),
                       minutes_between(F.col("start_CurrentTime"), F.col("end_CurrentTime")).alias("delta_time"))


def monthly_distance(wide: DataFrame) -> DataFrame:
    """Kilometres per vehicle, year and month (UTC), from the rise of the mileage to the next sample.

    A falling mileage counts as no distance; samples without a finite mileage are left out.
    """
    points = with_bucket(wide.where(finite(F.col("Mileage"))).select("SystemNo", "CurrentTime", "Mileage").distinct())
    steps = forward_delta(points, VEHICLE, ["CurrentTime", "Mileage"], ["Mileage"], BUCKET)
    wall = utc_wall(F.col("CurrentTime"))
    return steps.groupBy("SystemNo", F.year(wall).alias("year"), F.month(wall).alias("month")).agg(
        F.sum(F.greatest(F.coalesce("delta_Mileage", F.lit(0.0)), F.lit(0.0))).alias("kilometres"))


def months_as_columns(distances: DataFrame) -> DataFrame:
    """One row per vehicle and year with the kilometres of its months in ``m01`` to ``m12``, 0.0 where there are none."""
    months = [f"m{m:02d}" for m in range(1, 13)]
    return pivot_sum(distances.withColumn("month", F.format_string("m%02d", "month")), ["SystemNo", "year"],
                     "month", "kilometres", months, fill=0.0)
