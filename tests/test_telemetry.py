"""Telemetry chain on small hand-built series, including the awkward cases."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from voltaic.operators import telemetry as tm
from voltaic.operators.sequences import with_neighbours, with_ordinal

WIDE_SCHEMA = ("SystemNo string, Longitude double, Latitude double, Speed double, Direction double, "
               "Elevation double, Acc int, IsLocation int, Mileage double, CurrentTime timestamp, "
               "BMS_SOC double, BMS_ChargeSt double, Motor_OutputPower double, VCU_CruisingRange double, "
               "Motor_Temperature double, BMS_ChargeFS double, Motor_Revolution double, IC_Odmeter double")


def wide_row(vehicle, minute, flag, soc=50.0, speed=0.0, mileage=100.0, power=0.0,
             start=datetime(2024, 3, 1)):
    t = start + timedelta(minutes=minute)
    return (vehicle, 114.0, 30.0, speed, 0.0, 10.0, 1, 1, mileage, t, soc, flag, power, 200.0,
            40.0, 0.0, 0.0, mileage)


def test_charge_status_covers_every_flag_pattern(spark):
    flags = [0, 0, 0, 1, 1, 1, 0, 1, 0, 0, 0]
    rows = [wide_row("V1", 10 * i, float(f), soc=50.0 + i) for i, f in enumerate(flags)]
    status = tm.public(tm.label_charge_status(spark.createDataFrame(rows, WIDE_SCHEMA)))
    got = [r.status for r in status.orderBy("CurrentTime").collect()]
    assert got == ["unknow", "driving", "driver_end", "charge_start", "charging", "charge_end",
                   "drive_start", "unknow", "unknow", "driving", "unknow"]
    ratio = tm.unknown_ratio(status).first()
    assert (ratio.n_unknown, ratio.n_samples) == (4, 11)
    sessions = tm.charge_sessions(status).collect()
    assert len(sessions) == 1 and sessions[0].delta_Soc == 2.0 and sessions[0].delta_time == 20


def test_one_row_vehicle_and_repeated_rows(spark):
    rows = [wide_row("SOLO", 0, 1.0), wide_row("V2", 0, 0.0), wide_row("V2", 0, 0.0), wide_row("V2", 5, 0.0)]
    status = tm.public(tm.label_charge_status(spark.createDataFrame(rows, WIDE_SCHEMA)))
    assert status.count() == 3
    assert {r.status for r in status.collect()} == {"unknow"}


def test_session_across_month_end_and_duration_limit(spark):
    start = datetime(2024, 3, 31, 23, 50, 59)
    rows = [wide_row("V", m, f, soc=s, start=start)
            for m, f, s in [(0, 0.0, 10.0), (1, 1.0, 11.0), (2, 1.0, 12.0), (21, 1.0, 40.0), (22, 0.0, 41.0)]]
    rows += [wide_row("W", m, f, soc=s) for m, f, s in
             [(0, 0.0, 10.0), (1, 1.0, 11.0), (2, 1.0, 12.0), (736, 1.0, 40.0), (737, 0.0, 41.0)]]
    rows += [wide_row("X", m, f, soc=s) for m, f, s in
             [(0, 0.0, 10.0), (1, 1.0, 11.0), (2, 1.0, 12.0), (735, 1.0, 40.0), (736, 0.0, 41.0)]]
    sessions = {r.SystemNo: r.delta_time for r in
                tm.charge_sessions(tm.label_charge_status(spark.createDataFrame(rows, WIDE_SCHEMA))).collect()}
    assert sessions == {"V": 20, "X": 734}


def test_clean_signals_reading_rules(spark):
    schema = ("SystemNo string, Longitude double, Latitude double, Speed double, Direction double, "
              "Elevation double, Acc int, IsLocation int, Mileage double, CurrentTime timestamp, id long, "
              "SignalName string, CurrentValue string, received_at timestamp")
    t = datetime(2024, 3, 1)
    values = ["0", "0.5", "-3", "NaN", "abc", " 7'kW", "1e2'%", "1d", "", None, "Infinity", "2'CANNetworkFailure"]
    rows = [("V", 1.0, 2.0, 0.0, 0.0, 0.0, 1, 1, 5.0, t, i, "BMS_SOC", v, t) for i, v in enumerate(values)]
    rows.append(("V", 1.0, 2.0, 0.0, 0.0, 0.0, 1, 1, 5.0, t, 99, "BatteryPack1Probe", "5", t))
    df = spark.createDataFrame(rows, schema)
    kept = {r.value_text: r.value for r in tm.clean_signals(df).collect()}
    assert kept == {"0.5": 0.5, " 7": 7.0, "1e2": 100.0}
    signed = sorted(r.value for r in tm.clean_signals(df, positive_only=False).collect())
    assert signed == [-3.0, 0.0, 0.5, 7.0, 100.0]


def test_widen_counts_equal_readings_once_and_adds_different_ones(spark):
    schema = ("SystemNo string, Longitude double, Latitude double, Speed double, Direction double, "
              "Elevation double, Acc int, IsLocation int, Mileage double, CurrentTime timestamp, id long, "
              "SignalName string, CurrentValue string, received_at timestamp")
    t = datetime(2024, 3, 1)
    key = ("V", None, 2.0, 0.0, 0.0, 0.0, 1, 1, 5.0, t)
    rows = [key + (1, "BMS_SOC", "40'%", t), key + (2, "BMS_SOC", "40'%", t),
            key + (3, "Motor_Revolution", "10", t), key + (4, "Motor_Revolution", "15", t),
            ("W", 1.0, 2.0, 0.0, 0.0, 0.0, 1, 1, 5.0, t, 5, "VCU_GearPosition", "3", t)]
    wide = {r.SystemNo: r for r in tm.widen_signals(tm.clean_signals(spark.createDataFrame(rows, schema))).collect()}
    assert wide["V"].BMS_SOC == 40.0 and wide["V"].Motor_Revolution == 25.0
    assert wide["W"].BMS_SOC == 0.0


@pytest.mark.parametrize("unit", ["day", "minute"])
def test_bucketed_neighbours_equal_plain_lag_and_lead(spark, unit):
    rnd = random.Random(7)
    rows = []
    for v in ["A", "B", "HOT"]:
        n = 400 if v == "HOT" else rnd.randint(1, 30)
        for i in range(n):
            rows.append((v, datetime(2024, 3, 1) + timedelta(minutes=rnd.randint(0, 60 * 24 * 20)),
                         rnd.random(), rnd.choice([None, 1.0, 2.0])))
    df = spark.createDataFrame(rows, "k string, t timestamp, tie double, x double") \
        .withColumn("b", F.date_trunc(unit, "t"))
    got = with_neighbours(df, ["k"], ["t", "tie"], ["x", "tie"], "b")
    w = Window.partitionBy("k").orderBy("t", "tie")
    want = df.select("*", F.lag("x").over(w).alias("prev_x"), F.lag("tie").over(w).alias("prev_tie"),
                     F.lead("x").over(w).alias("next_x"), F.lead("tie").over(w).alias("next_tie"))
    cols = ["k", "t", "tie", "prev_x", "prev_tie", "next_x", "next_tie"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == \
        sorted(map(tuple, want.select(*cols).collect()), key=str)
    numbered = with_ordinal(df, ["k"], ["t", "tie"], "b", "n")
    plain = df.select("*", F.row_number().over(w).alias("n"))
    assert sorted(map(tuple, numbered.select("k", "tie", "n").collect())) == \
        sorted(map(tuple, plain.select("k", "tie", "n").collect()))


def test_label_chain_has_no_join(spark):
    rows = [wide_row("V1", 10 * i, float(i % 2)) for i in range(5)]
    plan = tm.label_charge_status(spark.createDataFrame(rows, WIDE_SCHEMA))._jdf.queryExecution() \
        .optimizedPlan().toString()
    assert "Join" not in plan


def test_adjacent_pairing_does_not_shift_after_a_lost_marker(spark):
    # A series that opens mid-charge: its first marker is an end without a start.
    flags = [1, 1, 0, 0, 1, 1, 1, 0, 0]
    rows = [wide_row("V", 10 * i, float(f), soc=20.0 + i) for i, f in enumerate(flags)]
    status = tm.label_charge_status(spark.createDataFrame(rows, WIDE_SCHEMA))
    adjacent = [(r.delta_Soc, r.delta_time) for r in tm.charge_sessions_adjacent(status).collect()]
    assert adjacent == [(2.0, 20)]
    assert tm.charge_sessions(status).count() == 0


RULES = {(0, 0, 0): "driving", (0, 0, 1): "driver_end", (0, 1, 1): "charge_start",
         (1, 1, 1): "charging", (1, 1, 0): "charge_end", (1, 0, 1): "drive_start"}


def test_charge_labels_match_a_plain_scan(spark):
    rnd = random.Random(11)
    rows, expected = [], {}
    for v in range(6):
        n = rnd.choice([1, 2, 5, 40])
        flags = [rnd.choice([0.0, 0.0, 1.0, 1.0, None, 3.0]) for _ in range(n)]
        for i, f in enumerate(flags):
            rows.append(wide_row(f"V{v}", 7 * i + rnd.randint(0, 3) * 1440, f, soc=float(i)))
        ordered = sorted(((r[9], r[10], r[11]) for r in rows if r[0] == f"V{v}"))
        labels = []
        for i, (_, _, f) in enumerate(ordered):
            if 0 < i < len(ordered) - 1:
                key = (ordered[i - 1][2], f, ordered[i + 1][2])
                labels.append(RULES.get(key, "unknow") if None not in key else "unknow")
            else:
                labels.append("unknow")
        expected[f"V{v}"] = labels
    status = tm.public(tm.label_charge_status(spark.createDataFrame(rows, WIDE_SCHEMA)))
    got = {}
    for r in status.orderBy("SystemNo", "CurrentTime", "BMS_SOC").collect():
        got.setdefault(r.SystemNo, []).append(r.status)
    assert got == expected


def test_chain_runs_without_python_evaluation(spark):
    rows = [wide_row("V1", 10 * i, float(i % 3 == 0), power=(-1.0 if i % 4 == 0 else 5.0),
                     speed=float(i % 2) * 30) for i in range(30)]
    status = tm.label_charge_status(spark.createDataFrame(rows, WIDE_SCHEMA))
    drive = tm.drive_status(tm.stop_flags(status))
    plans = [tm.charge_sessions(status), tm.trips(drive),
             tm.regen_episodes(tm.regen_markers(tm.power_mode(drive)))]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_calendar_parts_are_utc_in_any_session_zone(spark):
    rows = [wide_row("V", 0, 0.0, start=datetime(2024, 3, 31, 23, 30))]
    df = spark.createDataFrame(rows, WIDE_SCHEMA)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        r = tm.public(tm.label_charge_status(df)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (r.month, r.day) == (3, 31)
