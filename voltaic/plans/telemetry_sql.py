"""Expected-result SQL (DuckDB dialect) for the telemetry queries.

Written independently of the Spark operators: neighbours come from one
window per vehicle instead of time buckets, and pairs from an
equi-join on per-marker row numbers.  Tables are views named after the
Parquet tables.  Tests run these next to the Spark queries and compare.
"""

from __future__ import annotations

_KEY = ["SystemNo", "Longitude", "Latitude", "Speed", "Direction", "Elevation", "Acc",
        "IsLocation", "Mileage", "CurrentTime"]
_SIGNALS = ["BMS_SOC", "BMS_ChargeSt", "Motor_OutputPower", "VCU_CruisingRange",
            "Motor_Temperature", "BMS_ChargeFS", "Motor_Revolution", "IC_Odmeter"]
_ALLOWED = ["HCL_PTC_Temp", "VCU_PTCSwitch", "VCU_PTC_Run_Stop", "VCU_ACSwitch", "BMS_SOC",
            "IC_Odmeter", "VCU_CruisingRange", "BMS_BatteryChargingTimes", "BMS_ChargeFS",
            "BMS_ChargingTime", "BMS_ChargeSt", "BMS_RemainingChargingTime",
            "Motor_OutputPower", "Motor_Revolution", "MotorTorque", "Motor_Temperature"]
_WIDE = _KEY + _SIGNALS
_ORDER_COLS = ["CurrentTime", "Mileage", "BMS_SOC", "Speed", "Longitude", "Latitude",
               "Direction", "Elevation", "Acc", "IsLocation", "BMS_ChargeSt",
               "Motor_OutputPower", "VCU_CruisingRange", "Motor_Temperature", "BMS_ChargeFS",
               "Motor_Revolution", "IC_Odmeter"]
_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in _ORDER_COLS)


def _cols(prefix: str, names) -> str:
    return ", ".join(f"{prefix}{c}" for c in names)


_UTC = "AT TIME ZONE 'UTC'"
_DECIMAL = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _minutes(start: str, end: str) -> str:
    return f"CAST(epoch_ms({end}) // 60000 - epoch_ms({start}) // 60000 AS INTEGER)"


def _clean(positive_only: bool, every_row: bool = False) -> str:
    text = "CASE WHEN strpos(CurrentValue, '''') > 0 THEN substr(CurrentValue, 1, strpos(CurrentValue, '''') - 1) ELSE CurrentValue END"
    stripped = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    value = f"CASE WHEN regexp_full_match({stripped}, {_DECIMAL}) THEN TRY_CAST({stripped} AS DOUBLE) END"
    noise = " OR ".join(
        f"coalesce(contains({c}, '{n}'), false)"
        for c in ("SystemNo", "SignalName", "CurrentValue")
        for n in ("BatteryPack1MonomerVoltage", "BatteryPack1Probe", "CANNetworkFailure"))
    if every_row:
        return f"readings AS (SELECT *, {value} AS value, ({noise}) AS noise FROM signal_readings)"
    keep = "value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)"
    if positive_only:
        keep += " AND value > 0"
    return f"""
readings AS (
  SELECT {_cols('', _KEY)}, id, SignalName, {text} AS value_text, {value} AS value, received_at
  FROM signal_readings WHERE NOT ({noise})),
clean AS (SELECT * FROM readings WHERE {keep})"""


def _widen(positive_only: bool) -> str:
    sums = ", ".join(f"sum(CASE WHEN SignalName = '{s}' THEN value ELSE 0.0 END) AS {s}" for s in _SIGNALS)
    return f"""{_clean(positive_only)},
dedup AS (SELECT DISTINCT {_cols('', _KEY)}, SignalName, value_text, value FROM clean),
wide AS (SELECT {_cols('', _KEY)}, {sums} FROM dedup GROUP BY {_cols('', _KEY)})"""


_VEHICLE_WIDE = f"""
wide AS (SELECT DISTINCT {_cols('', _WIDE)} FROM vehicle_samples)"""

#: Labels by the charge flags of the sample before, the sample itself and the one after.
_CHARGE_LABELS = {"000": "driving", "001": "driver_end", "011": "charge_start", "111": "charging",
                  "110": "charge_end", "101": "drive_start"}


def _neighbours(table: str, column: str) -> str:
    """Rows of ``table`` with ``column`` of the rows before and after them in their vehicle's order."""
    return (f"(SELECT *, lag({column}) OVER series AS before, lead({column}) OVER series AS after "
            f"FROM {table} WINDOW series AS (PARTITION BY SystemNo ORDER BY rn))")


_FLAGS = " || ".join(f"CASE {c} WHEN 0 THEN '0' WHEN 1 THEN '1' END" for c in ("before", "BMS_ChargeSt", "after"))
_CHARGE_STATUS = f"CASE {_FLAGS} " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in _CHARGE_LABELS.items()) + " ELSE 'unknow' END"

_STATUS = f"""
s_num AS (SELECT *, row_number() OVER (PARTITION BY SystemNo ORDER BY {_ORDER}) AS rn FROM wide),
status AS (
  SELECT {_cols('', _WIDE)}, CAST(month(CurrentTime {_UTC}) AS INTEGER) AS month,
         CAST(day(CurrentTime {_UTC}) AS INTEGER) AS day, {_CHARGE_STATUS} AS status, rn
  FROM {_neighbours('s_num', 'BMS_ChargeSt')})"""

_STOPS = f"""
rest AS (SELECT *, row_number() OVER (PARTITION BY SystemNo ORDER BY rn) AS rn2
         FROM status WHERE status NOT IN ('charging', 'charge_start', 'charge_end')),
stops AS (
  SELECT {_cols('', _WIDE)}, month, day, rn2 AS rn,
         CASE WHEN Speed = 0 AND (Longitude, Latitude, Mileage) = lead((Longitude, Latitude, Mileage)) OVER (PARTITION BY SystemNo ORDER BY rn2)
                   AND Longitude + Latitude + Mileage IS NOT NULL
              THEN 'stoping' ELSE 'drive' END AS stop
  FROM rest)"""

_DRIVE = f"""
drive AS (
  SELECT {_cols('', _WIDE)}, month, day, CAST(hour(CurrentTime {_UTC}) AS INTEGER) AS hour,
         CAST(minute(CurrentTime {_UTC}) AS INTEGER) AS minute,
         CASE WHEN stop = 'stoping' THEN 'stoping'
              WHEN before = 'stoping' AND after = 'drive' THEN 'drive_start'
              WHEN before = 'drive' THEN CASE after WHEN 'drive' THEN 'drive' WHEN 'stoping' THEN 'drive_end' END
         END AS status, rn
  FROM {_neighbours('stops', 'stop')})"""

_TRIPS = f"""
t_marks AS (SELECT SystemNo, status, CurrentTime, BMS_SOC, Mileage,
                   row_number() OVER (PARTITION BY SystemNo, status ORDER BY rn) AS k
            FROM drive WHERE status IN ('drive_start', 'drive_end')),
trips AS (
  SELECT s.SystemNo, s.CurrentTime AS start_CurrentTime, e.CurrentTime AS end_CurrentTime,
         CAST(day(s.CurrentTime {_UTC}) AS INTEGER) AS start_day,
         CAST(day(e.CurrentTime {_UTC}) AS INTEGER) AS end_day,
         e.BMS_SOC - s.BMS_SOC AS delta_Soc, e.Mileage - s.Mileage AS delta_milige,
         {_minutes('s.CurrentTime', 'e.CurrentTime')} AS delta_time
  FROM t_marks s JOIN t_marks e ON e.SystemNo = s.SystemNo AND e.k = s.k
  WHERE s.status = 'drive_start' AND e.status = 'drive_end'),
kept_trips AS (SELECT * FROM trips WHERE delta_Soc < 0 AND delta_time > 0)"""

_MODES = f"""
modes AS (
  SELECT {_cols('', _WIDE)}, month, day, hour, minute,
         CASE WHEN status <> 'drive' THEN status WHEN Motor_OutputPower < 0 THEN 'recycle'
              WHEN Motor_OutputPower >= 0 THEN 'driving' END AS mode,
         row_number() OVER (PARTITION BY SystemNo ORDER BY rn) AS rn
  FROM drive WHERE status IN ('drive', 'drive_start', 'drive_end'))"""

_MARKERS = f"""
marked AS (
  SELECT SystemNo, Longitude, Latitude, Mileage, CurrentTime, BMS_SOC, month, day,
         hour, minute,
         CASE WHEN before = 'driving' AND mode = 'driving' AND after = 'recycle' THEN 'recycle_start'
              WHEN before = 'recycle' AND ((mode = 'driving' AND after = 'driving')
                   OR (mode = 'driving' AND after = 'drive_end')
                   OR (mode = 'drive_end' AND after = 'drive_start')) THEN 'recycle_end'
         END AS recy_status, rn
  FROM {_neighbours('modes', 'mode')}),
markers AS (SELECT * FROM marked WHERE recy_status IS NOT NULL)"""

_EPISODES = f"""
r_marks AS (SELECT *, row_number() OVER (PARTITION BY SystemNo, recy_status ORDER BY rn) AS k FROM markers),
episodes AS (
  SELECT s.SystemNo, s.Longitude AS start_Longitude, s.Latitude AS start_Latitude,
         s.Mileage AS start_Mileage, s.CurrentTime AS start_CurrentTime,
         e.Longitude AS end_Longitude, e.Latitude AS end_Latitude, e.Mileage AS end_Mileage,
         e.CurrentTime AS end_CurrentTime,
         CAST(day(s.CurrentTime {_UTC}) AS INTEGER) AS start_day,
         CAST(day(e.CurrentTime {_UTC}) AS INTEGER) AS end_day,
         e.BMS_SOC - s.BMS_SOC AS delta_Soc, e.Mileage - s.Mileage AS delta_milige,
         {_minutes('s.CurrentTime', 'e.CurrentTime')} AS delta_time
  FROM r_marks s JOIN r_marks e ON e.SystemNo = s.SystemNo AND e.k = s.k
  WHERE s.recy_status = 'recycle_start' AND e.recy_status = 'recycle_end'),
kept_episodes AS (SELECT * FROM episodes WHERE delta_time > 0)"""

_RATIO = """
d_sum AS (SELECT SystemNo, start_day, end_day, sum(delta_Soc) AS Drive_sum_Soc,
                 sum(delta_milige) AS Drive_sum_milige, CAST(sum(delta_time) AS BIGINT) AS Drive_sum_time
          FROM kept_trips GROUP BY SystemNo, start_day, end_day),
r_sum AS (SELECT SystemNo, start_day, end_day, sum(delta_Soc) AS Recy_sum_Soc,
                 sum(delta_milige) AS Recy_sum_milige, CAST(sum(delta_time) AS BIGINT) AS Recy_sum_time
          FROM kept_episodes GROUP BY SystemNo, start_day, end_day),
ratio AS (
  SELECT d.SystemNo, d.start_day, d.end_day, Drive_sum_Soc, Drive_sum_milige, Drive_sum_time,
         Recy_sum_Soc, Recy_sum_milige, Recy_sum_time,
         Recy_sum_Soc / NULLIF(Drive_sum_Soc, 0) AS soc_percent,
         Recy_sum_milige / NULLIF(Drive_sum_milige, 0) AS milige_percent,
         CAST(Recy_sum_time AS DOUBLE) / NULLIF(Drive_sum_time, 0) AS time_percent
  FROM d_sum d JOIN r_sum r ON r.SystemNo = d.SystemNo AND r.start_day = d.start_day
                           AND r.end_day = d.end_day)"""

_SESSIONS = f"""
c_marks AS (SELECT SystemNo, status, CurrentTime, BMS_SOC,
                   row_number() OVER (PARTITION BY SystemNo, status ORDER BY rn) AS k
            FROM status WHERE status IN ('charge_start', 'charge_end')),
sessions AS (
  SELECT s.SystemNo, s.CurrentTime AS start_CurrentTime, e.CurrentTime AS end_CurrentTime,
         e.BMS_SOC - s.BMS_SOC AS delta_Soc, {_minutes('s.CurrentTime', 'e.CurrentTime')} AS delta_time
  FROM c_marks s JOIN c_marks e ON e.SystemNo = s.SystemNo AND e.k = s.k
  WHERE s.status = 'charge_start' AND e.status = 'charge_end')"""

_SESSION_FILTER = "WHERE delta_Soc > 0 AND delta_time > 0 AND delta_time < 735"
_STATUS_COLS = _cols("", _WIDE) + ", month, day, status"

CLEAN_SIGNALS_SQL = f"""WITH {_clean(True).strip()}
SELECT {_cols('', _KEY)}, id, SignalName, value_text, value, received_at FROM clean"""

WIDEN_SIGNALS_SQL = f"WITH {_widen(True).strip()}\nSELECT {_cols('', _WIDE)} FROM wide"

CHARGE_STATUS_SQL = f"WITH {_VEHICLE_WIDE.strip()},{_STATUS}\nSELECT {_STATUS_COLS} FROM status"

UNKNOWN_RATIO_SQL = f"""WITH {_VEHICLE_WIDE.strip()},{_STATUS}
SELECT CAST(count(*) FILTER (WHERE status = 'unknow') AS BIGINT) AS n_unknown,
       CAST(count(*) AS BIGINT) AS n_samples,
       count(*) FILTER (WHERE status = 'unknow') / NULLIF(count(*), 0) AS ratio FROM status"""

CHARGE_SESSIONS_SQL = f"WITH {_VEHICLE_WIDE.strip()},{_STATUS},{_SESSIONS}\nSELECT * FROM sessions {_SESSION_FILTER}"

STOP_FLAGS_SQL = f"""WITH {_VEHICLE_WIDE.strip()},{_STATUS},{_STOPS}
SELECT {_cols('', _WIDE)}, month, day, stop FROM stops"""

DRIVE_STATUS_SQL = f"""WITH {_VEHICLE_WIDE.strip()},{_STATUS},{_STOPS},{_DRIVE}
SELECT {_cols('', _WIDE)}, month, day, hour, minute, status FROM drive"""

TRIPS_SQL = f"""WITH {_VEHICLE_WIDE.strip()},{_STATUS},{_STOPS},{_DRIVE},{_TRIPS}
SELECT * FROM kept_trips"""

POWER_MODE_SQL = f"""WITH {_VEHICLE_WIDE.strip()},{_STATUS},{_STOPS},{_DRIVE},{_MODES}
SELECT {_cols('', _WIDE)}, month, day, hour, minute, mode FROM modes"""

REGEN_MARKERS_SQL = f"""WITH {_VEHICLE_WIDE.strip()},{_STATUS},{_STOPS},{_DRIVE},{_MODES},{_MARKERS}
SELECT SystemNo, Longitude, Latitude, Mileage, CurrentTime, BMS_SOC, month, day, hour, minute,
       recy_status FROM markers"""

REGEN_EPISODES_SQL = f"""WITH {_VEHICLE_WIDE.strip()},{_STATUS},{_STOPS},{_DRIVE},{_MODES},{_MARKERS},{_EPISODES}
SELECT * FROM kept_episodes"""

RECOVERY_RATIO_SQL = f"""WITH {_VEHICLE_WIDE.strip()},{_STATUS},{_STOPS},{_DRIVE},{_TRIPS},{_MODES},{_MARKERS},{_EPISODES},{_RATIO}
SELECT * FROM ratio WHERE soc_percent < 1 AND milige_percent < 1 AND time_percent < 1"""

SIGNALS_TO_CHARGE_SESSIONS_SQL = f"""WITH {_widen(True).strip()},{_STATUS},{_SESSIONS}
SELECT * FROM sessions {_SESSION_FILTER}"""

SIGNALS_TO_RECOVERY_SQL = f"""WITH {_widen(False).strip()},{_STATUS},{_STOPS},{_DRIVE},{_TRIPS},{_MODES},{_MARKERS},{_EPISODES},{_RATIO}
SELECT * FROM ratio WHERE soc_percent < 1 AND milige_percent < 1 AND time_percent < 1"""

_PIVOT_VALUE = ("CASE WHEN regexp_full_match(v, " + _DECIMAL + ") AND NOT isinf(TRY_CAST(v AS DOUBLE)) "
                "THEN TRY_CAST(v AS DOUBLE) END")

SIGNAL_PIVOT_SUMS_SQL = (
    "WITH r AS (SELECT SystemNo, SignalName, regexp_replace(CASE WHEN strpos(CurrentValue, '''') > 0 "
    "THEN substr(CurrentValue, 1, strpos(CurrentValue, '''') - 1) ELSE CurrentValue END, "
    "'^\\s+|\\s+$', '', 'g') AS v FROM signal_readings),\n"
    f"p AS (SELECT SystemNo, SignalName, {_PIVOT_VALUE} AS value FROM r)\n"
    "SELECT SystemNo, "
    + ", ".join(f"sum(CASE WHEN SignalName = '{s}' THEN value END) AS {s}" for s in _ALLOWED)
    + " FROM p GROUP BY SystemNo")

UNION_WIDE_FEEDS_SQL = f"""WITH {_widen(True).strip()}
SELECT {_cols('', _WIDE)} FROM wide
UNION ALL
SELECT {_cols('', _WIDE)} FROM vehicle_samples"""

SAMPLE_TOTALS_SQL = """SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT SystemNo) AS BIGINT) AS n_vehicles,
       max(Mileage) AS max_mileage, sum(Motor_OutputPower) AS sum_power FROM vehicle_samples"""

_RATIO_BY_DATE = _RATIO.replace("start_day, end_day", "start_date, end_date") \
    .replace("d.start_day, d.end_day", "d.start_date, d.end_date") \
    .replace("r.start_day = d.start_day", "r.start_date = d.start_date") \
    .replace("r.end_day = d.end_day", "r.end_date = d.end_date") \
    .replace("FROM kept_trips", "FROM dated_trips").replace("FROM kept_episodes", "FROM dated_episodes")

RECOVERY_RATIO_BY_DATE_SQL = f"""WITH {_VEHICLE_WIDE.strip()},{_STATUS},{_STOPS},{_DRIVE},{_TRIPS},{_MODES},{_MARKERS},{_EPISODES},
dated_trips AS (SELECT *, CAST(start_CurrentTime {_UTC} AS DATE) AS start_date,
                       CAST(end_CurrentTime {_UTC} AS DATE) AS end_date FROM kept_trips),
dated_episodes AS (SELECT *, CAST(start_CurrentTime {_UTC} AS DATE) AS start_date,
                          CAST(end_CurrentTime {_UTC} AS DATE) AS end_date FROM kept_episodes),{_RATIO_BY_DATE}
SELECT * FROM ratio WHERE soc_percent < 1 AND milige_percent < 1 AND time_percent < 1"""

_ADJACENT = f"""
c_all AS (SELECT SystemNo, status, CurrentTime, BMS_SOC,
                 row_number() OVER (PARTITION BY SystemNo ORDER BY rn) AS k
          FROM status WHERE status IN ('charge_start', 'charge_end')),
adjacent AS (
  SELECT s.SystemNo, s.CurrentTime AS start_CurrentTime, e.CurrentTime AS end_CurrentTime,
         e.BMS_SOC - s.BMS_SOC AS delta_Soc, {_minutes('s.CurrentTime', 'e.CurrentTime')} AS delta_time
  FROM c_all s JOIN c_all e ON e.SystemNo = s.SystemNo AND e.k = s.k + 1
  WHERE s.status = 'charge_start' AND e.status = 'charge_end')"""

CHARGE_SESSIONS_ADJACENT_SQL = f"WITH {_VEHICLE_WIDE.strip()},{_STATUS},{_ADJACENT}\nSELECT * FROM adjacent {_SESSION_FILTER}"

VEHICLE_DAY_SUMMARY_SQL = f"""WITH {_VEHICLE_WIDE.strip()}
SELECT SystemNo, CAST(CurrentTime {_UTC} AS DATE) AS date, CAST(count(*) AS BIGINT) AS n_samples,
       min(CurrentTime) AS first_time, max(CurrentTime) AS last_time,
       max(Mileage) - min(Mileage) AS distance_km, min(BMS_SOC) AS min_soc, max(BMS_SOC) AS max_soc,
       avg(BMS_SOC) AS mean_soc, CAST(count(*) FILTER (WHERE BMS_ChargeSt = 1) AS BIGINT) AS charging_samples,
       CAST(count(*) FILTER (WHERE Motor_OutputPower < 0) AS BIGINT) AS recovering_samples,
       avg(Speed) AS mean_speed
FROM wide GROUP BY 1, 2"""

SIGNAL_QUALITY_SQL = f"""
WITH {_clean(True, every_row=True)}
SELECT SignalName, count(*) AS n_rows, count(*) - count(DISTINCT id) AS n_repeats,
  count(*) FILTER (noise) AS n_noise,
  count(*) FILTER (NOT noise AND (value IS NULL OR NOT isfinite(value))) AS n_unreadable,
  count(*) FILTER (NOT noise AND isfinite(value) AND value <= 0) AS n_not_positive,
  count(*) FILTER (NOT noise AND isfinite(value) AND value > 0) AS n_kept,
  max((epoch_us(received_at) - epoch_us(CurrentTime)) / 1e6) AS max_delay
FROM readings GROUP BY SignalName"""

_PHASES = f"""numbered AS (
  SELECT *, row_number() OVER (PARTITION BY SystemNo ORDER BY {_ORDER}) AS nr
  FROM (SELECT DISTINCT {_cols('', _WIDE)} FROM vehicle_samples)),
standing AS (
  SELECT SystemNo, nr FROM (SELECT *, lead(Longitude) OVER w AS lon, lead(Latitude) OVER w AS lat, lead(Mileage) OVER w AS km
    FROM numbered WHERE BMS_ChargeSt IS DISTINCT FROM 1 WINDOW w AS (PARTITION BY SystemNo ORDER BY nr))
  WHERE Speed = 0 AND lon = Longitude AND lat = Latitude AND km = Mileage),
phases AS (
  SELECT n.*, CASE WHEN BMS_ChargeSt = 1 THEN 'charging' WHEN s.nr IS NULL THEN 'drive' ELSE 'stoping' END AS phase
  FROM numbered n LEFT JOIN standing s ON s.SystemNo = n.SystemNo AND s.nr = n.nr),
islands AS (SELECT *, nr - row_number() OVER (PARTITION BY SystemNo, phase ORDER BY nr) AS island FROM phases)"""

VEHICLE_TIMELINE_SQL = f"""WITH {_PHASES},
runs AS (
  SELECT SystemNo, phase, first(CurrentTime ORDER BY nr) AS t0, last(CurrentTime ORDER BY nr) AS t1, count(*) AS n,
         last(BMS_SOC ORDER BY nr) - first(BMS_SOC ORDER BY nr) AS soc, last(Mileage ORDER BY nr) - first(Mileage ORDER BY nr) AS km
  FROM islands GROUP BY SystemNo, phase, island)
SELECT SystemNo, phase, t0, t1, n, soc, km, {_minutes('t0', 't1')} FROM runs"""

MONTHLY_DISTANCE_SQL = f"""WITH steps AS (
  SELECT SystemNo, CurrentTime {_UTC} AS t, greatest(coalesce(lead(Mileage) OVER (
           PARTITION BY SystemNo ORDER BY CurrentTime, Mileage) - Mileage, 0.0), 0.0) AS km
  FROM (SELECT DISTINCT SystemNo, CurrentTime, Mileage FROM vehicle_samples WHERE isfinite(Mileage)))
SELECT SystemNo, CAST(year(t) AS INTEGER) AS year, {', '.join(f'coalesce(sum(km) FILTER (month(t) = {m}), 0.0) AS m{m:02d}' for m in range(1, 13))}
FROM steps GROUP BY ALL"""

LATEST_SIGNAL_VALUES_SQL = f"""WITH {_clean(False).strip()}
SELECT SystemNo, SignalName, CurrentTime, id, value FROM clean
QUALIFY row_number() OVER (PARTITION BY SystemNo, SignalName ORDER BY CurrentTime DESC, id DESC, value DESC) = 1"""

_TRIP_ENERGY = f"""WITH {_PHASES},
stretches AS (
  SELECT *, epoch_us(lead(CurrentTime) OVER (PARTITION BY SystemNo, phase, island ORDER BY nr)) - epoch_us(CurrentTime) AS us,
         isfinite(Motor_OutputPower) AND Motor_OutputPower IS NOT NULL AS known FROM islands WHERE phase = 'drive'),
energies AS (
  SELECT SystemNo, first(CurrentTime ORDER BY nr) AS t0, last(CurrentTime ORDER BY nr) AS t1,
         first(Mileage ORDER BY nr) AS km0, last(Mileage ORDER BY nr) AS km1, first(BMS_SOC ORDER BY nr) AS soc0, last(BMS_SOC ORDER BY nr) AS soc1,
         coalesce(sum(us / 3.6e9 * Motor_OutputPower) FILTER (known AND Motor_OutputPower > 0), 0) AS drawn,
         coalesce(sum(us / -3.6e9 * Motor_OutputPower) FILTER (known AND Motor_OutputPower < 0), 0) AS won,
         coalesce(sum(us / 1e6) FILTER (known IS NOT TRUE), 0.0) AS unknown
  FROM stretches GROUP BY SystemNo, island HAVING isfinite(km0) AND isfinite(km1) AND km1 > km0)"""

TRIP_ENERGY_SQL = f"""{_TRIP_ENERGY}
SELECT SystemNo, t0, t1, km1 - km0, drawn, won, unknown, CASE WHEN drawn <> 0 THEN won / drawn END, 100 * drawn / (km1 - km0) FROM energies"""

BATTERY_CAPACITY_SQL = f"""{_TRIP_ENERGY}
SELECT SystemNo, CAST(year(t0 {_UTC}) AS INTEGER) AS y, CAST(month(t0 {_UTC}) AS INTEGER) AS m, count(*), sum(drawn) - sum(won), sum(soc0 - soc1),
       100 * (sum(drawn) - sum(won)) / sum(soc0 - soc1)
FROM energies WHERE unknown = 0 AND isfinite(soc0) AND isfinite(soc1) AND soc1 < soc0 GROUP BY 1, 2, 3"""

LOW_CHARGE_ALERTS_SQL = f"""WITH {_clean(False).strip()},
told AS (SELECT *, max(CurrentTime) OVER (PARTITION BY SystemNo ORDER BY received_at, id, CurrentTime, value
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
         FROM clean WHERE SignalName = 'BMS_SOC'),
current AS (SELECT *, lag(value) OVER (PARTITION BY SystemNo ORDER BY CurrentTime) AS before FROM told WHERE latest IS NULL OR CurrentTime > latest)
SELECT SystemNo, CurrentTime, id, value FROM current WHERE value < 20 AND (before IS NULL OR before >= 20)"""
