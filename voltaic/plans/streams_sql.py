"""Expected-result SQL (DuckDB dialect) for the streaming jobs, stated as batch queries."""

from __future__ import annotations

_TOKENS = """
msgs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM stream_messages),
lines AS (SELECT *, regexp_replace(value, ' +$', '') AS trimmed FROM msgs),
tokens AS (
  SELECT *, unnest(string_split(trimmed, ' ')) AS word FROM lines
  WHERE value IS NOT NULL AND NOT (trimmed = '' AND value <> ''))"""


def _interval(ts: str, seconds: int) -> str:
    return f"to_timestamp((epoch_us({ts}) // {seconds * 1_000_000}) * {seconds})"


FILE_WORD_COUNT_SQL = f"""WITH {_TOKENS.strip()}
SELECT {_interval('arrived_at', 3)} AS batch_start, word, CAST(count(*) AS BIGINT) AS n
FROM tokens GROUP BY 1, 2"""

SOCKET_WORD_COUNT_SQL = f"""WITH {_TOKENS.strip()}
SELECT {_interval('arrived_at', 1)} AS batch_start, word, CAST(count(*) AS BIGINT) AS n
FROM tokens GROUP BY 1, 2"""

SLIDING_WORD_COUNT_SQL = f"""WITH {_TOKENS.strip()},
slides AS (SELECT word, (epoch_us(sent_at) // 10000000) * 10 AS last_start FROM tokens),
windows AS (SELECT word, last_start - 10 * k AS s FROM slides, range(12) AS r(k))
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 120) AS window_end, word,
       CAST(count(*) AS BIGINT) AS n FROM windows GROUP BY 1, 2, 3"""

SIGNAL_BUCKET_COUNT_SQL = f"""SELECT {_interval('received_at', 20)} AS batch_start,
       CAST(((id % 10) + 10) % 10 AS INTEGER) AS bucket, CAST(count(*) AS BIGINT) AS n
FROM signal_readings GROUP BY 1, 2"""

_INGEST_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in [
    "received_at", "SystemNo", "Longitude", "Latitude", "Speed", "Direction", "Elevation", "Acc",
    "IsLocation", "Mileage", "CurrentTime", "SignalName", "CurrentValue"])

STREAM_INGEST_SIGNALS_SQL = f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_INGEST_ORDER}) AS rn FROM signal_readings)
WHERE rn = 1"""

RELAY_DIGIT_MESSAGES_SQL = """SELECT 'digits-out' AS topic, CAST(NULL AS VARCHAR) AS key, value
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM stream_messages)
WHERE topic = 'fleet.digits'"""

TRENDING_WORDS_SQL = f"""WITH {_TOKENS.strip()},
daily AS (SELECT CAST(sent_at AS DATE) AS day, word, count(*) AS n FROM tokens WHERE topic = 'fleet.words' AND word <> '' GROUP BY ALL),
rises AS (SELECT a.day, a.word, a.n, coalesce(b.n, 0) AS n_before, a.n - coalesce(b.n, 0) AS rise
          FROM daily a LEFT JOIN daily b ON b.word = a.word AND b.day = a.day - 1)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY rise DESC, word) AS rank, word, n, n_before, rise
FROM rises WHERE rise > 0 QUALIFY rank <= 10"""
