"""Expected-result SQL (DuckDB dialect) for the file, document and profiling queries.

Tables are views named after the Parquet tables.  Tests run these next to
the Spark queries and compare the rows.
"""

from __future__ import annotations

_DOC = "CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN CAST(doc AS JSON) END"

# Driver documents with strictly typed fields; invalid documents give nulls.
_PEOPLE = f"""
docs AS (SELECT {_DOC} AS j FROM person_docs),
people AS (
  SELECT CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j ->> '$.name' END AS name,
         CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(j ->> '$.age' AS BIGINT) END AS age,
         CASE WHEN json_type(j, '$.salary') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(j ->> '$.salary' AS DOUBLE) END AS salary,
         CASE WHEN json_type(j, '$.address.city') = 'VARCHAR' THEN j ->> '$.address.city' END AS city,
         CASE WHEN json_type(j, '$.address.state') = 'VARCHAR' THEN j ->> '$.address.state' END AS state,
         j IS NOT NULL AS valid
  FROM docs)"""

PEOPLE_PARSE_SQL = f"WITH {_PEOPLE.strip()}\nSELECT name, age, salary, city, state, valid FROM people"

ADULTS_OVER_21_SQL = f"WITH {_PEOPLE.strip()}\nSELECT name, age FROM people WHERE age > 21"

TEENAGERS_SQL = f"WITH {_PEOPLE.strip()}\nSELECT name, age FROM people WHERE age BETWEEN 13 AND 19"

AGE_GROUP_COUNTS_SQL = f"WITH {_PEOPLE.strip()}\nSELECT age, CAST(count(*) AS BIGINT) AS n FROM people GROUP BY age"

CITY_COUNTS_SQL = f"""WITH {_PEOPLE.strip()}
SELECT city, state, CAST(count(*) AS BIGINT) AS n FROM people WHERE valid GROUP BY city, state"""

JSON_TO_PARQUET_SQL = f"WITH {_PEOPLE.strip()}\nSELECT name, age FROM people WHERE valid"

MEAN_SALARY_SQL = f"""WITH {_PEOPLE.strip()}
SELECT avg(salary) AS mean_salary, CAST(count(salary) AS BIGINT) AS n FROM people"""

MEAN_SALARY_BY_STATE_SQL = f"""WITH {_PEOPLE.strip()}
SELECT state, avg(salary) AS mean_salary, CAST(count(salary) AS BIGINT) AS n
FROM people WHERE valid GROUP BY state"""

_FIELD = "regexp_replace(f, '^\\s+|\\s+$', '', 'g')"

RATINGS_PARSE_SQL = f"""WITH parts AS (SELECT string_split(line, '::') AS p FROM rating_lines),
fields AS (
  SELECT len(p) AS k,
         regexp_replace(p[1], '^\\s+|\\s+$', '', 'g') AS u,
         regexp_replace(p[2], '^\\s+|\\s+$', '', 'g') AS i,
         regexp_replace(p[3], '^\\s+|\\s+$', '', 'g') AS r,
         regexp_replace(p[4], '^\\s+|\\s+$', '', 'g') AS t FROM parts),
typed AS (
  SELECT k,
         CASE WHEN regexp_full_match(u, '^[+-]?[0-9]+$') THEN TRY_CAST(u AS INTEGER) END AS user_id,
         CASE WHEN regexp_full_match(i, '^[+-]?[0-9]+$') THEN TRY_CAST(i AS INTEGER) END AS item_id,
         CASE WHEN regexp_full_match(r, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(TRY_CAST(r AS DOUBLE) AS FLOAT) END AS rating,
         CASE WHEN regexp_full_match(t, '^[+-]?[0-9]+$') THEN TRY_CAST(t AS BIGINT) END AS rated_at
  FROM fields)
SELECT user_id, item_id, rating, rated_at FROM typed
WHERE k = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
      AND rated_at IS NOT NULL"""

SQL_ON_PARQUET_PATH_SQL = """SELECT SignalName, CAST(count(*) AS BIGINT) AS n FROM signal_readings GROUP BY SignalName"""

PARTITIONED_SIGNALS_ROUNDTRIP_SQL = """SELECT *, CAST(CurrentTime AT TIME ZONE 'UTC' AS DATE) AS day FROM signal_readings"""

MERGED_SCHEMA_SCAN_SQL = """SELECT SystemNo, CurrentTime, BMS_SOC,
       CASE WHEN month(CurrentTime AT TIME ZONE 'UTC') = 3 THEN NULL ELSE Motor_Temperature END AS Motor_Temperature,
       CAST(month(CurrentTime AT TIME ZONE 'UTC') AS INTEGER) AS month FROM vehicle_samples"""

PROFILE_SOC_SQL = """SELECT max(BMS_SOC) AS max, min(BMS_SOC) AS min, avg(BMS_SOC) AS avg,
       stddev_samp(BMS_SOC) AS stddev, var_samp(BMS_SOC) AS variance,
       CASE WHEN var_pop(BMS_SOC) > 0 THEN
         avg(power(BMS_SOC - m, 3)) / power(var_pop(BMS_SOC), 1.5) END AS skewness,
       CASE WHEN var_pop(BMS_SOC) > 0 THEN
         avg(power(BMS_SOC - m, 4)) / power(var_pop(BMS_SOC), 2) - 3 END AS kurtosis,
       'BMS_SOC' AS ColnumName
FROM vehicle_samples, (SELECT avg(BMS_SOC) AS m FROM vehicle_samples) mean"""

FAULT_ASSOCIATION_RULES_SQL = """WITH sets AS (
  SELECT list_sort(list_distinct(items)) AS items, max(freq) AS freq FROM fault_itemsets GROUP BY 1),
rules AS (
  SELECT s.items, s.freq, y AS consequent, list_sort(list_filter(s.items, lambda x: x <> y)) AS antecedent
  FROM sets s, unnest(s.items) AS u(y) WHERE len(s.items) >= 2)
SELECT r.antecedent, r.consequent, r.freq / a.freq AS confidence
FROM rules r JOIN sets a ON a.items = r.antecedent
WHERE r.freq / a.freq >= 0.8"""

# Tokens: trailing spaces dropped, then split at single spaces; only-space lines give none.
_TOKENS = """
msgs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM stream_messages),
lines AS (SELECT *, regexp_replace(value, ' +$', '') AS trimmed FROM msgs),
tokens AS (
  SELECT *, unnest(string_split(trimmed, ' ')) AS word FROM lines
  WHERE value IS NOT NULL AND NOT (trimmed = '' AND value <> ''))"""

BATCH_WORD_COUNT_SQL = f"""WITH {_TOKENS.strip()}
SELECT word, CAST(count(*) AS BIGINT) AS n FROM tokens GROUP BY word"""

DESCRIBE_COLUMNS_SQL = """SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name AS name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
            WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
            WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'VARCHAR[]' THEN 'array<string>'
            ELSE lower(column_type) END AS type,
       "null" = 'YES' AS nullable
FROM (DESCRIBE signal_readings)"""

TERM_COUNTS_SQL = r"""WITH words AS (
  SELECT doc_id, unnest(regexp_split_to_array(text, '[ \t\n\r]+')) AS word FROM documents),
counts AS (SELECT doc_id, word, count(*) AS n FROM words WHERE word <> '' GROUP BY ALL),
vocabulary AS (
  SELECT word, CAST(row_number() OVER (ORDER BY sum(n) DESC, word) - 1 AS INTEGER) AS nr FROM counts GROUP BY word)
SELECT doc_id, coalesce(list(nr ORDER BY nr) FILTER (nr IS NOT NULL), []) AS indices,
       coalesce(list(CAST(n AS DOUBLE) ORDER BY nr) FILTER (nr IS NOT NULL), []) AS counts
FROM documents LEFT JOIN counts USING (doc_id) LEFT JOIN vocabulary USING (word) GROUP BY doc_id"""
