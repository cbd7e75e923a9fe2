"""Reference SQL (DuckDB dialect) for the raw-line metric jobs in ``lines``."""

# Values of the watched keys: quoted key, colon, a number ending at a comma,
# white space or the line end.  DuckDB's regex engine has no look-ahead, so
# the terminator is matched and left out of the captured number.
VALUES_CTE = r"""
lines AS (
  SELECT DISTINCT topic, "partition", "offset", value, arrival_ts FROM ride_fragments
), found AS (
  SELECT "partition", "offset", arrival_ts,
    unnest(regexp_extract_all(value,
      '"(ambientTemp|ambientHumidity|passengerCount|totalTrainMass|speed|acceleration|vibration1|vibration2|chainDog|brakeEngaged|moisture)"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?:[,\s]|$)', 1)) AS k,
    unnest(regexp_extract_all(value,
      '"(ambientTemp|ambientHumidity|passengerCount|totalTrainMass|speed|acceleration|vibration1|vibration2|chainDog|brakeEngaged|moisture)"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?:[,\s]|$)', 2)) AS v
  FROM lines
), vals AS (
  SELECT "partition", "offset", arrival_ts,
         CASE WHEN k IN ('vibration1', 'vibration2') THEN 'vibration' ELSE k END AS metric,
         CAST(v AS DOUBLE) AS value, v AS value_text
  FROM found
)
"""

EXTRACT_LINE_METRICS_SQL = "WITH " + VALUES_CTE + """
SELECT "partition", "offset", arrival_ts, metric, value, value_text FROM vals
"""

RUNNING_STATS_SQL = "WITH " + VALUES_CTE + """
SELECT metric, sum(value) AS total, count(value) AS count, sum(value) / count(value) AS mean
FROM vals GROUP BY metric
"""

MESSAGE_COUNT_SQL = "WITH " + VALUES_CTE + """
SELECT CAST(floor(epoch(arrival_ts) / 2) AS BIGINT) AS batch_id, metric, count(*) AS values
FROM vals GROUP BY 1, 2
"""
