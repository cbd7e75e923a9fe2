"""Reference SQL (DuckDB dialect) for the record-log jobs.

Each constant states, as plain SQL over the stored tables registered as
views under their names, what the matching job in ``telemetry`` returns.
The test suite runs them in DuckDB and compares.  They are specifications,
not the implementation: the jobs are Spark DataFrame plans.
"""

# Messages of the record log: repeated coordinates once; a JSON object is
# element 0, an array gives its object elements; fields of the wrong JSON
# type and NaN are null.
MESSAGES_CTE = r"""
rec AS (
  SELECT DISTINCT topic, "partition", "offset", value, arrival_ts
  FROM sensor_records WHERE value IS NOT NULL AND json_valid(value)
), doc AS (
  SELECT topic, "partition", "offset", arrival_ts, value::JSON AS j FROM rec
), msg AS (
  SELECT topic, "partition", "offset", 0 AS element, arrival_ts, j AS m FROM doc WHERE json_type(j) = 'OBJECT'
  UNION ALL
  SELECT d.topic, d."partition", d."offset", CAST(e.key AS INTEGER) AS element, d.arrival_ts, e.value AS m
  FROM doc d, json_each(d.j) e
  WHERE json_type(d.j) = 'ARRAY' AND json_type(e.value) = 'OBJECT'
), messages AS (
  SELECT topic, "partition", "offset", element, arrival_ts,
    CAST(floor(epoch(arrival_ts) / 2) AS BIGINT) AS batch_id,
    CASE WHEN json_type(m, '$.guid') = 'VARCHAR' THEN m->>'$.guid' END AS guid,
    CASE WHEN json_type(m, '$.destination') = 'VARCHAR' THEN m->>'$.destination' END AS destination,
    CASE WHEN json_type(m, '$.eventTime') = 'VARCHAR' THEN m->>'$.eventTime' END AS event_time,
    CASE WHEN json_type(m, '$.payload.format') = 'VARCHAR' THEN m->>'$.payload.format' END AS format,
    CASE WHEN json_type(m, '$.payload.data.passengerCount') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(m->>'$.payload.data.passengerCount' AS BIGINT) END AS passenger_count,
    CASE WHEN json_type(m, '$.payload.data.totalTrainMass') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN nullif(TRY_CAST(m->>'$.payload.data.totalTrainMass' AS DOUBLE), 'NaN'::DOUBLE) END AS total_train_mass,
    CASE WHEN json_type(m, '$.payload.data.safetyHarness') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(m->>'$.payload.data.safetyHarness' AS BIGINT) END AS safety_harness,
    CASE WHEN json_type(m, '$.payload.data.ambientTemp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN nullif(TRY_CAST(m->>'$.payload.data.ambientTemp' AS DOUBLE), 'NaN'::DOUBLE) END AS ambient_temp,
    CASE WHEN json_type(m, '$.payload.data.ambientHumidity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN nullif(TRY_CAST(m->>'$.payload.data.ambientHumidity' AS DOUBLE), 'NaN'::DOUBLE) END AS ambient_humidity,
    CASE WHEN json_type(m, '$.payload.data.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN nullif(TRY_CAST(m->>'$.payload.data.speed' AS DOUBLE), 'NaN'::DOUBLE) END AS speed,
    CASE WHEN json_type(m, '$.payload.data.acceleration') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN nullif(TRY_CAST(m->>'$.payload.data.acceleration' AS DOUBLE), 'NaN'::DOUBLE) END AS acceleration,
    CASE WHEN json_type(m, '$.payload.data.vibration1') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN nullif(TRY_CAST(m->>'$.payload.data.vibration1' AS DOUBLE), 'NaN'::DOUBLE) END AS vibration1,
    CASE WHEN json_type(m, '$.payload.data.vibration2') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN nullif(TRY_CAST(m->>'$.payload.data.vibration2' AS DOUBLE), 'NaN'::DOUBLE) END AS vibration2,
    CASE WHEN json_type(m, '$.payload.data.blockLocation') = 'VARCHAR'
         THEN m->>'$.payload.data.blockLocation' END AS block_location,
    CASE WHEN json_type(m, '$.payload.data.chainDog') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(m->>'$.payload.data.chainDog' AS BIGINT) END AS chain_dog,
    CASE WHEN json_type(m, '$.payload.data.brakeEngaged') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(m->>'$.payload.data.brakeEngaged' AS BIGINT) END AS brake_engaged,
    CASE WHEN json_type(m, '$.payload.data.moisture') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(m->>'$.payload.data.moisture' AS BIGINT) END AS moisture,
    CASE WHEN json_type(m, '$.payload.data.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN nullif(TRY_CAST(m->>'$.payload.data.temperature' AS DOUBLE), 'NaN'::DOUBLE) END AS temperature,
    CASE WHEN json_type(m, '$.payload.data.humidity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN nullif(TRY_CAST(m->>'$.payload.data.humidity' AS DOUBLE), 'NaN'::DOUBLE) END AS humidity
  FROM msg
), rides AS (
  SELECT * FROM messages WHERE format = 'urn:park:sensors:coaster'
), readings AS (
  SELECT * FROM messages WHERE temperature IS NOT NULL
)
"""


def _with(body: str) -> str:
    return "WITH " + MESSAGES_CTE + body


PARSE_MESSAGES_SQL = _with("""
SELECT topic, "partition", "offset", element, guid, destination, event_time, format, passenger_count,
       total_train_mass, safety_harness, ambient_temp, ambient_humidity, speed, acceleration, vibration1,
       vibration2, block_location, chain_dog, brake_engaged, moisture, temperature, humidity
FROM messages
""")

SPEED_BY_LOCATION_SQL = _with("""
SELECT block_location, count(*) AS messages, count(speed) AS speeds, avg(speed) AS avg_speed
FROM rides GROUP BY block_location
""")

VIBRATION_BY_LOCATION_SQL = _with("""
SELECT block_location, avg(vibration1) AS avg_vibration1, avg(vibration2) AS avg_vibration2
FROM rides GROUP BY block_location
""")

HARNESS_BY_LOCATION_SQL = _with("""
SELECT block_location, count(safety_harness) AS readings, avg(safety_harness) AS harness_rate,
       avg(safety_harness) < 1 AS needs_maintenance
FROM rides GROUP BY block_location
""")

ENVIRONMENT_BY_LOCATION_SQL = _with("""
SELECT block_location, avg(ambient_temp) AS avg_ambient_temp, avg(ambient_humidity) AS avg_ambient_humidity,
       avg(moisture) AS moisture_rate
FROM rides GROUP BY block_location
""")

SPEED_BY_RIDE_LOCATION_SQL = _with("""
SELECT destination, block_location, count(*) AS messages, avg(speed) AS avg_speed,
       avg(safety_harness) AS harness_rate, avg(safety_harness) < 1 AS needs_maintenance
FROM rides GROUP BY destination, block_location
""")

MAINTENANCE_REPORT_SQL = _with("""
SELECT batch_id, block_location, count(*) AS messages, avg(speed) AS avg_speed,
       avg(vibration1) AS avg_vibration1, avg(vibration2) AS avg_vibration2,
       avg(safety_harness) AS harness_rate, avg(safety_harness) < 1 AS needs_maintenance,
       avg(ambient_temp) AS avg_ambient_temp, avg(ambient_humidity) AS avg_ambient_humidity,
       avg(moisture) AS moisture_rate
FROM rides GROUP BY batch_id, block_location
""")

MASS_STATS_SQL = _with("""
SELECT batch_id, count(total_train_mass) AS n, avg(total_train_mass) AS mean,
       stddev_samp(total_train_mass) AS stddev, min(total_train_mass) AS min, max(total_train_mass) AS max
FROM rides GROUP BY batch_id
""")

DISTINCT_GUIDS_SQL = _with("""
SELECT batch_id, count(*) AS messages, count(DISTINCT guid) AS distinct_guids FROM rides GROUP BY batch_id
""")

VIBRATION_ALERT_FEED_SQL = _with("""
SELECT topic, "partition", "offset", element, batch_id, event_time, destination, block_location, vibration1,
       vibration2
FROM rides WHERE vibration1 > 0.99
""")

VIBRATION_ALERTS_SQL = _with("""
SELECT * FROM (
  SELECT batch_id, CAST(row_number() OVER (PARTITION BY batch_id
                   ORDER BY arrival_ts, "partition", "offset", element) AS INTEGER) AS rank,
         topic, "partition", "offset", element, event_time, vibration1, vibration2
  FROM rides WHERE vibration1 > 0.99) WHERE rank <= 100
""")

HEAVIEST_TRAINS_SQL = _with("""
SELECT * FROM (
  SELECT batch_id, CAST(row_number() OVER (PARTITION BY batch_id
                   ORDER BY total_train_mass DESC, arrival_ts, "partition", "offset", element) AS INTEGER) AS rank,
         topic, "partition", "offset", element, destination, block_location, passenger_count, total_train_mass
  FROM rides WHERE total_train_mass IS NOT NULL) WHERE rank <= 100
""")

TEMPERATURE_EQUALS_SQL = _with("""
SELECT batch_id, topic, "partition", "offset", element, guid, temperature FROM readings WHERE temperature = 100.0
""")

TEMPERATURE_ABOVE_SQL = _with("""
SELECT batch_id, topic, "partition", "offset", element, guid, temperature FROM readings WHERE temperature > 85
""")

TOP_READINGS_SQL = _with("""
SELECT * FROM (
  SELECT batch_id, CAST(row_number() OVER (PARTITION BY batch_id
                   ORDER BY temperature DESC, arrival_ts, "partition", "offset", element) AS INTEGER) AS rank,
         topic, "partition", "offset", element, guid, temperature
  FROM readings) WHERE rank <= 100
""")

PEAK_READING_SQL = _with("""
SELECT batch_id, max(temperature) AS batch_max FROM readings GROUP BY batch_id
""")

RUNNING_MAX_SQL = _with("""
SELECT batch_id, batch_max, max(batch_max) OVER (ORDER BY batch_id) AS running_max
FROM (SELECT batch_id, max(temperature) AS batch_max FROM readings GROUP BY batch_id)
""")

TEMPERATURE_MONITOR_SQL = _with("""
SELECT batch_id, readings, batch_max, max(batch_max) OVER (ORDER BY batch_id) AS running_max, at_100, above_85
FROM (SELECT batch_id, count(*) AS readings, max(temperature) AS batch_max,
             count(*) FILTER (WHERE temperature = 100.0) AS at_100,
             count(*) FILTER (WHERE temperature > 85) AS above_85
      FROM readings GROUP BY batch_id)
""")

DESCRIBE_SENSORS_SQL = _with("""
SELECT metric, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
FROM (
  SELECT metric, x FROM (
    SELECT CAST(passenger_count AS DOUBLE) AS passengerCount, total_train_mass AS totalTrainMass,
           CAST(safety_harness AS DOUBLE) AS safetyHarness, ambient_temp AS ambientTemp,
           ambient_humidity AS ambientHumidity, speed, acceleration, vibration1, vibration2,
           CAST(chain_dog AS DOUBLE) AS chainDog, CAST(brake_engaged AS DOUBLE) AS brakeEngaged,
           CAST(moisture AS DOUBLE) AS moisture, temperature, humidity
    FROM rides)
  UNPIVOT INCLUDE NULLS (x FOR metric IN (passengerCount, totalTrainMass, safetyHarness, ambientTemp,
      ambientHumidity, speed, acceleration, vibration1, vibration2, chainDog, brakeEngaged, moisture,
      temperature, humidity)))
GROUP BY metric
""")

SENSOR_MEANS_BY_LOCATION_SQL = _with("""
SELECT block_location, metric, count(x) AS n, avg(x) AS mean
FROM (
  SELECT block_location, metric, x FROM (
    SELECT block_location, CAST(passenger_count AS DOUBLE) AS passengerCount, total_train_mass AS totalTrainMass,
           CAST(safety_harness AS DOUBLE) AS safetyHarness, ambient_temp AS ambientTemp,
           ambient_humidity AS ambientHumidity, speed, acceleration, vibration1, vibration2,
           CAST(chain_dog AS DOUBLE) AS chainDog, CAST(brake_engaged AS DOUBLE) AS brakeEngaged,
           CAST(moisture AS DOUBLE) AS moisture, temperature, humidity
    FROM rides)
  UNPIVOT (x FOR metric IN (passengerCount, totalTrainMass, safetyHarness, ambientTemp, ambientHumidity, speed,
      acceleration, vibration1, vibration2, chainDog, brakeEngaged, moisture, temperature, humidity)))
GROUP BY block_location, metric
""")

# Event time text read as UTC: date 'T' time, optional 1-6 fraction digits,
# optional 'Z' or '+00:00'; anything else (or an impossible date) is null.
EVENT_TIME_PARSE_SQL = _with(r"""
SELECT topic, "partition", "offset", element, event_time, event_ts,
       epoch_us(arrival_ts) / 1e6 - epoch_us(event_ts) / 1e6 AS lag_seconds
FROM (
  SELECT *, CASE WHEN regexp_full_match(event_time,
                   '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)?')
            THEN TRY_CAST(regexp_extract(event_time, '^[^Z+]*') AS TIMESTAMP) END AS event_ts
  FROM messages)
""")
