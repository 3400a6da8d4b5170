WITH t AS (SELECT DISTINCT sensor_id, reading_ms FROM sensor_readings),
n AS (SELECT *, LEAD(reading_ms) OVER (PARTITION BY sensor_id ORDER BY reading_ms) AS next_reading_ms FROM t)
SELECT sensor_id, reading_ms AS last_reading_ms, reading_ms + 600000 AS alert_ms, next_reading_ms
FROM n WHERE next_reading_ms > reading_ms + 600000
   OR (next_reading_ms IS NULL AND reading_ms + 600000 <= (SELECT MAX(reading_ms) FROM sensor_readings))
