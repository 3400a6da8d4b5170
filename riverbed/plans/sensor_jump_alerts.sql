WITH p AS (SELECT *, LAG(temperature) OVER (PARTITION BY sensor_id ORDER BY reading_ms, arrival_seq) AS prev_temperature
           FROM (SELECT DISTINCT * FROM sensor_readings WHERE temperature IS NOT NULL))
SELECT sensor_id, arrival_seq, reading_ms, temperature, prev_temperature, temperature - prev_temperature AS jump
FROM p WHERE ABS(temperature - prev_temperature) > 10
