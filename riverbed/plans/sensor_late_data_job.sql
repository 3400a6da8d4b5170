WITH r AS (SELECT DISTINCT * FROM sensor_readings),
w AS (SELECT *, MAX(reading_ms) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS watermark_ms,
             (reading_ms // 3000) * 3000 AS window_start_ms FROM r)
SELECT sensor_id, window_start_ms, window_start_ms + 3000 AS window_end_ms, AVG(temperature) AS avg_temperature, COUNT(*) AS n
FROM w WHERE NOT COALESCE(window_start_ms + 3000 <= watermark_ms, false) AND temperature IS NOT NULL
GROUP BY sensor_id, window_start_ms
