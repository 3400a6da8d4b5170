WITH r AS (SELECT DISTINCT * FROM sensor_readings),
w AS (SELECT *, MAX(reading_ms) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS watermark_ms,
             (reading_ms // 3000) * 3000 AS window_start_ms FROM r)
SELECT sensor_id, arrival_seq, reading_ms, watermark_ms, COALESCE(reading_ms < watermark_ms, false) AS is_late FROM w
