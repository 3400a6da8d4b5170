WITH r AS (SELECT DISTINCT * FROM sensor_readings),
w AS (SELECT *, MAX(reading_ms) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS watermark_ms,
             (reading_ms // 3000) * 3000 AS window_start_ms FROM r),
c AS (SELECT *, window_start_ms + 3000 AS window_end_ms,
             CASE WHEN watermark_ms IS NULL OR window_start_ms + 3000 > watermark_ms THEN 'on_time'
                  WHEN watermark_ms < window_start_ms + 3000 + 2000 THEN 'revising' ELSE 'late' END AS cls FROM w)
SELECT sensor_id, window_start_ms, window_end_ms,
       AVG(CASE WHEN cls <> 'late' THEN temperature END) AS avg_temperature,
       COUNT(CASE WHEN cls <> 'late' THEN temperature END) AS n,
       COUNT(CASE WHEN cls = 'revising' THEN 1 END) AS revisions,
       COUNT(CASE WHEN cls = 'late' THEN 1 END) AS dropped
FROM c GROUP BY sensor_id, window_start_ms, window_end_ms
