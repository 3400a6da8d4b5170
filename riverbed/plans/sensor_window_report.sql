WITH r AS (SELECT DISTINCT * FROM sensor_readings WHERE temperature IS NOT NULL),
t AS (SELECT 'tumbling' AS kind, sensor_id, (reading_ms // 3000) * 3000 AS window_start_ms,
             (reading_ms // 3000) * 3000 + 3000 AS window_end_ms, AVG(temperature) AS value, COUNT(*) AS n
      FROM r GROUP BY ALL),
sl AS (SELECT 'sliding' AS kind, sensor_id, s AS window_start_ms, s + 4000 AS window_end_ms,
              AVG(temperature) AS value, COUNT(*) AS n
       FROM (SELECT *, unnest(generate_series(((reading_ms - 4000) // 2000 + 1) * 2000, (reading_ms // 2000) * 2000, 2000)) AS s FROM r)
       GROUP BY ALL),
g AS (SELECT *, LAG(reading_ms) OVER (PARTITION BY sensor_id ORDER BY reading_ms, arrival_seq) AS prev FROM r),
ss AS (SELECT *, SUM(CASE WHEN prev IS NULL OR reading_ms - prev > 2000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY sensor_id ORDER BY reading_ms, arrival_seq ROWS UNBOUNDED PRECEDING) AS sid FROM g),
se AS (SELECT 'session' AS kind, sensor_id, MIN(reading_ms) AS window_start_ms, MAX(reading_ms) + 2000 AS window_end_ms,
              MAX(temperature) AS value, COUNT(*) AS n FROM ss GROUP BY sensor_id, sid)
SELECT * FROM t UNION ALL SELECT * FROM sl UNION ALL SELECT * FROM se
