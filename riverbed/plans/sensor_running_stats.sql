SELECT sensor_id, arrival_seq, COUNT(temperature) OVER w AS n, AVG(temperature) OVER w AS avg_temp,
       MIN(temperature) OVER w AS min_temp, MAX(temperature) OVER w AS max_temp
FROM (SELECT DISTINCT * FROM sensor_readings)
WINDOW w AS (PARTITION BY sensor_id ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
