WITH r AS (SELECT DISTINCT *, reading_ms // 86400000 * 86400000 AS day FROM sensor_readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)),
m AS (SELECT sensor_id, day, quantile_cont(temperature, 0.5) AS med FROM r GROUP BY sensor_id, day),
j AS (SELECT *, round(abs(temperature - med), 6) > 10 AS outlier FROM r JOIN m USING (sensor_id, day))
SELECT sensor_id, day AS day_start_ms, med AS median_temperature, COUNT(*) FILTER (NOT outlier) AS n_clean, COUNT(*) FILTER (outlier) AS n_outliers,
       AVG(temperature) FILTER (NOT outlier) AS avg_temperature FROM j GROUP BY sensor_id, day, med
