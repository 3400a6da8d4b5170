WITH t AS (SELECT *, unnest(generate_series(((trade_ms - 300000) // 60000 + 1) * 60000, (trade_ms // 60000) * 60000, 60000)) AS window_start_ms
           FROM (SELECT DISTINCT * FROM trade_ticks WHERE price <> 0.0))
SELECT symbol, window_start_ms, window_start_ms + 300000 AS window_end_ms, CAST(SUM(volume) AS BIGINT) AS volume,
       CASE WHEN SUM(volume) <> 0 THEN SUM(price * volume) / SUM(volume) END AS vwap
FROM t GROUP BY symbol, window_start_ms
