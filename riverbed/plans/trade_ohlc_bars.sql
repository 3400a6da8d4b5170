SELECT symbol, (trade_ms // 60000) * 60000 AS bar_start_ms,
       arg_min(price, struct_pack(a := trade_ms, b := arrival_seq)) AS open_price, MAX(price) AS high_price,
       MIN(price) AS low_price, arg_max(price, struct_pack(a := trade_ms, b := arrival_seq)) AS close_price,
       CAST(SUM(volume) AS BIGINT) AS volume, COUNT(*) AS trades
FROM (SELECT DISTINCT * FROM trade_ticks WHERE price <> 0.0) GROUP BY ALL
