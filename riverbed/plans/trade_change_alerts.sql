WITH p AS (SELECT *, LAG(price) OVER (PARTITION BY symbol ORDER BY arrival_seq) AS prev_price
           FROM (SELECT DISTINCT * FROM trade_ticks)),
q AS (SELECT *, CASE WHEN prev_price IS NULL OR prev_price = 0 THEN NULL ELSE (price - prev_price) / prev_price * 100 END AS pct_change FROM p)
SELECT symbol, arrival_seq, price, prev_price, pct_change, prev_price IS NULL AS is_first,
       COALESCE(ABS(pct_change) > 1.0, false) AS is_alert FROM q
