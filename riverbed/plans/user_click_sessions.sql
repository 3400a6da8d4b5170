WITH c AS (SELECT DISTINCT * FROM page_clicks),
g AS (SELECT *, LAG(click_ms) OVER (PARTITION BY user_id ORDER BY click_ms, arrival_seq) AS prev FROM c),
s AS (SELECT *, SUM(CASE WHEN prev IS NULL OR click_ms - prev > 1800000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY click_ms, arrival_seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, MIN(click_ms) AS session_start_ms, MAX(click_ms) + 1800000 AS session_end_ms,
       COUNT(*) AS clicks, COUNT(DISTINCT page) AS distinct_pages
FROM s GROUP BY user_id, sid
