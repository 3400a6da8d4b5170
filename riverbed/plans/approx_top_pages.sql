WITH c AS (SELECT (click_ms // 86400000) * 86400000 AS day_start_ms, page, COUNT(DISTINCT arrival_seq) AS clicks_est
           FROM page_clicks WHERE page IS NOT NULL GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY day_start_ms ORDER BY clicks_est DESC, page ASC) AS top_rank FROM c)
SELECT day_start_ms, CAST(top_rank AS INTEGER) AS top_rank, page, clicks_est FROM r WHERE top_rank <= 20
