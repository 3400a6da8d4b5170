SELECT page, (click_ms // 60000) * 60000 AS window_start_ms, COUNT(DISTINCT arrival_seq) AS clicks,
       COUNT(DISTINCT arrival_seq) / 60.0 AS rate_per_s
FROM page_clicks WHERE page IS NOT NULL GROUP BY ALL
