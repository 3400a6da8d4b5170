WITH c AS (SELECT DISTINCT * FROM page_clicks WHERE page IS NOT NULL),
n AS (SELECT user_id, page, click_ms - LAG(click_ms) OVER w AS since, LEAD(click_ms) OVER w - click_ms AS wait, LEAD(page) OVER w AS next_page
      FROM c WINDOW w AS (PARTITION BY user_id ORDER BY click_ms, arrival_seq)),
m AS (SELECT user_id, page, CASE WHEN wait <= 1800000 THEN next_page END AS next_page, CASE WHEN wait <= 1800000 THEN wait END AS ms FROM n
      UNION ALL SELECT user_id, NULL, page, NULL FROM n WHERE since IS NULL OR since > 1800000)
SELECT page, next_page, COUNT(*) AS moves, COUNT(DISTINCT user_id) AS users, quantile_cont(CAST(ms AS DOUBLE), 0.5) AS median_ms FROM m GROUP BY page, next_page
