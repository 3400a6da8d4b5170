WITH e AS (SELECT DISTINCT * FROM login_events),
p AS (SELECT *, LAG(action) OVER w AS prev_action, LAG(login_ms) OVER w AS prev_ms
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY login_ms, arrival_seq)),
r AS (SELECT *, SUM(CASE WHEN action = 'LOGIN' AND NOT COALESCE(prev_action = 'LOGIN' AND login_ms - prev_ms < 300000, FALSE) THEN 1 ELSE 0 END)
             OVER (PARTITION BY user_id ORDER BY login_ms, arrival_seq ROWS UNBOUNDED PRECEDING) AS run FROM p),
b AS (SELECT user_id, run, arg_min(arrival_seq, (login_ms, arrival_seq)) AS first_seq, MIN(login_ms) AS first_ms, MAX(login_ms) AS last_ms, COUNT(*) AS logins
      FROM r WHERE action = 'LOGIN' GROUP BY user_id, run HAVING COUNT(*) > 1),
c AS (SELECT DISTINCT * FROM page_clicks)
SELECT b.user_id, first_seq, first_ms, last_ms, logins, COUNT(click_ms) AS clicks, COUNT(DISTINCT page) AS pages
FROM b LEFT JOIN c ON c.user_id = b.user_id AND click_ms >= first_ms AND click_ms < last_ms + 300000
GROUP BY b.user_id, first_seq, first_ms, last_ms, logins
