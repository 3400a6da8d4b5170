WITH e AS (SELECT DISTINCT * FROM login_events),
n AS (SELECT *, LEAD(action) OVER w AS next_action, LEAD(login_ms) OVER w AS next_ms, LEAD(arrival_seq) OVER w AS next_seq
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY login_ms, arrival_seq))
SELECT user_id, arrival_seq AS first_seq, login_ms AS first_ms,
       CASE WHEN next_action = 'LOGIN' AND next_ms - login_ms < 10000 THEN 'match' ELSE 'timeout' END AS kind,
       CASE WHEN next_action = 'LOGIN' AND next_ms - login_ms < 10000 THEN next_seq END AS next_seq,
       CASE WHEN next_action = 'LOGIN' AND next_ms - login_ms < 10000 THEN next_ms END AS next_ms
FROM n WHERE action = 'LOGIN' AND (next_action = 'LOGIN' OR next_seq IS NULL)
