WITH e AS (SELECT DISTINCT * FROM login_events),
n AS (SELECT *, LEAD(action) OVER w AS next_action, LEAD(login_ms) OVER w AS next_ms, LEAD(arrival_seq) OVER w AS next_seq
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY login_ms, arrival_seq))
SELECT user_id, arrival_seq AS login_seq, login_ms, next_ms AS logout_ms, next_ms - login_ms AS duration_ms
FROM n WHERE action = 'LOGIN' AND next_action = 'LOGOUT'
