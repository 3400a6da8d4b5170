WITH c AS (SELECT DISTINCT user_id, click_ms, arrival_seq FROM page_clicks),
l AS (SELECT DISTINCT user_id, action, login_ms, arrival_seq FROM login_events),
m AS (SELECT c.arrival_seq, max(struct_pack(ms := l.login_ms, seq := l.arrival_seq)) AS best
      FROM c JOIN l ON c.user_id = l.user_id AND l.login_ms <= c.click_ms GROUP BY c.arrival_seq)
SELECT c.user_id, c.arrival_seq, c.click_ms, l.action AS last_action, l.login_ms AS last_action_ms
FROM c LEFT JOIN m ON c.arrival_seq = m.arrival_seq
LEFT JOIN l ON l.arrival_seq = m.best.seq
