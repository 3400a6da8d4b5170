WITH e AS (SELECT DISTINCT * FROM login_events),
n AS (SELECT *, MIN(CASE WHEN action = 'PASSWORD_RESET' THEN struct_pack(ms := login_ms, seq := arrival_seq) END)
                OVER (PARTITION BY user_id ORDER BY login_ms, arrival_seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS r
      FROM e)
SELECT user_id, arrival_seq AS login_seq, login_ms, r.seq AS reset_seq, r.ms AS reset_ms
FROM n WHERE action = 'LOGIN' AND r IS NOT NULL
