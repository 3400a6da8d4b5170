WITH c AS (SELECT DISTINCT arrival_seq, user_id, page FROM page_clicks WHERE strpos(page, '?') > 0),
p AS (SELECT arrival_seq, user_id, unnest(string_split(substr(page, strpos(page, '?') + 1), '&')) AS part FROM c),
n AS (SELECT arrival_seq, user_id, split_part(part, '=', 1) AS name, CASE WHEN strpos(part, '=') > 0 THEN substr(part, strpos(part, '=') + 1) ELSE '' END AS value FROM p)
SELECT name, value, COUNT(DISTINCT arrival_seq) AS clicks, COUNT(DISTINCT user_id) AS users FROM n WHERE name <> '' GROUP BY name, value
