WITH m AS (SELECT DISTINCT * FROM topic_records),
j AS (SELECT *, json_valid(msg_value) AS ok_json FROM m WHERE msg_value IS NOT NULL),
k AS (SELECT *, json_keys(msg_value) AS ks, json_type(msg_value, '$.amount') AS amt_type,
             TRY_CAST(json_extract_string(msg_value, '$.amount') AS DECIMAL(10,2)) AS amount,
             TRY_CAST(json_extract_string(msg_value, '$.amount') AS DECIMAL(38,18)) AS wide
      FROM j WHERE ok_json AND json_type(msg_value) = 'OBJECT')
SELECT topic, topic_partition, msg_offset, json_extract_string(msg_value, '$.order') AS order_id, amount, msg_ts
FROM k
WHERE json_type(msg_value, '$.order') = 'VARCHAR' AND amt_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND len(ks) = len(list_distinct(ks)) AND amount IS NOT NULL AND CAST(amount AS DECIMAL(38,18)) = wide
