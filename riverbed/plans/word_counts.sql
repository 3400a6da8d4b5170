WITH t AS (SELECT file_name, line_no, list_filter(string_split_regex(regexp_replace(lower(line), '[^a-z ]', '', 'g'), ' +'), lambda x: x <> '') AS toks FROM text_lines)
SELECT token, COUNT(*) AS occurrences FROM (SELECT unnest(toks) AS token FROM t) GROUP BY token
