WITH t AS (SELECT file_name, line_no, list_filter(string_split_regex(regexp_replace(lower(line), '[^a-z ]', '', 'g'), ' +'), lambda x: x <> '') AS toks FROM text_lines)
SELECT file_name, line_no, CAST(i AS INTEGER) AS token_pos, toks[i] AS token
FROM t, LATERAL (SELECT unnest(generate_series(1, len(toks))) AS i) WHERE len(toks) > 0
