WITH t AS (SELECT file_name, line_no,
                  list_filter(string_split_regex(regexp_replace(lower(line), '[^a-z ]', '', 'g'), ' +'), lambda x: length(x) > 2) AS w
           FROM text_lines)
SELECT file_name, line_no, CAST(i AS INTEGER) AS word_pos, upper(w[i][1]) || w[i][2:] AS word
FROM t, LATERAL (SELECT unnest(generate_series(1, len(w))) AS i) WHERE len(w) > 0
