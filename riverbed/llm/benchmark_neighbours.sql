-- The 50 documents closest to each benchmark item, scored directly.
WITH doc_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), item_terms AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                       '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), sizes AS (
    SELECT doc_id, COUNT(*) AS n FROM doc_terms GROUP BY doc_id
), corpus AS (
    SELECT COUNT(*) AS docs, CAST(SUM(n) AS BIGINT) AS length FROM sizes
), damping AS (
    SELECT doc_id, 50 + (50 * n * docs) // length AS m FROM sizes, corpus
), counts AS (
    SELECT doc_id, term, COUNT(*) AS tf FROM doc_terms WHERE term IN (SELECT term FROM item_terms) GROUP BY doc_id, term
), weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * ANY_VALUE(docs) + 2) / (2 * COUNT(*) + 1))) AS BIGINT) AS w
    FROM counts, corpus GROUP BY term
), scores AS (
    SELECT item_id, doc_id, CAST(SUM(w * ((1000000000 * tf) // (1000 * tf + 20 * m))) AS BIGINT) AS score
    FROM item_terms JOIN counts USING (term) JOIN weights USING (term) JOIN damping USING (doc_id)
    GROUP BY item_id, doc_id
), ranked AS (
    SELECT item_id, CAST(ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
    FROM scores WHERE score > 0
)
SELECT item_id, rank, doc_id, score FROM ranked WHERE rank <= 50
