WITH doc_terms AS (
    SELECT row_number() OVER () AS d, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), item_terms AS (
    SELECT row_number() OVER () AS i, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM (SELECT DISTINCT item_id, text FROM benchmark)
), totals AS (
    SELECT count(*) FILTER (WHERE len(terms) > 0) AS n_docs, sum(len(terms))::BIGINT AS n_terms FROM doc_terms
), tf AS (
    SELECT d, term, count(*) AS tf FROM (SELECT d, unnest(terms) AS term FROM doc_terms) GROUP BY d, term
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM tf, totals GROUP BY term, n_docs
), allowance AS (
    SELECT d, doc_id, 100 - 25 + (25 * len(terms) * n_docs) // n_terms AS m FROM doc_terms, totals WHERE len(terms) > 0
), scores AS (
    SELECT i, item_id, doc_id, d, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM (SELECT i, item_id, unnest(terms) AS term FROM item_terms)
    JOIN weights USING (term) JOIN tf USING (term) JOIN allowance USING (d)
    GROUP BY i, item_id, doc_id, d
), ranked AS (
    SELECT item_id, row_number() OVER (PARTITION BY i ORDER BY score DESC, doc_id NULLS LAST)::INTEGER AS rank, doc_id, score
    FROM scores WHERE score > 0
)
SELECT item_id, rank, doc_id, score FROM ranked WHERE rank <= 20
