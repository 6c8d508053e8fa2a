WITH texts AS (
    SELECT false AS is_query, doc_id AS id, text FROM documents UNION ALL SELECT DISTINCT true, item_id, text FROM benchmark),
terms AS (
    SELECT is_query, id, term, count(*) AS tf
    FROM (SELECT is_query, id,
                 unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
          FROM texts)
    GROUP BY ALL),
postings AS (
    SELECT id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY id) AS n, count(*) OVER (PARTITION BY term) AS df,
           count(DISTINCT id) OVER () AS n_documents, sum(tf) OVER () AS n_terms
    FROM terms WHERE NOT is_query),
scores AS (
    SELECT query.id AS item_id, doc_id,
           sum(query.tf * floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * postings.tf // (1000 * postings.tf + 8 * (25 + 75 * n * n_documents // n_terms)))) AS score
    FROM terms AS query JOIN postings USING (term) WHERE is_query GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id,
       score::BIGINT AS score
FROM scores WHERE score > 0 QUALIFY rank <= 10
