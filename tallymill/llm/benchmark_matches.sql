-- Scores every document that shares a term with an item.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), uses AS (
    SELECT is_item, id,
           unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf,
           sum(count(*)) OVER (PARTITION BY id) AS length,
           count(*) OVER (PARTITION BY term) AS df
    FROM uses WHERE NOT is_item GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS all_terms FROM postings
), scores AS (
    SELECT id AS item_id, doc_id,
           sum(floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * length * documents // all_terms)))
           )::BIGINT AS score
    FROM (SELECT DISTINCT id, term FROM uses WHERE is_item) JOIN postings USING (term), corpus
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 50
