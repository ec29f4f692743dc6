"""Reference DuckDB queries that tests run on the same tables to get the expected output of some corpus reports."""

CONTAMINATION_SQL = r"""
WITH texts AS (SELECT true AS is_item, item_id AS id, text FROM benchmark
               UNION ALL SELECT false, doc_id, text FROM documents),
split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM split WHERE is_item AND len(words) > 0),
passages AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS first,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM (SELECT id, words, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM split WHERE NOT is_item)),
hits AS (
    SELECT id, item_id, unnest(range(first, first + size)) AS word FROM passages JOIN windows USING (passage, size)),
found AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id) WHERE NOT is_item
"""

WARC_RECORDS_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN strlen(payload) >= 1000 AND page_id < original THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN record_type = 'revisit' THEN original END AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS original FROM pages)
"""

BEST_MATCHES_SQL = r"""
WITH texts AS (SELECT true AS is_item, item_id AS id, text FROM benchmark
               UNION ALL SELECT false, doc_id, text FROM documents),
terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM texts),
postings AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL),
lengths AS (
    SELECT doc_id, 10 + 90 * sum(tf) * count(*) OVER () // sum(sum(tf)) OVER () AS damping
    FROM postings GROUP BY doc_id),
weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings GROUP BY term),
scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 8 * damping)))::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE is_item)
    JOIN weights USING (term) JOIN postings USING (term) JOIN lengths USING (doc_id)
    GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
