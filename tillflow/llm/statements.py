"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

REPEATED_PASSAGES_SQL = """
WITH texts AS (
    SELECT doc_id, hex(coalesce(text, '')) AS digits, strlen(coalesce(text, '')) AS n_bytes FROM documents
), pieces AS MATERIALIZED (
    SELECT doc_id, base, digits[2 * base + 1 : 2 * (base + 128 + 99)] AS digits
    FROM (SELECT *, unnest(range(0, n_bytes, 128)) AS base FROM texts)
), strings AS (
    SELECT doc_id, base + step AS start, md5_number(digits[2 * step + 1 : 2 * step + 200]) AS digest
    FROM (SELECT *, unnest(range(strlen(digits) // 2 - 99)) AS step FROM pieces)
), later AS (
    SELECT doc_id, start FROM strings QUALIFY row_number() OVER (PARTITION BY digest ORDER BY doc_id, start) > 1
), gaps AS (
    SELECT doc_id, coalesce(lag(start) OVER (PARTITION BY doc_id ORDER BY start) + 100, 0) AS gap_start,
           start AS gap_end
    FROM (SELECT * FROM later UNION ALL SELECT doc_id, n_bytes FROM texts)
)
SELECT doc_id, n_bytes, (n_bytes - sum(gap_end - gap_start))::BIGINT AS n_removed,
       count(*) FILTER (gap_end < n_bytes AND (gap_start = 0 OR gap_end > gap_start)) AS n_spans,
       sha256(unhex(string_agg(digits[2 * gap_start + 1 : 2 * gap_end], '' ORDER BY gap_start))) AS kept_sha256
FROM texts JOIN gaps USING (doc_id)
WHERE gap_end >= gap_start
GROUP BY doc_id, n_bytes
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           CASE WHEN strlen(html) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM payloads
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sized AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT r.doc_id, l.other FROM reachable r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, (SELECT count(*) FROM sized s WHERE s.doc_id = reachable.doc_id) AS n_shingles,
       min(other) AS component_id, min(other) = doc_id AS kept
FROM reachable
GROUP BY doc_id
"""
