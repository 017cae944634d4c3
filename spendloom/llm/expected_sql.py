"""DuckDB reference SQL for some of the `queries`, used by the tests to compute expected results."""

from string import ascii_lowercase, ascii_uppercase

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < original, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to
FROM payloads
"""

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

BENCHMARK_OVERLAP = rf"""
WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([words[i + 1 : i + 10] FOR i IN range(greatest(len(words) - 9, 1))]) AS part
    FROM texts
    WHERE item_id IS NOT NULL AND len(words) > 0
), document_windows AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS start,
           unnest([words[i + 1 : i + width] FOR i IN range(len(words) - width + 1)]) AS part
    FROM texts, (SELECT DISTINCT width FROM item_windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS position
    FROM document_windows JOIN item_windows USING (part)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT position) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, n_words
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
               array_to_string(words[i + 1 : i + 5], ' ')
               FOR i IN range(greatest(len(words) - 4, sign(len(words))))
           ]) AS shingles
    FROM texts
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = member
)
SELECT doc_id, len(shingles) AS n_shingles, min(member) AS component_id, count(*) AS component_size
FROM sets JOIN reached USING (doc_id)
GROUP BY ALL
"""
