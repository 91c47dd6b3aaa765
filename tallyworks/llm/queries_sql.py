"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

_LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{_LOWERCASE_LETTERS.upper()}', '{_LOWERCASE_LETTERS}')"
_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_TERMS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) AS shingle
    FROM (SELECT doc_id, {_WORDS} AS w FROM documents) WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), links AS (
    SELECT a, b FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 90 * (x.n + y.n - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
), degrees AS (
    SELECT doc_id, count(*) FILTER (a <> b) AS n_links
    FROM documents LEFT JOIN links ON doc_id = a GROUP BY 1
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, count(*) AS group_size, n_links
FROM reached JOIN sizes USING (doc_id) JOIN degrees USING (doc_id) GROUP BY ALL
"""

WARC_ROUND_TRIP = """
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(original IS NULL, 'response', 'revisit') AS record_type, original AS refers_to
FROM (
    SELECT *, CASE WHEN strlen(payload) >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (
    SELECT doc_id, {_TERMS} AS w FROM documents
), phrases AS (
    SELECT item_id, k, unnest([w[i:i + k - 1] FOR i IN range(1, len(w) - k + 2)]) AS phrase
    FROM (SELECT item_id, {_TERMS} AS w, least(len(w), 13) AS k FROM benchmark) WHERE k > 0
), passages AS (
    SELECT doc_id, unnest(range(1, len(w) - k + 2)) AS start,
           unnest([w[i:i + k - 1] FOR i IN range(1, len(w) - k + 2)]) AS phrase
    FROM texts JOIN (SELECT DISTINCT k FROM phrases) ON k <= len(w)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + k)) AS word
    FROM passages JOIN phrases USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
