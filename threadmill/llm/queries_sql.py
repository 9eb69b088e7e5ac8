"""Corpus reports that can be expressed in DuckDB SQL, querying views named after the tables."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS n,
           unnest([array_to_string(words[i:i + 9], ' ')
                   FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM items WHERE len(words) > 0),
places AS (
    SELECT row_no, start,
           list(word) OVER (PARTITION BY row_no ORDER BY start
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS start FROM docs)),
passages AS (
    SELECT row_no, n, start, array_to_string(ahead[1:n], ' ') AS phrase
    FROM places JOIN (SELECT DISTINCT n FROM windows) ON n <= len(ahead)),
hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT row_no, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS place
          FROM passages JOIN windows USING (n, phrase))
    GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
"""

# Every five hex digits (20 bits) encode to four Base32 characters.
_BASE32 = """array_to_string([
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + (('0x' || substring(sha, 5 * (i // 4) + 1, 5))::BIGINT >> (15 - 5 * (i % 4))) % 32]
    FOR i IN range(32)], '')"""

ARCHIVED_PAGES = f"""
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS sha,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)
SELECT page_id, payload_bytes, {_BASE32} AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
"""
