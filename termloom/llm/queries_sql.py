"""Brute-force DuckDB reference implementations of the queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_TERMS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')"
_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+')"

BENCHMARK_HITS = f"""
WITH items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
phrases AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i : i + 9], ' ')
                   FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM items WHERE len(words) > 0
),
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
),
tokens AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
),
ahead AS (
    SELECT row_no, place, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS words
    FROM tokens
),
windows AS (
    SELECT row_no, place, width, array_to_string(words[1 : width], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT width FROM phrases)
),
hits AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM (
        SELECT row_no, item_id, unnest(range(place, place + width)) AS hit
        FROM windows JOIN phrases USING (width, phrase)
    )
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
"""

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS} AS words FROM documents
),
tokens AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
),
shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM tokens QUALIFY place <= greatest(n_words - 5, 0)
),
sizes AS (SELECT row_no, count(*) AS n FROM shingles GROUP BY row_no),
shared AS (
    SELECT a.row_no AS a, b.row_no AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.row_no = a JOIN sizes y ON y.row_no = b
    WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)
),
reached (row_no, id) AS (
    SELECT row_no, doc_id FROM texts UNION SELECT b, id FROM reached JOIN links ON a = row_no
),
firsts AS (SELECT row_no, min(id) AS component_id FROM reached GROUP BY row_no)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts JOIN firsts USING (row_no) LEFT JOIN sizes USING (row_no)
"""

SOURCE_DIVERGENCE = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source, {_TERMS} AS terms
    FROM documents
),
uses AS MATERIALIZED (SELECT row_no, lang, source, unnest(terms) AS term FROM texts),
kept AS (SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT row_no) >= 10),
sources AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
    SELECT lang, source, term, count(row_no)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
),
shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER per_source AS p,
           1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 2)
               // (sum(n) OVER (PARTITION BY lang) + 2 * count(*) OVER per_source) AS q
    FROM counts WINDOW per_source AS (PARTITION BY lang, source)
),
sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS total
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
),
entries AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(total, 0) AS total
    FROM sources JOIN sources others(lang, item) USING (lang)
    LEFT JOIN sums USING (lang, source, item) WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, total::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY total DESC, item)::INT AS rank
FROM entries QUALIFY part = 'pair' OR rank <= 10
"""

REPEATED_SUBSTRINGS = """
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, encode(coalesce(text, '')) AS data FROM documents
),
windows AS (
    SELECT row_no, coalesce(doc_id, 9223372036854775807) AS id, start,
           data[start + 1 : start + 50] AS content
    FROM (SELECT *, unnest(range(octet_length(data) - 49)) AS start FROM texts)
),
repeats AS (
    SELECT row_no, start FROM windows
    JOIN (SELECT content, min(id) AS first_id FROM windows GROUP BY ALL HAVING max(id) > first_id)
    USING (content) WHERE id > first_id
),
gaps AS (
    SELECT row_no, start, lag(start + 50) OVER (PARTITION BY row_no ORDER BY start) AS reached
    FROM (FROM repeats UNION ALL SELECT row_no, octet_length(data) FROM texts)
),
parts AS (
    SELECT row_no, doc_id, start, octet_length(data) AS n_bytes,
           start < n_bytes AND start > coalesce(reached, -1) AS opens,
           data[coalesce(reached, 0) + 1 : start] AS kept
    FROM gaps JOIN texts USING (row_no) WHERE start > coalesce(reached, -1)
)
SELECT doc_id, n_bytes, (n_bytes - sum(octet_length(kept)))::BIGINT AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(string_agg(hex(kept), '' ORDER BY start))) AS kept_sha256
FROM parts GROUP BY row_no, doc_id, n_bytes
"""
