"""Common table expressions (CTEs) shared by the DuckDB SQL queries."""

from __future__ import annotations

# Defines `paper_tokens`: paper_no, year, pos, token.
TOKENS = r"""
pieces AS (
    SELECT paper_no, year, unnest(parts) AS piece, generate_subscripts(parts, 1) AS pos
    FROM (SELECT paper_no, year, string_split_regex(full_text, '[ \t\n\v\f\r]+') AS parts
          FROM papers)),
paper_tokens AS (
    SELECT paper_no, year, pos, token
    FROM (SELECT *, regexp_replace(piece, '^[^\pL\pN]+|[^\pL\pN]+$', '', 'g') AS token FROM pieces)
    WHERE length(token) >= 2)"""

# Adds `paper_lemmas`: the `paper_tokens` columns plus lemma.
LEMMAS = rf"""{TOKENS},
paper_lemmas AS (
    SELECT t.*, coalesce(l.lemma, t.token) AS lemma
    FROM paper_tokens t LEFT JOIN lemmas l ON l.form = t.token)"""

# Adds `paper_terms` (paper_no, year, pos, term) and `corpus` (papers with a non-null body).
TERMS = rf"""{LEMMAS},
corpus AS (SELECT * FROM papers WHERE full_text IS NOT NULL),
paper_terms AS MATERIALIZED (
    SELECT paper_no, year, pos, term
    FROM (SELECT *, regexp_replace(lemma, '\PL', '', 'g') AS term FROM paper_lemmas)
    WHERE term <> '' AND lower(term) NOT IN (SELECT lower(word) FROM stop_words))"""

# Adds `term_totals` and `vocabulary` (term, n, df, idf), and `weighted` (paper_no, term, tf, tfidf).
WEIGHTS = f"""{TERMS},
term_totals AS (
    SELECT term, count(*) AS n, count(DISTINCT paper_no) AS df, min(year) AS first_year,
           ln(((SELECT count(*) FROM corpus) + 1) / (count(DISTINCT paper_no) + 1)) AS idf
    FROM paper_terms GROUP BY term),
vocabulary AS (
    SELECT (row_number() OVER (ORDER BY n DESC, term) - 1)::INT AS term_index, *
    FROM term_totals QUALIFY term_index < 50000),
weighted AS (
    SELECT paper_no, term, term_index, count(*) AS tf, count(*) * idf AS tfidf
    FROM paper_terms JOIN vocabulary USING (term) GROUP BY paper_no, term, term_index, idf)"""

# Deduplicated reviews with null tokens removed.
REVIEWS = """
unique_reviews AS (
    SELECT DISTINCT review_id, film_id, posted_at, arrived_at, label,
           list_filter(coalesce(tokens, []), lambda token: token IS NOT NULL) AS tokens
    FROM reviews)"""


def utc_day(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"
