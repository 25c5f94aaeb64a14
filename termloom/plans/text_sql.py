"""DuckDB SQL equivalents of the queries in `termloom.plans.text`."""

from termloom.plans.shared_sql import LEMMAS, REVIEWS, TERMS, TOKENS

DOCUMENTS = "SELECT paper_no, coalesce(full_text, '') AS text FROM papers"

PAPER_TOKENS = f"""
WITH {TOKENS}
SELECT paper_no, coalesce(list(token ORDER BY pos) FILTER (token IS NOT NULL), []) AS tokens
FROM papers LEFT JOIN paper_tokens USING (paper_no) GROUP BY paper_no"""

PAPER_LEMMAS = f"""
WITH {LEMMAS}
SELECT paper_no, coalesce(list(lemma ORDER BY pos) FILTER (token IS NOT NULL), []) AS tokens,
       count(*) FILTER (lemma <> token) AS n_changed
FROM papers LEFT JOIN paper_lemmas USING (paper_no) GROUP BY paper_no"""

LETTER_ONLY_LEMMAS = rf"""
WITH {LEMMAS},
spelled AS (SELECT *, regexp_replace(lemma, '\PL', '', 'g') AS letters FROM paper_lemmas)
SELECT paper_no, coalesce(list(letters ORDER BY pos) FILTER (letters <> ''), []) AS tokens
FROM papers LEFT JOIN spelled USING (paper_no) GROUP BY paper_no"""

NORMALIZED_REVIEWS = rf"""
WITH {REVIEWS}
SELECT review_id,
       [regexp_replace(token, '\PL', '', 'g') FOR token IN tokens IF regexp_matches(token, '\pL')]
           AS tokens
FROM unique_reviews"""

REVIEWS_WITHOUT_STOP_WORDS = f"""
WITH {REVIEWS},
marked AS (
    SELECT *, lower(token) IN (SELECT lower(word) FROM stop_words) AS stopped
    FROM (SELECT review_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos
          FROM unique_reviews))
SELECT review_id, coalesce(list(token ORDER BY pos) FILTER (NOT stopped), []) AS tokens,
       count(*) FILTER (stopped) AS n_removed
FROM unique_reviews LEFT JOIN marked USING (review_id) GROUP BY review_id"""

DISTINCT_REVIEW_TOKENS = f"""
WITH {REVIEWS}
SELECT review_id,
       list_filter(tokens, lambda token, pos: list_position(tokens, token) = pos) AS tokens
FROM unique_reviews"""

PAPER_TERMS = f"""
WITH {TERMS}
SELECT paper_no, coalesce(list(term ORDER BY pos) FILTER (term IS NOT NULL), []) AS terms
FROM papers LEFT JOIN paper_terms USING (paper_no) GROUP BY paper_no"""

CORPUS_SIZE_PER_YEAR = f"""
WITH {TERMS}
SELECT corpus.year, count(DISTINCT paper_no) AS n_papers,
       count(*) FILTER (term IS NULL) AS n_empty, count(term) AS n_terms,
       count(DISTINCT term) AS n_distinct_terms
FROM corpus LEFT JOIN paper_terms USING (paper_no) GROUP BY corpus.year"""

STOP_WORD_CANDIDATES = f"""
WITH {TERMS}
SELECT row_number() OVER (ORDER BY n_papers DESC, n DESC, word)::INT AS rank, *,
       n_papers / (SELECT count(*) FROM corpus) AS paper_share
FROM (SELECT lower(term) AS word, count(DISTINCT paper_no) AS n_papers, count(*) AS n
      FROM paper_terms GROUP BY ALL)
QUALIFY rank <= 200"""
