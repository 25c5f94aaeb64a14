"""DuckDB reference queries for the exact results of `termloom.plans.features`."""

from termloom.plans.shared_sql import TERMS, WEIGHTS

VOCABULARY = f"WITH {WEIGHTS} SELECT term_index, term, n FROM vocabulary"

BIGRAM_VOCABULARY = f"""
WITH {TERMS},
pairs AS (
    SELECT paper_no, term || ' ' || lead(term) OVER (PARTITION BY paper_no ORDER BY pos) AS bigram
    FROM paper_terms)
SELECT (row_number() OVER (ORDER BY n DESC, bigram) - 1)::INT AS term_index, *
FROM (SELECT bigram, count(*) AS n, count(DISTINCT paper_no) AS df
      FROM pairs WHERE bigram IS NOT NULL GROUP BY bigram)
QUALIFY term_index < 50000"""

TERM_VECTORS = f"""
WITH {WEIGHTS}
SELECT paper_no, (SELECT count(*) FROM vocabulary)::INT AS vector_size,
       coalesce(list(term_index ORDER BY term_index) FILTER (tf > 0), []) AS indices,
       coalesce(list(tf ORDER BY term_index) FILTER (tf > 0), []) AS counts
FROM corpus LEFT JOIN weighted USING (paper_no) GROUP BY paper_no"""

IDF = f"WITH {WEIGHTS} SELECT term, df, idf FROM vocabulary"

TFIDF = f"WITH {WEIGHTS} SELECT paper_no, term, tf, tfidf FROM weighted"

KEYWORDS = f"""
WITH {WEIGHTS}
SELECT paper_no,
       row_number() OVER (PARTITION BY paper_no ORDER BY round(tfidf, 9) DESC, term)::INT AS rank,
       term, tfidf
FROM weighted WHERE length(term) > 1 QUALIFY rank <= 10"""

WORD_CLOUDS = f"""
WITH {TERMS}
SELECT year, row_number() OVER (PARTITION BY year ORDER BY n DESC, term)::INT AS rank, term, n,
       n / sum(n) OVER (PARTITION BY year) AS share
FROM (SELECT year, term, count(*) AS n FROM paper_terms
      WHERE year IS NOT NULL AND length(term) > 1 GROUP BY ALL)
QUALIFY rank <= 100"""

VOCABULARY_COVERAGE = f"""
WITH {TERMS},
counted AS (
    SELECT year, term, count(*) AS n, term IN (SELECT term FROM topic_model) AS known
    FROM paper_terms GROUP BY year, term)
SELECT year, coalesce(sum(n), 0)::BIGINT AS n_terms,
       coalesce(sum(n) FILTER (known), 0)::BIGINT AS n_known,
       coalesce(sum(n) FILTER (known), 0) / sum(n) AS coverage,
       first(term ORDER BY n DESC, term) FILTER (NOT known) AS top_unknown
FROM (SELECT DISTINCT year FROM corpus WHERE year IS NOT NULL) LEFT JOIN counted USING (year)
GROUP BY year"""
