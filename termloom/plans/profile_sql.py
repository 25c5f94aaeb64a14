"""DuckDB SQL equivalents of the queries in `termloom.plans.profile`."""

FILLED_AUTHORS = """
SELECT source_id, coalesce(first_name, 'unknown_first') AS first_name,
       coalesce(last_name, 'unknown_last') AS last_name, institution
FROM authors"""

COMPLETE_AUTHORSHIPS = (
    f"{FILLED_AUTHORS} WHERE source_id IS NOT NULL AND institution IS NOT NULL"
)

AUTHORS_WITH_FULL_NAME = (
    "SELECT *, first_name || ' ' || last_name AS full_name FROM authors"
)

CLEAN_AUTHORS = f"""
SELECT *, first_name || ' ' || last_name AS full_name FROM ({COMPLETE_AUTHORSHIPS})"""

PAPERS_WITH_BODY = "SELECT * FROM papers WHERE full_text IS NOT NULL"

PAPER_LISTING = "SELECT source_id AS paper_id, year AS published_in, title FROM papers"

CLEAN_PAPERS = f"""
SELECT * REPLACE (coalesce(abstract, 'empty abstract') AS abstract) FROM ({PAPERS_WITH_BODY})"""

FIRST_PAPERS = f"""
SELECT * REPLACE (coalesce(abstract, '-') AS abstract) FROM ({PAPERS_WITH_BODY})
ORDER BY paper_no LIMIT 100"""

_PAPER_COLUMNS = ("source_id", "year", "title", "abstract", "full_text")
_AUTHOR_COLUMNS = ("source_id", "first_name", "last_name", "institution")

NULL_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{stage}' AS stage, '{column}' AS column_name,
           count(*) AS n_rows, count(*) - count({column}) AS n_null
    FROM {source}"""
    for table, stage, source, columns in (
        ("papers", "raw", "papers", _PAPER_COLUMNS),
        ("papers", "clean", f"({CLEAN_PAPERS})", _PAPER_COLUMNS),
        ("authors", "raw", "authors", _AUTHOR_COLUMNS),
        ("authors", "clean", f"({CLEAN_AUTHORS})", (*_AUTHOR_COLUMNS, "full_name")),
    )
    for column in columns
)

PAPERS_PER_YEAR = f"""
SELECT year, count(source_id) AS num_papers FROM ({PAPERS_WITH_BODY})
WHERE year IS NOT NULL GROUP BY year"""

AUTHORSHIPS_PER_INSTITUTION = """
SELECT institution, count(source_id) AS n FROM authors
WHERE institution IS NOT NULL GROUP BY institution"""

INSTITUTION_COUNTS = f"""
SELECT institution, count(*) AS num_papers, count(DISTINCT source_id) AS distinct_papers
FROM ({CLEAN_AUTHORS}) GROUP BY institution"""

TOP_INSTITUTIONS = f"""
SELECT row_number() OVER (ORDER BY num_papers DESC, institution)::INT AS rank, *
FROM ({INSTITUTION_COUNTS}) QUALIFY rank <= 20"""

TOP_AUTHORS = f"""
SELECT row_number() OVER (ORDER BY num_papers DESC, author, institution)::INT AS rank, *
FROM (SELECT full_name AS author, institution, count(*) AS num_papers
      FROM ({CLEAN_AUTHORS}) GROUP BY ALL)
QUALIFY rank <= 10"""

TOP_INSTITUTIONS_BY_DISTINCT_PAPERS = f"""
SELECT row_number() OVER (ORDER BY distinct_papers DESC, institution)::INT AS rank,
       institution, distinct_papers AS n
FROM ({INSTITUTION_COUNTS}) QUALIFY rank <= 20"""

TOP_AUTHORS_BY_DISTINCT_PAPERS = f"""
SELECT row_number() OVER (ORDER BY n DESC, full_name, institution)::INT AS rank, *
FROM (SELECT full_name, institution, count(DISTINCT source_id) AS n
      FROM ({CLEAN_AUTHORS}) GROUP BY ALL)
QUALIFY rank <= 10"""

TOP_INSTITUTIONS_PER_YEAR = f"""
WITH dated AS (
    SELECT year, source_id, count(DISTINCT source_id) OVER (PARTITION BY year) AS total
    FROM ({PAPERS_WITH_BODY}) WHERE year IS NOT NULL),
counted AS (
    SELECT year, institution, total, count(DISTINCT source_id) AS num_papers
    FROM dated JOIN authors USING (source_id) WHERE institution IS NOT NULL GROUP BY ALL)
SELECT year,
       row_number() OVER (PARTITION BY year ORDER BY num_papers DESC, institution)::INT AS rank,
       institution, num_papers, num_papers / total AS share
FROM counted QUALIFY rank <= 5"""

SOURCE_ID_PROBLEMS = """
WITH paper_side AS (
    SELECT source_id, count(*) AS n_rows,
           count(DISTINCT row(year, title, abstract, full_text)) AS n_versions
    FROM papers GROUP BY source_id),
author_side AS (SELECT source_id, count(*) AS n_rows FROM authors GROUP BY source_id)
SELECT source_id,
       CASE WHEN p.n_rows IS NULL THEN 'no_paper' WHEN p.n_versions > 1 THEN 'reused'
            WHEN p.n_rows > 1 THEN 'repeated' WHEN a.n_rows IS NULL THEN 'no_authors'
       END AS problem,
       coalesce(p.n_rows, 0) AS n_paper_rows, coalesce(p.n_versions, 0) AS n_versions,
       coalesce(a.n_rows, 0) AS n_author_rows
FROM paper_side p FULL JOIN author_side a USING (source_id)
WHERE source_id IS NOT NULL AND problem IS NOT NULL"""
