"""DuckDB SQL equivalents of the queries in `termloom.plans.files`."""

from termloom.sources.fields import MISSING_MARKERS

# Matches a CSV field and its trailing comma or line terminator.
_CSV_FIELD_PATTERN = r"""(?:"(?:[^"]|"")*"|[^",\n][^,\n]*|)(?:,|\r?\n)"""

# Defines `records`: file_id, kind, delivered_at, record_no and `fields` (quotes preserved).
_RECORD_CTES = rf"""
sound AS (
    SELECT file_id, regexp_extract_all(text, '{_CSV_FIELD_PATTERN}') AS cells
    FROM (SELECT file_id, csv_text || chr(13) || chr(10) AS text FROM csv_files)
    WHERE regexp_full_match(text, '(?:{_CSV_FIELD_PATTERN})*')),
cells AS (
    SELECT file_id, pos, regexp_replace(cell, '(?:,|\r?\n)$', '') AS field,
           count(*) FILTER (suffix(cell, chr(10))) OVER (
               PARTITION BY file_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS record_no
    FROM (SELECT file_id, unnest(cells) AS cell, generate_subscripts(cells, 1) AS pos FROM sound)),
records AS (
    SELECT file_id, kind, delivered_at, record_no, fields,
           first(len(fields)) OVER (PARTITION BY file_id ORDER BY record_no) AS width
    FROM (SELECT file_id, record_no, list(field ORDER BY pos) AS fields FROM cells GROUP BY ALL)
    JOIN csv_files USING (file_id) WHERE fields <> ['']
    QUALIFY record_no > min(record_no) OVER (PARTITION BY file_id))"""

_UNQUOTED_FIELD = """replace(field[2:-2], '""', '"')"""
_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in ("", *MISSING_MARKERS))


def _cast_integer(field: str, sql_type: str) -> str:
    return f"try_cast(regexp_extract({field}, '^[+-]?[0-9]+$') AS {sql_type})"


_PAPER_FIELDS = f"""{_cast_integer("f[1]", "BIGINT")} AS source_id, {_cast_integer("f[2]", "INT")} AS year,
           f[3] AS title, f[4] AS abstract, f[5] AS full_text"""

TYPED_RECORDS = rf"""{_RECORD_CTES},
typed AS (
    SELECT file_id, delivered_at, record_no, {_PAPER_FIELDS}
    FROM (SELECT *, [nullif(if(prefix(field, '"'), {_UNQUOTED_FIELD},
                               regexp_replace(field, '[ \t\v\f\r]+$', '')), '')
                     FOR field IN fields] AS f
          FROM records WHERE kind = 'papers'))"""

_INFERRED_RECORD_CTES = f"""{_RECORD_CTES},
unmarked AS (
    SELECT *, [if(text IN ({_MISSING_MARKERS_SQL}), NULL, text)
               FOR text IN [if(prefix(field, '"'), {_UNQUOTED_FIELD}, field) FOR field IN fields]] AS f
    FROM records),
raw_papers AS (SELECT {_PAPER_FIELDS} FROM unmarked WHERE kind = 'papers'),
raw_authors AS (
    SELECT file_id, {_cast_integer("f[1]", "BIGINT")} AS source_id,
           f[2] AS first_name, f[3] AS last_name, f[4] AS institution
    FROM unmarked WHERE kind = 'authors')"""

PAPER_RECORDS = (
    f"WITH {TYPED_RECORDS} SELECT * EXCLUDE (delivered_at, record_no) FROM typed"
)

AUTHOR_RECORDS = f"WITH {_INFERRED_RECORD_CTES} SELECT * FROM raw_authors"

FILE_AUDIT = f"""
WITH {_RECORD_CTES},
counted AS (
    SELECT file_id, count(fields) AS n_records,
           count(*) FILTER (len(fields) < width) AS n_short,
           count(*) FILTER (len(fields) > width) AS n_long,
           count(*) FILTER (NOT regexp_full_match(fields[1], '[+-]?[0-9]+|"[+-]?[0-9]+"'))
               AS n_without_id
    FROM sound LEFT JOIN records USING (file_id) GROUP BY file_id)
SELECT file_id, kind,
       CASE WHEN n_records IS NULL THEN 'broken' WHEN n_records = 0 THEN 'empty' ELSE 'ok'
       END AS status,
       n_records, n_short, n_long, n_without_id
FROM csv_files LEFT JOIN counted USING (file_id)"""

WRITTEN_PAPERS = """
SELECT year, nullif(title, '') AS title, nullif(abstract, '') AS abstract FROM papers"""

CATALOG = f"""
WITH {TYPED_RECORDS},
versions AS (SELECT * FROM typed UNION ALL BY NAME SELECT * FROM papers)
SELECT source_id, year, title, abstract, full_text, file_id,
       CASE WHEN file_id IS NULL THEN 'kept'
            WHEN count(paper_no) OVER (PARTITION BY source_id) = 0 THEN 'inserted'
            ELSE 'updated'
       END AS outcome
FROM versions WHERE source_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY source_id
    ORDER BY delivered_at DESC NULLS LAST, file_id DESC, record_no DESC, paper_no DESC)"""

_PAPER_COLUMNS = ("source_id", "year", "title", "abstract", "full_text")
_AUTHOR_COLUMNS = ("source_id", "first_name", "last_name", "institution")
_NULL_SECTIONS = " UNION ALL ".join(
    f"SELECT '{section}', '{kind}.{column}', '', count(*) - count({column}) FROM {stage}_{kind}"
    for section, stage, kind, columns in (
        ("nulls_before", "raw", "papers", _PAPER_COLUMNS),
        ("nulls_before", "raw", "authors", _AUTHOR_COLUMNS),
        ("nulls_after", "clean", "papers", _PAPER_COLUMNS),
        ("nulls_after", "clean", "authors", (*_AUTHOR_COLUMNS, "full_name")),
    )
    for column in columns
)

CORPUS_PROFILE = f"""
WITH {_INFERRED_RECORD_CTES},
clean_papers AS (
    SELECT * REPLACE (coalesce(abstract, 'empty abstract') AS abstract) FROM raw_papers
    WHERE full_text IS NOT NULL),
clean_authors AS (
    SELECT *, first_name || ' ' || last_name AS full_name
    FROM (SELECT * REPLACE (coalesce(first_name, 'unknown_first') AS first_name,
                            coalesce(last_name, 'unknown_last') AS last_name)
          FROM raw_authors WHERE source_id IS NOT NULL AND institution IS NOT NULL))
(SELECT 'top_institutions' AS section, institution AS name, '' AS detail, count(*) AS n
 FROM clean_authors GROUP BY institution ORDER BY n DESC, name LIMIT 20)
UNION ALL
(SELECT 'top_authors', full_name, institution, count(*) AS n
 FROM clean_authors GROUP BY ALL ORDER BY n DESC, full_name, institution LIMIT 10)
UNION ALL
SELECT 'papers_per_year', year::VARCHAR, '', count(source_id)
FROM clean_papers WHERE year IS NOT NULL GROUP BY year
UNION ALL {_NULL_SECTIONS}"""
