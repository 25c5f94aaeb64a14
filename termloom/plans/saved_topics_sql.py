"""DuckDB SQL equivalents of the queries in `termloom.plans.saved_topics` that need no inference."""

from termloom.plans.shared_sql import TERMS

_TOPIC_TERMS_CTE = """
topic_terms AS (
    SELECT generate_subscripts(weights, 1)::INT AS topic, term_index, term,
           unnest(weights) AS weight
    FROM topic_model)"""

_RANK = "row_number() OVER (PARTITION BY topic ORDER BY weight DESC, term_index)::INT AS rank"

TOP_WORDS = f"""
WITH {_TOPIC_TERMS_CTE}
SELECT topic, {_RANK}, term_index, term, weight FROM topic_terms
WHERE length(term) <> 1 AND term NOT IN ('et', 'al', 'cid', 'arXiv') QUALIFY rank <= 20"""

TOPIC_TABLE = f"""
WITH {_TOPIC_TERMS_CTE}, ranked AS (SELECT *, {_RANK} FROM topic_terms QUALIFY rank <= 50)
SELECT topic - 1 AS row_index, topic - 1 AS topic,
       list(term_index ORDER BY rank)::VARCHAR AS term_indices,
       list(weight ORDER BY rank) AS term_weights
FROM ranked GROUP BY ranked.topic"""

TOPIC_TERM_USAGE = f"""
WITH {TERMS}, {_TOPIC_TERMS_CTE}, ranked AS (SELECT *, {_RANK} FROM topic_terms QUALIFY rank <= 50)
SELECT topic - 1 AS topic, rank, term_index, term, weight, count(paper_no) AS n
FROM ranked LEFT JOIN paper_terms USING (term) GROUP BY ALL"""

COHERENCE = f"""
WITH {TERMS}, {_TOPIC_TERMS_CTE},
holders AS (SELECT term, list(DISTINCT paper_no) AS held_by FROM paper_terms GROUP BY term),
leaders AS (SELECT *, {_RANK} FROM topic_terms JOIN holders USING (term) QUALIFY rank <= 10),
listed AS (SELECT topic, list(term ORDER BY rank) AS top_terms FROM leaders GROUP BY topic),
scored AS (
    SELECT topic,
           sum(ln((len(list_intersect(a.held_by, b.held_by)) + 1) / len(a.held_by))) AS coherence
    FROM leaders a JOIN leaders b USING (topic) WHERE a.rank < b.rank GROUP BY topic)
SELECT topic, coalesce(top_terms, []) AS top_terms, coalesce(coherence, 0) AS coherence
FROM (SELECT DISTINCT topic FROM topic_terms)
LEFT JOIN listed USING (topic) LEFT JOIN scored USING (topic)"""
