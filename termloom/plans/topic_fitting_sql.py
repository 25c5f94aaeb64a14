"""DuckDB SQL equivalents of the post-fit queries in `termloom.plans.topic_fitting`."""

from termloom.plans.shared_sql import WEIGHTS

# Computes pairwise paper similarity. Requires an extra `paper_topics` (paper_no, topic) table.
TOPIC_SEPARATION = f"""
WITH {WEIGHTS},
units AS MATERIALIZED (
    SELECT paper_no, topic, term, tfidf / sqrt(sum(tfidf * tfidf) OVER (PARTITION BY paper_no)) AS x
    FROM weighted JOIN paper_topics USING (paper_no) WHERE tfidf > 0),
members AS (SELECT DISTINCT paper_no, topic FROM units),
products AS (
    SELECT a.paper_no AS one, b.paper_no AS other, sum(a.x * b.x) AS cosine
    FROM units a JOIN units b USING (term) GROUP BY ALL)
SELECT a.topic, count(DISTINCT a.paper_no) AS n_papers,
       avg(coalesce(cosine, 0)) FILTER (b.topic = a.topic) AS cosine_within,
       avg(coalesce(cosine, 0)) FILTER (b.topic <> a.topic) AS cosine_across
FROM members a LEFT JOIN members b ON a.paper_no <> b.paper_no
LEFT JOIN products ON one = a.paper_no AND other = b.paper_no
GROUP BY a.topic"""
