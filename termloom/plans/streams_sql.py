"""DuckDB batch queries that reproduce the exact final results of `termloom.plans.streams`."""

from termloom.plans.bayes_sql import MULTINOMIAL
from termloom.plans.files_sql import TYPED_RECORDS
from termloom.plans.shared_sql import WEIGHTS, utc_day

INGESTED_PAPERS = f"""
WITH {TYPED_RECORDS}
SELECT * EXCLUDE (record_no) REPLACE (coalesce(abstract, '-') AS abstract)
FROM typed WHERE full_text IS NOT NULL"""

TERM_STATISTICS = f"WITH {WEIGHTS} SELECT term, n, df, idf, first_year FROM term_totals"

REVIEW_PREDICTIONS = f"""
WITH {MULTINOMIAL}
SELECT review_id, film_id, arrived_at, predicted FROM predictions WHERE label IS NULL"""

DAILY_SENTIMENT = f"""
WITH {MULTINOMIAL}
SELECT {utc_day("posted_at")} AS posted_on, coalesce(label, predicted) AS sentiment,
       count(*) AS n_reviews
FROM predictions WHERE epoch_us(arrived_at) - epoch_us(posted_at) <= 48 * 3600000000
GROUP BY ALL"""
