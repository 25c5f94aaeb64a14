"""DuckDB reference queries for the exact results of `termloom.plans.bayes`.

Each query defines `training(model, label, tokens)` and `tested(model, id, tokens, ...)` CTEs
and trains each `model` from scratch.
"""

from termloom.plans.shared_sql import REVIEWS, TERMS, utc_day

_MODEL_CTES = """
seen AS (SELECT model, label, term, count(*) AS n
         FROM (SELECT model, label, unnest(tokens) AS term FROM training) GROUP BY ALL),
known AS (SELECT DISTINCT model, term FROM seen),
classes AS (
    SELECT *, ln(n_docs / sum(n_docs) OVER (PARTITION BY model)) AS log_prior,
           (SELECT count(*) FROM known WHERE known.model = sized.model) AS vocabulary_size
    FROM (SELECT model, label, count(*) AS n_docs, sum(len(tokens))::BIGINT AS n_tokens
          FROM training GROUP BY ALL) sized),
likelihoods AS (
    SELECT model, term, label, coalesce(n, 0) AS n,
           ln((coalesce(n, 0) + 1) / (n_tokens + vocabulary_size)) AS log_likelihood
    FROM known JOIN classes USING (model) LEFT JOIN seen USING (model, label, term))"""

_PREDICTION_CTES = f"""{_MODEL_CTES},
evidence AS (
    SELECT model, id, label, count(*) AS n_known, fsum(log_likelihood) AS total
    FROM (SELECT model, id, unnest(tokens) AS term FROM tested)
    JOIN likelihoods USING (model, term) GROUP BY ALL),
scores AS (
    SELECT model, id, label, coalesce(n_known, 0) AS n_known,
           log_prior + coalesce(total, 0) AS log_score
    FROM (SELECT model, id FROM tested) JOIN classes USING (model)
    LEFT JOIN evidence USING (model, id, label)),
winners AS (
    SELECT model, id, min(label) AS predicted, arg_min(log_score, label) AS log_score
    FROM (SELECT * FROM scores
          QUALIFY log_score >= max(log_score) OVER (PARTITION BY model, id) - 1e-9)
    GROUP BY ALL),
predictions AS (SELECT * FROM tested JOIN winners USING (model, id))"""

_LABELLED_CTES = (
    f"{REVIEWS}, labelled AS (SELECT * FROM unique_reviews WHERE label IS NOT NULL)"
)


def _build_review_model_ctes(training_tokens: str) -> str:
    return f"""{_LABELLED_CTES},
training AS (SELECT 0 AS model, label, {training_tokens} AS tokens FROM labelled),
tested AS (SELECT 0 AS model, review_id AS id, * FROM unique_reviews), {_PREDICTION_CTES}"""


MULTINOMIAL = _build_review_model_ctes("tokens")
_BINARY = _build_review_model_ctes("list_distinct(tokens)")

_SELECT_UNLABELLED_PREDICTIONS = (
    "SELECT review_id, predicted, log_score FROM predictions WHERE label IS NULL"
)
_SELECT_ALL_PREDICTIONS = (
    "SELECT review_id, label, predicted, log_score FROM predictions"
)

UNLABELLED_PREDICTIONS = f"WITH {MULTINOMIAL} {_SELECT_UNLABELLED_PREDICTIONS}"
BINARY_UNLABELLED_PREDICTIONS = f"WITH {_BINARY} {_SELECT_UNLABELLED_PREDICTIONS}"
ALL_PREDICTIONS = f"WITH {MULTINOMIAL} {_SELECT_ALL_PREDICTIONS}"
BINARY_ALL_PREDICTIONS = f"WITH {_BINARY} {_SELECT_ALL_PREDICTIONS}"

CLASS_PRIORS = f"""
WITH {MULTINOMIAL}
SELECT label, n_docs, log_prior, n_tokens, vocabulary_size,
       n_tokens + vocabulary_size AS denominator
FROM classes"""

DENOMINATORS = f"SELECT label, denominator FROM ({CLASS_PRIORS})"
VOCABULARY = f"WITH {MULTINOMIAL} SELECT term FROM known"
CLASS_TERM_COUNTS = f"WITH {MULTINOMIAL} SELECT term, label, n FROM seen"
MODEL = f"WITH {MULTINOMIAL} SELECT term, label, n, log_likelihood FROM likelihoods"
BINARY_MODEL = f"WITH {_BINARY} SELECT term, label, n, log_likelihood FROM likelihoods"
SMOOTHED_COUNTS = f"SELECT term, label, n + 1 AS smoothed FROM ({MODEL})"
LOG_LIKELIHOODS = f"SELECT term, label, log_likelihood FROM ({MODEL})"

KNOWN_TOKENS = f"""
WITH {MULTINOMIAL},
marked AS (
    SELECT *, term IN (SELECT term FROM known) AS is_known
    FROM (SELECT review_id, unnest(tokens) AS term, generate_subscripts(tokens, 1) AS pos
          FROM unique_reviews))
SELECT review_id, coalesce(list(term ORDER BY pos) FILTER (is_known), []) AS known,
       count(*) FILTER (NOT is_known) AS n_unknown
FROM unique_reviews LEFT JOIN marked USING (review_id) WHERE label IS NULL GROUP BY review_id"""

CLASS_SCORES = f"""
WITH {MULTINOMIAL}
SELECT id AS review_id, label, n_known, log_score FROM scores
WHERE id IN (SELECT review_id FROM unique_reviews WHERE label IS NULL)"""

INFORMATIVE_TERMS = f"""
WITH {MULTINOMIAL},
ratios AS (
    SELECT own.label, term, own.n, own.log_likelihood - max(other.log_likelihood) AS log_ratio
    FROM likelihoods own JOIN likelihoods other USING (term) WHERE own.label <> other.label
    GROUP BY own.label, term, own.n, own.log_likelihood)
SELECT label,
       row_number() OVER (PARTITION BY label ORDER BY round(log_ratio, 9) DESC, term)::INT AS rank,
       term, n, log_ratio
FROM ratios QUALIFY rank <= 25"""

STORED_TERM_COUNTS = f"""
WITH {_LABELLED_CTES}
SELECT term, label, count(*) AS n, count(DISTINCT review_id) AS n_reviews,
       max(date_trunc('quarter', {utc_day("arrived_at")}))::DATE AS last_batch
FROM (SELECT *, unnest(tokens) AS term FROM labelled) GROUP BY term, label"""

CROSS_VALIDATION = f"""
WITH {_LABELLED_CTES},
tested AS (SELECT (review_id % 5 + 5) % 5 AS model, review_id AS id, * FROM labelled),
training AS (
    SELECT fold AS model, label, tokens FROM tested JOIN range(5) folds(fold) ON fold <> model),
{_PREDICTION_CTES}
SELECT model::INT AS fold, label, predicted, count(*) AS n_reviews FROM predictions GROUP BY ALL"""

MONTHLY_BACKTEST = f"""
WITH {_LABELLED_CTES},
tested AS (
    SELECT date_trunc('month', {utc_day("arrived_at")})::DATE AS model, review_id AS id, *
    FROM labelled),
training AS (
    SELECT months.model, label, tokens
    FROM (SELECT DISTINCT model FROM tested) months JOIN tested ON tested.model < months.model),
{_PREDICTION_CTES}
SELECT model AS month_start, n_train, count(*) AS n_test,
       count(*) FILTER (predicted = label) AS n_correct, n_correct / n_test AS accuracy
FROM predictions JOIN (SELECT model, count(*) AS n_train FROM training GROUP BY model) USING (model)
GROUP BY model, n_train"""

VARIANT_COMPARISON = f"""
WITH {_LABELLED_CTES},
variants AS (SELECT *, unnest(['multinomial', 'binary', 'binary_both']) AS model FROM labelled),
training AS (
    SELECT model, label, if(model = 'multinomial', tokens, list_distinct(tokens)) AS tokens
    FROM variants WHERE review_id % 5 <> 0),
tested AS (
    SELECT model, review_id AS id, label AS actual,
           if(model = 'binary_both', list_distinct(tokens), tokens) AS tokens
    FROM variants WHERE review_id % 5 = 0),
{_PREDICTION_CTES}
SELECT model AS variant, label, count(*) FILTER (actual = label) AS n_actual,
       count(*) FILTER (predicted = label) AS n_predicted,
       count(*) FILTER (actual = label AND predicted = label) AS n_correct,
       n_correct / nullif(n_predicted, 0) AS "precision", n_correct / nullif(n_actual, 0) AS recall
FROM classes LEFT JOIN predictions USING (model) GROUP BY model, label"""

FILM_SENTIMENT = f"""
WITH {MULTINOMIAL}
SELECT film_id, count(*) AS n_reviews, count(*) FILTER (label IS NULL) AS n_unlabelled,
       count(*) FILTER (coalesce(label, predicted) = 1) AS n_positive,
       n_positive / n_reviews AS positive_share
FROM tested LEFT JOIN winners USING (model, id) WHERE film_id IS NOT NULL GROUP BY film_id"""

HELD_OUT_LANGUAGES = rf"""
WITH worded AS (
    SELECT 0 AS model, doc_id AS id, lang,
           coalesce(regexp_extract_all(lower(text), '\pL+'), []) AS tokens
    FROM documents),
training AS (
    SELECT model, lang AS label, tokens FROM worded WHERE id % 5 <> 0 AND lang IS NOT NULL),
tested AS (SELECT * FROM worded WHERE id % 5 = 0),
{_PREDICTION_CTES}
SELECT id AS doc_id, lang, predicted, log_score FROM predictions"""

PAPER_YEARS = f"""
WITH {TERMS},
tested AS (
    SELECT 0 AS model, paper_no AS id, corpus.year,
           coalesce(list(term) FILTER (term IS NOT NULL), []) AS tokens
    FROM corpus LEFT JOIN paper_terms USING (paper_no) GROUP BY ALL),
training AS (SELECT model, year AS label, tokens FROM tested WHERE year IS NOT NULL),
{_PREDICTION_CTES}
SELECT id AS paper_no, year, predicted AS predicted_year, log_score FROM predictions"""
