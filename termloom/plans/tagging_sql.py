"""DuckDB SQL equivalents of the queries in `termloom.plans.tagging` that need no decoding."""

EMISSION_LATTICE = """
WITH steps AS (
    SELECT *, (row_number() OVER (PARTITION BY seq_id ORDER BY t) - 1)::INT AS step
    FROM (SELECT DISTINCT seq_id, t, symbol FROM observations)),
cells AS (SELECT *, unnest((SELECT list(state) FROM hmm_states)) AS state FROM steps)
SELECT seq_id, t, step, state, coalesce(prob, 0) AS prob
FROM cells LEFT JOIN hmm_emissions USING (state, symbol)"""

SUPERVISED_ESTIMATES = """
WITH used AS (
    SELECT DISTINCT seq_id, t::BIGINT AS t, symbol, hand_state AS state FROM observations
    WHERE hand_state IN (SELECT state FROM hmm_states)),
outcomes AS (
    SELECT 'start' AS kind, '' AS outcome
    UNION SELECT 'transition', state::VARCHAR FROM hmm_states
    UNION SELECT 'emission', symbol FROM used WHERE symbol IS NOT NULL),
uses AS (
    SELECT 'start' AS kind, state, '' AS outcome, seq_id FROM used WHERE t = 0
    UNION ALL SELECT 'transition', a.state, b.state::VARCHAR, a.seq_id
              FROM used a JOIN used b ON a.seq_id = b.seq_id AND a.t + 1 = b.t
    UNION ALL SELECT 'emission', state, symbol, seq_id FROM used),
counted AS (
    SELECT kind, state, outcome, count(seq_id) AS n
    FROM (SELECT *, unnest((SELECT list(state) FROM hmm_states)) AS state FROM outcomes)
    LEFT JOIN uses USING (kind, state, outcome) GROUP BY ALL)
SELECT *, (n + 1) / sum(n + 1) OVER (PARTITION BY kind, if(kind = 'start', 0, state)) AS prob
FROM counted"""
