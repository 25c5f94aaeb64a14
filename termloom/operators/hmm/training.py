"""Count-based estimation of hidden Markov model parameters, with add-one smoothing.

Estimates are `(kind, state, outcome, n, prob)` rows. `kind` is `start`, `transition` or
`emission`, and `outcome` is empty, the next state or the symbol, respectively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.operators.hmm.decoding import decode_blocks
from termloom.operators.hmm.model import HiddenMarkovModel, read_states, state_array
from termloom.operators.hmm.sequences import Sequences
from termloom.operators.lookup import Lookup
from termloom.runtime.workspace import materialize

_PARAMETER_KEYS = ["kind", "state", "outcome"]


def _parameter_key(kind: str, state_col: str, outcome: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        F.col(state_col).alias("state"),
        outcome.cast("string").alias("outcome"),
    )


def _count_events(steps: DataFrame) -> DataFrame:
    """Aggregate `(is_start, previous, state, symbol)` rows into `(kind, state, outcome, n)`."""
    events = F.array(
        _parameter_key("start", "state", F.when(F.col("is_start"), "")),
        _parameter_key("transition", "previous", F.col("state")),
        _parameter_key("emission", "state", F.col("symbol")),
    )
    return (
        steps.select(F.inline(events))
        .dropna()
        .groupBy(*_PARAMETER_KEYS)
        .agg(F.count("*").alias("n"))
    )


def _estimate_probabilities(
    parameters: DataFrame, event_counts: DataFrame
) -> DataFrame:
    """Return the count and add-one smoothed probability of each parameter."""
    counts = materialize(
        parameters.withColumn("n", F.lit(0))
        .unionByName(event_counts)
        .groupBy(*_PARAMETER_KEYS)
        .agg(F.sum("n").alias("n"))
    ).withColumn("owner", F.when(F.col("kind") == "start", 0).otherwise(F.col("state")))
    # Small enough to broadcast: two rows per state and one for the start distribution.
    totals = F.broadcast(
        counts.groupBy("kind", "owner").agg(F.sum(F.col("n") + 1).alias("total"))
    )
    prob = (F.col("n") + 1) / F.col("total")
    return counts.join(totals, ["kind", "owner"]).select(
        *_PARAMETER_KEYS, "n", prob.alias("prob")
    )


def model_from_estimates(estimates: DataFrame, states: DataFrame) -> HiddenMarkovModel:
    """Build a model from parameter estimates and the `(state, tag)` rows that label its states."""
    starts, transitions, emissions = (
        estimates.filter(F.col("kind") == kind)
        for kind in ("start", "transition", "emission")
    )
    start_prob = F.coalesce("prob", F.lit(0.0)).alias("start_prob")
    to_state = F.col("outcome").try_cast("bigint").alias("to_state")
    return HiddenMarkovModel.of(
        states.join(starts, "state", "left").select("state", "tag", start_prob),
        transitions.select(F.col("state").alias("from_state"), to_state, "prob"),
        emissions.select("state", F.col("outcome").alias("symbol"), "prob"),
    )


def train_supervised(observations: DataFrame, states: DataFrame) -> DataFrame:
    """Estimate a model from the observations whose `hand_state` is one of `states`."""
    state_ids = state_array([row.state for row in read_states(states)])
    annotated = (
        observations.filter(F.array_contains(state_ids, F.col("hand_state")))
        .select(
            "seq_id",
            F.col("t").cast("bigint"),
            F.col("hand_state").alias("state"),
            "symbol",
        )
        .distinct()
    )
    # Self-join on position to get the previous state, so long sequences cannot cause skew.
    previous_states = annotated.select("seq_id", F.col("t") + 1, "state").toDF(
        "seq_id", "t", "previous"
    )
    steps = annotated.join(previous_states, ["seq_id", "t"], "left").withColumn(
        "is_start", F.col("t") == 0
    )
    event_counts = materialize(_count_events(steps))
    outcomes = (
        event_counts.filter(F.col("kind") == "emission")
        .select("kind", "outcome")
        .union(states.select(F.lit("transition"), F.col("state").cast("string")))
        .union(states.select(F.lit("start"), F.lit("")))
        .distinct()
    )
    return _estimate_probabilities(
        outcomes.withColumn("state", F.explode(state_ids)), event_counts
    )


def annotated_sequences(observations: DataFrame, states: DataFrame) -> Lookup:
    """Return a lookup of the sequence ids with at least one word used by `train_supervised`."""
    state_ids = state_array([row.state for row in read_states(states)])
    annotated = observations.filter(F.array_contains(state_ids, F.col("hand_state")))
    return Lookup.of(materialize(annotated.select("seq_id").distinct()), "seq_id")


def _decode_path_steps(model: HiddenMarkovModel, sequences: Sequences) -> DataFrame:
    blocks = decode_blocks(model, sequences, ["symbol", "previous"]).dropna(
        subset=["path"]
    )
    state_before_block = F.get(
        state_array(model.parameters.states), F.col("previous").cast("int")
    )
    previous_states = F.slice(
        F.array_prepend("path", state_before_block), 1, F.col("n_steps")
    )
    steps = F.arrays_zip(
        previous_states.alias("previous"), F.col("path").alias("state"), "symbol"
    )
    return blocks.select(F.inline(steps)).withColumn("is_start", F.isnull("previous"))


def viterbi_training(
    observations: DataFrame,
    states: DataFrame,
    transitions: DataFrame,
    emissions: DataFrame,
    iterations: int = 3,
) -> DataFrame:
    """Adapt a model to unannotated text: decode it, re-estimate from the best paths, repeat.

    Only the model's positive probabilities are estimated. Sequences with no valid path are skipped.
    """
    is_positive = F.col("prob") > 0
    transition_key = _parameter_key("transition", "from_state", F.col("to_state"))
    parameters = (
        states.filter(F.col("start_prob") > 0)
        .select(_parameter_key("start", "state", F.lit("")).alias("entry"))
        .union(transitions.filter(is_positive).select(transition_key))
        .union(
            emissions.filter(is_positive).select(
                _parameter_key("emission", "state", F.col("symbol"))
            )
        )
        .select("entry.*")
    )
    sequences = Sequences.of(observations, n_states=states.count()).stored()

    def re_estimate(model: HiddenMarkovModel) -> DataFrame:
        return _estimate_probabilities(
            parameters, _count_events(_decode_path_steps(model, sequences))
        )

    estimates = re_estimate(HiddenMarkovModel.of(states, transitions, emissions))
    for _ in range(iterations - 1):
        estimates = re_estimate(model_from_estimates(materialize(estimates), states))
    return estimates
