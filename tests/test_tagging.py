"""Test HMM decoding and training against sequential and brute-force reference implementations."""

import itertools
import math
import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from termloom.jobs.tagging import run_lattices
from termloom.operators.hmm import decoding, training, windows
from termloom.operators.hmm.sequences import Sequences
from termloom.plans import tagging
from termloom.sources.datasets import read_tagger
from termloom.sources.tables import read_table
from tests.support import tables
from tests.support.brute_force import Tagger, read_sequences, symbols_of
from tests.support.compare import assert_rows, read_rows, collect_rows


@cache
def decoded(data_dir):
    """Return `(seq_id, steps, path, log_prob)` for each sequence, using the reference tagger."""
    tagger = Tagger.read(data_dir)
    sequences = read_sequences(data_dir).items()
    return [
        (seq_id, steps, *tagger.decode(symbols_of(steps)))
        for seq_id, steps in sequences
    ]


def decoded_steps(data_dir):
    for _, steps, path, _ in decoded(data_dir):
        yield from zip(steps, path or itertools.repeat(None))


def expected_paths(data_dir):
    return [
        (seq_id, len(steps), path, score)
        for seq_id, steps, path, score in decoded(data_dir)
    ]


def expected_cells(data_dir):
    tagger = Tagger.read(data_dir)
    return [
        (seq_id, step["t"], state, scores[state], backpointers[state])
        for seq_id, steps in read_sequences(data_dir).items()
        for step, scores, backpointers in zip(steps, *tagger.trellis(symbols_of(steps)))
        for state in tagger.states
    ]


def expected_likelihoods(data_dir):
    tagger, rows = Tagger.read(data_dir), []
    for seq_id, steps, path, best_score in decoded(data_dir):
        forward_scores, _ = tagger.trellis(symbols_of(steps), np.logaddexp.reduce)
        log_likelihood = float(np.logaddexp.reduce(list(forward_scores[-1].values())))
        rows.append(
            (
                seq_id,
                log_likelihood,
                best_score,
                path and math.exp((best_score - log_likelihood) / len(steps)),
            )
        )
    return rows


def expected_dead_ends(data_dir):
    tagger, rows = Tagger.read(data_dir), []
    known_symbols = {symbol for (_, symbol), prob in tagger.emits.items() if prob > 0}
    for seq_id, steps, path, _ in decoded(data_dir):
        if path is None:
            columns = zip(steps, tagger.trellis(symbols_of(steps))[0])
            step = next(
                step for step, scores in columns if max(scores.values()) == -math.inf
            )
            cause = (
                "unreachable" if step["symbol"] in known_symbols else "unknown_symbol"
            )
            rows.append((seq_id, step["t"], step["symbol"], cause))
    return rows


def expected_adaptation(data_dir):
    tagger = Tagger.read(data_dir)
    params = [("start", state, "") for state, prob in tagger.start.items() if prob > 0]
    params += [("transition", *pair) for pair, prob in tagger.moves.items() if prob > 0]
    params += [("emission", *pair) for pair, prob in tagger.emits.items() if prob > 0]
    group_keys = {
        param: "start" if param[0] == "start" else param[:2] for param in params
    }
    for _ in range(3):
        counts, totals = Counter(), Counter()
        for symbols in map(symbols_of, read_sequences(data_dir).values()):
            if path := tagger.decode(symbols)[0]:
                counts["start", path[0], ""] += 1
                counts.update(
                    ("transition", *pair) for pair in itertools.pairwise(path)
                )
                counts.update(("emission", *pair) for pair in zip(path, symbols))
        for param in params:
            totals[group_keys[param]] += counts[param] + 1
        prob = {
            param: (counts[param] + 1) / totals[group_keys[param]] for param in params
        }
        tagger = Tagger(
            {state: prob.get(("start", state, ""), 0.0) for state in tagger.states},
            {param[1:]: p for param, p in prob.items() if param[0] == "transition"},
            {param[1:]: p for param, p in prob.items() if param[0] == "emission"},
        )
    return [(*param[:2], str(param[2]), counts[param], prob[param]) for param in params]


def expected_word_tags(data_dir):
    tags = {row["state"]: row["tag"] for row in read_rows(data_dir, "hmm_states")}
    return [
        (step["seq_id"], step["t"], step["symbol"], state, tags.get(state))
        for step, state in decoded_steps(data_dir)
    ]


def expected_scores(data_dir):
    return [
        (i, n, path and path[-1], score)
        for i, n, path, score in expected_paths(data_dir)
    ]


STITCHED_QUERIES = {
    tagging.viterbi_decode_job: expected_paths,
    tagging.viterbi_trellis: expected_cells,
    tagging.hmm_sequence_likelihood: expected_likelihoods,
    tagging.viterbi_dead_ends: expected_dead_ends,
    tagging.hmm_viterbi_training: expected_adaptation,
    tagging.viterbi_word_tags: expected_word_tags,
    tagging.viterbi_best_score: expected_scores,
}
parametrize_decoding_queries = pytest.mark.parametrize(
    "query", STITCHED_QUERIES, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def tied_dir(tmp_path_factory):
    """Write an HMM dataset whose nonzero probabilities are powers of two, so many paths tie."""
    rng, states = random.Random(5), [-1, 0, 4, 6]
    probs = [0.0, 0.25, 0.25, 0.25, 0.5, 0.5]
    lengths = [
        *[rng.randint(1, 6) for _ in range(40)],
        *[rng.randint(7, 70) for _ in range(30)],
    ]
    observations = [
        (seq_id, t, rng.choices("abcz", [40, 40, 40, 1])[0], None, tables.at(1, 1))
        for seq_id, length in enumerate(lengths)
        for t in rng.sample(range(-2, length + length // 3), length)
    ]
    return tables.write_tables(
        tmp_path_factory.mktemp("tied"),
        hmm_states=[(state, f"s{state}", 0.25) for state in states],
        hmm_transitions=[(a, b, rng.choice(probs)) for a in states for b in states],
        hmm_emissions=[
            (state, word, rng.choice(probs)) for state in states for word in "abc"
        ],
        observations=observations,
    )


@parametrize_decoding_queries
def test_decoding_matches_reference(spark, data_dir, query):
    assert_rows(query(spark, data_dir), STITCHED_QUERIES[query](data_dir))


@parametrize_decoding_queries
def test_blockwise_decoding_preserves_scores_and_tie_breaking(
    spark, tied_dir, tiny_blocks, query
):
    assert_rows(query(spark, tied_dir), STITCHED_QUERIES[query](tied_dir))


def test_viterbi_paths_match_exhaustive_search(spark, tied_dir):
    tagger = Tagger.read(tied_dir)
    sequences = read_sequences(tied_dir)
    short_df = (
        tagging.viterbi_decode_job(spark, tied_dir)
        .filter("n_steps <= 6")
        .drop("n_steps")
    )
    expected = [
        (i, *tagger.search(symbols_of(s))) for i, s in sequences.items() if len(s) <= 6
    ]
    assert_rows(short_df, expected)


def test_decodes_without_broadcasting_emissions(
    spark, awkward_dir, tiny_blocks, nothing_fits_broadcast
):
    assert not read_tagger(spark, awkward_dir).emitters.small
    assert_rows(
        tagging.viterbi_decode_job(spark, awkward_dir), expected_paths(awkward_dir)
    )


def test_positions_support_full_int32_range(spark, tmp_path):
    positions = [-(2**31), -1, 5_000_000, 2**31 - 1]
    rows = [
        (1, t, word, None, tables.at(1, 1))
        for t, word in zip(positions, ["dog", "runs"] * 2)
    ]
    input_dir = tables.write_tables(
        tmp_path, **{**tables.EDGE_CASE_TABLES, "observations": rows}
    )
    assert_rows(tagging.viterbi_decode_job(spark, input_dir), expected_paths(input_dir))


def test_block_size_is_bounded_for_long_sequence_with_duplicates(spark):
    observations_df = spark.range(60_000).select(
        F.lit(1).alias("seq_id"),
        F.least("id", F.lit(20_000)).alias("t"),
        F.lit("a").alias("symbol"),
    )
    sequences = Sequences.of(observations_df)
    max_size, total_steps = sequences.blocks.agg(
        F.max(F.size("t")), F.sum(F.size("t"))
    ).first()
    assert (max_size, total_steps) == (sequences.block_steps, 20_001)


def test_backpointers_and_best_path_match_reference(spark, awkward_dir):
    reachable = [
        (*cell[:3], cell[4])
        for cell in expected_cells(awkward_dir)
        if cell[3] > -math.inf
    ]
    assert_rows(tagging.viterbi_backpointers(spark, awkward_dir), reachable)
    steps = [
        (i, t, s) for i, t, _, s, _ in expected_word_tags(awkward_dir) if s is not None
    ]
    assert_rows(tagging.viterbi_best_path(spark, awkward_dir), steps)


def test_least_likely_sequences_are_ranked_by_log_prob_per_step(spark, data_dir):
    decodable = [row for row in expected_scores(data_dir) if row[3] > -math.inf]
    least_likely = sorted(
        decodable, key=lambda row: (round(row[3] / row[1], 9), row[0])
    )[:100]
    expected = [(rank, *row) for rank, row in enumerate(least_likely, 1)]
    assert_rows(tagging.viterbi_least_likely(spark, data_dir), expected)


def test_confusion_matrix_matches_reference(spark, data_dir):
    pairs = [(step["hand_state"], state) for step, state in decoded_steps(data_dir)]
    totals = Counter(label for label, _ in pairs)
    expected = [
        (label, pred, n, n / totals[label])
        for (label, pred), n in Counter(pairs).items()
        if label is not None
    ]
    assert_rows(tagging.tagger_confusion(spark, data_dir), expected)


def test_tag_paper_abstracts_matches_reference(spark, data_dir):
    tagger = Tagger.read(data_dir, floor=1e-8)
    expected = []
    tags = {row["state"]: row["tag"] for row in read_rows(data_dir, "hmm_states")}
    for paper in read_rows(data_dir, "papers"):
        normalized = "".join(
            c if c.isalpha() else " " for c in (paper["abstract"] or "").lower()
        )
        if words := normalized.split():
            path, score = tagger.decode(words)
            expected.append(
                (paper["paper_no"], words, [tags[state] for state in path], score)
            )
    assert_rows(tagging.tag_paper_abstracts(spark, data_dir), expected)


def test_windowed_decoding_approximates_full_decoding(spark, data_dir):
    rows = collect_rows(tagging.viterbi_windowed_tags(spark, data_dir))
    states = {(seq_id, t): state for seq_id, t, state in rows}
    assert len(rows) == len(states) == len(expected_word_tags(data_dir))
    for is_long in (False, True):
        matches = [
            states[seq_id, step["t"]] == state
            for seq_id, steps, path, _ in decoded(data_dir)
            if path and (len(steps) > 256) == is_long
            for step, state in zip(steps, path)
        ]
        assert sum(matches) >= 0.99 * len(matches)


def test_windows_cover_each_step_once_across_blocks(spark, awkward_dir, tiny_blocks):
    sequences = Sequences.of(read_table(spark, awkward_dir, "observations"))
    tagged_df = windows.windowed_states(
        read_tagger(spark, awkward_dir), sequences, core=5, margin=4
    )
    expected_states = {
        (i, t): state for i, t, _, state, _ in expected_word_tags(awkward_dir)
    }
    rows = collect_rows(tagged_df)
    assert sorted(row[:2] for row in rows) == sorted(expected_states)
    assert all(expected_states[i, t] in (state, None) for i, t, state in rows)


@pytest.mark.parametrize(
    "table, row",
    [
        ("hmm_states", (1, "odd", -0.1)),
        ("hmm_transitions", (11, 2, 1.5)),
        ("hmm_emissions", (2, "unobserved", float("nan"))),
    ],
)
def test_invalid_probability_raises(spark, tmp_path, table, row):
    invalid_tables = {
        **tables.EDGE_CASE_TABLES,
        table: [*tables.EDGE_CASE_TABLES[table], row],
    }
    input_dir = tables.write_tables(tmp_path, **invalid_tables)
    with pytest.raises(ValueError, match="outside 0 to 1"):
        tagging.viterbi_decode_job(spark, input_dir)


def test_supervised_model_accuracy_on_held_out_sequences(spark, sample_dir):
    observations_df, states_df = (
        read_table(spark, sample_dir, n) for n in ("observations", "hmm_states")
    )
    is_held_out = F.pmod(F.hash("seq_id"), F.lit(5)) == 0
    estimates_df = training.train_supervised(
        observations_df.filter(~is_held_out), states_df
    )
    model = training.model_from_estimates(estimates_df, states_df).with_floor(
        math.log(1e-8)
    )
    cells = decoding.confusion_matrix(
        model, observations_df.filter(is_held_out)
    ).collect()
    n_correct = sum(cell.n for cell in cells if cell.hand_state == cell.decoded_state)
    assert n_correct / sum(cell.n for cell in cells) > 0.7


def is_valid(lattice):
    start_probs, transitions, emissions = list(lattice.values())[1:]
    if not (
        start_probs
        and transitions
        and emissions
        and all(transitions)
        and all(emissions)
    ):
        return False
    n_states = len(start_probs)
    has_valid_shape = {len(transitions), len(emissions), *map(len, transitions)} == {
        n_states
    } and len(set(map(len, emissions))) == 1
    values = itertools.chain(start_probs, *transitions, *emissions)
    return has_valid_shape and all(
        value is not None and 0 <= value <= 1 for value in values
    )


def expected_lattice(lattice):
    transitions, emissions = (
        {(i, j): p for i, row in enumerate(lattice[name]) for j, p in enumerate(row)}
        for name in ("transition_probs", "emission_probs")
    )
    tagger = Tagger(dict(enumerate(lattice["start_probs"])), transitions, emissions)
    steps = range(len(lattice["emission_probs"][0]))
    path, score = tagger.decode(steps)
    matrices = [
        [[column[state] for column in columns] for state in tagger.states]
        for columns in tagger.trellis(steps)
    ]
    return (
        lattice["lattice_id"],
        "ok" if path else "impossible",
        path,
        score,
        *matrices,
    )


def test_decodes_valid_lattices_and_flags_invalid_ones(spark, data_dir):
    lattices = read_rows(data_dir, "lattices")
    valid = [expected_lattice(lattice) for lattice in lattices if is_valid(lattice)]
    invalid = [
        (row["lattice_id"], "invalid", None, None)
        for row in lattices
        if not is_valid(row)
    ]
    assert_rows(tagging.viterbi_decode(spark, data_dir), valid)
    assert_rows(
        tagging.viterbi_lattice_job(spark, data_dir),
        [row[:4] for row in valid] + invalid,
    )


def test_decoding_matches_textbook_example(spark, tmp_path):
    # "Janet will back the bill" from Jurafsky and Martin, Speech and Language Processing.
    # Includes only the probabilities used by at least one path through this sentence.
    tags = ["NNP", "MD", "VB", "JJ", "NN", "RB", "DT"]
    transitions = {
        "NNP": {"MD": 0.0110, "VB": 0.0009, "NN": 0.0584},
        "MD": {"VB": 0.7968, "JJ": 0.0005, "NN": 0.0008, "RB": 0.1698},
        "VB": {
            "NNP": 0.0322,
            "VB": 0.0005,
            "JJ": 0.0837,
            "NN": 0.0615,
            "RB": 0.0514,
            "DT": 0.2231,
        },
        "JJ": {"NNP": 0.0366, "DT": 0.0036},
        "NN": {
            "NNP": 0.0096,
            "VB": 0.0014,
            "JJ": 0.0086,
            "NN": 0.1216,
            "RB": 0.0177,
            "DT": 0.0068,
        },
        "RB": {"NNP": 0.0068, "DT": 0.0479},
        "DT": {"VB": 0.0002, "NN": 0.4744},
    }
    emissions = {
        "Janet": {"NNP": 0.000032},
        "will": {"MD": 0.308431, "VB": 0.000028, "NN": 0.0002},
        "back": {"VB": 0.000672, "JJ": 0.000340, "NN": 0.0002223, "RB": 0.010446},
        "the": {"NNP": 0.000048, "DT": 0.506099},
        "bill": {"VB": 0.000028, "NN": 0.002337},
    }
    get_state = tags.index
    input_dir = tables.write_tables(
        tmp_path,
        hmm_states=[
            (get_state(tag), tag, 0.2767 if tag == "NNP" else 0.0) for tag in tags
        ],
        hmm_transitions=[
            (get_state(a), get_state(b), p)
            for a in transitions
            for b, p in transitions[a].items()
        ],
        hmm_emissions=[
            (get_state(tag), word, p)
            for word in emissions
            for tag, p in emissions[word].items()
        ],
        observations=[
            (0, t, word, None, tables.at(1, 1)) for t, word in enumerate(emissions)
        ],
    )
    (result,) = tagging.viterbi_decode_job(spark, input_dir).collect()
    assert [tags[i] for i in result.path] == ["NNP", "MD", "VB", "DT", "NN"]
    assert result.log_prob == pytest.approx(-33.838867, abs=1e-6)


def test_lattice_job_writes_matrices_and_quarantines_invalid_rows(
    spark, awkward_dir, tmp_path
):
    output_dir = f"{tmp_path}/out"
    paths = {
        row.lattice_id: row
        for row in run_lattices(spark, awkward_dir, output_dir).collect()
    }
    assert (paths[0].path, paths[0].log_prob) == ([1], pytest.approx(math.log(0.45)))
    assert (paths[1].path, paths[1].log_prob) == (
        [0] * 2000,
        pytest.approx(4000 * math.log(0.5)),
    )
    assert spark.read.parquet(f"{output_dir}/decoded").columns[-2:] == [
        "log_scores",
        "backpointers",
    ]
    errors = dict(
        spark.read.parquet(f"{output_dir}/quarantine")[
            ["lattice_id", "problem"]
        ].collect()
    )
    assert sorted(errors) == list(range(10, 23))
    assert errors[14] == "transitions are not N by N"
    assert errors[19] == "a value is not a probability"
    with pytest.raises(FileExistsError, match=re.escape(output_dir)):
        run_lattices(spark, awkward_dir, output_dir)
