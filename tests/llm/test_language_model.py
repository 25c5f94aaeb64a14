import bisect
import itertools
import math
import pickle
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from termloom.llm import language_model, queries
from termloom.llm.language_model import LanguageModel
from termloom.llm.maxent import END, MaxEnt, build_history
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    generate_text,
    read_rows,
    words,
)
from tests.support.shuffles import count_shuffled_rows

N_SYMBOLS = 1024


def _random_model():
    rng = np.random.default_rng(0)
    model = MaxEnt.unigram(rng.uniform(1, 9, N_SYMBOLS), hash_bits=6)
    return MaxEnt(
        model.bias, rng.normal(size=model.weights.shape).astype(np.float32), 6
    )


def test_counts_and_base_scores_match_unigram_reference(spark, corpus_dir):
    rows = [
        (
            doc_id,
            doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0,
            [*words(text), None],
        )
        for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = sort_rows(
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),)
        for doc_id, held_out, tokens in rows
    )
    actual = sort_rows(queries.maxent_scores(spark, corpus_dir).collect())
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx([row[5] for row in expected])
    assert all(-math.inf < row[6] < 0 for row in actual)
    if len(rows) > 100:
        gains = [(row[6] - row[5]) / row[2] for row in actual if row[1]]
        assert np.mean(gains) > 0.1 and np.mean(np.array(gains) > 0) > 0.9


def test_probabilities_sum_to_one_after_any_history():
    model = _random_model()
    for history in ([], [5], [900, 17], [3, END]):
        sequences = np.array(
            [[*history, symbol, END] for symbol in range(N_SYMBOLS)], np.uint16
        )
        scores = model.log10_probabilities(sequences.ravel()).reshape(sequences.shape)
        assert (10 ** scores[:, len(history)]).sum() == pytest.approx(1, abs=1e-4)


def test_history_resets_at_sequence_boundary():
    model = _random_model()
    second_sequence = [7, 8, 9, END]
    expected = model.log10_probabilities(np.array(second_sequence))
    assert model.log10_probabilities(np.array([4, 5, END, *second_sequence]))[
        3:
    ] == pytest.approx(expected)


def test_statistics_match_numerical_log_likelihood_gradient():
    model = _random_model()
    symbols = np.random.default_rng(1).integers(N_SYMBOLS, size=50)
    stats = np.zeros((2, model.weights.size))
    model.add_statistics(symbols, stats)
    direction = (
        np.random.default_rng(2).normal(size=model.weights.shape).astype(np.float32)
        / 100
    )
    score_plus, score_minus = (
        MaxEnt(model.bias, model.weights + step, 6).log10_probabilities(symbols).sum()
        for step in (direction, -direction)
    )
    finite_difference = (score_plus - score_minus) / 2 * math.log(10)
    assert (stats[0] - stats[1]) @ direction.ravel() == pytest.approx(
        finite_difference, rel=0.01
    )


def test_batch_with_repeated_tokens_matches_per_token_statistics_and_scores():
    model = _random_model()
    symbols = np.random.default_rng(3).choice([END, 3, 70, 900], 400)
    history = build_history(symbols)
    batch_stats = model.no_statistics()
    per_token_stats = model.no_statistics()
    model.add_statistics(symbols, batch_stats)
    scores = []
    for i in range(len(symbols)):
        model.add_statistics(symbols[[i]], per_token_stats, history[:, [i]])
        scores.extend(model.log10_probabilities(symbols[[i]], history[:, [i]]))
    np.testing.assert_allclose(batch_stats, per_token_stats, rtol=1e-5)
    np.testing.assert_allclose(model.log10_probabilities(symbols), scores, rtol=1e-5)


def test_learns_skip_gram_features_regardless_of_partitioning(spark, monkeypatch):
    rng = random.Random(0)
    pairs = [("either", "or"), ("neither", "nor")]
    rows = [(i, f" f{rng.randrange(500)} ".join(pairs[i % 2])) for i in range(2000)]
    test_df = make_documents_df(
        spark, [(1, "either new or"), (2, "either new nor"), (3, "f1 f2 f3")]
    )

    def compute_scores():
        model = LanguageModel.fit(
            make_documents_df(spark, rows), updates=2, hash_bits=10
        )
        return np.array(sort_rows(model.score(test_df).collect()))

    baseline = compute_scores()
    assert (
        baseline[0, 3] == pytest.approx(baseline[1, 3])
        and baseline[0, 4] > baseline[1, 4] + 0.5
    )
    monkeypatch.setattr(language_model, "_COMMON_WORDS", N_SYMBOLS)
    monkeypatch.setattr(language_model, "_MOST_TASK_TOKENS", 1500)
    monkeypatch.setattr(language_model, "_FAN_IN", 2)
    assert compute_scores() == pytest.approx(baseline, abs=1e-3)


def test_training_does_not_shuffle_stored_texts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_MOST_TASK_TOKENS", 40_000)
    documents = spark.range(20_000, numPartitions=4).selectExpr(
        "id AS doc_id", "'a b c' AS text"
    )
    assert (
        count_shuffled_rows(
            spark, lambda: LanguageModel.fit(documents, updates=1, hash_bits=6)
        )
        < 1000
    )


def test_edge_case_scores_are_independent_of_partition_count(spark, monkeypatch):
    edge_case_rows = [
        (None, "a b"),
        (1, None),
        (2, ""),
        (2, "a rare"),
        (3, "b " + "x" * 65),
    ] * 2
    documents = make_documents_df(
        spark,
        [*edge_case_rows, *((i, generate_text(i, 30, 200)) for i in range(4, 40))],
    )

    def compute_scores(train_df):
        model = LanguageModel.fit(train_df, updates=2, hash_bits=8)
        return np.array(
            [row[1:] for row in sort_rows(model.score(documents).collect())]
        )

    single_task_scores = compute_scores(documents)
    monkeypatch.setattr(language_model, "_COMMON_WORDS", 40)
    monkeypatch.setattr(language_model, "_MOST_TASK_TOKENS", 150)
    for n_partitions in (1, 8):
        assert compute_scores(documents.repartition(n_partitions)) == pytest.approx(
            single_task_scores, abs=1e-3
        )


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    model = LanguageModel.fit(make_documents_df(spark, []), updates=1)
    (row,) = model.score(make_documents_df(spark, [(1, "a b")])).collect()
    assert (row.n_tokens, row.n_known) == (3, 0)
    assert row.base_score == pytest.approx(0) and -math.inf < row.score < 0


def test_probabilities_sum_to_one_over_a_large_vocabulary():
    rng = np.random.default_rng(0)
    symbols = np.arange(300_001)
    masses = rng.uniform(1, 9, len(symbols))
    history = np.tile([[7], [123_456]], len(symbols))
    model = MaxEnt.unigram(masses, hash_bits=6)
    probs = 10 ** model.log10_probabilities(symbols, history)
    np.testing.assert_allclose(probs, masses / masses.sum(), rtol=1e-4)
    model = MaxEnt(
        model.bias, rng.normal(size=model.weights.shape).astype(np.float32), 6
    )
    assert (10 ** model.log10_probabilities(symbols, history)).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_common_and_rare_words_are_used_as_context_and_targets(spark, monkeypatch):
    # The synthetic words share a suffix and frequency, so only context distinguishes them.
    def make_bigram(first, second):
        return f"a{first:04}ing b{second:04}ing"

    documents = make_documents_df(
        spark, [(i, make_bigram(i % 1500, i % 1500)) for i in range(30_000)]
    )
    test_texts = [
        make_bigram(i, i + shift) for i in range(1400, 1450) for shift in (0, 1)
    ]

    def compute_scores():
        model = LanguageModel.fit(documents, updates=2)
        return np.array(
            sorted(
                model.score(
                    make_documents_df(spark, list(enumerate(test_texts)))
                ).collect()
            )
        )

    baseline = compute_scores()
    matched = baseline[::2]
    mismatched = baseline[1::2]
    assert matched[:, 3] == pytest.approx(mismatched[:, 3])
    assert (matched[:, 4] > mismatched[:, 4] + 0.5).all()
    monkeypatch.setattr(language_model, "_COMMON_WORDS", 1)
    assert compute_scores() == pytest.approx(baseline, abs=1e-3)


def test_hash_collision_does_not_merge_word_counts(spark):
    word_by_hash = {}
    for second in map("w{}".format, itertools.count()):
        first = word_by_hash.setdefault(
            xxhash.xxh32_intdigest(second.encode()) % (2**31 - 1), second
        )
        if first != second:
            break
    model = LanguageModel.fit(
        make_documents_df(spark, [(1, f"{first} {first} {second}")]), 1, hash_bits=6
    )
    actual = sorted(
        model.score(make_documents_df(spark, [(1, first), (2, second)])).collect()
    )
    assert [row.n_known for row in actual] == [2, 2]
    assert actual[0].base_score - actual[1].base_score == pytest.approx(
        math.log10(2.1 / 1.1)
    )


def test_every_word_has_a_symbol_and_model_size_is_bounded(spark):
    rows = [(i, " ".join(f"w{i}_{j}" for j in range(1000))) for i in range(530)]
    model = LanguageModel.fit(make_documents_df(spark, rows), updates=1)
    assert len(pickle.dumps(model.maxent)) < (24 << 20) + 10_000
    symbols = model.vocabulary.table.select("symbol").toArrow()["symbol"].to_numpy()
    assert (
        np.array_equal(np.sort(symbols), np.arange(530_001)) and model.unseen == 530_001
    )


def test_run_length_encoded_masses_give_unigram_probabilities():
    masses = np.array([900, 40.0, 7, 2, 0.1])
    run_lengths = np.array([3, 70, 5000, 3_000_000, 1])
    symbols = (
        np.cumsum(run_lengths)[:, None] + np.arange(-600, 600)
    ).ravel() % run_lengths.sum()
    probs = 10 ** MaxEnt.unigram(masses, 6, run_lengths).log10_probabilities(symbols)
    np.testing.assert_allclose(
        probs * (masses @ run_lengths), masses.repeat(run_lengths)[symbols], 1e-4
    )


def _reference_scores(minibatches, texts, hash_bits):
    """Train a reference model and score the texts, one token and tree node at a time."""
    counts = Counter(
        token
        for minibatch in minibatches
        for text in minibatch
        for token in [*words(text), ""]
    )
    vocabulary = sorted(
        counts, key=lambda word: (word != "", -counts[word], word[-2:], word)
    )
    masses = np.array([*map(counts.get, vocabulary), 0]) + 0.1
    hash_multiplier = 0x9E3779B97F4A7C15
    class_bounds = [0, 8, 8 + 8**2, 8 + 8**2 + 8**3, *[len(masses)] * 5]
    weights = np.zeros((3, 1 << hash_bits, 8))

    def iter_tree_path(symbol):
        branch = bisect.bisect(class_bounds[:4], symbol) - 1
        yield 0, class_bounds, branch
        low = class_bounds[branch]
        for height in range(branch, -1, -1):
            bounds = [low + 8**height * i for i in range(9)]
            branch = (symbol - low) // 8**height
            yield 13 * low + height + 1, bounds, branch
            low = bounds[branch]

    def hash_feature(context, node):
        key = 1
        for token in context:
            key = (key + token) * hash_multiplier % 2**64
            key ^= key >> 29
        return (
            key ^ node * hash_multiplier % 2**64
        ) * hash_multiplier % 2**64 >> 64 - hash_bits

    def iter_predictions(text):
        prev1 = prev2 = 0
        for word in [*words(text), ""]:
            for node, bounds, branch in iter_tree_path(
                vocabulary.index(word) if word in counts else len(vocabulary)
            ):
                indices = range(3), [
                    hash_feature(context, node)
                    for context in ([prev1], [prev1, prev2], [prev2])
                ]
                branch_masses = [masses[a:b].sum() for a, b in zip(bounds, bounds[1:])]
                branch_masses *= np.exp(weights[indices].sum(axis=0))
                yield indices, branch, branch_masses / branch_masses.sum()
            prev1, prev2 = (
                xxhash.xxh32_intdigest(word.encode()) % (2**31 - 1) + 1,
                prev1,
            )

    for minibatch in minibatches:
        observed, expected = np.zeros((2, *weights.shape))
        for indices, branch, probs in itertools.chain(
            *map(iter_predictions, minibatch)
        ):
            observed[indices] += np.eye(8)[branch]
            expected[indices] += probs
        weights += (observed - expected) / (observed + expected + 8)
    return [
        sum(math.log10(probs[branch]) for _, branch, probs in iter_predictions(text))
        for text in texts
    ]


def test_scores_match_reference_implementation(spark):
    texts = [
        f"{generate_text(i % 5, 12, 90)} {generate_text(i, 40, 1200)}"
        for i in range(50)
    ]
    documents = make_documents_df(spark, list(enumerate(texts)))
    train_df = documents.filter("doc_id < 40")
    batch_assignments = train_df.select(
        "text", F.pmod(F.xxhash64("doc_id", "text"), 3)
    ).collect()
    minibatches = [
        [text for text, batch_id in batch_assignments if batch_id == n]
        for n in range(3)
    ]
    actual = (
        LanguageModel.fit(train_df, updates=3, hash_bits=9).score(documents).collect()
    )
    expected = _reference_scores(minibatches, texts, hash_bits=9)
    assert [row.score for row in sorted(actual)] == pytest.approx(expected, abs=1e-3)
    _, scores_df = LanguageModel.fit_and_score(
        documents, F.col("doc_id") < 40, updates=3, hash_bits=9
    )
    assert np.array(sorted(scores_df.collect())) == pytest.approx(
        np.array(sorted(actual)), abs=1e-3
    )
