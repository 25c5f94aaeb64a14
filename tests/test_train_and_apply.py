"""Tests for the jobs that train a model and apply it to unseen data."""

import math
from collections import Counter

import numpy as np
import pytest

from termloom.jobs import topic_holdout
from termloom.jobs.tagging import train_and_tag
from termloom.operators.topics.lda import TopicSettings
from termloom.plans.tagging import tagger_train_apply_job
from termloom.plans.topic_fitting import topic_fit_apply_job
from tests.support import brute_force
from tests.support.compare import assert_rows, read_rows, collect_rows
from tests.support.tables import at, write_tables
from tests.test_topic_fitting import assert_similar_papers_share_topics

STATES = [(1, "one", 0.0), (2, "two", 0.0)]


def laplace_smooth(counts, outcomes):
    total = sum(counts[outcome] + 1 for outcome in outcomes)
    return {outcome: (counts[outcome] + 1) / total for outcome in outcomes}


def expected_tags(data_dir):
    states = [row["state"] for row in read_rows(data_dir, "hmm_states")]
    starts = Counter()
    transitions = Counter()
    emissions = Counter()
    untagged = {}
    for seq_id, steps in brute_force.read_sequences(data_dir).items():
        tags = {
            step["t"]: step["hand_state"]
            for step in steps
            if step["hand_state"] in states
        }
        starts.update(state for t, state in tags.items() if t == 0)
        transitions.update(
            (state, tags[t + 1]) for t, state in tags.items() if t + 1 in tags
        )
        emissions.update(
            (step["hand_state"], step["symbol"]) for step in steps if step["t"] in tags
        )
        if not tags:
            untagged[seq_id] = brute_force.symbols_of(steps)
    vocabulary = {symbol for _, symbol in emissions} - {None}
    unseen = set().union(*untagged.values()) - vocabulary
    trans_probs = {}
    emit_probs = {(state, symbol): 1.0 for state in states for symbol in unseen}
    for state in states:
        trans_probs |= laplace_smooth(
            transitions, [(state, next_state) for next_state in states]
        )
        emit_probs |= laplace_smooth(
            emissions, [(state, symbol) for symbol in vocabulary]
        )
    tagger = brute_force.Tagger(laplace_smooth(starts, states), trans_probs, emit_probs)
    return [
        (seq_id, sum(symbol in unseen for symbol in symbols), *tagger.decode(symbols))
        for seq_id, symbols in untagged.items()
    ]


def write_observations(folder, rows):
    return write_tables(
        folder, hmm_states=STATES, observations=[(*row, at(1, 1)) for row in rows]
    )


def test_unannotated_sequences_are_tagged(spark, data_dir):
    assert_rows(tagger_train_apply_job(spark, data_dir), expected_tags(data_dir))


def test_tagging_with_small_blocks_and_no_broadcast(
    spark, tmp_path, tiny_blocks, nothing_fits_broadcast
):
    words = [(1, t, "ab"[t % 3 > 0], 1 + (t % 3 > 0)) for t in range(9)]
    words += [(2, t, ["a", "b", None, "new", "b"][t % 5], None) for t in range(23)]
    folder = write_observations(tmp_path, words)
    assert_rows(tagger_train_apply_job(spark, folder), expected_tags(folder))


def test_out_of_vocabulary_words_are_tagged_from_context(spark, tmp_path):
    words = [(1, 0, "a", 1), (1, 1, "b", 2), (1, 2, "A", None)]
    words += [(2, 4, "a", 9), (2, 7, "A", None), (2, 7, "A", None), (3, 0, None, None)]
    result = train_and_tag(
        spark, write_observations(tmp_path / "in", words), f"{tmp_path}/out"
    )
    assert_rows(
        result.paths, [(2, 1, [1, 2], math.log(8 / 27)), (3, 1, [1], math.log(2 / 3))]
    )
    assert ("transition", 1, "2", 1, 2 / 3) in collect_rows(result.estimates)


def test_tagger_output_is_empty_without_annotations(spark, tmp_path):
    assert tagger_train_apply_job(
        spark, write_observations(tmp_path, [(1, 0, "a", None)])
    ).isEmpty()


def test_exported_model_reproduces_holdout_topics(spark, data_dir):
    rows = {
        (row.kind, row.item): row
        for row in topic_fit_apply_job(spark, data_dir).collect()
    }
    model = {item: row for (kind, item), row in rows.items() if kind == "term"}
    prior = rows["prior", ""].weights
    papers = brute_force.corpus(data_dir)
    holdout = [paper for paper in papers if paper["paper_no"] % 5 == 0]
    doc_freq = Counter(
        term for p in papers if p["paper_no"] % 5 for term in set(p["terms"])
    )
    idf = {
        term: math.log((len(papers) - len(holdout) + 1) / (n + 1))
        for term, n in doc_freq.items()
    }
    assert {term: row.idf for term, row in model.items()} == pytest.approx(idf)
    assert (
        len(rows) == len(model) + 1 + len(holdout)
        and len(prior) == 10
        and min(prior) > 0
    )
    if model:
        assert np.sum([row.weights for row in model.values()], axis=0) == pytest.approx(
            [1] * 10
        )

    topics = []
    for paper in holdout:
        row = rows["paper", str(paper["paper_no"])]
        gamma = brute_force.infer_dirichlet_params(paper["terms"], model, prior)
        topic_distribution = np.zeros(10) if gamma is None else gamma / gamma.sum()
        assert row.weights == pytest.approx(topic_distribution, abs=1e-6)
        assert row.topic == (None if gamma is None else topic_distribution.argmax() + 1)
        topics.append(row.topic)
    if len(holdout) >= 50:
        counts = [Counter(paper["terms"]) for paper in holdout]
        tfidf = np.array(
            [[tf[term] * weight for term, weight in idf.items()] for tf in counts]
        )
        assert_similar_papers_share_topics(tfidf, topics)


def test_holdout_job_reports_high_agreement_between_export_and_fit(
    spark, sample_dir, tmp_path
):
    settings = TopicSettings(n_topics=4, seed=7, vocabulary_size=2000, iterations=5)
    result = topic_holdout.run(spark, sample_dir, f"{tmp_path}/out", settings=settings)
    report_df = spark.read.csv(
        f"{tmp_path}/out/agreement", header=True, inferSchema=True
    )
    assert collect_rows(report_df) == [(result.unseen.count(), result.n_different)]
    assert result.n_different < 0.1 * result.unseen.count()
    assert (
        result.export.terms.table.count() == 2000 and len(set(result.export.prior)) == 4
    )
