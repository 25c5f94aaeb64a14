"""Test inference with a saved topic model against a per-paper reference implementation."""

import math
from collections import defaultdict
from functools import cache

import numpy as np
import pytest

from termloom.functions.arrays import dominant_topic
from termloom.operators.topics import inference, reports
from termloom.plans import saved_topics
from tests.support import brute_force
from tests.support.compare import assert_rows, read_rows, collect_rows

inferred = cache(brute_force.inferred_corpus)


def get_assigned_papers(data_dir):
    return [paper for paper in inferred(data_dir) if paper["topic"]]


def group_papers_by_year(data_dir):
    papers_by_year = defaultdict(list)
    for paper in get_assigned_papers(data_dir):
        if paper["year"] is not None:
            papers_by_year[paper["year"]].append(paper)
    return papers_by_year


def mean_mixture(papers):
    return np.mean([paper["mixture"] for paper in papers], axis=0).tolist()


def test_digamma_matches_known_values():
    expected = [
        -np.euler_gamma,
        -np.euler_gamma - 2 * math.log(2),
        1.5 - np.euler_gamma,
    ]
    assert inference.digamma(np.array([1.0, 0.5, 3.0])) == pytest.approx(
        expected, abs=1e-13
    )


def test_infer_topic_mixture_matches_reference(spark, data_dir):
    expected = [
        (paper["paper_no"], topic, proportion, topic == paper["topic"])
        for paper in get_assigned_papers(data_dir)
        for topic, proportion in enumerate(paper["mixture"], 1)
    ]
    assert_rows(saved_topics.infer_topic_mixture(spark, data_dir), expected)


def test_papers_without_weighted_terms_have_null_topic(spark, awkward_dir):
    expected = [(paper["paper_no"], paper["topic"]) for paper in inferred(awkward_dir)]
    assert (13, None) in expected
    assert_rows(saved_topics.dominant_topic(spark, awkward_dir), expected)


def test_dominant_topic_breaks_ties_by_lowest_index(spark):
    mixtures = [([0.2, 0.4, 0.4],), ([0.5, 0.5 + 1e-12],), ([0.0, 0.0],), (None,)]
    topics_df = spark.createDataFrame(mixtures, "m array<double>").select(
        dominant_topic("m")
    )
    assert collect_rows(topics_df) == [(2,), (1,), (None,), (None,)]


def test_yearly_topic_aggregates_match_reference(spark, data_dir):
    means = [
        (year, mean_mixture(papers))
        for year, papers in group_papers_by_year(data_dir).items()
    ]
    assert_rows(saved_topics.vector_to_array(spark, data_dir), means)
    expected = [
        (year, topic, sum(paper["topic"] == topic for paper in papers), proportion)
        for year, papers in group_papers_by_year(data_dir).items()
        for topic, proportion in enumerate(mean_mixture(papers), 1)
    ]
    assert_rows(saved_topics.topics_per_year(spark, data_dir), expected)


def test_top_papers_are_ranked_by_topic_proportion(spark, data_dir):
    expected = []
    for i in range(10):
        ranked = sorted(
            get_assigned_papers(data_dir),
            key=lambda p: (-round(p["mixture"][i], 6), p["paper_no"]),
        )
        for rank, paper in enumerate(ranked[:10], 1):
            fields = [paper[name] for name in ("paper_no", "year", "title")]
            expected.append((i + 1, rank, *fields, paper["mixture"][i]))
    assert_rows(saved_topics.topic_top_papers(spark, data_dir), expected)


def test_institution_topic_profile_matches_reference(spark, data_dir):
    ids_by_institution = defaultdict(set)
    expected = []
    for author in read_rows(data_dir, "authors"):
        if None not in (author["institution"], author["source_id"]):
            ids_by_institution[author["institution"]].add(author["source_id"])
    for institution, source_ids in ids_by_institution.items():
        if papers := [
            paper
            for paper in get_assigned_papers(data_dir)
            if paper["source_id"] in source_ids
        ]:
            topic_means = enumerate(mean_mixture(papers), 1)
            expected += [
                (institution, topic, len(papers), mean) for topic, mean in topic_means
            ]
    assert_rows(saved_topics.institution_topic_profile(spark, data_dir), expected)


def test_distinct_topic_count_is_within_one_of_exact_count(spark, data_dir):
    papers_by_scope = {
        "all": get_assigned_papers(data_dir),
        **{str(y): ps for y, ps in group_papers_by_year(data_dir).items()},
    }
    rows = collect_rows(saved_topics.distinct_topic_count(spark, data_dir))
    assert_rows(
        [row[:2] for row in rows],
        [(scope, len(ps)) for scope, ps in papers_by_scope.items()],
    )
    for scope, n_papers, n_topics in rows:
        assert (
            abs(n_topics - len({paper["topic"] for paper in papers_by_scope[scope]}))
            <= 1
        )
        assert (n_topics == 0) == (n_papers == 0)


def test_topic_perplexity_matches_reference(spark, data_dir):
    model = {row["term"]: row for row in read_rows(data_dir, "topic_model")}

    def compute_perplexity(papers):
        in_vocab = [
            (model[t], p["mixture"]) for p in papers for t in p["terms"] if t in model
        ]
        loss = -sum(
            row["idf"] * math.log(np.dot(row["weights"], mixture))
            for row, mixture in in_vocab
        )
        return (
            math.exp(loss / sum(row["idf"] for row, _ in in_vocab)) if papers else None
        )

    papers_by_scope = {
        "all": get_assigned_papers(data_dir),
        **{str(y): ps for y, ps in group_papers_by_year(data_dir).items()},
    }
    expected = [
        (scope, len(papers), compute_perplexity(papers))
        for scope, papers in papers_by_scope.items()
    ]
    assert_rows(saved_topics.topic_perplexity(spark, data_dir), expected)


def test_top_words_applies_filters_before_limit(spark):
    words = ["graph", "tensor", "Theorem", "x", "sparse"]
    rows = [(1, index, word, 1 / (index + 2)) for index, word in enumerate(words)]
    terms_df = spark.createDataFrame(
        rows, "topic int, term_index int, term string, weight double"
    )
    for n, expected in ((2, ["graph", "Theorem"]), (3, ["graph", "Theorem", "sparse"])):
        top_df = reports.top_words(terms_df, n, exclude=["tensor", "theorem"]).orderBy(
            "rank"
        )
        assert [row.term for row in top_df.collect()] == expected
