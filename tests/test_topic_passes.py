"""Check that LDA matches a NumPy variational Bayes reference and is independent of cluster setup."""

import csv
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext

from termloom.cli import main
from termloom.jobs.resumable_topics import ResumableTopics
from termloom.operators import features
from termloom.operators.topics import optimizer, passes
from termloom.operators.topics.inference import digamma
from termloom.operators.topics.lda import TopicFeatures, TopicModel, TopicSettings
from termloom.operators.topics.optimizer import TERM_PRIOR, BatchOptimizer
from termloom.operators.topics.passes import FitState
from termloom.plans import topic_fitting, topic_fitting_sql
from termloom.sources.datasets import PAPER_KEY, materialize_paper_bags
from tests.support import brute_force, tables
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows


def infer(weights, topics):
    """Return one document's Dirichlet parameters and expected term-topic counts."""
    gamma = np.ones(topics.shape[1])
    prev_gamma = np.inf
    while True:
        exp_digamma = np.exp(digamma(gamma))
        ratios = weights / (topics @ exp_digamma)
        if np.abs(gamma - prev_gamma).mean() <= 1e-3:
            return gamma, topics * np.outer(ratios, exp_digamma)
        gamma, prev_gamma = 0.1 + exp_digamma * (ratios @ topics), gamma


def reference_fit(matrix, settings):
    """Fit LDA in NumPy and return the per-pass term probabilities and final topic mixtures."""
    lambda_ = settings.random(0).gamma(10, 0.1, (matrix.shape[1], settings.n_topics))
    history = []
    for pass_no in range(1, settings.iterations + 2):
        if 1 < pass_no <= settings.iterations - 2:
            lambda_ = (
                FitState(lambda_, None).revived(settings.random(pass_no))[0].masses
            )
        topics = np.exp(digamma(lambda_) - digamma(lambda_.sum(axis=0)))
        lambda_ = np.full(lambda_.shape, TERM_PRIOR)
        mixtures = []
        for row in matrix:
            gamma, counts = infer(row[row > 0], topics[row > 0])
            lambda_[row > 0] += counts
            mixtures.append(row.any() * gamma / gamma.sum())
        history.append(lambda_ / lambda_.sum(axis=0))
    return history[:-1], np.array(mixtures)


@pytest.fixture(scope="module")
def small_dir(sample_dir, tmp_path_factory):
    """Write a subset of the sample small enough to fit one paper at a time."""
    folder = tmp_path_factory.mktemp("small")
    pq.write_table(
        pq.read_table(f"{sample_dir}/papers.parquet")[:90], folder / "papers.parquet"
    )
    for name in ("lemmas", "stop_words"):
        (folder / f"{name}.parquet").symlink_to(f"{sample_dir}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def plain(small_dir):
    papers = brute_force.corpus(small_dir)
    vocabulary, matrix = brute_force.tfidf_matrix([paper["terms"] for paper in papers])
    history, mixtures = reference_fit(matrix, TopicSettings())
    by_paper = dict(zip((paper["paper_no"] for paper in papers), mixtures))
    return SimpleNamespace(
        terms=vocabulary, total=matrix.sum(), fits=history, mixtures=by_paper
    )


def test_top_terms_match_reference_fit(spark, small_dir, plain):
    rows = sorted(topic_fitting.lda_fit(spark, small_dir).collect())
    topic_rows = sorted(topic_fitting.lda_describe_topics(spark, small_dir).collect())
    assert len(topic_rows) == 10 and all(
        plain.terms[row.term_index] == row.term for row in rows
    )
    for (topic, indices, weights), expected in zip(topic_rows, plain.fits[-1].T):
        assert indices == [row.term_index for row in rows if row.topic == topic]
        assert weights == pytest.approx(expected[indices], rel=1e-4)
        assert weights == pytest.approx(-np.sort(-expected)[:50], rel=1e-4)


def test_mixtures_match_reference_fit(spark, small_dir, plain):
    rows = topic_fitting.lda_topic_mixture(spark, small_dir).collect()
    assert len(rows) == len(plain.mixtures)
    for row in rows:
        assert row.mixture == pytest.approx(plain.mixtures[row.paper_no], abs=1e-4)


def test_topics_meet_minimum_size_and_are_cohesive(spark, sample_dir):
    rows = topic_fitting.lda_topic_separation(spark, sample_dir).collect()
    _, sizes, within, between = np.array(rows).T
    assert (
        len(rows) == 10
        and sizes.min() >= 0.02 * sizes.sum()
        and (within > between).all()
    )


def test_fit_history_accounts_for_total_weight_in_every_pass(spark, small_dir, plain):
    rows = sorted(topic_fitting.lda_fit_history(spark, small_dir).collect())
    assert [row[:2] for row in rows] == [
        (n, topic) for n in range(1, 11) for topic in range(10)
    ]
    weight, share, tv_distance, reinitialized = np.array(
        [row[2:] for row in rows], float
    ).T.reshape(4, 10, 10)
    assert weight.sum(axis=1) == pytest.approx([plain.total] * 10)
    assert share == pytest.approx(weight / plain.total)
    assert tv_distance[-1] == pytest.approx(
        np.abs(plain.fits[-1] - plain.fits[-2]).sum(axis=0) / 2
    )
    assert (
        np.array_equal(reinitialized[1:8], share[:7] < 1 / 30)
        and not reinitialized[[0, 8, 9]].any()
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_separation_matches_mean_pairwise_similarity(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    for name in ("papers", "lemmas", "stop_words"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    topics = topic_fitting.lda_topic_mixture(spark, data_dir).drop("mixture")
    topics.write.parquet(f"{tmp_path}/paper_topics.parquet")
    separation = topic_fitting.lda_topic_separation(spark, data_dir)
    assert_matches_sql(separation, topic_fitting_sql.TOPIC_SEPARATION, tmp_path)


def test_model_is_independent_of_cores_thresholds_and_partitions(
    spark, small_dir, monkeypatch
):
    bags = materialize_paper_bags(spark, small_dir)
    settings = TopicSettings(iterations=6)

    def fit(settings):
        fitted = TopicFeatures.fit(bags, PAPER_KEY, settings)
        model = TopicModel.fit(fitted, settings, learn_prior=True)
        results = (
            collect_rows(model.describe()),
            collect_rows(model.assign(fitted)),
            [(model.prior,)],
        )
        return fitted.documents.rdd.getNumPartitions(), model.probabilities, results

    fits = [fit(replace(settings, partitions=count)) for count in (1, 13)]
    monkeypatch.setattr(features, "_LEAST_TASK_ENTRIES", 100)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 5)
    fits.append(fit(settings))
    assert [n_partitions for n_partitions, *_ in fits] == [1, 13, 5]
    for _, probabilities, results in fits[1:]:
        np.testing.assert_allclose(probabilities, fits[0][1], rtol=1e-8)
        for actual, expected in zip(results, fits[0][2]):
            assert_rows(actual, expected)


def test_low_weight_topic_is_reinitialized_by_splitting_largest_topic():
    counts = np.random.default_rng(0).uniform(size=(500, 4)) * [10, 0.1, 30, 12]
    state = FitState(counts + TERM_PRIOR, np.ones(4))
    new_state, reinitialized = state.revived(np.random.default_rng(1))
    assert reinitialized == [1] and new_state.learned[:, [0, 3]] == pytest.approx(
        counts[:, [0, 3]]
    )
    assert new_state.learned.sum(axis=1) == pytest.approx(counts.sum(axis=1))
    assert new_state.learned[:, 1].sum() == pytest.approx(
        new_state.learned[:, 2].sum(), rel=0.1
    )
    assert new_state.revived(np.random.default_rng(2))[0] is new_state


def test_resumed_fit_skips_completed_passes(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(passes, "STARVING_SHARE", 0.9)
    settings = TopicSettings(4, iterations=6)
    original_one_pass = BatchOptimizer.one_pass
    calls = []
    expected = ResumableTopics(spark, awkward_dir, f"{tmp_path}/whole", settings).fit()

    def interrupt_fourth_pass(*args):
        calls.append(args)
        if len(calls) == 4:
            raise KeyboardInterrupt
        return original_one_pass(*args)

    monkeypatch.setattr(BatchOptimizer, "one_pass", interrupt_fourth_pass)
    with pytest.raises(KeyboardInterrupt):
        ResumableTopics(spark, awkward_dir, f"{tmp_path}/stopped", settings).fit()
    resumed = ResumableTopics(spark, awkward_dir, f"{tmp_path}/stopped", settings).fit()
    assert len(calls) == 6 + 1 and resumed.probabilities == pytest.approx(
        expected.probabilities
    )


def test_cli_partitions_option_is_applied_and_validated_on_resume(
    spark, awkward_dir, tmp_path
):
    command = (
        f"job resumable-topics --input {awkward_dir} --output {tmp_path} --iterations 1"
    )
    main(f"{command} --partitions 3".split())
    assert len(list(tmp_path.glob("assignments/*/*.parquet"))) == 3
    with pytest.raises(ValueError, match="partitions was 3, is 2"):
        main(f"{command} --partitions 2".split())


def test_resume_rejects_changed_inputs(spark, awkward_dir, tmp_path):
    input_dir = f"{tmp_path}/in"
    work_dir = f"{tmp_path}/work"
    tables.append_table_file(input_dir, "papers", tables.PAPERS[:3])
    for _ in range(2):
        ResumableTopics(spark, input_dir, work_dir)
    with pytest.raises(ValueError, match="other inputs .lemmas was absent"):
        ResumableTopics(spark, awkward_dir, work_dir)
    tables.append_table_file(input_dir, "papers", tables.PAPERS[3:])
    with pytest.raises(ValueError, match="papers was 1 files.* is 2 files"):
        ResumableTopics(spark, input_dir, work_dir)


def test_topic_job_writes_fit_history(spark, awkward_dir, tmp_path):
    options = "--n-topics 3 --iterations 2 --partitions 2"
    main(f"job topics --input {awkward_dir} --output {tmp_path}/out {options}".split())
    (part_file,) = tmp_path.glob("out/fit_history/*.csv")
    rows = csv.DictReader(part_file.read_text().splitlines())
    assert [
        row["pass_no"] + row["topic"] for row in rows
    ] == "10 11 12 20 21 22".split()


@pytest.mark.parametrize(
    "name", ["n_topics", "vocabulary_size", "iterations", "partitions"]
)
def test_settings_must_be_positive(name):
    with pytest.raises(ValueError, match=name):
        TopicSettings(**{name: 0})


def test_rejects_unsupported_spark_versions():
    assert (
        '"pyspark>=4.1,<4.2"'
        in (Path(__file__).parents[1] / "pyproject.toml").read_text()
    )
    with pytest.raises(RuntimeError, match="needs Spark 4.1, not 4.2.0"):
        optimizer.to_mllib_model(
            SimpleNamespace(version="4.2.0"), np.ones((2, 2)), np.ones(2)
        )
