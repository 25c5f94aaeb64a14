"""Check that batched topic fitting scales and matches MLlib's per-document results."""

import tracemalloc
from dataclasses import replace
from threading import Barrier

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from termloom.functions.csv import unquote_field
from termloom.jobs import exported_corpus, topic_holdout
from termloom.operators import features
from termloom.operators.topics import expectation, optimizer
from termloom.operators.topics.expectation import SettledDocuments, compute_term_weights
from termloom.operators.topics.lda import TopicFeatures, TopicSettings
from termloom.operators.topics.optimizer import (
    TERM_PRIOR,
    BatchOptimizer,
    to_mllib_model,
)
from termloom.operators.topics.passes import FitState
from termloom.plans import topic_fitting
from termloom.runtime import arrow
from termloom.runtime.concurrency import run_concurrently
from termloom.sources.datasets import PAPER_KEY, read_lexicon, materialize_paper_bags
from tests.test_scaling import get_executed_plan

N_TERMS = 400
INITIAL_STATE = FitState.start(N_TERMS, 5, np.random.default_rng(1))


@pytest.fixture(scope="module")
def batch():
    """Build an Arrow batch of documents of varying length; the first two have zero weight."""
    rng = np.random.default_rng(0)
    sizes = [*range(1, 40), *range(40, N_TERMS, 17)]
    indices = [np.sort(rng.choice(N_TERMS, size, replace=False)) for size in sizes]
    weights = [rng.exponential(4.0, size) for size in sizes]
    return pa.record_batch(
        {"indices": [[], [3], *indices], "tfidf": [[], [0.0], *weights]}
    )


def mllib_vectors(spark, batch):
    rows = [
        (Vectors.sparse(N_TERMS, row["indices"], row["tfidf"]),)
        for row in batch.to_pylist()
    ]
    return spark.createDataFrame(rows, ["features"])


def test_batch_inference_matches_mllib(spark, batch):
    inferred = to_mllib_model(
        spark, INITIAL_STATE.masses, INITIAL_STATE.prior
    ).transform(mllib_vectors(spark, batch))
    expected = [row.topicDistribution.toArray() for row in inferred.collect()]
    posterior = SettledDocuments(
        batch, compute_term_weights(INITIAL_STATE.masses), INITIAL_STATE.prior
    )
    np.testing.assert_allclose(posterior.mixtures(), expected, rtol=1e-8)


def test_mixture_is_independent_of_other_documents_in_batch(batch, monkeypatch):
    def infer_mixtures(documents):
        return SettledDocuments(
            documents, compute_term_weights(INITIAL_STATE.masses), INITIAL_STATE.prior
        ).mixtures()

    batched = infer_mixtures(batch)
    assert np.array_equal(
        batched[::5], [infer_mixtures(batch[i : i + 1])[0] for i in range(0, 63, 5)]
    )
    monkeypatch.setattr(expectation, "_GROUP_CELLS", 5000)
    monkeypatch.setattr(expectation, "_BLOCK_CELLS", 500)
    assert np.array_equal(batched, infer_mixtures(batch))


def test_term_weights_are_looked_up_once_per_document(batch):
    n_documents = []

    class ArraySpy(np.ndarray):
        def take(self, terms, axis):
            n_documents.append(len(terms))
            return np.asarray(self).take(terms, axis)

    posterior = SettledDocuments(
        batch,
        compute_term_weights(INITIAL_STATE.masses).view(ArraySpy),
        INITIAL_STATE.prior,
    )
    assert sum(n_documents) == posterior.weighted.sum() == len(batch) - 2


@pytest.mark.parametrize(
    "prior", [INITIAL_STATE.prior, np.array([0.005, 0.02, 0.1, 1.0, 60.0])]
)
def test_blockwise_inference_matches_per_document_inference(batch, monkeypatch, prior):
    monkeypatch.setattr(expectation, "_GROUP_CELLS", 800)
    monkeypatch.setattr(expectation, "_BLOCK_CELLS", 500)
    topics = compute_term_weights(INITIAL_STATE.masses)
    counts = np.zeros(INITIAL_STATE.masses.shape)
    posterior = SettledDocuments(batch, topics, prior)
    for row, actual in zip(batch.to_pylist()[2:], posterior.masses[2:]):
        term_weights = topics[row["indices"]]
        gamma = np.ones(len(prior))
        prev_gamma = np.inf
        while True:
            doc_counts = term_weights * expectation._mllib_exp_digamma(gamma)
            doc_counts *= (row["tfidf"] / doc_counts.sum(axis=1))[:, None]
            if np.abs(gamma - prev_gamma).mean() <= expectation.TOLERANCE:
                break
            gamma, prev_gamma = prior + doc_counts.sum(axis=0), gamma
        counts[row["indices"]] += doc_counts
        np.testing.assert_allclose(actual, gamma, rtol=1e-10)
    np.testing.assert_allclose(posterior.expected_counts(), counts, rtol=1e-10)


def test_padding_overhead_is_under_one_eighth_for_long_documents():
    sizes = np.arange(64, 60_000)
    padding = expectation._round_up_sizes(sizes) - sizes
    assert (padding >= 0).all() and (padding < sizes / 8).all()


def test_documents_are_sorted_by_length_within_partitions(spark):
    terms = F.expr("transform(sequence(0, id * 7 % 20), n -> string(n))")
    bags = features.term_bags(spark.range(40), ["id"], terms)
    documents = TopicFeatures.fit(bags, ["id"], TopicSettings(partitions=2)).documents
    rows = documents.select(F.spark_partition_id(), F.size("indices")).collect()
    assert rows == sorted(rows) and len(rows) == 40


def test_interpolated_exp_digamma_matches_computed_within_rounding_error():
    integers = np.arange(1.0, 100.0)
    gamma = np.concatenate(
        [np.geomspace(1e-9, 1e15, 200_000), integers, np.nextafter(integers, 0)]
    )
    interpolated = expectation._interpolate_exp_digamma(gamma)
    computed = expectation._mllib_exp_digamma(gamma)
    assert (
        np.abs(interpolated - computed) < 1e-14 * np.maximum(computed, 1)
    ).all() and interpolated.min() > 0


def test_exp_digamma_interpolation_does_not_copy_input():
    gamma = np.geomspace(0.1, 1e4, 100_000)
    exp_digamma = expectation._interpolate_exp_digamma(gamma[::-1])
    tracemalloc.start()
    try:
        expectation._interpolate_exp_digamma(gamma, exp_digamma)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    # Each input value needs its segment index and that segment's four coefficients.
    assert peak < 6 * gamma.nbytes
    np.testing.assert_allclose(
        exp_digamma, expectation._mllib_exp_digamma(gamma), rtol=2e-13
    )


@pytest.mark.parametrize("n_rows", [0, 100])
def test_sum_batches_aggregates_across_partitions(spark, n_rows):
    df = spark.range(n_rows, numPartitions=7)
    vector = np.arange(20_000.0)
    total = arrow.sum_batches(
        df, lambda batch: arrow.values(batch["id"]).sum() * vector, len(vector)
    )
    assert np.array_equal(total, sum(range(n_rows)) * vector)


@pytest.mark.parametrize("n_tasks", [1, 8])
def test_term_arrays_are_counted_without_aggregation_or_shuffle(spark, n_tasks):
    arrays = [["b", "a", None, "b", "a b", "é", "", "B"], [], None, [None], ["a"] * 3]
    documents = spark.createDataFrame(enumerate(arrays), "id int, terms array<string>")
    bags = features.term_bags(documents.coalesce(n_tasks), ["id"], F.col("terms"))
    exploded = documents.select("id", F.explode_outer("terms").alias("term"))
    expected = {
        key: sorted(bag) for key, bag in features.term_bags(exploded, ["id"]).collect()
    }
    assert {key: sorted(bag) for key, bag in bags.collect()} == expected
    assert "Aggregate" not in get_executed_plan(
        bags
    ) and "Exchange" not in get_executed_plan(bags)


def test_exported_model_assigns_stored_papers_without_shuffle(spark, awkward_dir):
    assignments = topic_fitting.lda_unseen_papers(spark, awkward_dir)
    assert (
        "Exchange hashpartitioning" not in get_executed_plan(assignments)
        and assignments.count() == 12
    )


def test_holdout_papers_are_assigned_without_shuffle(
    spark, awkward_dir, tmp_path, monkeypatch
):
    plans = []
    original_write = topic_holdout.write_and_read

    def capture_plan(df, path):
        plans.append(get_executed_plan(df))
        return original_write(df, path)

    monkeypatch.setattr(topic_holdout, "write_and_read", capture_plan)
    settings = TopicSettings(2, iterations=1)
    run = topic_holdout.run(spark, awkward_dir, f"{tmp_path}/out", settings=settings)
    (assignment_plan,) = plans
    assert (
        "Exchange hashpartitioning" not in assignment_plan and not run.unseen.isEmpty()
    )


def test_stop_words_do_not_count_toward_vocabulary_size(spark):
    arrays = [["Fig", "fig", "fig", "a", "b", "b"], ["fig"], ["a", "c"]]
    documents = spark.createDataFrame(enumerate(arrays), "id int, terms array<string>")
    bags = features.term_bags(documents, ["id"], F.col("terms"))
    vocabulary_df = features.Vocabulary.fit(bags, 2, ["fig"]).table
    expected = {"a": np.log(4 / 3), "b": np.log(4 / 2)}
    assert dict(vocabulary_df.select("term", "idf").collect()) == pytest.approx(
        expected
    )


def test_exported_corpus_builds_bags_without_aggregation(
    spark, awkward_dir, tmp_path, monkeypatch
):
    plans = []
    original_materialize = exported_corpus.materialize

    def capture_plan(df):
        plans.append(get_executed_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(exported_corpus, "materialize", capture_plan)
    header = "source_id,year,title,abstract,full_text"
    (tmp_path / "papers.csv").write_text(
        f"{header}\n1,2000,A,,graph edge\n2,2001,B,,kernel\n"
    )
    (tmp_path / "authors.csv").write_text(
        "source_id,first_name,last_name,institution\n1,A,B,C\n"
    )
    lexicon = read_lexicon(spark, awkward_dir)
    settings = TopicSettings(2, iterations=1)
    papers = exported_corpus.run_folder(
        spark, str(tmp_path), f"{tmp_path}/out", lexicon, settings
    )
    (bags_plan,) = plans
    assert "Aggregate" not in bags_plan and papers.filter("topic > 0").count() == 2


def test_unquote_field_strips_quotes_without_decoding(spark):
    # Synthetic data: the last body ends with a truncated UTF-8 sequence.
    bodies = [b"", b'"', 'é "ﬁ" 𝛼'.encode(), b"a\xe2"]
    quoted = [(b'"%b"' % body.replace(b'"', b'""'),) for body in bodies]
    unquoted = unquote_field(F.col("field").cast("string")).cast("binary")
    actual = spark.createDataFrame(quoted, "field binary").select(unquoted).collect()
    assert [body for (body,) in actual] == bodies


def test_concurrent_steps_have_isolated_local_properties(spark):
    barrier = Barrier(2, timeout=60)

    def run_step(name):
        spark.sparkContext.setLocalProperty("step", name)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("step")

    assert run_concurrently(spark, lambda: run_step("a"), lambda: run_step("b")) == [
        "a",
        "b",
    ]


@pytest.mark.parametrize("size", [3, 1000])
def test_small_vocabulary_vectorizes_bags_without_aggregation(spark, awkward_dir, size):
    bags = materialize_paper_bags(spark, awkward_dir)
    small = features.Vocabulary.fit(bags, size)
    large = replace(small, terms=replace(small.terms, small=False))
    map_side, joined = (
        vocabulary.vectors(bags, PAPER_KEY) for vocabulary in (small, large)
    )
    assert sorted(map_side.collect()) == sorted(joined.collect())
    assert map_side.dtypes == joined.dtypes and "Aggregate" not in get_executed_plan(
        map_side
    )


def test_training_partition_count_is_multiple_of_default_parallelism(
    spark, monkeypatch
):
    bags = spark.range(60).selectExpr(
        "id", "array(named_struct('term', 'a', 'tf', 1L)) AS bag"
    )
    monkeypatch.setattr(features, "_LEAST_TASK_ENTRIES", 1)
    monkeypatch.setattr(features, "_MOST_TASK_ENTRIES", 10)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 5)
    assert (
        features.Vocabulary.fit(bags)
        .training_vectors(bags, ["id"])
        .rdd.getNumPartitions()
        == 10
    )


@pytest.mark.parametrize("small", [True, False])
def test_training_vectors_include_document_length_but_not_term_counts(spark, small):
    arrays = [["a", "b", "a", "rare"], ["b"], []]
    documents = spark.createDataFrame(enumerate(arrays), "id int, terms array<string>")
    bags = features.term_bags(documents, ["id"], F.col("terms"))
    fitted = features.Vocabulary.fit(bags, 2)
    vocabulary = replace(fitted, terms=replace(fitted.terms, small=small))
    vectors = vocabulary.training_vectors(bags, ["id"], 2)
    assert vectors.columns == ["id", "n_terms", "indices", "tfidf"]
    assert sorted(vectors.drop("tfidf").collect()) == [
        (0, 3, [0, 1]),
        (1, 1, [1]),
        (2, 0, []),
    ]
    assert vectors.rdd.getNumPartitions() == 2


def test_separation_avoids_self_join(spark, awkward_dir):
    assert "Join" not in get_executed_plan(
        topic_fitting.lda_topic_separation(spark, awkward_dir)
    )


def test_pass_over_large_corpus_shuffles_small_fraction_of_input(spark, monkeypatch):
    bags = spark.range(3).selectExpr(
        "id", "array(named_struct('term', 'a', 'tf', 1L)) AS bag"
    )
    n_entries = 400_000_000
    sums_per_task = features.VOCABULARY_SIZE * TopicSettings().n_topics
    vocabulary_df = features.Vocabulary.fit(bags).table.withColumn(
        "df", F.lit(n_entries)
    )
    monkeypatch.setattr(SparkContext, "defaultParallelism", 5)
    vectors = features.Vocabulary.of(vocabulary_df).training_vectors(bags, ["id"])
    assert vectors.rdd.getNumPartitions() * sums_per_task < n_entries / 10


def test_pass_processes_terms_in_bounded_chunks(spark, batch, monkeypatch):
    chunk_sizes = []

    def record_chunk_size(chunk, *model_args):
        chunk_sizes.append(arrow.lengths(chunk["indices"]).sum())
        return SettledDocuments(chunk, *model_args)

    batch_optimizer = BatchOptimizer(
        spark.createDataFrame(pa.table(batch)), learn_prior=True
    )
    baseline = batch_optimizer.one_pass(INITIAL_STATE.masses, INITIAL_STATE.prior)
    monkeypatch.setattr(
        arrow, "sum_batches", lambda table, compute, size: compute(batch)
    )
    monkeypatch.setattr(arrow, "CELL_BUDGET", 6 * N_TERMS)
    monkeypatch.setattr(optimizer, "SettledDocuments", record_chunk_size)
    for actual, expected in zip(
        batch_optimizer.one_pass(INITIAL_STATE.masses, INITIAL_STATE.prior), baseline
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-12)
    assert (
        max(chunk_sizes)
        <= 2 * N_TERMS
        < sum(chunk_sizes)
        == len(arrow.values(batch["indices"]))
    )


def test_pass_matches_mllib_topic_and_prior_updates(spark, batch):
    mllib = optimizer._get_clustering_package(spark, "mllib")
    initial_model = optimizer._build_jvm_model(
        spark, INITIAL_STATE.masses, INITIAL_STATE.prior
    )
    converter = getattr(
        getattr(optimizer._get_clustering_package(spark, "ml"), "LDA$"), "MODULE$"
    )
    online = mllib.OnlineLDAOptimizer().setMiniBatchFraction(1.0).setKappa(0.0)
    online.setOptimizeDocConcentration(True).setSampleWithReplacement(False)
    online.setGammaShape(optimizer._ZERO_VARIANCE_GAMMA_SHAPE)
    settings = (
        mllib.LDA()
        .setK(len(INITIAL_STATE.prior))
        .setDocConcentration(initial_model.docConcentration())
    )
    vectors = converter.getOldDataset(mllib_vectors(spark, batch)._jdf, "features")
    online.initialize(vectors, settings.setTopicConcentration(TERM_PRIOR))
    online.setLambda(initial_model.topicsMatrix().transpose().asBreeze())
    expected = online.next().getLDAModel(None)

    documents = spark.createDataFrame(pa.table(batch)).repartition(3)
    lambda_, prior = BatchOptimizer(documents, learn_prior=True).one_pass(
        INITIAL_STATE.masses, INITIAL_STATE.prior
    )
    for actual, jvm_values in (lambda_, expected.topicsMatrix()), (
        prior,
        expected.docConcentration(),
    ):
        np.testing.assert_allclose(
            actual.ravel("F"), optimizer._fetch_jvm_array(spark, jvm_values), rtol=1e-8
        )
    assert not np.allclose(prior, INITIAL_STATE.prior)
