"""Check topic model invariants and quality, since fitted topics have no fixed expected values."""

import csv
import itertools
import math
import random
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest

from termloom.jobs import topic_modelling
from termloom.jobs.resumable_topics import ResumableTopics
from termloom.operators.topics import tuning
from termloom.operators.topics.lda import TopicFeatures, TopicModel, TopicSettings
from termloom.operators.topics.optimizer import TERM_PRIOR
from termloom.plans import features, files_sql, topic_fitting
from termloom.sources.datasets import (
    PAPER_KEY,
    read_paper_terms,
    read_saved_topics,
    materialize_paper_bags,
)
from tests.support import brute_force, tables
from tests.support.compare import assert_rows, read_rows, collect_rows, run_sql

corpus = cache(brute_force.corpus)

SUBJECTS = ("graph", "vision", "reward")
PLANTED_TOPIC_SETTINGS = TopicSettings(n_topics=5, iterations=8)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write synthetic papers on three subjects with distinct vocabularies, titled by subject."""
    rng, papers = random.Random(3), []
    for paper_no in range(90):
        subject = SUBJECTS[paper_no % 3]
        words = [subject + rng.choice("abcdefghijkl") for _ in range(40)]
        noise = ["Figure"] * (60 if paper_no % 2 else 0)
        papers.append(
            (paper_no, paper_no, 2000, subject, None, " ".join(words + noise + ["x1"]))
        )
    papers.append((90, 90, None, "copy", None, papers[0][-1]))
    papers.append((91, 91, 2001, "empty", None, "the x2"))
    records = [
        f"{i},{year or ''},{title},,{body}" for _, i, year, title, _, body in papers
    ]
    csv_texts = [
        "\n".join([tables.PAPER_HEADER, *records]),
        f'{tables.PAPER_HEADER}\n1,2,"a"b,c,d',
    ]
    return tables.write_tables(
        tmp_path_factory.mktemp("planted"),
        papers=papers,
        csv_files=[
            (i, "papers", tables.at(1, 1), text) for i, text in enumerate(csv_texts)
        ],
    )


def purity(subjects_and_topics):
    """Return cluster purity: the fraction of papers matching their topic's most common subject."""
    subject_counts = defaultdict(Counter)
    for subject, topic in subjects_and_topics:
        subject_counts[topic][subject] += 1
    return sum(max(c.values()) for c in subject_counts.values()) / len(
        subjects_and_topics
    )


def within_between_similarity_ratio(similarity, groups, mask):
    """Return the ratio of mean within-group to between-group similarity for pairs in `mask`."""
    same_group = np.equal.outer(groups, groups)
    return similarity[same_group & mask].mean() / similarity[~same_group & mask].mean()


def assert_similar_papers_share_topics(matrix, topics):
    """Assert that mean cosine similarity within topics is at least 1.5 times that between topics.

    `topics` holds the assigned topic, or None, for each row of the TF-IDF matrix.
    """
    vectors = matrix[[topic is not None for topic in topics]]
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    groups = [topic for topic in topics if topic]
    assert (
        within_between_similarity_ratio(
            normalized @ normalized.T, groups, ~np.eye(len(normalized), dtype=bool)
        )
        >= 1.5
    )


def assert_topics_coherent(rows, term_lists):
    topics = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.rank):
        topics[row.topic].append(row)
    assert sorted(topics) == list(range(10))
    for terms in topics.values():
        weights = [row.weight for row in terms]
        assert [row.rank for row in terms] == list(range(1, 51))
        assert len({row.term for row in terms}) == 50
        assert (
            weights == sorted(weights, reverse=True)
            and weights[-1] > 0
            and sum(weights) <= 1
        )
    groups, words = zip(*[(row.topic, row.term) for row in rows if row.rank <= 10])
    occurrence = np.array(
        [[word in doc_terms for word in words] for doc_terms in map(set, term_lists)],
        float,
    )
    cooccurrence = occurrence.T @ occurrence
    jaccard = cooccurrence / (
        np.add.outer(cooccurrence.diagonal(), cooccurrence.diagonal()) - cooccurrence
    )
    assert (
        within_between_similarity_ratio(
            jaccard, groups, np.not_equal.outer(words, words)
        )
        >= 1.5
    )


def test_topics_group_cooccurring_terms(spark, sample_dir):
    rows = topic_fitting.lda_fit(spark, sample_dir).collect()
    term_lists = [paper["terms"] for paper in corpus(sample_dir)]
    assert_topics_coherent(rows, term_lists)
    vocabulary, _ = brute_force.tfidf_matrix(term_lists)
    assert all(vocabulary[row.term_index] == row.term for row in rows)


def test_bigrams_appear_in_top_terms(spark, sample_dir):
    rows = topic_fitting.lda_bigram_topics(spark, sample_dir).collect()
    terms_with_bigrams = [
        [*paper["terms"], *map(" ".join, itertools.pairwise(paper["terms"]))]
        for paper in corpus(sample_dir)
    ]
    assert_topics_coherent(rows, terms_with_bigrams)
    assert any(" " in row.term for row in rows)


def test_stemmed_topics_list_one_form_per_stem(spark, sample_dir):
    head_terms = dict(
        collect_rows(
            features.stem_groups(spark, sample_dir).select("term", "head_term")
        )
    )
    rows = topic_fitting.lda_stemmed_topics(spark, sample_dir).collect()
    assert all(head_terms[row.term] == row.term for row in rows)
    merged = [
        [head_terms.get(term, term) for term in paper["terms"]]
        for paper in corpus(sample_dir)
    ]
    assert_topics_coherent(rows, merged)


def test_topics_group_similar_papers(spark, sample_dir):
    mixtures = topic_fitting.lda_topic_mixture(spark, sample_dir)
    rows_by_paper = {row.paper_no: row for row in mixtures.collect()}
    rows = [rows_by_paper.pop(paper["paper_no"]) for paper in corpus(sample_dir)]
    _, matrix = brute_force.tfidf_matrix(
        [paper["terms"] for paper in corpus(sample_dir)]
    )
    nonzero_mask = matrix.any(axis=1)
    assert not rows_by_paper
    for row, has_weight in zip(rows, nonzero_mask):
        assert len(row.mixture) == 10 and min(row.mixture) >= 0
        assert sum(row.mixture) == pytest.approx(float(has_weight))
        assert row.topic == (np.argmax(row.mixture) + 1 if has_weight else None)
    assert_similar_papers_share_topics(matrix, [row.topic for row in rows])


def test_resumable_job_groups_similar_papers(spark, sample_dir):
    topics = dict(
        collect_rows(
            topic_fitting.topic_model_resume(spark, sample_dir).drop("n_terms")
        )
    )
    _, matrix = brute_force.tfidf_matrix(
        [paper["terms"] for paper in corpus(sample_dir)]
    )
    assert_similar_papers_share_topics(
        matrix, [topics[p["paper_no"]] for p in corpus(sample_dir)]
    )


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_single_pass_processes_each_paper_exactly_once(spark, n_partitions):
    unique_term_expr = "array(named_struct('term', string(id), 'tf', 3L)) AS bag"
    bags = spark.range(300).selectExpr("id", unique_term_expr)
    settings = TopicSettings(4, iterations=1)
    fitted = TopicFeatures.fit(bags, ["id"], settings)
    repartitioned = TopicFeatures(
        fitted.documents.repartition(n_partitions), fitted.vocabulary
    )
    term_totals = (
        TopicModel.fit(repartitioned, settings).lda.topicsMatrix().toArray().sum(axis=1)
    )
    assert term_totals == pytest.approx([4 * TERM_PRIOR + 3 * math.log(301 / 2)] * 300)


def test_exported_model_matches_fitted_model_on_unseen_papers(spark, sample_dir):
    actual = {
        r.paper_no: r
        for r in topic_fitting.lda_unseen_papers(spark, sample_dir).collect()
    }
    papers = corpus(sample_dir)
    latest_year = max(paper["year"] or 0 for paper in papers)
    unseen = [paper["paper_no"] for paper in papers if paper["year"] == latest_year]
    assert len(actual) == len(papers) and {
        n for n in actual if actual[n].unseen
    } == set(unseen)
    _, matrix = brute_force.tfidf_matrix([paper["terms"] for paper in papers])
    topics = [
        actual[p["paper_no"]].topic if p["year"] == latest_year else None
        for p in papers
    ]
    assert_similar_papers_share_topics(matrix, topics)

    bags = materialize_paper_bags(spark, sample_dir)
    settings = TopicSettings()
    train_features = TopicFeatures.fit(
        bags.filter(~bags.paper_no.isin(unseen)), PAPER_KEY, settings
    )
    all_features = TopicFeatures.build(bags, PAPER_KEY, train_features.vocabulary)
    assignments = TopicModel.fit(train_features, settings).assign(all_features)
    expected = dict(collect_rows(assignments.select("paper_no", "topic")))
    assert (
        np.mean([expected[paper_no] == actual[paper_no].topic for paper_no in unseen])
        > 0.9
    )


def test_topic_count_sweep(spark, sample_dir):
    rows = topic_fitting.lda_topic_count_sweep(spark, sample_dir).collect()
    papers_by_term = defaultdict(set)
    for paper in corpus(sample_dir):
        for term in paper["terms"]:
            papers_by_term[term].add(paper["paper_no"])
    _, matrix = brute_force.tfidf_matrix(
        [paper["terms"] for paper in corpus(sample_dir)]
    )
    for k in (5, 10, 20):
        topics = [row for row in rows if row.k == k]
        assert sorted(row.topic for row in topics) == list(range(k))
        assert sum(row.n_papers for row in topics) == matrix.any(axis=1).sum()
        assert len({term for row in topics for term in row.top_terms}) >= 3 * k
    for row in rows:
        pairs = itertools.combinations(
            [papers_by_term[term] for term in row.top_terms], 2
        )
        expected = sum(math.log((len(a & b) + 1) / len(a)) for a, b in pairs)
        assert len(row.top_terms) == 10 and row.coherence == pytest.approx(expected)


def test_nmf_is_close_to_optimal_low_rank_approximation(spark, data_dir):
    rows = collect_rows(topic_fitting.nmf_topics(spark, data_dir))
    factors = {(side, item): values for side, item, values in rows}
    vocabulary, matrix = brute_force.tfidf_matrix(
        [paper["terms"] for paper in corpus(data_dir)]
    )
    paper_factors = [
        factors["paper", str(paper["paper_no"])] for paper in corpus(data_dir)
    ]
    term_factors = [factors["term", term] for term in vocabulary]
    assert len(rows) == len(paper_factors) + len(term_factors)
    assert all(0 <= value < math.inf for values in factors.values() for value in values)
    residual = (
        matrix
        - np.reshape(paper_factors, (-1, 10)) @ np.reshape(term_factors, (-1, 10)).T
    )
    max_explained = np.linalg.eigvalsh(matrix @ matrix.T)[-10:].sum()
    assert (matrix**2).sum() - (residual**2).sum() >= 0.85 * max_explained


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_fit_handles_tiny_and_empty_corpora(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assignments = topic_fitting.topic_assignments(spark, data_dir).collect()
    expected = [
        (p["paper_no"], p["year"], p["title"], bool(p["terms"]))
        for p in corpus(data_dir)
    ]
    assert_rows([(*row[:3], row.topic is not None) for row in assignments], expected)
    n_terms = len({term for paper in corpus(data_dir) for term in paper["terms"]})
    topic_rows = topic_fitting.lda_describe_topics(spark, data_dir).collect()
    assert [sorted(row.term_indices) for row in topic_rows] == [[*range(n_terms)]] * (
        n_terms and 10
    )


def test_job_outputs_one_row_per_ingested_paper(spark, data_dir):
    records = run_sql(files_sql.PAPER_RECORDS, data_dir).to_pylist()
    papers = [record for record in records if record["full_text"] is not None]
    extract_terms = brute_force.make_term_extractor(data_dir)
    _, matrix = brute_force.tfidf_matrix(
        [extract_terms(paper["full_text"]) for paper in papers]
    )
    expected = [
        (p["year"], p["title"], bool(weights.any()))
        for p, weights in zip(papers, matrix)
    ]
    rows = collect_rows(topic_fitting.topic_model_job(spark, data_dir))
    assert_rows(
        [(year, title, topic is not None) for year, title, topic in rows], expected
    )
    if len(papers) > 100:
        # The output has no key column, so only papers with a unique (year, title) can be matched.
        key_counts = Counter(row[:2] for row in rows)
        topics = {row[:2]: row[2] for row in rows if key_counts[row[:2]] == 1}
        matched_topics = [
            topics.get((paper["year"], paper["title"])) for paper in papers
        ]
        assert_similar_papers_share_topics(matrix, matched_topics)


def test_reloaded_model_matches_fitted_model_assignments(spark, awkward_dir):
    topics = dict(
        collect_rows(
            topic_fitting.lda_topic_mixture(spark, awkward_dir).drop("mixture")
        )
    )
    lengths = {paper["paper_no"]: len(paper["terms"]) for paper in corpus(awkward_dir)}
    expected = [
        (paper_no, length, topics[paper_no]) for paper_no, length in lengths.items()
    ]
    assert_rows(topic_fitting.topic_model_resume(spark, awkward_dir), expected)


def test_refit_handles_corpus_with_only_noise_words(spark, awkward_dir):
    rows = topic_fitting.lda_stop_word_refit(spark, awkward_dir).collect()
    removed_terms = {(row.fit, row.term.lower()) for row in rows if row.stopped}
    assert (0, "x") in removed_terms
    assert not any((row.fit - 1, row.term.lower()) in removed_terms for row in rows)


def test_seeded_fit_is_independent_of_input_partitioning(spark, planted_dir):
    bags = materialize_paper_bags(spark, planted_dir)
    first, second = (
        TopicModel.fit(
            TopicFeatures.fit(bags.repartition(n), PAPER_KEY, PLANTED_TOPIC_SETTINGS),
            PLANTED_TOPIC_SETTINGS,
        )
        for n in (1, 5)
    )
    assert np.allclose(
        first.lda.topicsMatrix().toArray(), second.lda.topicsMatrix().toArray()
    )


def test_refit_adds_top_term_of_multiple_topics_to_stop_words(spark, planted_dir):
    bags = materialize_paper_bags(spark, planted_dir)
    refit = tuning.refit_without_noise(
        bags, PAPER_KEY, PLANTED_TOPIC_SETTINGS, max_refits=1, min_topics=2
    )
    rows = refit.leaders.collect()
    removed_terms = {row.term for row in rows if row.stopped}
    assert "Figure" in removed_terms and {row.fit for row in rows} == {0, 1}
    assert not removed_terms & {row.term for row in rows if row.fit == 1}
    assert sorted(refit.stop_words) == sorted(map(str.lower, removed_terms))


def test_refit_reports_remaining_noise_words(spark, planted_dir, caplog):
    bags = materialize_paper_bags(spark, planted_dir)
    refit = tuning.refit_without_noise(
        bags, PAPER_KEY, PLANTED_TOPIC_SETTINGS, max_refits=0, min_topics=2
    )
    assert (
        "figure" in refit.remaining_noise
        and not refit.stop_words
        and "figure" in caplog.text
    )
    flags = (
        refit.leaders.filter("term = 'Figure'").select("noise", "stopped").distinct()
    )
    assert_rows(flags, [(True, False)])


def read_single_csv(folder):
    (part_file,) = Path(folder).glob("*.csv")
    return list(csv.reader(part_file.read_text().splitlines()))


def test_job_writes_assignments_topic_table_top_words_and_model(
    spark, planted_dir, tmp_path
):
    output = f"{tmp_path}/out"
    run = topic_modelling.run(
        spark, planted_dir, output, settings=PLANTED_TOPIC_SETTINGS
    )
    rows = run.assignments.collect()
    assert len(rows) == 92 and (2001, "empty", None) in rows
    assert (
        purity([(row.title, row.topic) for row in rows if row.title in SUBJECTS]) > 0.8
    )
    assert run.model.vocabulary.size == 38
    assert spark.read.parquet(f"{output}/rejected").select("file_id").collect() == [
        (1,)
    ]

    header, *topics = read_single_csv(f"{output}/topic_table")
    assert header == ["index", "topic", "termIndices", "termWeights"]
    assert [row[1] for row in topics] == list("01234")
    _, *words = read_single_csv(f"{output}/top_words")
    assert len(words) == 5 * 20 and "x" not in {row[3] for row in words}

    terms = read_paper_terms(spark, planted_dir)
    predictions = read_saved_topics(spark, output).infer(terms, PAPER_KEY)
    assert (
        purity([(row.paper_no % 3, row.topic) for row in predictions.collect()]) > 0.8
    )
    with pytest.raises(FileExistsError):
        topic_modelling.run(spark, planted_dir, output, settings=PLANTED_TOPIC_SETTINGS)


def test_strict_job_streams_valid_csv_and_fails_on_malformed_csv(
    spark, planted_dir, tmp_path
):
    for row in read_rows(planted_dir, "csv_files"):
        (tmp_path / f"{row['file_id']}.csv").write_text(row["csv_text"])
    run = topic_modelling.run_strict(
        spark, f"{tmp_path}/0.csv", f"{tmp_path}/a", settings=PLANTED_TOPIC_SETTINGS
    )
    rows = run.assignments.collect()
    assert len(rows) == 92 and purity([(row.title, row.topic) for row in rows]) > 0.8
    with pytest.raises(Exception, match="Unescaped quote"):
        topic_modelling.run_strict(spark, f"{tmp_path}/1.csv", f"{tmp_path}/b")


def test_resumed_fit_matches_uninterrupted_fit(
    spark, planted_dir, tmp_path, monkeypatch
):
    expected = collect_rows(
        ResumableTopics(
            spark, planted_dir, f"{tmp_path}/whole", PLANTED_TOPIC_SETTINGS
        ).assign()
    )
    by_paper = {row[0]: row[1:] for row in expected}
    assert (
        by_paper[0] == by_paper[90]
        and by_paper[0][0] == 41
        and by_paper[91] == (1, None)
    )

    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    work_dir = tmp_path / "stopped"
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(TopicModel, "fit", raise_interrupt)
        ResumableTopics(
            spark, planted_dir, str(work_dir), PLANTED_TOPIC_SETTINGS
        ).assign()
    (work_dir / "model" / "0-half-written").mkdir(parents=True)
    (work_dir / "model" / "0-half-written" / "data").write_text("made-up debris")

    # The input path does not exist, so any attempt to rerun a completed stage would fail.
    assert_rows(
        ResumableTopics(
            spark, f"{tmp_path}/gone", str(work_dir), PLANTED_TOPIC_SETTINGS
        ).assign(),
        expected,
    )
    files = sorted(work_dir.rglob("*"))
    assert_rows(
        ResumableTopics(
            spark, f"{tmp_path}/gone", str(work_dir), PLANTED_TOPIC_SETTINGS
        ).assign(),
        expected,
    )
    assert sorted(work_dir.rglob("*")) == files


def test_resume_rejects_changed_settings(spark, planted_dir, tmp_path):
    ResumableTopics(spark, planted_dir, str(tmp_path), PLANTED_TOPIC_SETTINGS)
    with pytest.raises(ValueError, match="other settings"):
        ResumableTopics(spark, planted_dir, str(tmp_path))
