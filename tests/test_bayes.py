"""Tests for Naive Bayes on a textbook example and for variants with no SQL equivalent."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from termloom.jobs import review_model
from termloom.operators.bayes.model import NaiveBayesModel
from termloom.plans import bayes, bayes_sql
from termloom.sources.datasets import REVIEW_KEY, read_reviews
from termloom.sources.tables import read_table
from tests.support import tables
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    read_rows,
    collect_rows,
)
from tests.support.faults import stop_at_commit
from tests.support.shuffles import count_shuffled_rows

# The worked sentiment example from Jurafsky and Martin, Speech and Language Processing.
TEXTBOOK_REVIEWS = [
    ("just plain boring", 0),
    ("entirely predictable and lacks energy", 0),
    ("no surprises and very few laughs", 0),
    ("very powerful", 1),
    ("the most fun film of the summer", 1),
]


def documents(spark, labelled_texts):
    rows = [(i, text.split(), label) for i, (text, label) in enumerate(labelled_texts)]
    return spark.createDataFrame(rows, "id int, tokens array<string>, label int")


@pytest.mark.parametrize(
    "binary, positive_scores",
    [
        (False, [-10.325031, -3.184974, -0.916291, -0.916291]),
        (True, [-10.219757, -3.555348, -0.916291, -0.916291]),
    ],
)
def test_scores_match_textbook_example(spark, binary, positive_scores):
    model = NaiveBayesModel.train(documents(spark, TEXTBOOK_REVIEWS), binary=binary)
    texts = ["predictable with no fun", "the best movie", "zzz", ""]
    scored_df = model.score(documents(spark, [(text, None) for text in texts]), ["id"])
    scores = [row.log_score for row in scored_df.orderBy("label", "id").collect()]
    negative_scores = [-9.703613, -4.037186, -0.510826, -0.510826]
    assert scores == pytest.approx(negative_scores + positive_scores, abs=1e-6)


def test_predict_counts_repeated_tokens_unless_deduplicated(spark):
    model = NaiveBayesModel.train(documents(spark, TEXTBOOK_REVIEWS), binary=True)
    review_df = documents(spark, [("fun fun fun boring", None)])
    assert model.predict(review_df, ["id"]).first().predicted == 1
    assert model.predict(review_df, ["id"], dedupe=True).first().predicted == 0


def test_priors_are_independent_of_label_order(spark):
    priors_df = NaiveBayesModel.train(
        documents(spark, [("a", 7), ("b", 0), ("", 0)])
    ).priors()
    assert_rows(
        priors_df.select("label", "log_prior"),
        [(0, math.log(2 / 3)), (7, math.log(1 / 3))],
    )


def test_predict_breaks_ties_by_lowest_label(spark):
    model = NaiveBayesModel.train(documents(spark, [("b", 1), ("a", 0)]))
    assert (
        model.predict(documents(spark, [("a b", None)]), ["id"]).first().predicted == 0
    )


def test_empty_vocabulary_falls_back_to_priors(spark):
    model = NaiveBayesModel.train(documents(spark, [("", 1), ("", 1), ("", 0)]))
    assert_rows(
        model.predict(documents(spark, [("a", None)]), ["id"]),
        [(0, 1, math.log(2 / 3))],
    )


def test_supports_hundreds_of_classes(spark):
    labelled_df = documents(
        spark, [(f"shared w{label} w{label}", label) for label in range(400)]
    )
    predictions_df = NaiveBayesModel.train(labelled_df).predict(labelled_df, ["id"])
    assert_rows(
        predictions_df.drop("log_score"), [(label, label) for label in range(400)]
    )


def skewed_corpus(spark):
    """Build synthetic documents with three frequent tokens (one long) and one rare token each."""
    texts = [f"{'the of ' * (50 + i % 3)} {'x' * 65} rare{i}" for i in range(200)]
    return documents(spark, [(text, i % 3) for i, text in enumerate(texts)])


def test_large_model_shuffles_only_rare_tokens(spark, little_fits_broadcast):
    corpus_df = skewed_corpus(spark)
    model = NaiveBayesModel.train(corpus_df)
    assert not model.counts.small
    assert (
        count_shuffled_rows(spark, lambda: model.predict(corpus_df, ["id"]).collect())
        < 2000
    )


def test_large_and_small_model_scores_match_on_edge_cases(spark, request):
    rows = [
        (1, ["the", "rare7", "unseen", None, "rare7", "x" * 65]),
        (2, ["rare1"]),
        (2, ["of", "rare2"]),
        (None, ["the"]),
        (None, ["rare3"]),
        (3, ["unseen"]),
        (4, []),
        (5, None),
    ]
    edge_cases_df = spark.createDataFrame(rows, "id int, tokens array<string>")
    broadcast_scores = collect_rows(
        NaiveBayesModel.train(skewed_corpus(spark)).score(edge_cases_df, ["id"])
    )
    request.getfixturevalue("little_fits_broadcast")
    assert_rows(
        NaiveBayesModel.train(skewed_corpus(spark)).score(edge_cases_df, ["id"]),
        broadcast_scores,
    )


def test_paper_year_predictions_match_sql_without_broadcast(
    spark, data_dir, nothing_fits_broadcast
):
    assert_matches_sql(
        bayes.nb_paper_year(spark, data_dir), bayes_sql.PAPER_YEARS, data_dir
    )


def test_language_holdout_accuracy(spark, sample_dir):
    rows = bayes.nb_language_holdout(spark, sample_dir).collect()
    assert np.mean([row.lang == row.predicted for row in rows]) > 0.95


def test_pruned_model_approximates_full_model_and_round_trips(
    spark, sample_dir, tmp_path
):
    reviews_df = read_reviews(spark, sample_dir)
    unlabelled_df = reviews_df.filter(F.isnull("label"))
    model = NaiveBayesModel.train(reviews_df)
    pruned = model.pruned(model.vocabulary_size // 2)
    assert pruned.vocabulary().count() == model.vocabulary_size // 2
    exact, bounded = (
        sorted(collect_rows(m.predict(unlabelled_df, REVIEW_KEY)))
        for m in (model, pruned)
    )
    assert (
        np.mean([a[:2] == b[:2] for a, b in zip(exact, bounded, strict=True)]) >= 0.93
    )
    pruned.save(f"{tmp_path}/model")
    reloaded = NaiveBayesModel.load(spark, f"{tmp_path}/model")
    assert_rows(reloaded.predict(unlabelled_df, REVIEW_KEY), bounded)


def test_bounded_model_is_exact_below_vocabulary_limit(spark, awkward_dir):
    exact = collect_rows(bayes.naive_bayes_job(spark, awkward_dir).drop("log_score"))
    assert_rows(bayes.nb_bounded_model(spark, awkward_dir), exact)


def test_bounded_model_approximates_full_model_above_vocabulary_limit(spark, tmp_path):
    rng = np.random.default_rng(0)
    timestamp = tables.at(1, 1)
    reviews = []
    for review_id in range(12_000):
        # Synthetic words with skewed frequencies; every other word's parity encodes the sentiment.
        sentiment, word_ids = review_id % 2, (10 ** rng.uniform(0, 6, 30)).astype(int)
        word_ids[::2] = word_ids[::2] // 2 * 2 + sentiment
        label = sentiment if review_id % 5 else None
        reviews.append(
            (
                review_id,
                1,
                timestamp,
                timestamp,
                [f"w{word_id}" for word_id in word_ids],
                label,
            )
        )
    input_dir = tables.write_tables(tmp_path, reviews=reviews)
    assert (
        bayes.nb_vocabulary(spark, input_dir).count() > 1.3 * bayes.BOUNDED_MODEL_TERMS
    )
    exact = dict(
        collect_rows(bayes.naive_bayes_job(spark, input_dir).drop("log_score"))
    )
    bounded = dict(collect_rows(bayes.nb_bounded_model(spark, input_dir)))
    assert (
        0.93
        <= np.mean([bounded[review_id] == exact[review_id] for review_id in exact])
        < 1
    )


def refined_predictions(reviews):
    labelled = [review for review in reviews if review["label"] is not None]
    labels = sorted({review["label"] for review in labelled})
    vocabulary = {token for review in labelled for token in review["tokens"] or []} - {
        None
    }
    term_frequencies = {
        review["review_id"]: Counter(
            t for t in review["tokens"] or [] if t in vocabulary
        )
        for review in reviews
    }
    hard_labels = {
        review["review_id"]: np.equal(labels, review["label"]) * 1.0
        for review in labelled
    }
    soft_labels = {}
    for _ in range(6 if labels else 0):
        weights, counts = {**hard_labels, **soft_labels}, {
            token: np.ones(len(labels)) for token in vocabulary
        }
        for review_id, weight in weights.items():
            for token, n in term_frequencies[review_id].items():
                counts[token] += n * weight
        totals, log_prior = sum(counts.values()), np.log(sum(weights.values()))
        for review_id in term_frequencies.keys() - hard_labels.keys():
            score = log_prior + sum(
                n * np.log(counts[t] / totals)
                for t, n in term_frequencies[review_id].items()
            )
            soft_labels[review_id] = np.exp(score - np.logaddexp.reduce(score))
    return [
        (i, labels[probs.argmax()], float(probs.max()))
        for i, probs in soft_labels.items()
    ]


def test_semi_supervised_predictions_match_reference(spark, data_dir):
    reviews = {row["review_id"]: row for row in read_rows(data_dir, "reviews")}.values()
    assert_rows(bayes.nb_semi_supervised(spark, data_dir), refined_predictions(reviews))


def test_stored_model_resumes_and_ignores_replayed_batches(
    spark, awkward_dir, tmp_path
):
    stored_model = review_model.StoredReviewModel(spark, str(tmp_path))
    with stop_at_commit(2):
        review_model.run(spark, awkward_dir, str(tmp_path))
    assert_rows(stored_model.class_sizes(), [(0, 3), (1, 2)])

    review_model.run(spark, awkward_dir, str(tmp_path))
    stored_model.merge(read_table(spark, awkward_dir, "reviews"))
    assert_matches_sql(
        stored_model.term_counts(), bayes_sql.STORED_TERM_COUNTS, awkward_dir
    )
    assert_matches_sql(
        stored_model.classifier().priors(), bayes_sql.CLASS_PRIORS, awkward_dir
    )
    assert_matches_sql(
        stored_model.classifier().likelihoods(), bayes_sql.MODEL, awkward_dir
    )


def test_quarter_with_new_reviews_is_recomputed(spark, awkward_dir, tmp_path):
    stored_model = review_model.StoredReviewModel(spark, f"{tmp_path}/out")
    for incoming_rows in (
        tables.REVIEWS[::2],
        tables.REVIEWS[1::2],
        tables.REVIEWS[:3],
    ):
        batches_before = stored_model.table.batches()
        tables.append_table_file(tmp_path / "in", "reviews", incoming_rows)
        counts_df = review_model.run(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert stored_model.table.batches() == batches_before
    assert_matches_sql(counts_df, bayes_sql.STORED_TERM_COUNTS, awkward_dir)
    assert_rows(
        stored_model.classifier().likelihoods(),
        collect_rows(bayes.nb_train(spark, awkward_dir)),
    )
    with pytest.raises(ValueError, match="lacks reviews"):
        stored_model.merge(
            read_table(spark, awkward_dir, "reviews").filter("review_id = 0")
        )
