"""Tests on small synthetic inputs, with expected results computed by hand rather than with SQL."""

from math import log

import pytest

from termloom.operators.topics import reports
from termloom.plans import bayes, features, files, profile, tagging
from tests.support.compare import assert_rows
from tests.support.tables import AUTHOR_HEADER, PAPER_HEADER, at, write_tables

PAPERS = [
    (1, 10, 2000, "A", None, "The mice, mouse graph x1"),
    (2, 10, 2000, "A", None, "The mice, mouse graph x1"),
    (3, 11, 2000, "B", "b", "graph Graph"),
    (4, 11, 2001, None, "b", "the a"),
    (5, 12, 2000, "C", "c", "graph"),
    (6, 13, None, "D", None, None),
    (7, None, 2001, "E", "e", None),
]
AUTHORS = [
    (10, "Ana", "Bel", "North"),
    (10, "Cy", None, "North"),
    (11, None, "Dun", "North"),
    (11, "Eli", "Fay", "East"),
    (11, "Eli", "Fay", "East"),
    (13, "Gor", "Hal", None),
    (99, "Ito", "Jo", "None"),
    (None, "Ka", "Lu", "West"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        papers=PAPERS,
        authors=AUTHORS,
        lemmas=[("mice", "mouse")],
        stop_words=[("the", "english")],
    )


def test_null_profile(spark, folder):
    paper_columns = ["source_id", "year", "title", "abstract", "full_text"]
    author_columns = [
        "source_id",
        "first_name",
        "last_name",
        "institution",
        "full_name",
    ]
    stages = [
        ("papers", "raw", 7, zip(paper_columns, [1, 1, 1, 3, 2])),
        ("papers", "clean", 5, zip(paper_columns, [0, 0, 1, 0, 0])),
        ("authors", "raw", 8, zip(author_columns, [1, 1, 1, 1])),
        ("authors", "clean", 6, zip(author_columns, [0, 0, 0, 0, 0])),
    ]
    expected = [
        (table, stage, column, n_rows, n_null)
        for table, stage, n_rows, null_counts in stages
        for column, n_null in null_counts
    ]
    assert_rows(profile.null_profile(spark, folder), expected)


def test_source_id_check(spark, folder):
    expected = [
        (10, "repeated", 2, 1, 2),
        (11, "reused", 2, 2, 3),
        (12, "no_authors", 1, 1, 0),
        (99, "no_paper", 0, 0, 1),
    ]
    assert_rows(profile.source_id_check(spark, folder), expected)


def test_top_institutions_per_year(spark, folder):
    expected = [
        (2000, 1, "North", 2, 2 / 3),
        (2000, 2, "East", 1, 1 / 3),
        (2001, 1, "East", 1, 1.0),
        (2001, 2, "North", 1, 1.0),
    ]
    assert_rows(profile.top_institutions_per_year(spark, folder), expected)


def test_idf_document_count_includes_papers_without_terms(spark, folder):
    ratios = [
        ("graph", 4, 6 / 5),
        ("mouse", 2, 6 / 3),
        ("x", 2, 6 / 3),
        ("Graph", 1, 6 / 2),
    ]
    expected = [(term, doc_freq, log(ratio)) for term, doc_freq, ratio in ratios]
    assert_rows(features.fit_idf(spark, folder), expected)


def test_keywords_exclude_single_letter_terms(spark, folder):
    expected = [
        *((paper, 1, "mouse", 2 * log(2)) for paper in (1, 2)),
        *((paper, 2, "graph", log(1.2)) for paper in (1, 2, 3)),
        (3, 1, "Graph", log(3)),
        (5, 1, "graph", log(1.2)),
    ]
    assert_rows(features.paper_keywords(spark, folder), expected)


def test_file_audit(spark, tmp_path):
    bodies = [
        '\n1,a,b,\n\n"-2",a\r\nx,"a,\nb",c,d,e\n 3,a,b,c',
        '\n1,"a"b,c,d',
        '\n1,"a',
        "\n\n",
    ]
    rows = [
        (i, "authors", at(1, 1), AUTHOR_HEADER + body) for i, body in enumerate(bodies)
    ]
    expected = [
        (0, "authors", "ok", 4, 1, 1, 2),
        (1, "authors", "broken", None, None, None, None),
        (2, "authors", "broken", None, None, None, None),
        (3, "authors", "empty", 0, 0, 0, 0),
    ]
    assert_rows(
        files.csv_file_audit(spark, write_tables(tmp_path, csv_files=rows)), expected
    )


def test_catalog_upsert_keeps_latest_by_delivery_time_then_file_then_record(
    spark, tmp_path
):
    deliveries = [
        (1, at(1, 2), "10,soon,later  ,,\n20,1,first file,,x"),
        (2, at(1, 2), "20,2,first record,,x\n20,3,last record,,x\n,4,no id,,x"),
        (3, at(1, 1), "10,5,earlier,,x"),
        (4, at(1, 9), '12,6,"broken"file,,x'),
    ]
    rows = [(i, "papers", ts, f"{PAPER_HEADER}\n{body}") for i, ts, body in deliveries]
    expected = [
        (10, None, "later", None, None, 1, "updated"),
        (11, 2001, None, "b", "the a", None, "kept"),
        (12, 2000, "C", "c", "graph", None, "kept"),
        (13, None, "D", None, None, None, "kept"),
        (20, 3, "last record", None, "x", 2, "inserted"),
    ]
    folder = write_tables(tmp_path, papers=PAPERS, csv_files=rows)
    assert_rows(files.paper_catalog_upsert(spark, folder), expected)


def _write_reviews(tmp_path, rows):
    reviews = [
        (i, 1, None, at(month, 1), text.split(), label)
        for i, month, text, label in rows
    ]
    return write_tables(tmp_path, reviews=reviews + reviews[:1])


def test_monthly_backtest_trains_only_on_earlier_months(spark, tmp_path):
    rows = [
        (1, 1, "bad", 0),
        (2, 1, "good", 1),
        (3, 2, "good", 1),
        # Out-of-vocabulary word with equal priors: the tie resolves to label 0.
        (4, 2, "fine", 1),
        (5, 2, "odd odd odd", 2),
        (6, 3, "good", None),
        (7, 4, "fine", 1),
        # Correctly classified: 1/5 * 4/7 (label 2) > 3/5 * 1/7 (label 1).
        (8, 4, "odd", 2),
        # Misclassified: 1/5 * 2/5 (label 0) < 3/5 * 1/7 (label 1).
        (9, 4, "bad", 0),
    ]
    expected = [(at(2, 1).date(), 2, 3, 1, 1 / 3), (at(4, 1).date(), 5, 3, 2, 2 / 3)]
    assert_rows(
        bayes.nb_monthly_backtest(spark, _write_reviews(tmp_path, rows)), expected
    )


def test_naive_bayes_variants_handle_repeated_tokens_differently(spark, tmp_path):
    # Label 1 likelihood ratios for a, b, c: 1/4, 9/2, 3/2 (multinomial); 1/2, 2, 1 (binary).
    rows = [
        (1, 1, "a a a a a c", 0),
        (2, 1, "b b c", 1),
        (5, 1, "a b b", 1),
        (10, 1, "c c", 1),
    ]
    expected = [
        ("multinomial", 0, 0, 0, 0, None, None),
        ("multinomial", 1, 2, 2, 2, 1.0, 1.0),
        ("binary", 0, 0, 1, 0, 0.0, None),
        ("binary", 1, 2, 1, 1, 1.0, 0.5),
        ("binary_both", 0, 0, 2, 0, 0.0, None),
        ("binary_both", 1, 2, 0, 0, None, 0.0),
    ]
    assert_rows(
        bayes.nb_variant_comparison(spark, _write_reviews(tmp_path, rows)), expected
    )


def test_supervised_tagger_counts_only_adjacent_annotated_words(spark, tmp_path):
    words = [
        (1, 0, "a", 1),
        (1, 1, "b", 2),
        (1, 1, "b", 2),
        (1, 3, "a", 1),
        (1, 4, None, 1),
    ]
    words += [(2, 0, "c", None), (2, 1, "a", 2), (2, 2, "d", 9)]
    folder = write_tables(
        tmp_path,
        hmm_states=[(1, "one", 0.5), (2, "two", 0.5)],
        observations=[(*word, at(1, 1)) for word in words],
    )
    expected = [
        ("start", 1, "", 1, 2 / 3),
        ("start", 2, "", 0, 1 / 3),
        *(("transition", 1, outcome, 1, 1 / 2) for outcome in "12"),
        *(("transition", 2, outcome, 0, 1 / 2) for outcome in "12"),
        ("emission", 1, "a", 2, 3 / 4),
        ("emission", 1, "b", 0, 1 / 4),
        *(("emission", 2, outcome, 1, 1 / 2) for outcome in "ab"),
    ]
    assert_rows(tagging.hmm_train_supervised(spark, folder), expected)


def test_exact_topic_counts(spark):
    rows = [(2000, 1), (2000, 1), (2000, 2), (None, 3), (2001, None)]
    assignments_df = spark.createDataFrame(rows, "year int, topic int")
    counts_df = reports.distinct_topics(assignments_df, "year", exact=True)
    assert_rows(counts_df, [("all", 4, 3), ("2000", 3, 2)])


def test_coherence_raises_when_term_limit_is_exceeded(spark):
    terms_df = spark.range(1, 64).selectExpr(
        "0 AS topic", "int(id) AS rank", "string(id) AS term"
    )
    with pytest.raises(Exception, match="at most 62 terms"):
        reports.coherence(terms_df, ["topic"], terms_df, ["topic"])
