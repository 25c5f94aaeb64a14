import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from termloom.llm import queries
from termloom.llm.columns import held_out
from termloom.llm.quality import CompressionClassifier
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    read_rows,
)

LABEL_SCHEMA = "doc_id long, label int"


def _generate_corrupted_text(seed, n_words):
    """Generate synthetic, deliberately corrupted text."""
    return generate_text(seed, n_words, vocabulary=300).upper().replace(" ", "!! ")


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    actual = queries.compression_quality(spark, sample_dir).collect()
    assert all(row.predicted == (row.score >= 0.3) for row in actual)
    holdout = [row for row in actual if row.held_out and row.doc_id in labels]
    y_true, y_score, y_pred = np.array(
        [(labels[r.doc_id], r.score, r.predicted) for r in holdout]
    ).T
    assert (y_true == y_pred).mean() >= 0.93 and y_pred[y_true == 1].mean() >= 0.97
    assert ((y_score - y_true) ** 2).mean() < y_true.var() / 2


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    flipped = F.when(held_out(5), 1 - F.col("quality")).otherwise(F.col("quality"))
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    documents.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    baseline, actual = (
        queries.compression_quality(spark, str(d)) for d in (sample_dir, tmp_path)
    )
    assert sort_rows(baseline.collect()) == sort_rows(actual.collect())


def test_classifier_scores_full_text_and_preserves_columns(spark):
    rows = [
        (i, generate_text(i, 200, 300) if i % 2 else _generate_corrupted_text(i, 200))
        for i in range(100, 400)
    ]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], LABEL_SCHEMA)
    classifier = CompressionClassifier.fit(
        make_documents_df(spark, rows + rows[:9]),
        labels,
        max_examples=100,
        dictionary_bytes=4096,
    )
    clean_prefix_text = (
        f"{generate_text(1, 2000, 300)} {_generate_corrupted_text(2, 50_000)}"
    )
    holdout = make_documents_df(
        spark,
        [
            (1, generate_text(1, 50_000, 300)),
            (2, _generate_corrupted_text(2, 80)),
            (3, clean_prefix_text),
        ],
    )
    assert classifier.keep(holdout).collect() == holdout.filter("doc_id = 1").collect()

    scores = dict(
        make_documents_df(spark, EDGE_CASE_ROWS)
        .select("text", classifier.score("text"))
        .collect()
    )
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )


def test_scores_match_logistic_regression_on_zstandard_sizes(spark):
    # Flip every seventh label so that scores do not saturate near 0 or 1.
    rows = [
        (
            i,
            (
                generate_text(i, 9 * i, 300)
                if i % 2
                else _generate_corrupted_text(i, 9 * i)
            ),
        )
        for i in range(1, 121)
    ]
    label_by_id = {i: (i + (i % 7 == 0)) % 2 for i, _ in rows}
    documents = make_documents_df(spark, rows)
    labels = spark.createDataFrame(label_by_id.items(), LABEL_SCHEMA)
    score = CompressionClassifier.fit(documents, labels, dictionary_bytes=4096).score(
        "text"
    )
    scored_rows = sorted(
        documents.select(F.xxhash64("doc_id"), "doc_id", "text", score).collect()
    )
    rows_by_label = [
        [row for row in scored_rows if label_by_id[row.doc_id] == label]
        for label in (0, 1)
    ]

    def split_into_chunks(row):
        return [
            row.text[start : start + 2048].encode()
            for start in range(0, len(row.text), 2048)
        ]

    def train_compressor(examples):
        samples = sum(map(split_into_chunks, examples), [])
        dictionary = zstandard.train_dictionary(4096, samples, k=256, d=8, level=3)
        return zstandard.ZstdCompressor(3, dictionary, write_dict_id=False).compress

    compressors = [train_compressor(class_rows[::2]) for class_rows in rows_by_label]

    def extract_features(row):
        bad_size, good_size = (
            sum(len(compress(chunk)) for chunk in split_into_chunks(row))
            for compress in compressors
        )
        return [
            *np.array([bad_size - good_size, good_size, 64]) / (len(row.text) + 64),
            1,
        ]

    features = np.array([*map(extract_features, scored_rows)])
    scores = np.array([row[-1] for row in scored_rows])
    weights = np.linalg.lstsq(features, np.log(scores / (1 - scores)))[0]
    assert weights[0] > 0 and scores == pytest.approx(
        1 / (1 + np.exp(-features @ weights))
    )
    calibration_rows = rows_by_label[0][1::2] + rows_by_label[1][1::2]
    gradients = [
        (label_by_id[row.doc_id] - row[-1]) * np.array(extract_features(row))
        for row in calibration_rows
    ]
    assert np.mean(gradients, axis=0) == pytest.approx([0] * 4, abs=0.005)


@pytest.mark.parametrize("long_words", [900, 50_000])
def test_training_byte_budget_is_split_across_long_examples(spark, long_words):
    rows = [
        (i, f"<{i}> {generate_text(i, long_words if i < 20 else 0)}") for i in range(40)
    ]
    tables = make_documents_df(spark, rows), spark.createDataFrame(
        [(i, i % 2) for i, _ in rows], LABEL_SCHEMA
    )
    for dictionary in CompressionClassifier.fit(
        *tables, max_training_bytes=6000
    ).dictionaries:
        assert len(dictionary) == 6000 and dictionary.count(b"<") >= 3
    with pytest.raises(ValueError, match="would be empty"):
        CompressionClassifier.fit(*tables, max_training_bytes=0)


def test_null_or_empty_examples_fall_back_to_prior(spark):
    documents = make_documents_df(
        spark, [(i, None if i % 3 else "") for i in range(40)]
    )
    labels = spark.createDataFrame([(i, int(i >= 10)) for i in range(40)], LABEL_SCHEMA)
    score = CompressionClassifier.fit(documents, labels).score("text")
    assert documents.select(score).first()[0] == pytest.approx(31 / 42, abs=0.01)


def test_too_few_usable_labels_fall_back_to_smoothed_prior(
    spark, odd_corpus, empty_corpus
):
    actual = queries.compression_quality(spark, odd_corpus).collect()
    n_good = len(
        {row.doc_id for row in actual if row.doc_id in (4, 6) and not row.held_out}
    )
    prior = (n_good + 1) / (n_good + 2)
    assert [row.score for row in actual] == pytest.approx([prior] * len(EDGE_CASE_ROWS))
    assert queries.compression_quality(spark, empty_corpus).count() == 0
