"""Test that streaming matches batch results regardless of row order, batching or restarts."""

import itertools
import os
import random

import numpy as np
import pytest

from termloom.cli import main
from termloom.operators.bayes.model import NaiveBayesModel
from termloom.plans import profile_sql, streams, streams_sql
from termloom.sources.datasets import read_lexicon, read_reviews, read_saved_topics
from termloom.sources.tables import SCHEMAS, read_table, stream_table
from termloom.streaming import feeds
from termloom.streaming.base import read_matching_rows
from termloom.streaming.papers import TopicModelUpdate
from termloom.streaming.reviews import DailySentiment
from tests.support import brute_force, tables
from tests.support.compare import assert_rows, collect_rows, run_sql
from tests.support.faults import stop_at_commit


def expected_from_sql(statement):
    return lambda data_dir: collect_rows(run_sql(statement, data_dir))


def assigned_topics(data_dir):
    papers = brute_force.inferred_corpus(data_dir)
    return [
        tuple(p[name] for name in ("paper_no", "year", "title", "topic"))
        for p in papers
    ]


def best_paths(data_dir):
    tagger = brute_force.Tagger.read(data_dir)
    return [
        (seq_id, len(steps), max(step["arrived_at"] for step in steps))
        + tagger.decode(brute_force.symbols_of(steps))
        for seq_id, steps in brute_force.read_sequences(data_dir).items()
    ]


# Maps each feed to (source table, table writes per batch, function returning the expected rows).
FEEDS = {
    feeds.paper_ingest: (
        "csv_files",
        2,
        expected_from_sql(streams_sql.INGESTED_PAPERS),
    ),
    feeds.institution_counts: (
        "authors",
        2,
        expected_from_sql(profile_sql.INSTITUTION_COUNTS),
    ),
    feeds.term_statistics: (
        "papers",
        1,
        expected_from_sql(streams_sql.TERM_STATISTICS),
    ),
    feeds.topic_assignment: ("papers", 1, assigned_topics),
    feeds.review_classifier: (
        "reviews",
        1,
        expected_from_sql(streams_sql.REVIEW_PREDICTIONS),
    ),
    feeds.daily_sentiment: (
        "reviews",
        3,
        expected_from_sql(streams_sql.DAILY_SENTIMENT),
    ),
    feeds.path_tracker: ("observations", 2, best_paths),
}


def backdate(path, days=30):
    """Backdate a file's atime and mtime to simulate a copy that preserves timestamps."""
    timestamp = path.stat().st_mtime - days * 24 * 3600
    os.utime(path, (timestamp, timestamp))


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.__name__)
def test_result_is_independent_of_restarts_batching_and_mtime(
    spark, awkward_dir, tmp_path, feed
):
    table_name, n_writes, get_expected = FEEDS[feed]
    rows = random.Random(1).sample(
        tables.EDGE_CASE_TABLES[table_name], len(tables.EDGE_CASE_TABLES[table_name])
    )
    first_batch, *later_batches = (rows[i :: n_writes + 1] for i in range(n_writes + 1))

    def restart():
        job, _ = feed(spark, awkward_dir, f"{tmp_path}/out")
        return job.catch_up(
            stream_table(spark, f"{tmp_path}/in", table_name, files_per_batch=1)
        )

    tables.append_table_file(tmp_path / "in", table_name, first_batch)
    restart()
    for commit_number, batch in enumerate(later_batches, 1):
        backdate(tables.append_table_file(tmp_path / "in", table_name, batch))
        with stop_at_commit(commit_number):
            restart()
        result_df = restart()
    assert_rows(result_df, get_expected(awkward_dir))


@pytest.mark.parametrize("feed", [feeds.daily_sentiment, feeds.institution_counts])
def test_stream_interrupted_mid_batch_resumes_after_compaction(
    spark, awkward_dir, tmp_path, feed
):
    table_name, _, get_expected = FEEDS[feed]

    def restart(output_subdir, data_dir=awkward_dir):
        job, _ = feed(spark, data_dir, f"{tmp_path}/{output_subdir}")
        return job.catch_up(
            stream_table(spark, f"{tmp_path}/in", table_name, files_per_batch=1)
        )

    first_batch, *later_batches = (
        tables.EDGE_CASE_TABLES[table_name][i::3] for i in range(3)
    )
    tables.append_table_file(tmp_path / "in", table_name, first_batch)
    restart("old")
    for batch in later_batches:
        tables.append_table_file(tmp_path / "in", table_name, batch)
    with stop_at_commit(2):
        restart("old")
    feed(spark, awkward_dir, f"{tmp_path}/old").job.compact_into(f"{tmp_path}/new")
    # Use a missing data directory so the job cannot retrain its classifier.
    assert_rows(restart("new", data_dir=f"{tmp_path}/gone"), get_expected(awkward_dir))


def test_compaction_keeps_only_latest_topic_model(spark, awkward_dir, tmp_path):
    command = f"stream update-topics --input {awkward_dir} --output {tmp_path}"
    main(f"{command}/old".split())
    main(f"{command}/old --compact-into {tmp_path}/new".split())
    assert_rows(
        spark.read.parquet(f"{tmp_path}/new/versions").select("version").distinct(),
        [(1,)],
    )
    old, new = (
        feeds.topic_model_update(spark, awkward_dir, str(path))
        for path in tmp_path.iterdir()
    )
    assert_rows(
        new.job.catch_up(new.stream), collect_rows(old.job.catch_up(old.stream))
    )


def test_start_raises_when_tables_exist_without_checkpoint(
    spark, awkward_dir, tmp_path
):
    job, stream = feeds.institution_counts(spark, awkward_dir, str(tmp_path))
    job.process(read_table(spark, awkward_dir, "authors"), 0)
    with pytest.raises(RuntimeError, match="checkpoint is missing"):
        job.start(stream)


def get_scanned_partitions(df):
    """Return the names of the partition directories scanned after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    splits = (
        scan.inputRDD().partitions() for scan in scans if "parquet" in scan.nodeName()
    )
    scanned_files = (
        file for split in itertools.chain(*splits) for file in split.files()
    )
    return {file.toPath().getParent().getName() for file in scanned_files}


def test_duplicate_lookup_scans_only_matching_arrival_week_partitions(
    spark, awkward_dir, tmp_path
):
    job, stream = feeds.daily_sentiment(spark, awkward_dir, str(tmp_path))
    job.catch_up(stream)
    oldest_and_newest_df = read_table(spark, awkward_dir, "reviews").filter(
        "review_id in (0, 8)"
    )
    matched_df = read_matching_rows(job.seen, oldest_and_newest_df, ["review_id"])
    assert_rows(matched_df.select("review_id"), [(0,), (8,)])
    assert (
        len(get_scanned_partitions(matched_df)) == 2
        and len(get_scanned_partitions(job.seen.read())) > 6
    )


def test_late_observations_are_deduplicated_with_partition_pruning(
    spark, awkward_dir, tmp_path
):
    job, _ = feeds.path_tracker(spark, awkward_dir, str(tmp_path))
    initial_rows = [
        (seq_id * 100_000, 0, "the", None, tables.at(1, 1)) for seq_id in range(6)
    ]
    late_rows = [
        initial_rows[0],
        initial_rows[0],
        (500_000, 1, "dog", None, tables.at(1, 2)),
    ]
    for batch_id, rows in enumerate([initial_rows, late_rows]):
        batch_df = spark.createDataFrame(rows, SCHEMAS["observations"])
        job.process(batch_df, batch_id)
    assert (
        len(get_scanned_partitions(read_matching_rows(job.words, batch_df, ["seq_id"])))
        == 2
    )
    assert (
        len(get_scanned_partitions(job.words.read())) == 6
        and job.words.read().count() == 7
    )


def test_stream_topic_assignment_matches_reference(spark, data_dir):
    assert_rows(
        streams.stream_topic_assignment(spark, data_dir), assigned_topics(data_dir)
    )


def test_stream_viterbi_decode_matches_reference(spark, data_dir):
    assert_rows(streams.stream_viterbi_decode(spark, data_dir), best_paths(data_dir))


def test_late_and_undated_reviews_are_quarantined_once(spark, awkward_dir, tmp_path):
    model = NaiveBayesModel.train(read_reviews(spark, awkward_dir))
    job = DailySentiment(spark, str(tmp_path), model)
    job.catch_up(stream_table(spark, awkward_dir, "reviews"))
    assert_rows(job.late.read().select("review_id"), [(3,), (4,), (21,), (23,)])


def test_restart_reuses_classifier_from_first_run(spark, tmp_path):
    timestamp = tables.at(1, 1)
    for reviews in ([(1, 0), (2, None)], [(3, 1), (4, 1), (5, None)]):
        rows = [
            (review_id, 1, timestamp, timestamp, ["good"], label)
            for review_id, label in reviews
        ]
        tables.append_table_file(tmp_path / "in", "reviews", rows)
        job, stream = feeds.review_classifier(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        )
        result_df = job.catch_up(stream)
    assert_rows(result_df.select("review_id", "predicted"), [(2, 0), (5, 0)])


def test_ingests_raw_csv_files_and_quarantines_malformed_files(spark, tmp_path):
    input_dir = tmp_path / "in" / "papers"
    input_dir.mkdir(parents=True)
    # The first file is intentionally malformed.
    csv_texts = [
        f'{tables.PAPER_HEADER}\n1,2000,"a"b,,x',
        f"{tables.PAPER_HEADER}\n2,2001,t,,body",
    ]
    for index, csv_text in enumerate(csv_texts):
        (input_dir / f"{index}.csv").write_text(csv_text)
        backdate(input_dir / f"{index}.csv", days=30 * index)
        job, stream = feeds.paper_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        result_df = job.catch_up(stream)
    assert_rows(
        result_df.drop("file_id", "delivered_at"), [(2, 2001, "t", "-", "body")]
    )
    assert_rows(job.quarantine.read().select("csv_text"), [(csv_texts[0],)])


def test_topic_model_update_applies_each_batch_exactly_once(
    spark, awkward_dir, tmp_path
):
    def restart():
        lexicon = read_lexicon(spark, awkward_dir)
        model = read_saved_topics(spark, awkward_dir)
        job = TopicModelUpdate(
            spark, f"{tmp_path}/out", lexicon, model, prior_weight=10.0
        )
        return job.catch_up(
            stream_table(spark, f"{tmp_path}/in", "papers", files_per_batch=1)
        )

    batches = [tables.PAPERS[:4], tables.PAPERS[4:]]
    for batch in batches:
        tables.append_table_file(tmp_path / "in", "papers", batch)
    with stop_at_commit(3):
        restart()

    extract_terms = brute_force.make_term_extractor(awkward_dir)
    idf = {term: weight for _, term, weight, _ in tables.TOPIC_MODEL}
    counts = {
        term: 10.0 * np.array(weights) for _, term, _, weights in tables.TOPIC_MODEL
    }
    for batch in batches:
        model = {
            t: {"idf": idf[t], "weights": n / sum(counts.values())}
            for t, n in counts.items()
        }
        for terms in (extract_terms(paper[-1]) for paper in batch):
            if (gamma := brute_force.infer_dirichlet_params(terms, model)) is not None:
                for term in filter(model.__contains__, terms):
                    topic_weights = model[term]["weights"] * np.exp(
                        brute_force.digamma(gamma)
                    )
                    counts[term] += idf[term] * topic_weights / topic_weights.sum()
    expected = [
        (2, term, (n / sum(counts.values())).tolist()) for term, n in counts.items()
    ]
    assert_rows(restart().select("version", "term", "weights"), expected)


def test_topic_model_update_processes_backdated_file(spark, awkward_dir, tmp_path):
    for days in (0, 30):
        backdate(
            tables.append_table_file(tmp_path / "in", "papers", tables.PAPERS[:1]), days
        )
        job, _ = feeds.topic_model_update(spark, awkward_dir, f"{tmp_path}/out")
        result_df = job.catch_up(stream_table(spark, f"{tmp_path}/in", "papers"))
    assert result_df.first().version == 2


def test_updated_topic_weights_are_positive_and_sum_to_one(spark, sample_dir):
    updated_df = streams.stream_topic_model_update(spark, sample_dir)
    weights = [row.weights for row in updated_df.collect()]
    assert np.min(weights) > 0 and np.sum(weights, axis=0) == pytest.approx([1.0] * 10)
