"""Test cluster-scale behavior: fallbacks, skew handling, query plans and shared storage."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from termloom.operators import ranking
from termloom.operators.hmm.sequences import steps_per_block
from termloom.operators.lookup import Lookup
from termloom.operators.text import StopList, remove_stop_words
from termloom.plans import (
    bayes,
    features,
    files,
    profile,
    saved_topics,
    streams,
    tagging,
    text,
    topic_fitting,
)
from termloom.runtime import sizing, workspace
from termloom.runtime.concurrency import run_concurrently
from termloom.runtime.files import exists
from termloom.sources.datasets import materialize_paper_bags
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows
from tests.test_queries_against_sql import REFERENCE_SQL


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@parametrize_queries(
    text.prepare_text,
    features.term_frequency,
    saved_topics.topic_coherence,
    bayes.naive_bayes_job,
    bayes.nb_cross_validation,
    tagging.hmm_emission_lattice,
    streams.stream_institution_counts,
)
def test_results_match_sql_without_broadcast(
    spark, awkward_dir, nothing_fits_broadcast, query
):
    assert_matches_sql(query(spark, awkward_dir), REFERENCE_SQL[query], awkward_dir)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(300).select(
        "id", F.nullif(F.col("id") ** 2 % 7, F.lit(2.0)).alias("key")
    )
    df = df.withColumn("nested", F.array(F.create_map("id", "id")))
    lookup_rows = [(1.0, "a"), (0.0, "b"), (5.0, "c"), (None, "d")]
    lookup_df = spark.createDataFrame(lookup_rows, ["key", "value"])
    salted_df = Lookup(lookup_df, ("key",), small=False).join(df, how)
    assert_rows(salted_df, collect_rows(df.join(lookup_df, "key", how)))


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_spreads_hot_key_across_partitions(
    spark, nothing_fits_broadcast, hot_key
):
    join_key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    df = spark.range(400_000).select(
        join_key.alias("key"), F.sha2(F.hex("id"), 512).alias("payload")
    )
    joined_df = Lookup.of(spark.range(1000).toDF("key"), "key").join(df)
    partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("payload").alias("n")
    )
    assert partition_sizes_df.agg(F.max("n")).first()[0] < 400_000 / 3


def test_top_k_prefilters_at_exact_threshold_with_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(ranking, "shuffle_width", lambda _: 10**9)
    counts_df = spark.range(100).select("id", (F.col("id") / 10).cast("int").alias("n"))
    sizes = [
        ranking.filter_top_k_candidates(counts_df, F.col("n"), k).count()
        for k in (10, 11, 500)
    ]
    assert sizes == [10, 20, 100]


def test_large_stop_list_is_joined_instead_of_inlined(spark):
    words_df = spark.range(5000).select(
        F.concat(F.lit("W"), F.col("id") % 3000).alias("word")
    )
    stop_list = StopList.of(words_df)
    reviews_df = spark.createDataFrame(
        [(1, ["w7", None, "kept", "W2999"])], ["id", "tokens"]
    )
    assert stop_list.inlined is None
    assert_rows(remove_stop_words(reviews_df, ["id"], stop_list), [(1, ["kept"], 2)])


def test_fits_broadcast_measures_dataframes_without_input_files(spark):
    def make_df(n_rows):
        return spark.range(n_rows).select(
            F.array(F.repeat(F.lit("x"), 1 << 20)).alias("texts")
        )

    assert sizing.fits_broadcast(make_df(10))
    assert not sizing.fits_broadcast(make_df(200))


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 3 classes"):
        sizing.collect_bounded(spark.range(4), 3, "classes")


@parametrize_queries(
    files.csv_scan_typed,
    profile.top_institutions_per_year,
    text.stop_word_candidates,
    features.paper_keywords,
    features.word_cloud_per_year,
    saved_topics.topic_coherence,
    bayes.nb_train,
    bayes.nb_variant_comparison,
    tagging.hmm_train_supervised,
)
def test_plans_avoid_python_udfs_and_non_equi_joins(spark, awkward_dir, query):
    plan = get_executed_plan(query(spark, awkward_dir))
    assert not re.search("Cartesian|NestedLoop|Python|InArrow|InPandas", plan)


@parametrize_queries(
    text.prepare_text, text.lemmatize, saved_topics.infer_topic_mixture
)
def test_shuffles_documents_once_without_shuffling_tokens(spark, awkward_dir, query):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)",
        get_executed_plan(query(spark, awkward_dir)),
    )
    assert shuffle_keys == ["paper_no"]


def count_scans(spark, query, data_dir, table_name):
    """Run a query and count the file scans of a table across all SQL executions it triggers."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(1).count()
    first_execution_id = get_last_execution_id() + 1
    query(spark, data_dir).collect()
    n_scans = 0
    for execution_id in range(first_execution_id, get_last_execution_id() + 1):
        nodes = status_store.planGraph(execution_id).allNodes()
        descriptions = (nodes.apply(i).desc() for i in range(nodes.size()))
        n_scans += sum(
            desc.startswith("FileScan") and f"/{table_name}." in desc
            for desc in descriptions
        )
    return n_scans


@pytest.mark.parametrize(
    "query, table, expected",
    [
        (profile.null_profile, "papers", 1),
        (profile.top_institutions_per_year, "papers", 1),
        # One scan each for fold sizes (without reading tokens), counting and scoring.
        (bayes.nb_cross_validation, "reviews", 3),
        # One scan to validate quoting, then one to parse each kind of file.
        (files.csv_scan_inferred, "csv_files", 2),
        (files.corpus_profile_job, "csv_files", 3),
        (topic_fitting.topic_model_job, "csv_files", 2),
    ],
)
def test_queries_avoid_redundant_scans(spark, awkward_dir, query, table, expected):
    assert count_scans(spark, query, awkward_dir, table) == expected


def test_weights_are_shuffled_only_when_model_is_not_broadcast(
    spark, awkward_dir, request
):
    def aggregates_weights(df):
        return bool(
            re.search(r"partial_collect_list\(.*weights", get_executed_plan(df))
        )

    broadcast_df = saved_topics.infer_topic_mixture(spark, awkward_dir)
    request.getfixturevalue("nothing_fits_broadcast")
    shuffled_df = saved_topics.infer_topic_mixture(spark, awkward_dir)
    assert aggregates_weights(shuffled_df) and not aggregates_weights(broadcast_df)
    assert_rows(shuffled_df, collect_rows(broadcast_df))


def test_block_size_decreases_with_state_count(spark):
    assert [steps_per_block(spark, n_states) for n_states in (0, 12, 1024)] == [
        1024,
        1024,
        16,
    ]


def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(features.word_cloud_per_year(spark, awkward_dir))
    assert re.search("WindowGroupLimit .*Partial", plan)


@parametrize_queries(
    features.term_frequency, features.paper_keywords, bayes.nb_paper_year
)
def test_materialized_papers_are_not_reshuffled(spark, awkward_dir, query):
    assert "Exchange hashpartitioning(paper_no" not in get_executed_plan(
        query(spark, awkward_dir)
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_filters_are_pushed_down_through_deduplication(spark, awkward_dir):
    assert "PushedFilters: [IsNull(label)]" in get_executed_plan(
        bayes.naive_bayes_job(spark, awkward_dir)
    )


def test_cache_is_used_in_context_and_unpersisted_on_exit(spark):
    with workspace.cached(spark.range(10).selectExpr("id * 2 AS twice")) as df:
        assert "InMemoryTableScan" in get_executed_plan(df.where("twice > 2"))
    assert "InMemoryTableScan" not in get_executed_plan(df.where("twice > 4"))


def test_materialized_dataframe_does_not_rescan_source(spark, awkward_dir):
    assert "FileScan" not in get_executed_plan(profile.materialize(spark, awkward_dir))


def test_scratch_paths_are_unique_and_in_shared_storage(spark):
    first, second = (workspace.scratch_path(spark, "trial") for _ in range(2))
    assert first != second and first.startswith(workspace.get_shared_storage_dir(spark))


def test_shared_storage_falls_back_to_warehouse_dir(spark):
    session = spark.newSession()
    session.conf = {
        "spark.sql.warehouse.dir": spark.conf.get("spark.sql.warehouse.dir")
    }
    assert workspace.get_shared_storage_dir(session).startswith(
        session.conf["spark.sql.warehouse.dir"]
    )


def test_scratch_scope_deletes_only_its_own_staged_tables(spark):
    def stage_table():
        return workspace.stage_as_parquet(spark.range(3)).inputFiles()[0]

    unscoped_path = stage_table()
    with workspace.scratch_scope():
        outer_paths = run_concurrently(spark, stage_table, stage_table)
        with pytest.raises(KeyboardInterrupt), workspace.scratch_scope():
            inner_path = stage_table()
            raise KeyboardInterrupt
        assert [exists(spark, path) for path in (*outer_paths, inner_path)] == [
            True,
            True,
            False,
        ]
    assert [exists(spark, path) for path in (unscoped_path, *outer_paths)] == [
        True,
        False,
        False,
    ]


def test_materializing_clustered_rows_does_not_modify_session(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(spark.conf, "set", None)
    assert materialize_paper_bags(spark, awkward_dir).sparkSession is spark
    assert not spark.catalog.listTables("global_temp")


def test_shared_storage_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_storage_dir(SimpleNamespace(sparkContext=context, conf={}))
