import pytest
from pyspark.sql import functions as F

from termloom.llm import staging
from termloom.llm.columns import DOCUMENT_KEY, document_key
from termloom.operators import lookup
from termloom.runtime.sizing import BROADCAST_LIMIT_SETTING
from tests.support.compare import assert_rows, collect_rows

ENTRIES = [(0, "a"), (4, "b"), (5, "c"), (None, "d")]


def _make_keyed_df(spark):
    key = F.nullif((F.col("id") * F.col("id") % 17).cast("int"), F.lit(2))
    return spark.range(300).select("id", key.alias("key"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("entries", [ENTRIES, []], ids=["some", "none"])
def test_prefiltered_join_matches_regular_join(
    spark, nothing_fits_broadcast, how, entries
):
    df = _make_keyed_df(spark)
    lookup_df = spark.createDataFrame(entries, "key bigint, value string")
    joined_df = staging.build_sparse_lookup(lookup_df, "key").join(df, how)
    assert_rows(joined_df, collect_rows(df.join(lookup_df, "key", how)))


@pytest.mark.parametrize(
    "filter_words, least, most", [(1 << 21, 1000, 3000), (8, 10**5, 10**5)]
)
def test_few_unmatched_rows_are_shuffled_unless_filter_is_saturated(
    spark, nothing_fits_broadcast, monkeypatch, filter_words, least, most
):
    monkeypatch.setattr(staging, "_FILTER_WORDS", filter_words)
    monkeypatch.setattr(lookup, "_salted_join", lambda shuffled_df, *_: shuffled_df)
    sparse_lookup = staging.build_sparse_lookup(spark.range(0, 10**5, 100), "id")
    assert least <= sparse_lookup.join(spark.range(10**5), "inner").count() <= most


def _make_skewed_documents(spark):
    """Build a DataFrame in which a third of the rows share one document key."""
    doc_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(0, 30_000, numPartitions=4).select("id", doc_id.alias("doc_id"))
    return df.withColumn("text", F.lit("same")).select("id", *document_key())


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("filter_words", [1 << 21, 1], ids=["filtered", "unfiltered"])
def test_document_lookup_uses_aqe_skew_join_instead_of_salting(
    spark, monkeypatch, how, filter_words
):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    monkeypatch.setattr(staging, "_FILTER_WORDS", filter_words)
    monkeypatch.delattr(lookup, "_salted_join")
    df = _make_skewed_documents(session)
    lookup_df = (
        df.filter("id < 100").groupBy(*DOCUMENT_KEY).agg(F.min("id").alias("first"))
    )
    joined_df = (
        staging.build_document_lookup(lookup_df).join(df, how).select("id", "first")
    )
    first_ids = {i: 0 if i % 3 == 0 else i if i < 100 else None for i in range(30_000)}
    expected = [row for row in first_ids.items() if how == "left" or row[1] is not None]
    assert sorted(map(tuple, joined_df.collect())) == expected
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
