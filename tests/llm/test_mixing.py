import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from termloom.llm import queries
from termloom.llm.mixing import MixPlan
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    generate_text,
    read_rows,
    words,
)

WEIGHT_SCHEMA = "source string, weight double"


def _expected_targets(sizes):
    """Allocate target sizes by weight, redistributing the excess until no source exceeds its cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, itertools.cycle([5, 2, 1])))
    targets = {}
    while weights:
        size_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if size_per_weight * weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: size_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]
    return targets


def test_source_targets_are_allocated_capped_and_met(spark, corpus_dir):
    rows = read_rows(corpus_dir, "documents", "doc_id", "text", "source")
    rows = [(doc_id, len(words(text)), source) for doc_id, text, source in rows]
    sizes = defaultdict(int)
    for _, size, source in rows:
        sizes[source] += size
    targets = _expected_targets(sizes)
    expected = sort_rows(
        (i, n, sizes[source], targets[source], source) for i, n, source in rows
    )
    actual = sort_rows(queries.source_mix(spark, corpus_dir).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])

    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for (_, size, total, target, source), row in zip(expected, actual):
        assert (
            row[4] == size * row[5] <= 2 * size
            and abs(row[5] - target / max(total, 1)) < 1
        )
        sampled_sizes[source] += row[4]
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2


def test_sampling_cutoff_can_split_duplicate_rows(spark):
    rows = [(1, generate_text(1, 10), "a")] * 1000 + [
        (None, generate_text(2, 10), "b")
    ] * 990
    documents = make_documents_df(
        spark, rows + [(i, generate_text(i, 10), "b") for i in range(10)]
    )
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], WEIGHT_SCHEMA)
    mixed = MixPlan.fit(documents, weights, volume=1.5).apply(documents)
    assert mixed.columns == documents.columns
    assert dict(mixed.groupBy("source").count().collect()) == {"a": 1500, "b": 1500}


def test_sample_selects_lowest_pareto_ranks(spark):
    rng = random.Random(0)
    rows = [(i, generate_text(i, int(rng.paretovariate(1.2) * 5))) for i in range(1500)]
    documents = make_documents_df(spark, rows)
    plan = MixPlan.fit(
        documents,
        spark.createDataFrame([("a", 1.0)], WEIGHT_SCHEMA),
        volume=1.6,
        seed=3,
    )
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(3), "row.doc_id", "row.text"), 12
    )
    actual = (
        plan.allocate(documents.repartition(5))
        .select("size", "copies", random_bits)
        .collect()
    )
    size, copies, uniform = np.array(actual, float).T / [[1], [1], [2**52]]

    target_size, low, high = 0.6 * size.sum(), 0, 1
    for _ in range(60):
        scale = (low + high) / 2
        low, high = (
            (scale, high)
            if size @ np.minimum(1, scale * size) < target_size
            else (low, scale)
        )
    inclusion_probs = np.minimum(1, scale * size)
    order = np.argsort(
        uniform / (1 - uniform) * (1 - inclusion_probs) / inclusion_probs
    )
    n_sampled = np.abs(np.cumsum(size[order]) - target_size).argmin() + 1
    assert copies[order].tolist() == [2] * n_sampled + [1] * (len(rows) - n_sampled)
    assert (
        5
        < (inclusion_probs == 1).sum()
        < n_sampled
        == pytest.approx(inclusion_probs.sum(), rel=0.1)
    )


def test_mix_upsamples_whole_rows_and_skips_unweighted_sources(
    spark, nothing_fits_broadcast
):
    sources = ["twice", "half", "zero", "unlisted"]
    documents = make_documents_df(
        spark, [(i, generate_text(i, 10), sources[i % 4]) for i in range(400)]
    )
    weights = spark.createDataFrame(
        [("twice", 9.0), ("half", 1.0), ("zero", 0.0)], WEIGHT_SCHEMA
    )
    plan = MixPlan.fit(documents, weights, volume=0.625, size_exponent=0)
    mixed = plan.apply(documents).collect()
    assert set(mixed) <= set(documents.collect())
    copies = Counter((row.source, n) for row, n in Counter(mixed).items())
    assert copies == {("twice", 2): 100, ("half", 1): 50}
