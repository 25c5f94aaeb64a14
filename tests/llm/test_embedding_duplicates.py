import numpy as np

from termloom.llm import embedding_duplicates, quantisation, queries
from termloom.llm.embedding_duplicates import embedding_components
from termloom.llm.quantisation import Quantiser, learn_rotation, normalize_rows
from tests.llm.corpus import sort_rows, read_rows
from tests.llm.graphs import min_component_ids

SCHEMA = "vec_id long, embedding array<double>, label int"


def _brute_force_duplicates(rows):
    groups = {}
    for index, (_, embedding, label) in enumerate(rows):
        vector = np.array(embedding or [0], float)
        if label is not None and np.isfinite(vector).all() and vector.any():
            groups.setdefault((label, len(vector)), {})[index] = (
                vector / np.linalg.norm(vector)
            )
    edges = []
    for members in groups.values():
        indices, vectors = np.array(list(members)), np.array(list(members.values()))
        edges += [
            (a, b)
            for a, b in indices[np.argwhere(vectors @ vectors.T >= 0.93)]
            if a != b
        ]
    ids = [row[0] for row in rows]
    degrees = np.bincount([a for a, _ in edges], minlength=len(rows)).tolist()
    min_ids = min_component_ids(ids, edges)
    return sort_rows(
        (i, n, min_id, i == min_id) for i, n, min_id in zip(ids, degrees, min_ids)
    )


def _rotate_vectors(vectors, cosines, rng):
    directions = rng.normal(size=vectors.shape)
    directions = normalize_rows(
        directions - vectors * (vectors * directions).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * directions


def test_groups_match_brute_force(spark, corpus_dir):
    rows = read_rows(corpus_dir, "embeddings", "vec_id", "embedding", "label")
    assert sort_rows(
        queries.embedding_groups(spark, corpus_dir).collect()
    ) == _brute_force_duplicates(rows)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    vectors = normalize_rows(rng.normal(size=(1500, 96)) + 0.5)
    vectors = np.vstack(
        [vectors, _rotate_vectors(vectors, rng.uniform(0.92, 0.945, 1500), rng)]
    )
    rows = [(i, vector.tolist(), i % 3) for i, vector in enumerate(vectors)]
    actual = embedding_components(
        spark.createDataFrame(rows, SCHEMA), max_sample=500
    ).collect()
    actual, expected = (
        np.array(result)[:, 1]
        for result in (sort_rows(actual), _brute_force_duplicates(rows))
    )
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum() > 1500


def test_skewed_bucket_is_split_without_dropping_or_duplicating_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_duplicates, "_TILE_VECTORS", 40)
    rng = np.random.default_rng(1)
    vectors = normalize_rows(rng.normal(size=(400, 16)))
    cluster = _rotate_vectors(vectors[[0] * 200], np.full(200, 0.9995), rng)
    vectors = np.vstack([vectors, cluster, cluster[[0] * 50]])
    rows = [(1000 - i, vector.tolist(), 0) for i, vector in enumerate(vectors)]
    actual = embedding_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sort_rows(actual) == _brute_force_duplicates(rows)


def test_logs_and_falls_back_to_exact_search_without_suitable_hash_code(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(quantisation, "_MAX_TABLES", 1)
    vectors = normalize_rows(np.random.default_rng(3).normal(size=(300, 4)))
    rows = [(i, vector.tolist(), i % 2) for i, vector in enumerate(vectors)]
    actual = embedding_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (
        sort_rows(actual) == _brute_force_duplicates(rows)
        and "all pairs are compared" in caplog.text
    )


def test_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(2000, 16)) * np.geomspace(1, 0.05, 16)
    rotation = learn_rotation(points, rng)
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    assert (
        np.abs(points @ rotation).sum()
        > np.abs(points @ random_rotation).sum()
        > np.abs(points).sum()
    )
    vectors = normalize_rows(points + 0.3)
    bit_means = Quantiser.fit(vectors, 8, 0.93, 0.99).bits(vectors).mean(axis=0)
    assert np.abs(bit_means - 0.5).max() < 0.15
