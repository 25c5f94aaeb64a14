import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from termloom.llm import near_duplicates, queries, queries_sql
from termloom.llm.components import connected_components
from termloom.llm.near_duplicates import NearDuplicates
from termloom.llm.odd_sketches import Sketcher
from termloom.llm.tiles import map_tiles
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    mutate_words,
    make_documents_df,
    sort_rows,
    generate_text,
    read_rows,
    words,
)
from tests.llm.graphs import min_component_ids
from tests.support.compare import assert_matches_sql


def _shingles(text):
    tokens = words(text)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def _brute_force_duplicates(rows):
    ids = [row[0] for row in rows]
    shingle_sets = [_shingles(row[1]) for row in rows]
    inverted_index = defaultdict(list)
    for index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(index)
    overlap_counts = Counter(
        pair
        for postings in inverted_index.values()
        for pair in itertools.combinations(postings, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlap_counts.items()
        if 4 * n >= 3 * (len(shingle_sets[a] | shingle_sets[b]))
    ]
    min_ids = min_component_ids(ids, edges)
    return sort_rows(
        (i, len(shingles), min_id, i == min_id)
        for i, shingles, min_id in zip(ids, shingle_sets, min_ids)
    )


def test_groups_match_brute_force_and_sql(spark, corpus_dir):
    expected = _brute_force_duplicates(
        read_rows(corpus_dir, "documents", "doc_id", "text")
    )
    actual = queries.minhash_components(spark, corpus_dir)
    assert sort_rows(actual.collect()) == expected
    assert_matches_sql(actual, queries_sql.SHINGLE_COMPONENTS, corpus_dir)


def test_finds_edges_across_block_and_tile_boundaries(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_TILE_NODES", 16)
    texts = [
        mutate_words(generate_text(0, 200), seed, 2 + seed % 5) for seed in range(200)
    ]
    texts += itertools.accumulate(
        range(40),
        lambda text, seed: mutate_words(text, seed, 2),
        initial=generate_text(1, 90),
    )
    texts += [
        f"{generate_text(2, 60)} {generate_text(seed, 15)}" for seed in range(100, 160)
    ]
    # One pair with a Jaccard similarity of exactly 75%, and one just below.
    texts += [
        generate_text(3, 34),
        generate_text(3, 44),
        generate_text(4, 33),
        generate_text(4, 43),
    ]
    rows = list(zip(random.Random(0).sample(range(10_000), len(texts)), texts))
    expected = _brute_force_duplicates(rows)
    assert (
        sort_rows(
            NearDuplicates.find(make_documents_df(spark, rows)).components().collect()
        )
        == expected
    )
    assert 64 < sum(row[3] for row in expected) < 200


def test_keeps_one_row_per_group_and_preserves_schema(spark, nothing_fits_broadcast):
    documents = make_documents_df(
        spark, [(6, generate_text(1, 40), "z"), *EDGE_CASE_ROWS]
    )
    deduplicated = NearDuplicates.find(documents).survivors()
    assert deduplicated.dtypes == documents.dtypes
    expected = Counter(EDGE_CASE_ROWS) - Counter(
        [EDGE_CASE_ROWS[4], EDGE_CASE_ROWS[5], EDGE_CASE_ROWS[9]]
    )
    assert (
        Counter(map(tuple, deduplicated.select("doc_id", "text", "source").collect()))
        == expected
    )


def test_odd_sketches_accurately_estimate_high_jaccard_similarity():
    sketcher = Sketcher()
    base = generate_text(0, 1000)
    texts = [base, *(mutate_words(base, seed, seed // 4) for seed in range(120))]
    sketches = sketcher.odd_sketches(
        sketcher.samples(sketcher.shingle_sets(pa.array(texts)))
    )
    base_shingles = _shingles(base)
    exact = np.array(
        [
            len(base_shingles & shingles) / len(base_shingles | shingles)
            for shingles in map(_shingles, texts)
        ]
    )
    errors = np.abs(sketcher.estimate(sketches, sketches[0]) - exact)
    assert errors[exact == 1].max() == 0 and errors[exact > 0.95].mean() < 0.015
    assert errors.max() < 0.75 - sketcher.least_estimate


def test_graph_contraction_matches_local_connected_components(spark):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)]
    edges += [(rng.randrange(200, 300), rng.randrange(300, 400)) for _ in range(80)]
    df = spark.createDataFrame(edges, "a long, b long")
    roots = dict(connected_components(df, task_links=40).collect())
    expected = min_component_ids(range(400), edges)
    assert set(roots) == set(itertools.chain(*edges))
    pairs = {(root, expected[node]) for node, root in roots.items()}
    assert len(pairs) == len(dict(pairs)) == len({min_id for _, min_id in pairs})


def test_map_tiles_covers_each_pair_in_a_bucket_exactly_once(spark):
    members = [(n % 7 // 5, n, n % 3 > 0, n % 2 == 0) for n in range(90)] + [
        (5, 99, True, False)
    ]

    def generate_pairs(rows, tiles):
        pairs = []
        for tile in tiles:
            tile_rows = rows[tile].to_pylist()
            assert len(tile_rows) < 30
            left_nodes, right_nodes = (
                [r["node"] for r in tile_rows if r[role]] for role in ("host", "guest")
            )
            pairs += itertools.product(left_nodes, right_nodes)
        return pa.record_batch(
            list(np.array(pairs, np.int64).reshape(-1, 2).T), ["a", "b"]
        )

    df = spark.createDataFrame(
        members, "bucket long, node long, host boolean, guest boolean"
    )
    actual = map_tiles(df, F.lit(1), 8, generate_pairs, "a long, b long").collect()
    expected = [
        (a[1], b[1]) for a in members for b in members if a[0] == b[0] and a[2] and b[3]
    ]
    assert sort_rows(actual) == sorted(expected)
