"""Test nearest-neighbour search and related papers against a brute-force pairwise comparison."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from termloom.cli import main
from termloom.operators import neighbours
from termloom.plans import saved_topics
from tests.support import brute_force

POINT_SCHEMA = "id bigint, content string, point array<double>"


def assert_nearest(rows, ids, contents, points, k):
    """Assert that the `(id, rank, neighbour, distance)` rows match a brute-force k-NN search."""
    neighbours_by_id = defaultdict(list)
    index_by_id = dict(zip(ids, range(len(ids))))
    contents = np.array(contents)
    for point_id, *entry in sorted(rows):
        neighbours_by_id[point_id].append(entry)
    for point_id, content, point in zip(ids, contents, points):
        distances = np.where(
            contents == content, np.inf, np.linalg.norm(points - point, axis=1)
        )
        expected, actual = np.sort(distances[distances < np.inf])[
            :k
        ], neighbours_by_id.pop(point_id, [])
        assert [rank for rank, _, _ in actual] == list(range(1, len(expected) + 1))
        assert len({neighbour_id for _, neighbour_id, _ in actual}) == len(expected)
        assert [distance for _, _, distance in actual] == pytest.approx(
            expected, abs=1e-7
        )
        assert [
            distances[index_by_id[neighbour_id]] for _, neighbour_id, _ in actual
        ] == pytest.approx(expected, abs=1e-7)
    assert not neighbours_by_id


def mixtures(n_points):
    return np.sqrt(np.random.default_rng(0).dirichlet([0.2] * 5, n_points))


def test_related_papers_match_brute_force(spark, data_dir):
    papers = [
        paper for paper in brute_force.inferred_corpus(data_dir) if paper["topic"]
    ]
    titles = {paper["paper_no"]: paper["title"] for paper in papers}
    content_hashes = [hash(paper["full_text"]) for paper in papers]
    points = np.sqrt(np.array([paper["mixture"] for paper in papers]) / 2)
    rows = saved_topics.related_papers_job(spark, data_dir).collect()
    assert_nearest(
        [(*row[:3], row.distance) for row in rows],
        list(titles),
        content_hashes,
        points,
        10,
    )
    assert all(row.related_title == titles[row.related_no] for row in rows)


@pytest.mark.parametrize("cell_points", [4, 40])
def test_deep_kd_tree_finds_exact_neighbours(
    spark, monkeypatch, nothing_fits_broadcast, cell_points
):
    monkeypatch.setattr(neighbours, "_LEVEL_BITS", 3)
    # A third of the rows are duplicates, and many others share a point but differ in content.
    points = mixtures(600)[[*range(600), *[0] * 400, *[1] * 200]]
    ids = range(-600, 600)
    contents = [*map(str, range(600)), *"0" * 400, *map(hex, range(200))]
    rows = [
        *zip(ids, contents, points.tolist()),
        (9000, None, [0.0] * 5),
        (9001, "none", None),
    ]
    neighbours_df = neighbours.nearest_neighbours(
        spark.createDataFrame(rows, POINT_SCHEMA), "id", 5, cell_points
    )
    assert_nearest(neighbours_df.collect(), ids, contents, points, 5)


def test_kd_tree_balances_cells_and_prunes_search_on_skewed_data(spark):
    points = mixtures(16_000)[[*range(16_000), *[0] * 8000]]
    rows = [(node, point, [node]) for node, point in enumerate(points.tolist())]
    points_df = spark.createDataFrame(
        rows, "node bigint, point array<double>, members array<bigint>"
    )
    tree = neighbours._KDTree.build(points_df, cell_points=100)
    cell_sizes = [size for _, size in tree.points.groupBy("cell").count().collect()]
    assert len(cell_sizes) == 256 and max(cell_sizes) < 200
    assert tree.visits(tree.at_home(10), 10).count() < 8 * len(rows)


def test_job_writes_output_and_rejects_existing_directory(spark, awkward_dir, tmp_path):
    argv = f"job related-papers --input {awkward_dir} --output {tmp_path}/out".split()
    main(argv)
    related_df = spark.read.parquet(f"{tmp_path}/out/related_papers")
    assert related_df.agg(F.min("rank"), F.max("distance") <= 1).first() == (1, True)
    with pytest.raises(FileExistsError):
        main(argv)
