"""Data directory fixtures for the training-data operator tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_table,
    generate_text,
)

_SCHEMAS = {
    "labels": pa.schema([("doc_id", pa.int64()), ("quality", pa.int32())]),
    "benchmark": pa.schema([("item_id", pa.int64()), ("text", pa.string())]),
    "embeddings": pa.schema(
        [
            ("vec_id", pa.int64()),
            ("embedding", pa.list_(pa.float32())),
            ("label", pa.int32()),
        ]
    ),
}
_EDGE_CASE_TABLES = {
    "labels": [(4, 1), (4, 1), (5, None), (6, 1), (7, 0), (7, 1), (None, 0), (99, 0)],
    "benchmark": [
        (10, generate_text(3, 12)),
        (9, generate_text(3, 12).upper()),
        (9, "one"),
        (None, generate_text(4, 11)),
        (1, None),
        (2, " ... "),
    ],
    "embeddings": [
        (1, [1.0, 0.0, 0.0], 0),
        (1, [1.0, 0.0, 0.0], 0),
        (2, [3e38, 1e37, 0.0], 0),
        (3, [1e-44, 0.0, 0.0], 0),
        (4, [1.0, 0.0, 0.0], 1),
        (5, [1.0, 0.0, 0.0], None),
        (6, [1.0, 0.0, 0.0], None),
        (7, [1.0, 0.0], 0),
        (8, [2.0, 0.0], 0),
        (9, [0.0, 0.0, 0.0], 0),
        (10, [0.0, 0.0, 0.0], 0),
        (11, [1.0, None, 0.0], 0),
        (12, [1.0, float("nan"), 0.0], 0),
        (13, [float("inf"), 0.0, 0.0], 0),
        (14, None, 0),
        (15, [], 0),
        (15, [0.0, 1.0, 0.0], 0),
        (None, [0.0, 1.0, 0.1], 0),
        (None, [0.0, 0.0, 1.0], 0),
    ],
}


def _write_dataset(data_dir, documents, tables):
    table = make_documents_table(documents)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["own"] * len(table), pa.string()))
    pq.write_table(table, data_dir / "documents.parquet")
    for name, schema in _SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return _write_dataset(
        tmp_path_factory.mktemp("odd_corpus"), EDGE_CASE_ROWS, _EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return _write_dataset(tmp_path_factory.mktemp("empty_corpus"), [], {})


@pytest.fixture(scope="session", params=["odd_corpus", "sample_dir", "empty_corpus"])
def corpus_dir(request):
    """Parametrize over the edge-case (with conflicting column names), sample and empty corpora."""
    return request.getfixturevalue(request.param)
