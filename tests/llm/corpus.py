"""Small synthetic corpora for the tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)
# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "node",
    "size",
    "score",
    "bucket",
    "spans",
    "id_hash",
    "digest_low",
    "label",
]

_ASCII_LOWERCASE_MAP = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_MAP))


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def mutate_words(text, seed, n_changes):
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), n_changes):
        tokens[index] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


# (doc_id, text, source)
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n", None),
    (4, "One", "b"),
    (5, "ONE", "b"),
    (6, generate_text(1, 40), "a"),
    (6, generate_text(1, 40), "a"),
    (7, generate_text(2, 30), "É"),
    (7, generate_text(3, 30), "b"),
    (None, generate_text(2, 30), "b"),
    (None, generate_text(4, 25), None),
    (None, None, None),
    (-8, "Ünï\u00a0cöde \U0001f600 \x00 ÉÉ\r\n\r\nnext  line \u2003 x\x1cy", ""),
    (2**62, generate_text(5, 60_000), "a"),
]


def make_documents_table(rows):
    """Build an Arrow documents table from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [dict(zip(["doc_id", "text", "source"], [*row, "a"])) for row in rows]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def make_documents_df(spark, rows):
    """Build a documents DataFrame that also includes the `CONFLICTING_COLUMNS`."""
    table = make_documents_table(rows)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["own"] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def read_rows(data_dir, name, *columns):
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def sort_rows(rows):
    """Return the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
