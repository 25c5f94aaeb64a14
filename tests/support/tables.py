"""Small input tables covering edge cases. All names, texts and corrupted files are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from termloom.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
    "array<array<double>>": pa.list_(pa.list_(pa.float64())),
}


def _write_parquet(table_name, rows, path):
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, **tables):
    """Write each table as a single Parquet file and return the data directory."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        _write_parquet(table_name, rows, f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


def append_table_file(data_dir, table_name, rows):
    """Add a part file to a table directory and return the file's path."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    _write_parquet(table_name, rows, path)
    return path


def at(month, day, hour=0, **offset):
    return datetime(2021, month, day, hour, tzinfo=timezone.utc) + timedelta(**offset)


PAPERS = [
    (
        1,
        10,
        1990,
        "Graphs",
        None,
        "The x1 multi-task Models, et al. 2019 été graphs graph",
    ),
    (
        2,
        10,
        1990,
        "Graphs",
        None,
        "The x1 multi-task Models, et al. 2019 été graphs graph",
    ),
    (
        3,
        11,
        1990,
        ' A "b", c\r\nd\\ ',
        "",
        "mice ran; Mice ﬁnds ﬁnd\u00a0node (cid:12) e.g.",
    ),
    (
        4,
        11,
        2001,
        "back\\slash\\",
        "The dog runs, the cat RUNS.",
        "nodes\vedges\fgraph\r\nnodes",
    ),
    (
        5,
        None,
        2001,
        None,
        "12 ... ½",
        "𝑥 𝑥𝑖 e\u0301te\u0301 ½² --a-- ＴＨＥ ﬂow ﬂows Flows",
    ),
    (
        6,
        12,
        None,
        "",
        "zzz the qqq",
        "tensor tensors kernel NYC went go " + "long" * 250,
    ),
    (7, 13, 2005, "NA", "the", ""),
    (8, 14, 2005, "#comment", "dog", " \t\n"),
    (9, 15, 2006, "lone\rreturn", "\ufeffmark", "the of ARXIV and"),
    (-10, 16, 2007, '"', "the the", None),
    (11, None, None, None, None, None),
    (
        12,
        None,
        2008,
        "No id",
        "cat runs dog",
        "kernel tensor kernel graph edges node ÉTÉ",
    ),
    (13, 17, 2001, None, "x", "kernel"),
    (14, 17, 2001, "", "x", "kernel"),
]

AUTHORS = [
    (10, "Ana", "Bel Cor", "B"),
    (10, "Ana Bel", "Cor", "B"),
    (10, "Ana Bel", "Cor", "B"),
    (11, None, "Dun", "A"),
    (12, "Eli", None, "A"),
    (17, None, None, "A"),
    (11, "Ana", "Bel Cor", "a "),
    (13, "", "", ""),
    (13, "Fay", "Gor", "None"),
    (14, "Fay", "Gor", None),
    (None, "Fay", "Gor", "C"),
    (99, "Hal", "Ito", "𝑥"),
    (99, "Hal", "Ito", "ﬁ"),
    (None, None, None, None),
]

PAPER_HEADER = "source_id,year,title,abstract,full_text"
AUTHOR_HEADER = "source_id,first_name,last_name,institution"
_FILES = [
    (
        "papers",
        f'{PAPER_HEADER}\n10,1991,"A, ""b""\nc",,graph node  \n\n20,NA, t ,None,"edge "',
    ),
    (
        "papers",
        f'{PAPER_HEADER}\r\n"21",2000 ,"x\r\ny","",a\\\r\n\r\n22,2001\r\n23,1,a,b,c,d,\r\n',
    ),
    ("papers", f'{PAPER_HEADER}\n24,2000,fine,a,b\n25,2000,"On the "best" of",a,b\n'),
    ("papers", f'{PAPER_HEADER}\n26,2000,"never closed,a,b\n'),
    ("papers", ""),
    ("papers", PAPER_HEADER),
    (
        "papers",
        f'{PAPER_HEADER}\n+20,3000000000,5" disk,#,tensor kernel\n 7,1.0,,,\n,,,,\n#1,2\n',
    ),
    (
        "papers",
        f"{PAPER_HEADER}\n10,1992,first,,one\n10,1993,second,,two\n{'9' * 30},1,a,b,c\n",
    ),
    (
        "authors",
        f'{AUTHOR_HEADER}\n10,Ana,"NA", B \nn/a,Eli,Dun,B\n11,,nan,"A, North"\n""\n',
    ),
    (
        "authors",
        f"{AUTHOR_HEADER}\r\n-3,Fay,Gor,#N/A N/A\r\nabc,na,Gor,B,extra\r\n12,Hal\r\n1.5,a",
    ),
    ("authors", f'{AUTHOR_HEADER}\n13,"a"b,c,d\n'),
    ("authors", f"{AUTHOR_HEADER}\n\n"),
]
CSV_FILES = [
    (i, kind, at(1, 9 - i % 3), text)
    for i, (kind, text) in enumerate(_FILES + _FILES[:1])
]

LEMMAS = [
    ("graphs", "graph"),
    ("graph", "graph"),
    ("mice", "mouse"),
    ("ran", "run"),
    ("went", "go"),
    ("go", "goes"),
    ("NYC", "New York"),
    ("nodes", "node"),
    ("edges", "edge"),
    ("finds", "find"),
    ("flows", "flow"),
    ("models", "mod-el"),
    ("tensors", "the"),
]

STOP_WORDS = [
    (word, "english") for word in ("the", "The", "of", "and", "al", "don't", "ÉTÉS")
] + [(word, "corpus") for word in ("et", "al", "cid", "arXiv", "yi")]

_MODEL_TERMS = (
    "graph node edge tensor kernel x et Al arXiv mouse unused 𝑥 run été".split()
)
_rng = random.Random(7)
TOPIC_MODEL = [
    (
        3 * i,
        term,
        0.0 if term == "kernel" else 0.5 + i / 4,
        _rng.choices([1e-6, 0.02, 0.2], k=10),
    )
    for i, term in enumerate(_MODEL_TERMS)
]

_REVIEWS = [
    (0, 1, at(1, 5), at(1, 5, 1), "just plain boring".split(), 0),
    (
        1,
        1,
        at(1, 31, 23),
        at(1, 31, 23),
        "entirely predictable and lacks energy".split(),
        0,
    ),
    (2, 2, at(2, 1), at(2, 3), "no surprises and very few laughs".split(), 0),
    (3, 2, at(2, 1), at(2, 3, microseconds=1), "very powerful".split(), 1),
    (4, None, None, at(3, 31, 23), "the most fun film of the summer".split(), 1),
    (
        -6,
        3,
        at(4, 2),
        at(4, 1),
        ["fun", None, "fun", "", " ", "The", "the ", "don't"],
        1,
    ),
    (7, 3, at(4, 2), at(4, 2), None, 5),
    (-10, 3, at(7, 2), at(7, 2), ["fun", "fun", "fun", "boring"], 1),
    (15, 3, at(7, 2), at(7, 2), ["unique"], 9),
    (8, 1, at(12, 31, 23), at(12, 31, 23), [], 0),
    (20, 1, at(5, 1), at(5, 1), "predictable with no fun".split(), None),
    (21, 2, at(5, 1), at(5, 9), ["fun", "fun", "fun", "boring"], None),
    (
        22,
        None,
        at(5, 1, 13),
        at(5, 2),
        ["zzz", "étés", "x1-y", "e\u0301", "42", "𝑥ﬁ"],
        None,
    ),
    (23, 4, None, at(5, 3), None, None),
    (24, 4, at(5, 3), at(5, 3), [None], None),
    (25, 4, at(5, 3), at(5, 3), ["", "very", None, "powerful", "very"], None),
]
REVIEWS = _REVIEWS + _REVIEWS[::3] + _REVIEWS[11:12] * 3

HMM_STATES = [
    (7, "verb", 0.1),
    (2, "det", 0.5),
    (5, "noun", 0.1),
    (9, "twin", 0.1),
    (11, "end", 0.0),
]
HMM_TRANSITIONS = [
    (2, 5, 0.4),
    (2, 9, 0.4),
    (2, 2, 0.0),
    *[(noun, state, 0.2) for noun in (5, 9) for state in (5, 7, 9, 11)],
    (7, 2, 0.5),
    (7, 5, 0.1),
    (7, 9, 0.1),
    (7, 7, 1e-300),
]
HMM_EMISSIONS = [
    (2, "the", 0.9),
    *[(noun, word, 0.25) for noun in (5, 9) for word in ("dog", "cat", "runs")],
    (7, "runs", 0.5),
    (7, "dog", 0.05),
    (7, "rare", 1e-300),
    (7, "never", 0.0),
    (11, ".", 1.0),
]
_SENTENCES = [
    ["the", "dog", "runs", "the", "cat", "."],
    ["runs"],
    ["the", "the", "dog"],
    ["dog", "never", "cat"],
    ["dog", None],
    ["."],
    ["rare"] * 5,
    ["The", "dog"],
    ["cat", "dog", ".", "cat", "dog"],
    ["the", "dog", "dog", "runs", "cat", "runs"] * 5,
    ["dog", "runs"] * 8 + ["zzz", "dog"],
]
_OBSERVATIONS = [
    (
        seq_id,
        step * (1 + seq_id % 2) + seq_id % 3,
        word,
        gold_state,
        at(6, 1 + step * 7 % 11),
    )
    for seq_id, words in enumerate(_SENTENCES)
    for step, word in enumerate(words)
    for gold_state in [_rng.choice([2, 5, 5, 7, 9, 40, None])]
]
OBSERVATIONS = _OBSERVATIONS + _OBSERVATIONS[::4]

_UNIFORM_TRANSITIONS = [[0.5, 0.5], [0.5, 0.5]]
LATTICES = [
    (0, [0.1, 0.9], _UNIFORM_TRANSITIONS, [[0.5], [0.5]]),
    (1, [0.5, 0.5], _UNIFORM_TRANSITIONS, [[0.5] * 2000] * 2),
    (2, [1.0], [[0.0]], [[1.0, 1.0]]),
    (
        3,
        [0.2, 0.0, 0.7],
        [[0, 1, 0], [0, 0, 1], [1, 0, 0.1]],
        [[0.1, 0.9], [0.3, 0.3], [0.5, 0.2]],
    ),
    (4, [0.5, 0.5], _UNIFORM_TRANSITIONS, [[0.5, 0.0, 0.5], [0.5, 0.0, 0.5]]),
    (10, None, _UNIFORM_TRANSITIONS, _UNIFORM_TRANSITIONS),
    (11, [], [], []),
    (12, [0.5, 0.5], None, _UNIFORM_TRANSITIONS),
    (13, [0.5, 0.5], [[0.5, 0.5], None], _UNIFORM_TRANSITIONS),
    (14, [0.5, 0.5], [[0.5, 0.5], [0.5]], _UNIFORM_TRANSITIONS),
    (15, [0.5, 0.5], _UNIFORM_TRANSITIONS, [[], []]),
    (16, [0.5, 0.5], _UNIFORM_TRANSITIONS, [[0.5, 0.5], [0.5]]),
    (17, [0.5, 0.5], _UNIFORM_TRANSITIONS, [[0.5, 0.5]]),
    (18, [0.5, None], _UNIFORM_TRANSITIONS, _UNIFORM_TRANSITIONS),
    (19, [0.5, 0.5], _UNIFORM_TRANSITIONS, [[0.5, float("nan")], [0.5, 0.5]]),
    (20, [0.5, 1.5], _UNIFORM_TRANSITIONS, _UNIFORM_TRANSITIONS),
    (21, [0.5, 0.5], [[0.5, -1.0], [0.5, 0.5]], _UNIFORM_TRANSITIONS),
    (22, [0.5, 0.5], _UNIFORM_TRANSITIONS, None),
]

EDGE_CASE_TABLES = {
    "papers": PAPERS,
    "authors": AUTHORS,
    "csv_files": CSV_FILES,
    "lemmas": LEMMAS,
    "stop_words": STOP_WORDS,
    "topic_model": TOPIC_MODEL,
    "reviews": REVIEWS,
    "documents": [
        (1, "The cat, the DOG", "en"),
        (2, "Le chat; l'ÉTÉ", "fr"),
        (3, None, "fr"),
        (4, "unlabelled words", None),
        (6, "12 34", "en"),
        (-5, "the été the", None),
        (0, None, "en"),
        (10, "chat2chat", "de"),
    ],
    "hmm_states": HMM_STATES,
    "hmm_transitions": HMM_TRANSITIONS,
    "hmm_emissions": HMM_EMISSIONS,
    "observations": OBSERVATIONS,
    "lattices": LATTICES,
}
