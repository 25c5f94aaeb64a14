import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from termloom.llm import line_duplicates, queries
from termloom.llm.edit_distance import (
    bigram_parities,
    edit_distance,
    edit_distance_lower_bound,
    subsequence_hashes,
)
from termloom.llm.line_duplicates import LineDuplicates, LineMatchRule
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_rows, read_rows

LETTERS = "abcdé 😀"


def _mutate_text(text, n_edits, rng):
    for _ in range(n_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *LETTERS])
            + text[position + rng.randrange(2) :]
        )
    return text


def _all_near_pairs(lines, rule):
    connection = duckdb.connect()
    # DuckDB's levenshtein counts bytes, so map each multibyte character to a distinct single byte.
    ascii_lines = [line.translate({ord("é"): "e", ord("😀"): "f"}) for line in lines]
    connection.register(
        "lines", pa.table({"number": range(len(lines)), "line": ascii_lines})
    )
    pairs = connection.execute(
        """SELECT a.number, b.number, levenshtein(a.line, b.line) AS distance FROM lines a, lines b
           WHERE a.number < b.number AND least(length(a.line), length(b.line)) >= ?
             AND distance <= ?""",
        [rule.min_length, rule.max_edits],
    )
    return sorted((lines[a], lines[b], distance) for a, b, distance in pairs.fetchall())


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_distances_and_their_bounds_agree_with_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    texts = ["".join(rng.choices(LETTERS[: 2 + i % 6], k=i % 40)) for i in range(3000)]
    pairs = [
        (text, _mutate_text(text, rng.randrange(max_edits + 4), rng)) for text in texts
    ]
    df = spark.createDataFrame(pairs, "a string, b string")
    for column in "ab":
        parities = bigram_parities(df.select(column).distinct(), column, column)
        df = df.join(parities.toDF(column, f"of_{column}"), column, "left")
    actual = df.select(
        F.levenshtein("a", "b"),
        edit_distance("a", "b", max_edits),
        edit_distance_lower_bound(F.col("of_a"), F.col("of_b")),
        F.arrays_overlap(
            subsequence_hashes("a", max_edits), subsequence_hashes("b", max_edits)
        ),
    )
    for exact, bounded, lower_bound, hashes_overlap in actual.collect():
        assert bounded == min(exact, max_edits + 1) and lower_bound <= exact
        assert hashes_overlap or exact > max_edits


@pytest.mark.parametrize(
    "rule", [LineMatchRule(), LineMatchRule(1, 2), LineMatchRule(3, 4)], ids=str
)
def test_pairs_and_cleaned_texts_match_brute_force(spark, rule):
    rng = random.Random(0)
    bases = ["".join(rng.choices(LETTERS, k=length)) for length in range(70)]
    lines = [
        _mutate_text(base, rng.randrange(4), rng) for base in bases for _ in range(12)
    ]
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[i : i + 6])) for i in range(0, len(lines), 6)]
    pairs = _all_near_pairs(
        [line for line in dict.fromkeys(lines) if line.strip()], rule
    )

    expected = []
    lines_to_drop = {duplicate for _, duplicate, _ in pairs}
    for doc_id, text in rows:
        retained_lines = []
        for line in text.split("\n"):
            if line not in lines_to_drop or not line.strip():
                retained_lines.append(line)
            lines_to_drop.add(line)
        expected.append((doc_id, "\n".join(retained_lines), "own"))

    duplicates = LineDuplicates.find(
        make_documents_df(spark, rows), rule, all_pairs=True
    )
    assert sort_rows(duplicates.pairs.collect()) == pairs and len(pairs) > 200
    assert (
        sort_rows(duplicates.cleaned().select("doc_id", "text", "row").collect())
        == expected
    )


def test_finds_all_duplicates_in_skewed_buckets_with_few_pairs(spark, monkeypatch):
    monkeypatch.setattr(line_duplicates, "_CHUNK_LINES", 100)
    rng = random.Random(1)
    # The variants span two length classes. Most numbered lines match only a few others.
    base = "".join(rng.choices(LETTERS, k=96))
    lines = [_mutate_text(base, 1, rng) for _ in range(4000)]
    lines += [
        f"one page among all of them: {rng.randrange(10**6):06}" for _ in range(1200)
    ]
    rng.shuffle(lines)
    df = spark.createDataFrame(
        enumerate(dict.fromkeys(lines)), "number int, line string"
    )
    all_pairs = df.toDF("i", "a").join(
        df.toDF("j", "b").hint("broadcast"), F.expr("i < j")
    )
    near_pairs = all_pairs.select(
        "a", "b", F.levenshtein("a", "b", 2).alias("edits")
    ).where("edits > 0")
    pairs = list(map(tuple, near_pairs.collect()))
    lines_to_drop = {duplicate for _, duplicate, _ in pairs}

    duplicates = LineDuplicates.find(make_documents_df(spark, list(enumerate(lines))))
    actual = set(map(tuple, duplicates.pairs.collect()))
    assert (
        actual <= set(pairs)
        and {duplicate for _, duplicate, _ in actual} == lines_to_drop
    )
    assert len(actual) < 30 * len(lines_to_drop) < len(pairs) / 5
    retained_lines = [row.text for row in duplicates.cleaned().collect() if row.text]
    assert sorted(retained_lines) == sorted(set(lines) - lines_to_drop)


@pytest.mark.parametrize("session", ["spark", "nothing_fits_broadcast"])
def test_handles_edge_case_rows(spark, odd_corpus, request, session):
    request.getfixturevalue(session)
    expected = [
        (doc_id, 0 if text is None else text.count("\n") + 1, 0, 0, text)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    expected[9] = (None, 1, 1, 0, "")
    assert sort_rows(
        queries.deduplicated_lines(spark, odd_corpus).collect()
    ) == sort_rows(expected)


def test_handles_empty_input(spark, empty_corpus):
    assert queries.deduplicated_lines(spark, empty_corpus).count() == 0


def test_deduplicates_sample_lines_without_python_operators(
    spark, sample_dir, monkeypatch
):
    for python_operator in ("mapInArrow", "mapInPandas", "rdd"):
        monkeypatch.setattr(type(spark.range(0)), python_operator, None)
    actual = queries.deduplicated_lines(spark, sample_dir).collect()
    retained_lines = [
        line for row in actual for line in row.text.split("\n") if line.strip()
    ]
    texts = read_rows(sample_dir, "documents", "text")
    distinct_lines = {
        line for (text,) in texts for line in text.split("\n") if line.strip()
    }
    assert (
        len(retained_lines)
        == len(set(retained_lines))
        == len(distinct_lines) - sum(row.n_near for row in actual)
    )


def test_rejects_rule_that_matches_all_short_lines():
    with pytest.raises(ValueError, match="min_length"):
        LineMatchRule(max_edits=3, min_length=3)
