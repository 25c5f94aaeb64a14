import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termloom.llm import decontamination, queries, queries_sql
from termloom.llm.decontamination import (
    redact_contamination,
    drop_contaminated,
    find_contamination,
    count_contaminated_words,
)
from termloom.llm.fm_index import FMIndex
from termloom.runtime import arrow
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    generate_text,
    read_rows,
    words,
)
from tests.support.compare import assert_matches_sql

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_SCHEMA = "item_id long, text string"


def _brute_force_contamination(documents, items, window=10):
    """Yield (doc_id, word count, contaminated word count, matched item IDs) per document."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = words(text, WORD_PATTERN)
        for start in range(max(len(tokens) - window + 1, bool(tokens))):
            item_ids_by_ngram[tuple(tokens[start : start + window])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in documents:
        tokens = words(text, WORD_PATTERN)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(tokens) - size + 1):
                if (ngram := tuple(tokens[start : start + size])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(tokens), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def test_contamination_matches_brute_force_and_sql(spark, corpus_dir):
    documents = read_rows(corpus_dir, "documents", "doc_id", "text")
    items = read_rows(corpus_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n, n_hit, ids in _brute_force_contamination(documents, items)
    ]
    actual = queries.benchmark_contamination(spark, corpus_dir)
    assert sort_rows(actual.collect()) == sort_rows(expected)
    assert_matches_sql(actual, queries_sql.BENCHMARK_HITS, corpus_dir)


def test_splitting_benchmark_into_blocks_preserves_results(spark):
    rng = random.Random(0)
    documents = [
        (i, generate_text(i, rng.randrange(40), vocabulary=5)) for i in range(200)
    ]
    items = [
        (i % 11, generate_text(-i, rng.randrange(2, 9), vocabulary=6))
        for i in range(1, 16)
    ]
    input_dfs = make_documents_df(spark, documents), spark.createDataFrame(
        items, ITEM_SCHEMA
    )
    single_block, multi_block = (
        find_contamination(*input_dfs, 4, size) for size in (1 << 20, 300)
    )
    actual = multi_block.select(
        "row.doc_id", "n_words", count_contaminated_words(), "item_ids"
    )
    assert sort_rows(actual.collect()) == list(
        _brute_force_contamination(documents, items, window=4)
    )
    assert sort_rows(single_block.collect()) == sort_rows(multi_block.collect())


@pytest.mark.parametrize("pass_bytes, n_stored", [(1 << 20, 0), (2000, 2)])
def test_large_benchmark_does_not_materialize_corpus(
    spark, monkeypatch, pass_bytes, n_stored
):
    staged_dfs = []
    original_staged = decontamination.staged
    monkeypatch.setattr(
        decontamination,
        "staged",
        lambda df: staged_dfs.append(df) or original_staged(df),
    )
    monkeypatch.setattr(arrow, "CELL_BUDGET", 2000)
    documents = [(i, generate_text(i % 100, 30)) for i in range(150)]
    items = [(i, generate_text(3 * i, 12)) for i in range(50)]
    input_dfs = make_documents_df(spark, documents), spark.createDataFrame(
        items, ITEM_SCHEMA
    )
    findings = find_contamination(*input_dfs, pass_bytes=pass_bytes)
    actual = findings.select(
        "row.doc_id", "n_words", count_contaminated_words(), "item_ids"
    )
    assert sort_rows(actual.collect()) == list(
        _brute_force_contamination(documents, items)
    )
    assert [df.columns[2:] for df in staged_dfs] == [["spans", "item_ids"]] * n_stored


def test_redacts_contaminated_spans_and_preserves_clean_documents(spark):
    rows = [
        (1, "É, A b-c. d e! Kept é c D e"),
        (2, "a b"),
        (3, "c  d"),
        (4, None),
        (5, "a b c"),
    ]
    documents = make_documents_df(spark, rows)
    findings = find_contamination(
        documents, spark.createDataFrame([(1, "a b c d e")], ITEM_SCHEMA), 3
    )
    redacted = redact_contamination(findings, "|")
    assert redacted.columns == documents.columns
    expected = [(1, "É, |! Kept é |"), *rows[1:4], (5, "|")]
    assert sort_rows(redacted.select("doc_id", "text").collect()) == expected
    clean = documents.filter("doc_id between 2 and 4")
    assert sort_rows(drop_contaminated(findings).collect()) == sort_rows(
        clean.collect()
    )

    empty_benchmark_findings = find_contamination(
        documents, spark.createDataFrame([], ITEM_SCHEMA)
    )
    assert drop_contaminated(empty_benchmark_findings).count() == len(rows)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=200),
    st.lists(st.sampled_from([-1, 1, 2, 3]), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_fm_index_locates_all_occurrences(sequence, pattern, sample_rate):
    sequence = [*sequence, *sequence, 3]
    index = FMIndex(np.array(sequence), sample_rate)
    length = np.array([len(pattern)])
    (low,), (high,) = index.search(np.array(pattern), length, length)
    expected = [
        i for i in range(len(sequence)) if sequence[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected
