import os.path
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termloom.llm import (
    loser_tree,
    queries,
    queries_sql,
    repeated_substrings,
    suffix_runs,
)
from termloom.llm.batches import sizes_to_offsets
from termloom.llm.repeated_substrings import RepeatedSubstrings
from termloom.llm.suffix_runs import Sampler
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_rows, generate_text
from tests.support.compare import assert_matches_sql


def _brute_force_spans(rows, window):
    """Yield (doc_id, text, repeated byte spans) for each row."""
    texts = [
        (2**63 - 1 if i is None else i, (text or "").encode()) for i, text, *_ in rows
    ]
    first_doc_ids = {}
    for doc_id, data in sorted(texts):
        for start in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[start : start + window], doc_id)
    for row, (doc_id, data) in zip(rows, texts):
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if first_doc_ids[data[start : start + window]] < doc_id:
                repeat_mask[start : start + window] = b"x" * window
        yield *row[:2], [match.span() for match in re.finditer(b"x+", repeat_mask)]


def _generate_texts_with_repeats(window):
    """Generate texts mixing random or periodic filler with copied substrings near the window size."""
    rng = random.Random(window)
    texts = [generate_text(0, 300)]
    for _ in range(150):
        parts = []
        for source in rng.choices(texts, k=rng.randrange(6)):
            start = rng.randrange(len(source) + 1)
            size = window + rng.choice([-1, 0, 1, 9, 200])
            filler = "".join(rng.choices("ab\x00é😀", k=rng.randrange(30)))
            parts += [
                source[start : start + size],
                rng.choice([filler, filler[:2] * window]),
            ]
        texts.append("".join(parts))
    return [(rng.randrange(-60, 60), text) for text in texts + texts[5:7] * 20]


def _collect_repeated_spans(spark, rows, window):
    report = RepeatedSubstrings.find(make_documents_df(spark, rows), window).report()
    return sort_rows(
        (r.row.doc_id, r.row.text, [*map(tuple, r.spans)]) for r in report.collect()
    )


def test_substring_deduplication_matches_sql(spark, corpus_dir):
    actual = queries.repeated_substrings(spark, corpus_dir)
    assert_matches_sql(actual, queries_sql.REPEATED_SUBSTRINGS, corpus_dir)


@pytest.mark.parametrize("window", [17, 50, 300])
def test_spans_match_brute_force(spark, window):
    rows = _generate_texts_with_repeats(window) + EDGE_CASE_ROWS[:-1]
    assert _collect_repeated_spans(spark, rows, window) == sort_rows(
        _brute_force_spans(rows, window)
    )


def test_multilevel_merge_with_skewed_anchors_matches_brute_force(
    spark, monkeypatch, nothing_fits_broadcast
):
    for name, value in {"_RUN_SUFFIXES": 400, "_FAN_OUT": 3, "_SKEW_SAMPLE": 2}.items():
        monkeypatch.setattr(repeated_substrings, name, value)
    monkeypatch.setattr(suffix_runs, "_CHUNK_BYTES", 777)
    rows = _generate_texts_with_repeats(50) + [
        (i, generate_text(i, 4) + generate_text(0, 9) + generate_text(-i, 4))
        for i in range(400)
    ]
    assert _collect_repeated_spans(spark, rows, 50) == sort_rows(
        _brute_force_spans(rows, 50)
    )


def test_phrase_shared_by_all_documents_does_not_skew_slots(spark, monkeypatch):
    monkeypatch.setattr(repeated_substrings, "_RUN_SUFFIXES", 4000)
    rows = [
        (i, 0, generate_text(i, 4) + generate_text(0, 9) + generate_text(~i, 4))
        for i in range(6000)
    ]
    texts = spark.createDataFrame(rows, "id long, variant long, text string")
    skewed_anchors = repeated_substrings._find_skewed_anchors(texts, Sampler(50))

    def get_max_load_fraction(sampler):
        runs = repeated_substrings._MergeSort(sampler, 32).first_level(texts)
        slot_loads = runs.groupBy("slot").agg(F.sum(F.length("tails")).alias("n"))
        return slot_loads.agg(F.max("n") / F.sum("n")).first()[0]

    assert (
        get_max_load_fraction(Sampler(50, skewed_anchors))
        < 2 / 32
        < 4 / 32
        < get_max_load_fraction(Sampler(50))
    )


def test_cleaning_preserves_columns_first_occurrences_and_utf8_boundaries(spark):
    # The characters adjacent to the passage share their first or last UTF-8 byte.
    passage = generate_text(1, 60)
    rows = [
        (2, f"xé{passage}äy"),
        (1, f"©{passage}ö {passage}"),
        (3, None),
        (4, generate_text(2, 60)),
    ]
    documents = make_documents_df(spark, rows)
    cleaned = RepeatedSubstrings.find(documents).cleaned()
    assert cleaned.columns == documents.columns
    assert dict(cleaned.select("doc_id", "text").collect()) == dict(rows) | {2: "xéäy"}
    with pytest.raises(ValueError, match="at least 16"):
        RepeatedSubstrings.find(documents, min_bytes=8)


def _common_prefix_lengths(rows):
    return [0, *(len(os.path.commonprefix(pair)) for pair in zip(rows, rows[1:]))][
        : len(rows)
    ]


def _merge(runs):
    rows = sum(runs, [])
    input_lcp = sum(map(_common_prefix_lengths, runs), [])
    strings = np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)
    order, merged_lcp = loser_tree.merge(
        strings, np.array(input_lcp), sizes_to_offsets([*map(len, runs)])
    )
    assert [rows[index] for index in order] == sorted(
        rows
    ) and merged_lcp.tolist() == _common_prefix_lengths(sorted(rows))
    return sum(merged_lcp) - sum(input_lcp)


@settings(deadline=None, max_examples=60)
@given(
    st.integers(),
    st.integers(1, 20),
    st.lists(st.integers(1, 200), min_size=1, max_size=9),
)
def test_loser_tree_sorts_and_returns_common_prefix_lengths(seed, width, sizes):
    rng = random.Random(seed)
    _merge(
        [
            sorted(bytes(rng.choices(b"\0\0\0\0\xff", k=width)) for _ in range(n))
            for n in sizes
        ]
    )


def test_merge_skips_comparing_known_prefixes(monkeypatch):
    rng = random.Random(0)
    matched_bytes = []
    original_mismatch = loser_tree._RowComparator.mismatch

    def mismatch_spy(comparator, a, b, known_lcp):
        lcp = original_mismatch(comparator, a, b, known_lcp)
        matched_bytes.append((lcp - known_lcp).sum())
        return lcp

    monkeypatch.setattr(loser_tree._RowComparator, "mismatch", mismatch_spy)
    monkeypatch.setattr(loser_tree, "_LEAST_LANE_STRINGS", 10_000)
    runs = [sorted(b"x" * 40 + rng.randbytes(9) for _ in range(100)) for _ in range(7)]
    assert _merge(runs) == sum(matched_bytes)
