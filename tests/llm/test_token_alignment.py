import hashlib
import itertools
import json
import random
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from termloom.llm import queries, recipe, token_alignment
from termloom.llm.token_alignment import align_tokens, explode_links
from termloom.llm.tokenization import tokenizer_path
from tests.llm.corpus import make_documents_df, sort_rows, read_rows

# Synthetic fragments that the two tokenizers handle differently.
FRAGMENTS = [
    *[
        "the",
        " the",
        "ing",
        "'s",
        "12",
        ".",
        "é",
        "é",
        "ﬁ",
        "😀",
        "𓀀",
        "語",
        "\0",
        "�",
    ],
    *[" ", " ", "  ", "\n", "\t", "\r\n", "\xa0", " ", "　", "\x85", "\x1c", "﻿"],
    *["<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>"],
]
PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
CODEPOINT_TO_BYTE = {byte: byte for byte in PRINTABLE_BYTES} | dict(
    enumerate(sorted({*range(256)} - PRINTABLE_BYTES), 256)
)


def _tokenizer_paths():
    return [
        tokenizer_path(name) for name in (recipe.TOKENIZER, recipe.SECOND_TOKENIZER)
    ]


@cache
def _load_tokenizers():
    a = Tokenizer.from_file(_tokenizer_paths()[0])
    b = SentencePieceProcessor(model_file=_tokenizer_paths()[1])
    a.encode_special_tokens = True
    return a, b


def _align_tokens(text):
    """Align tokens by decoded bytes; return token counts, groups and (a, b, start, end) links."""
    (a, b), prefixed_text = _load_tokenizers(), f" {text}"
    ids = a.encode(prefixed_text, add_special_tokens=False).ids, b.encode(text or "")
    a_bytes = [
        bytes(CODEPOINT_TO_BYTE[ord(c)] for c in a.id_to_token(i)) for i in ids[0]
    ]
    b_bytes = [
        (
            bytes([int(piece[3:5], 16)])
            if b.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in zip(ids[1], map(b.id_to_piece, ids[1]))
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == prefixed_text.encode():
        return 0, 0, [], []
    byte_to_token = (
        [n for n, token in enumerate(tokens) for _ in token]
        for tokens in (a_bytes, b_bytes)
    )
    groups, links, end, previous = [], [], 0, (-1, -1)
    for (i, j), overlap in itertools.groupby(zip(*byte_to_token)):
        if i != previous[0] and j != previous[1]:
            groups.append(({}, {}))
        groups[-1][0][i], groups[-1][1][j], previous = (
            str(ids[0][i]),
            str(ids[1][j]),
            (i, j),
        )
        links.append((ids[0][i], ids[1][j], end, end := end + len([*overlap])))
    serialized_groups = [
        "|".join(",".join(tokens.values()) for tokens in group) for group in groups
    ]
    return *map(len, ids), serialized_groups, links


def _brute_force_alignment(rows):
    aligned = [(doc_id, *_align_tokens(text)) for doc_id, text in rows]
    pair_counts = Counter(
        pair for *_, links in aligned for pair in {link[:2] for link in links}
    )
    max_counts = defaultdict(int)
    for (a, _), n in pair_counts.items():
        max_counts[a] = max(max_counts[a], n)
    for doc_id, n_a, n_b, groups, links in aligned:
        n_best = sum(pair_counts[link[:2]] == max_counts[link[0]] for link in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        total = sum(pair_counts[link[:2]] for link in links)
        yield doc_id, n_a, n_b, len(groups), len(links), n_best, total, digest


def _generate_adversarial_texts(seed):
    rng = random.Random(seed)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(300)]
    return texts + [None, "a▁ the rest", "▁", "the ▁▁ the", f"{texts[0]}▁ {texts[1]}"]


def _assert_query_matches(spark, data_dir):
    expected = _brute_force_alignment(
        read_rows(data_dir, "documents", "doc_id", "text")
    )
    assert sort_rows(queries.token_alignment(spark, data_dir).collect()) == sort_rows(
        expected
    )


def test_counts_and_digests_match_brute_force(spark, corpus_dir):
    _assert_query_matches(spark, corpus_dir)


def test_alignment_matches_brute_force_without_broadcast(
    spark, odd_corpus, nothing_fits_broadcast
):
    _assert_query_matches(spark, odd_corpus)


@pytest.mark.parametrize("n_more_ids", [0, 20_000])
def test_links_have_exact_ranges_within_characters_and_byte_fallbacks(
    spark, tmp_path, n_more_ids
):
    definition = json.loads(Path(_tokenizer_paths()[0]).read_bytes())
    definition["model"]["vocab"] |= {
        f"unused{i}": 50_257 + i for i in range(n_more_ids)
    }
    (tmp_path / "a.json").write_text(json.dumps(definition))
    rows = list(enumerate(_generate_adversarial_texts(0)))
    expected = [
        (doc_id, *link) for doc_id, text in rows for link in _align_tokens(text)[-1]
    ]
    actual = explode_links(
        align_tokens(
            make_documents_df(spark, rows), f"{tmp_path}/a.json", _tokenizer_paths()[1]
        )
    )
    assert sort_rows(actual.collect()) == sort_rows(expected)


@pytest.mark.parametrize("by_word", [True, False])
def test_groups_match_brute_force_with_small_or_disabled_word_cache(
    monkeypatch, by_word
):
    monkeypatch.setattr(token_alignment, "_REMEMBERED_BYTES", 5000)
    definition, model = (Path(path).read_bytes() for path in _tokenizer_paths())
    aligner = token_alignment._Aligner(definition.decode(), model)
    aligner._sides[1].by_word = by_word
    for texts in map(_generate_adversarial_texts, range(1, 9)):
        *_, groups = aligner.align(
            pa.array([f" {text}" if text else None for text in texts])
        )
        assert groups.to_pylist() == [
            ";".join(_align_tokens(text)[2]) for text in texts
        ]


def test_invalid_utf8_yields_no_tokens_and_does_not_affect_other_rows(spark):
    # The first text is deliberately invalid UTF-8.
    binary_df = spark.createDataFrame(
        [(1, b"ab\xff\x80 c\xc3 next"), (2, b"next")], ["doc_id", "text"]
    )
    documents = binary_df.withColumn("text", F.col("text").cast("string")).coalesce(1)
    actual = (
        align_tokens(documents, *_tokenizer_paths())
        .select("doc_id", "groups")
        .collect()
    )
    assert sort_rows(actual) == [(1, ""), (2, *_align_tokens("next")[2])]
