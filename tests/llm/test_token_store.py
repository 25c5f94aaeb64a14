import glob
import itertools
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termloom.llm import queries, tokenization
from termloom.llm.huffman import BLOCK_IDS, HuffmanCode, code_lengths
from termloom.llm.recipe import TOKENIZER
from termloom.llm.token_store import read_token_store, write_token_store
from termloom.llm.tokenization import Encoder, tokenizer_path
from tests.llm.corpus import make_documents_df, sort_rows, generate_text, read_rows

SPACES = " \n\r\t\x85\xa0\u1680\u2003\u2028\u3000"
PIECES = [*SPACES, *"aAé1.,|<'s😀à", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(TOKENIZER))


@pytest.fixture(scope="module", params=[TOKENIZER, "word_bpe_49k.json"])
def encoder_and_tokenizer(request):
    tokenizer = Tokenizer.from_file(tokenizer_path(request.param))
    return Encoder(tokenizer.to_str()), tokenizer


def _ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_store_round_trips_token_ids(spark, corpus_dir, tokenizer):
    expected = []
    for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
        ids = np.array([*_ids(tokenizer, text), 0], "<u4")
        expected.append((doc_id, len(ids), zlib.crc32(ids)))
    actual = queries.huffman_token_store(spark, corpus_dir).orderBy("start").collect()
    assert sort_rows((r.doc_id, r.n_tokens, r.ids_crc32) for r in actual) == sort_rows(
        expected
    )
    assert [row.doc_id for row in actual] == [row[0] for row in sort_rows(expected)]
    end_offsets = list(itertools.accumulate(row.n_tokens for row in actual))
    assert [row.start + row.n_tokens for row in actual] == end_offsets


def test_shards_are_sorted_by_doc_id_with_duplicate_rows(spark, tmp_path, tokenizer):
    rows = [(i * 37 % 101, generate_text(i, 50)) for i in range(100)] + [
        (50, generate_text(0, 50))
    ] * 100
    path = str(tmp_path / "store")
    write_token_store(
        make_documents_df(spark, rows),
        path,
        tokenizer_path(TOKENIZER),
        70_000,
        shard_ids=3000,
    )
    shards = [
        pq.read_table(name) for name in sorted(glob.glob(f"{path}/shards/*.parquet"))
    ]
    assert len(shards) > 5 and max(map(len, shards)) < 50
    assert pa.concat_tables(shards)["doc_id"].to_pylist() == sorted(
        row[0] for row in rows
    )

    actual = read_token_store(spark, path).orderBy("start").collect()
    decoded = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual]
    assert sorted(decoded) == sorted(
        (i, [*_ids(tokenizer, text), 70_000]) for i, text in rows
    )
    assert [row.start for row in actual[1:]] == np.cumsum(
        [r.n_tokens for r in actual[:-1]]
    ).tolist()
    assert sum(row.code_bytes for row in actual) < sum(row.n_tokens for row in actual)
    with pytest.raises(FileExistsError):
        write_token_store(
            make_documents_df(spark, rows), path, tokenizer_path(TOKENIZER)
        )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | st.lists(st.sampled_from(PIECES)).map("".join), max_size=5))
def test_per_word_encoding_matches_tokenizer(encoder_and_tokenizer, texts):
    encoder, tokenizer = encoder_and_tokenizer
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]
    assert actual == [_ids(tokenizer, text) for text in texts]


def test_encoding_matches_tokenizer_when_word_cache_is_full(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_BYTES", 100)
    encoder = Encoder(tokenizer.to_str())
    for text in (generate_text(seed, 200, vocabulary=60) for seed in range(3)):
        assert encoder.encode(pa.array([text]))[0].tolist() == _ids(tokenizer, text)


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_codes_are_optimal(counts, max_bits):
    candidates = itertools.product(range(1, max_bits + 1), repeat=len(counts))
    min_cost = min(
        np.dot(candidate, counts)
        for candidate in candidates
        if sum(0.5**n for n in candidate) <= 1
    )
    lengths = code_lengths(np.array([0, *counts]), max_bits).astype(int)
    assert (
        lengths[0] == 0
        and lengths.max() <= max_bits
        and (0.5 ** lengths[1:]).sum() == 1
    )
    assert lengths[1:] @ counts == min_cost


@pytest.mark.parametrize("n_ids, max_bits", [(1, 1), (2, 1), (60, 6), (60, 25)])
def test_each_block_decodes_from_its_own_checkpoint(n_ids, max_bits):
    sizes = np.array([1, 0, BLOCK_IDS, BLOCK_IDS + 1, 5 * BLOCK_IDS - 1])
    ids = np.random.default_rng(0).integers(n_ids, size=sizes.sum())
    code = HuffmanCode(code_lengths(2 ** (np.arange(n_ids) * 2 // 3), max_bits))
    data, byte_offsets, checkpoints = code.encode(ids, sizes)
    assert code.decode(data, byte_offsets, checkpoints, sizes).tolist() == ids.tolist()
    (block,) = code.decode_blocks(data[byte_offsets[-2] :], checkpoints[-2:-1])
    assert block.tolist() == ids[-sizes[-1] :][3 * BLOCK_IDS : 4 * BLOCK_IDS].tolist()


def test_code_lengths_rejects_insufficient_max_bits():
    with pytest.raises(ValueError, match="cannot code"):
        code_lengths(np.ones(5, int), 2)
