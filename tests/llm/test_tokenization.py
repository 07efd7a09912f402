"""Tests for encoding and decoding against the tokenizers library and a naive BPE reference."""

import hashlib
import os
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from reelcast.llm import queries
from reelcast.llm.bpe import MergeTable
from reelcast.llm.tokenization import (
    TOKEN_DTYPE,
    Tokenizer,
    TrieTokenizer,
    decode,
    encode,
)
from reelcast.sources.tables import load
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import index_by_key, get_physical_plan

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'ll",
    "</w>",
    "e\u0301",
    "ΑΣ",
    "\x85",
    "\x1c",
]
TEXT_STRATEGY = st.lists(
    st.text(max_size=6) | st.sampled_from([*EDGE_CASE_FRAGMENTS, " ", "\n", "42"])
).map("".join)


def apply_bpe_merges(word: str, merges: list[tuple[str, str]]) -> list[str]:
    symbols = [*word[:-1], f"{word[-1]}_"]
    while candidates := [
        (merges.index(p), n) for n, p in enumerate(pairwise(symbols)) if p in merges
    ]:
        index = min(candidates)[1]
        symbols[index : index + 2] = ["".join(symbols[index : index + 2])]
    return symbols


@pytest.mark.parametrize("seed", range(30))
def test_trie_encoding_matches_naive_bpe(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "a_", "b_"]
    merges = []
    while len(merges) < 25:
        pair = rng.choice([token for token in tokens if "_" not in token]), rng.choice(
            tokens
        )
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    table = MergeTable(
        {token: n for n, token in enumerate(tokens)}, merges, word_end="_"
    )
    words = ["".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(200)]
    encoded = {word: [tokens[n] for n in ids] for word, ids in table.encode(words)}
    assert encoded == {word: apply_bpe_merges(word, merges) for word in words}


def test_shared_prefix_is_encoded_once(monkeypatch):
    table = MergeTable({"a": 0, "b": 1, "c": 2}, [])
    calls = []
    original_last_token = table._last_token
    monkeypatch.setattr(
        table,
        "_last_token",
        lambda *args: calls.append(1) or original_last_token(*args),
    )
    assert (
        len(dict(table.encode(["a" * 100 + suffix for suffix in ("b", "c", "bc")])))
        == 3
    )
    assert len(calls) < 110


@pytest.mark.parametrize("kind", [Tokenizer, TrieTokenizer])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(kind, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = kind.from_file(path)
    reference = tokenizers.Tokenizer.from_file(path)

    @settings(deadline=None, max_examples=150, database=None)
    @given(st.lists(TEXT_STRATEGY, max_size=5))
    def assert_matches_reference(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        encoded = tokenizer.encode(pa.array(texts, pa.string()))
        assert [
            np.frombuffer(ids, TOKEN_DTYPE).tolist() for ids in encoded.to_pylist()
        ] == expected
        assert tokenizer.decode(encoded).to_pylist() == [
            reference.decode(ids, False) for ids in expected
        ]

    assert_matches_reference()


def test_encoding_is_correct_with_full_cache_and_very_long_word(monkeypatch):
    monkeypatch.setattr("reelcast.llm.tokenization.MEMO_BYTES", 2000)
    tokenizer = TrieTokenizer.from_file(queries.resolve_tokenizer_path())
    reference = tokenizers.Tokenizer.from_file(queries.resolve_tokenizer_path())
    rng = random.Random(1)
    for text in [
        generate_text(rng, 150),
        "ab" * 30_000,
        generate_text(rng, 150),
        generate_text(rng, 150),
    ]:
        ids = np.frombuffer(tokenizer.encode(pa.array([text]))[0].as_py(), TOKEN_DTYPE)
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids


def test_trie_tokenizer_rejects_unsupported_models():
    word_level_tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"a": 0, "?": 1}, unk_token="?")
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        TrieTokenizer(word_level_tokenizer.to_str())


def test_handles_edge_case_rows_and_column_collisions(spark):
    tokenizer = TrieTokenizer.from_file(queries.resolve_tokenizer_path())
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS).withColumns(
        {"token_ids": lit(1), "decoded": lit(2)}
    )
    result_df = decode(encode(docs_df.union(docs_df), tokenizer), tokenizer)
    decoded = [row.decoded for row in result_df.collect()]
    assert decoded[:4] == ["", "", "", "one</w>"] and len(decoded) == 2 * len(
        EDGE_CASE_TEXTS
    )
    assert result_df.columns == docs_df.columns and "Exchange" not in get_physical_plan(
        result_df
    )
    assert encode(make_documents_df(spark, []), tokenizer).collect() == []
    assert tokenizer.decode(
        pa.array([np.array([10**6, 0], TOKEN_DTYPE).tobytes()])
    ).to_pylist() == ["!"]


def test_sample_corpus_digests_match_reference_tokenizer(spark, data_dir):
    reference = tokenizers.Tokenizer.from_file(queries.resolve_tokenizer_path())
    digests = index_by_key(queries.token_digests(spark, data_dir), "doc_id")
    for row in load(spark, data_dir, "documents").collect():
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        payloads = np.array(ids, "<u4").tobytes(), reference.decode(ids, False).encode()
        hashes = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        assert digests[row.doc_id][1:] == (len(ids), *hashes)
