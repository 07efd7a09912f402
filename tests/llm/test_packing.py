"""Tests that sequence packing places each token exactly once using the sum-of-squares heuristic."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers
from pyspark.sql.functions import desc, lit

from reelcast.llm import packing, queries
from reelcast.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from reelcast.llm.tokenization import TOKEN_DTYPE, Tokenizer
from reelcast.sources.tables import load
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.resolve_tokenizer_path())


def assert_lossless_packing(pieces: list, texts: dict, capacity: int) -> float:
    """Assert that the pieces reconstruct every text's token IDs and return the fill ratio."""
    reference = tokenizers.Tokenizer.from_file(queries.resolve_tokenizer_path())
    ids_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(ids_by_doc[piece.doc_id])
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, TOKEN_DTYPE).tolist()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
    encodings = {
        doc_id: reference.encode(text or "", add_special_tokens=False)
        for doc_id, text in texts.items()
    }
    assert ids_by_doc == {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in encodings.items()
    }
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths.total() / len(sequence_lengths) / capacity


def test_each_placement_minimises_sum_of_squares():
    rng, packer, levels = random.Random(1), SumOfSquaresPacker(20, 1), []

    def simulate_placement(level: int, length: int) -> list[int]:
        new_levels = [*levels, 0, level + length]
        new_levels.remove(level)
        return [fill for fill in new_levels if 0 < fill < 20]

    for length in rng.choices(range(1, 21), k=600):
        candidates = [level for level in {0, *levels} if level + length <= 20]
        costs = {
            level: sum(
                n * n for n in Counter(simulate_placement(level, length)).values()
            )
            for level in candidates
        }
        best_level = min(candidates, key=lambda level: (costs[level], -level))
        assert packer.best_level(length) == best_level
        list(packer.add(Piece(0, length, 0, np.zeros(length))))
        levels = simulate_placement(best_level, length)


def test_open_windows_are_bounded_and_splits_respect_min_length(monkeypatch):
    monkeypatch.setattr(packing, "MAX_OPEN_WINDOWS", 10)
    packer = SumOfSquaresPacker(100, shortest_cut=8)
    closed_windows = [
        w for n in range(50) for w in packer.add(Piece(n, 63, 0, np.arange(63)))
    ]
    lengths = [len(piece.ids) for window in closed_windows for piece in window]
    assert sum(lengths) == 50 * 63 and min(lengths) >= 8 and len(closed_windows) < 40


def test_packing_edge_case_rows_is_lossless_and_order_independent(spark, tokenizer):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 90)) for _ in range(300)),
    ]
    docs_df = make_documents_df(spark, texts).withColumns(
        {"start": lit("x"), "offset": lit("y")}
    )
    pieces_df = pack_documents(docs_df.coalesce(1), tokenizer, end_id=1, capacity=128)
    assert (
        assert_lossless_packing(pieces_df.collect(), dict(enumerate(texts)), 128) > 0.98
    )
    assert "Exchange" not in get_physical_plan(pieces_df)
    reversed_df = docs_df.coalesce(1).sortWithinPartitions(desc("doc_id"))
    assert (
        pack_documents(reversed_df, tokenizer, 1, 128).collect() == pieces_df.collect()
    )


def test_handles_duplicate_rows_and_empty_input(spark, tokenizer):
    docs_df = make_documents_df(spark, ["a b"])
    pieces_df = pack_documents(
        docs_df.union(docs_df).coalesce(1), tokenizer, end_id=1, capacity=8
    )
    (sequence,) = assemble_sequences(pieces_df, pad_id=9, capacity=8).collect()
    assert np.frombuffer(sequence.token_ids, TOKEN_DTYPE).tolist() == [
        320,
        321,
        1,
        320,
        321,
        1,
        9,
        9,
    ]
    assert sequence.piece_lengths == [3, 3]
    assert pack_documents(make_documents_df(spark, []), tokenizer, 1).collect() == []


def test_sample_corpus_has_little_padding(spark, data_dir):
    docs_df = load(spark, data_dir, "documents")
    pieces = queries.pack_with_checksums(docs_df).collect()
    assert (
        assert_lossless_packing(pieces, dict(docs_df["doc_id", "text"].collect()), 2048)
        > 0.99
    )
    assert all(piece.ids_crc32 == zlib.crc32(piece.token_ids) for piece in pieces)
