"""Encode text to token IDs and decode it back using a Hugging Face ``tokenizers`` file.

Each text's IDs are packed into one binary value of little-endian unsigned 32-bit integers. Training
code can memory-map this format, and Spark can measure, slice and hash it without unpacking.
"""

import json
import re
import string
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, length, lit

from reelcast.llm.arrays import from_binary, lengths_to_offsets, to_binary
from reelcast.llm.bpe import MergeTable
from reelcast.llm.runtime import with_batch_columns, text_or_empty
from reelcast.llm.words import Words

TOKEN_DTYPE = np.dtype("<u4")
MEMO_BYTES = 48 * 1024 * 1024

_TEXTS_PER_CALL = 256


class Tokenizer:
    """Batch tokenizer matching ``tokenizers`` without added special tokens, truncation or padding.

    Special tokens that appear literally in a text get their IDs, as in the library. If whitespace
    does not affect the IDs, each worker encodes distinct words once and concatenates the results.
    """

    def __init__(self, tokenizer_json: str):
        self._library = tokenizers.Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        unused_id = max(self._library.get_vocab().values()) + 1
        self._spellings = pa.array(map(self._library.id_to_token, range(unused_id + 1)))
        self._ignores_spacing = _ignores_spacing(self._library)

    @classmethod
    def from_file(cls, path: str) -> "Tokenizer":
        """Load a ``tokenizer.json`` file. Only the driver needs access to it."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the packed token IDs of each text."""
        if not self._ignores_spacing:
            return self._encode_each(texts)
        words = Words.split(texts)
        return _concat_selected_parts(
            self._known_words(words.vocabulary), words.codes, words.offsets
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each ID sequence to text, keeping special tokens and dropping unknown IDs."""
        ids, offsets = from_binary(encoded, TOKEN_DTYPE)
        tokens = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets],
            )
        sequences = pa.LargeListArray.from_arrays(offsets, tokens)
        decoder = self._library.decoder
        if decoder is None:
            return pc.binary_join(sequences, " ")
        return pa.array(
            [decoder.decode(sequence.as_py()) for sequence in sequences], pa.string()
        )

    @cached_property
    def _known_words(self) -> "_Memo":
        return _Memo(self._encode_each)

    def _encode_each(self, texts: pa.Array) -> pa.BinaryArray:
        ids, lengths = [], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            encoding = self._library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return to_binary(
            np.array(ids, TOKEN_DTYPE), lengths_to_offsets(np.array(lengths, int))
        )


class TrieTokenizer(Tokenizer):
    """Byte-level BPE tokenizer that applies merges with ``MergeTable`` instead of the library.

    The configured normalizer and pre-tokenizer split text into pieces. A batch's distinct pieces
    that are not in the worker's cache are encoded together in a single trie.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        config = json.loads(self._library.to_str())
        _require_plain_bpe(config)
        model = config["model"]
        added_tokens = config["added_tokens"]
        word_suffix = model["end_of_word_suffix"] or ""
        self._merges = MergeTable(model["vocab"], model["merges"], word_suffix)
        # Byte-level pieces never contain a space, so a leading space marks a special token.
        self._special_ids = {
            f" {token['content']}": [token["id"]] for token in added_tokens
        }
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    @cached_property
    def _known_pieces(self) -> "_Memo":
        return _Memo(self._encode_pieces)

    def _encode_each(self, texts: pa.Array) -> pa.BinaryArray:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        pieces, offsets = [], [0]
        for text in np.asarray(texts):
            for position, part in enumerate(self._special.split(text)):
                if position % 2:
                    pieces.append(f" {part}")
                else:
                    normalized = normalizer.normalize_str(part) if normalizer else part
                    pieces += [
                        piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)
                    ]
            offsets.append(len(pieces))
        encoded = pa.array(pieces, pa.string()).dictionary_encode()
        return _concat_selected_parts(
            self._known_pieces(encoded.dictionary), encoded.indices, offsets
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.BinaryArray:
        pieces = np.asarray(pieces)
        ids_by_piece = self._special_ids | dict(
            self._merges.encode(set(pieces) - set(self._special_ids))
        )
        sequences = [ids_by_piece[piece] for piece in pieces]
        lengths = np.fromiter(map(len, sequences), np.int64)
        return to_binary(
            np.fromiter(chain.from_iterable(sequences), TOKEN_DTYPE),
            lengths_to_offsets(lengths),
        )


def encode(df: DataFrame, tokenizer: Tokenizer, text_col: str = "text") -> DataFrame:
    """Add ``token_ids``, which is empty for null or empty text. Keep all rows and other columns."""
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)
    return with_batch_columns(
        df,
        text_or_empty(text_col),
        lambda texts: {"token_ids": broadcast_tokenizer.value.encode(texts)},
        "token_ids binary",
    )


def decode(
    df: DataFrame, tokenizer: Tokenizer, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add the ``decoded`` text, which is empty for null IDs. Keep all rows and other columns."""
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)
    return with_batch_columns(
        df,
        coalesce(token_ids_col, lit(b"")),
        lambda ids: {"decoded": broadcast_tokenizer.value.decode(ids)},
        "decoded string",
    )


def encode_and_decode(
    df: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in a single Python worker pass to show the text a model will see."""
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip(texts: pa.Array) -> dict[str, pa.Array]:
        ids = broadcast_tokenizer.value.encode(texts)
        return {"token_ids": ids, "decoded": broadcast_tokenizer.value.decode(ids)}

    return with_batch_columns(
        df, text_or_empty(text_col), round_trip, "token_ids binary, decoded string"
    )


def token_count(token_ids_col: str = "token_ids") -> Column:
    """Return the number of token IDs packed in a binary column."""
    return (length(token_ids_col) / TOKEN_DTYPE.itemsize).cast("long")


class _Memo:
    """Per-worker cache of a function's recent results for distinct strings, up to ``MEMO_BYTES``."""

    def __init__(self, compute: Callable[[pa.Array], pa.BinaryArray]):
        self._compute = compute
        self._keys = pa.array([], pa.string())
        self._values = pa.array([], pa.binary())

    def __call__(self, keys: pa.Array) -> pa.BinaryArray:
        keys = keys.cast(pa.string())
        # Build the hash table on the requested keys (the smaller side) and probe with cached keys.
        matches = pc.index_in(self._keys, keys)
        cache_indices = np.full(len(keys), -1)
        cache_indices[np.asarray(matches.drop_null())] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._keys) + np.arange(len(misses))

        new_keys = keys.take(misses)
        self._values = pa.concat_arrays([self._values, self._compute(new_keys)])
        self._keys = pa.concat_arrays([self._keys, new_keys])
        values = self._values.take(cache_indices)
        if self._keys.nbytes + self._values.nbytes > MEMO_BYTES:
            self._keys, self._values = keys, values
        return values


def _concat_selected_parts(
    parts: pa.BinaryArray, indices: ArrayLike, offsets: ArrayLike
) -> pa.BinaryArray:
    """Take ``parts`` at ``indices`` and concatenate each segment delimited by ``offsets``."""
    ids, part_offsets = from_binary(parts.take(indices), TOKEN_DTYPE)
    return to_binary(ids, part_offsets[np.asarray(offsets)])


def _ignores_spacing(tokenizer: tokenizers.Tokenizer) -> bool:
    """Check whether words encode to the same IDs regardless of surrounding ASCII whitespace."""

    def to_ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    added_token_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return all(
        sep not in added_token_chars
        and to_ids(f"a{sep}b")
        == to_ids(f"{sep}a{sep * 2}b{sep}")
        == to_ids("a") + to_ids("b")
        for sep in string.whitespace
    )


def _require_plain_bpe(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE" or "ByteLevel" not in str(config["pre_tokenizer"]):
        raise ValueError("Only byte-level BPE tokenizers are supported.")
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    flags = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    ]
    unsupported = [name for name in options if model[name]]
    unsupported += [
        name for name in flags if any(t[name] for t in config["added_tokens"])
    ]
    if unsupported:
        raise ValueError(
            f"Tokenizer options are not supported: {', '.join(unsupported)}."
        )
