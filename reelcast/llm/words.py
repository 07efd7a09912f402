"""Dictionary-encoded batches of text, so string operations run once per distinct word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.typing import ArrayLike

from reelcast.llm.arrays import (
    from_binary,
    splitmix64_mix,
    lengths_to_offsets,
    lengths_to_segment_ids,
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as a flat array of indices into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace (space and U+0009 to U+000D). Texts must not be null."""
        parts = pc.ascii_split_whitespace(texts)
        return cls.select(parts, np.asarray(pc.binary_length(parts.flatten())) > 0)

    @classmethod
    def select(cls, parts: pa.ListArray, mask: np.ndarray) -> "Words":
        """Build a batch from pre-split texts, keeping the parts selected by ``mask``."""
        encoded = parts.flatten().dictionary_encode()
        offsets = lengths_to_offsets(mask)[
            lengths_to_offsets(np.asarray(parts.value_lengths()))
        ]
        return cls(encoded.dictionary, np.asarray(encoded.indices)[mask], offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_segment_ids(self.counts)

    def total(self, vocab_values: ArrayLike) -> np.ndarray:
        """Sum integers or booleans by text, given one value per vocabulary entry."""
        return self.count(np.asarray(vocab_values)[self.codes])

    def count(self, word_values: np.ndarray) -> np.ndarray:
        """Sum integers or booleans by text, given one value per word occurrence."""
        return np.diff(lengths_to_offsets(word_values)[self.offsets])

    def characters(self, chars: str) -> np.ndarray:
        """Count occurrences of the given ASCII characters in each text's words."""
        vocab_bytes, offsets = from_binary(self.vocabulary, np.uint8)
        byte_mask = np.isin(np.arange(256), list(chars.encode("ascii")))
        return self.total(np.diff(lengths_to_offsets(byte_mask[vocab_bytes])[offsets]))

    def matching(self, pattern: str) -> np.ndarray:
        """Count the words in each text that contain a match for the RE2 pattern."""
        return self.total(pc.match_substring_regex(self.vocabulary, pattern))

    def distinct(self) -> np.ndarray:
        """Count the distinct words in each text."""
        vocab_size = max(len(self.vocabulary), 1)
        sorted_keys = np.sort(self.owners * vocab_size + self.codes)
        return self.count(np.diff(sorted_keys, prepend=-1) != 0)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across batches."""
        words = np.asarray(self.vocabulary.cast(pa.large_binary()))
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram, indexed by start position."""
    ngram_hashes = hashes
    for shift in range(1, n):
        ngram_hashes = splitmix64_mix(ngram_hashes[:-1]) + hashes[shift:]
    return splitmix64_mix(ngram_hashes)


def factorize_ngrams(codes: np.ndarray, n: int) -> np.ndarray:
    """Assign an integer ID to each n-gram. Two n-grams share an ID if and only if they are equal."""
    ngram_ids = codes.astype(np.int64)
    vocab_size = int(codes.max(initial=0)) + 1
    for shift in range(1, n):
        ngram_ids = pd.factorize(ngram_ids[:-1] * vocab_size + codes[shift:])[0]
    return ngram_ids
