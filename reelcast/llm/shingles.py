"""Convert texts to sets of word shingles and compute exact intersection sizes."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reelcast.llm.arrays import (
    splitmix64_mix,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from reelcast.llm.words import Words, factorize_ngrams, hash_ngrams

_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class ShingleSets:
    """The distinct ``width``-word shingles of each ASCII-lowercased text, in one flat array.

    A text with fewer than ``width`` words has a single shingle containing all of them, and a text
    with no words has none.
    """

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def hashed(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Encode shingles as 64-bit hashes, which are stable across batches."""
        words = Words.split(pc.ascii_lower(texts))
        codes, starts, text_ids = _windows(words, width)
        shingles = hash_ngrams(np.pad(words.hashes(), (0, 1))[codes], width)[starts]
        is_first = ~pd.Index(shingles + splitmix64_mix(text_ids)).duplicated()
        return cls(
            shingles[is_first], np.bincount(text_ids[is_first], minlength=len(words))
        )

    @classmethod
    def numbered(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Encode shingles as collision-free integer ids, which are valid only within the batch."""
        words = Words.split(pc.ascii_lower(texts))
        codes, starts, text_ids = _windows(words, width)
        shingles = factorize_ngrams(codes, width)[starts]
        is_first = ~pd.Index(shingles * len(words) + text_ids).duplicated()
        return cls(
            shingles[is_first], np.bincount(text_ids[is_first], minlength=len(words))
        )

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each set, followed by the end offset of the last set."""
        return lengths_to_offsets(self.sizes)

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit checksums per hashed set, which together identify identical sets."""
        prefix_sums = np.zeros((len(self.shingles) + 1, 2), np.uint64)
        np.cumsum(self.shingles, out=prefix_sums[1:, 0])
        np.cumsum(splitmix64_mix(self.shingles), out=prefix_sums[1:, 1])
        return np.diff(prefix_sums[self.offsets], axis=0)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size of each set in ``left`` with each other set in ``right``.

        Requires sets built with ``numbered``. Computed as a product of incidence matrices, one
        chunk of shingles at a time.
        """
        is_shared = np.bincount(self.shingles) > 1
        shared_idx = np.flatnonzero(is_shared[self.shingles])
        shared_idx = shared_idx[np.argsort(self.shingles[shared_idx])]
        set_ids = lengths_to_segment_ids(self.sizes)[shared_idx]
        columns = lengths_to_offsets(is_shared)[self.shingles[shared_idx]]
        split_points = np.flatnonzero(np.diff(columns // _SHINGLES_PER_PRODUCT)) + 1

        counts = np.zeros((len(left), len(right)))
        for chunk_set_ids, chunk_columns in zip(
            np.split(set_ids, split_points), np.split(columns, split_points)
        ):
            chunk_columns = chunk_columns % _SHINGLES_PER_PRODUCT
            incidence = np.zeros(
                (len(self.sizes), chunk_columns.max(initial=0) + 1), np.float32
            )
            incidence[chunk_set_ids, chunk_columns] = 1
            counts += incidence[left] @ incidence[right].T
        return counts.astype(np.int64)


def _windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word codes, with short texts padded to ``width``, and each window's start and text id."""
    lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    text_starts = lengths_to_offsets(lengths)[:-1]
    codes = np.full(lengths.sum(), len(words.vocabulary))
    codes[concat_ranges(text_starts, words.counts)] = words.codes
    window_counts = np.maximum(lengths - width + 1, 0)
    return (
        codes,
        concat_ranges(text_starts, window_counts),
        lengths_to_segment_ids(window_counts),
    )
