"""Pack documents into training sequences using online sum-of-squares bin packing.

A histogram counts open windows (bins) by fill level. Each document is assigned to the level that
minimizes the sum of squared counts. This keeps a few windows open at every level, so later
documents almost always find an exact fit.
"""

from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelcast.llm.runtime import prepare_session, release_memory, text_or_empty
from reelcast.llm.tokenization import TOKEN_DTYPE, Tokenizer

# A task flushes its open windows at this limit, which bounds the number of tokens held in memory.
MAX_OPEN_WINDOWS = 8192

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECES_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("token_ids", pa.binary())]
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> "Piece":
        """Return a slice of this piece, copied so it does not keep the whole document in memory."""
        return Piece(
            self.doc_id, self.doc_tokens, self.start + start, self.ids[start:end].copy()
        )


Window = list[Piece]


class SumOfSquaresPacker:
    """Streaming bin packer that yields each window as soon as it is closed."""

    def __init__(self, capacity: int, shortest_cut: int):
        self._capacity = capacity
        self._shortest_cut = shortest_cut
        self._levels = np.zeros(capacity + 1, np.int64)
        self._windows: dict[int, list[Window]] = {}
        self._open = 0

    def add(self, document: Piece) -> Iterator[Window]:
        """Pack a document and yield any closed windows. Long documents fill whole windows first."""
        for start in range(0, len(document.ids), self._capacity):
            piece = document.part(start, start + self._capacity)
            level = self.best_level(len(piece.ids))
            window = [*self._take(level), piece]
            if (level := level + len(piece.ids)) == self._capacity:
                yield window
            else:
                self._put(level, window)
        if self._open >= MAX_OPEN_WINDOWS:
            yield from self.close()

    def best_level(self, length: int) -> int:
        """Return the fill level at which adding a piece minimizes the sum of squares.

        Ties go to the highest level. Level 0 opens a new window. Empty and full windows are not
        counted.
        """
        source_counts = self._levels[: self._capacity - length + 1]
        cost_delta = 2 * (self._levels[length:] - source_counts + 1)
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(np.int64).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def close(self) -> Iterator[Window]:
        """Flush all open windows, filling the fullest ones with pieces from the emptiest."""
        pending = [
            window for level in sorted(self._windows) for window in self._windows[level]
        ]
        self._levels[:], self._windows, self._open = 0, {}, 0
        donor_idx = 0
        while len(pending) > donor_idx:
            window = pending.pop()
            free_space = self._capacity - sum(len(piece.ids) for piece in window)
            while free_space and len(pending) > donor_idx:
                donor = pending[donor_idx]
                split_at = min(free_space, len(donor[-1].ids) - self._shortest_cut)
                if len(donor[-1].ids) <= free_space:
                    window.append(donor.pop())
                elif split_at >= self._shortest_cut:
                    window.append(donor[-1].part(0, split_at))
                    donor[-1] = donor[-1].part(split_at)
                else:
                    break
                free_space -= len(window[-1].ids)
                donor_idx += not donor
            yield window

    def _take(self, level: int) -> Window:
        if not level:
            return []
        self._levels[level] -= 1
        self._open -= 1
        return self._windows[level].pop()

    def _put(self, level: int, window: Window) -> None:
        self._levels[level] += 1
        self._open += 1
        self._windows.setdefault(level, []).append(window)


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = 2048,
    shortest_cut: int = 16,
) -> DataFrame:
    """Tokenize ``text``, append ``end_id`` and pack each token into exactly one sequence.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence and ``token_ids``. Documents are split at multiples
    of ``capacity``. They are otherwise split only to fill open windows during a flush, and never
    into parts shorter than ``shortest_cut``; set it to ``capacity`` to disable these splits.

    Each partition is sorted by document id and packed locally, without a shuffle, so task retries
    produce the same sequences. Null or empty text is encoded as just ``end_id``. Duplicate rows
    and rows with a null id are packed like any other, and empty input produces no pieces.
    """
    if capacity < 1 or shortest_cut < 1:
        raise ValueError(
            "The capacity and the shortest cut must be at least one token."
        )
    prepare_session(documents.sparkSession)
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)
    end_bytes = np.array([end_id], TOKEN_DTYPE).tobytes()

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(capacity, shortest_cut)
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            release_memory()
            closed_windows = []
            encoded = broadcast_tokenizer.value.encode(batch["text"])
            for doc_id, token_bytes in zip(
                batch["doc_id"].to_pylist(), encoded.to_pylist()
            ):
                ids = np.frombuffer(token_bytes + end_bytes, TOKEN_DTYPE)
                closed_windows += packer.add(Piece(doc_id, len(ids), 0, ids))
            yield _windows_to_record_batch(closed_windows, sequence_ids)
        yield _windows_to_record_batch(packer.close(), sequence_ids)

    texts_df = documents.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    return texts_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, from_arrow_schema(_PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence, with ``token_ids`` padded to ``capacity`` and ``piece_lengths``.

    The lengths give a trainer the attention boundaries and the start of the padding.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "token_ids")))
    token_ids = aggregate(
        col("pieces.token_ids"), lit(b""), lambda acc, x: concat(acc, x)
    )
    padding = lit(np.array([pad_id], TOKEN_DTYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(token_ids, capacity * TOKEN_DTYPE.itemsize, padding).alias(
                "token_ids"
            ),
            col("pieces.length").alias("piece_lengths"),
        )
    )


def _windows_to_record_batch(
    windows: Iterable[Window], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    rows = []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for doc_id, doc_tokens, start, ids in window:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_PIECES_SCHEMA)))
