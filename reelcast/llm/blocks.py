"""Count 64-bit keys across a corpus and join the global counts back to the source documents.

The corpus is stored as blocks of one Arrow batch each. Each block pre-aggregates and sorts its
keys, then range-partitions them into shards. Each shard sums the counts and returns the totals in
request order. No task holds more than one block or shard, however large the count table is. A hot
key is shuffled only once per block, and each (block, shard) pair is a single row.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, zeroifnull

from reelcast.llm.arrays import from_binary, lengths_to_offsets, to_binary
from reelcast.llm.runtime import (
    prepare_session,
    release_memory,
    checkpoint_and_free_shuffles,
)

_REQUEST_SCHEMA = "shard long, block long, keys binary, counts binary"
_RESPONSE_SCHEMA = "shard long, block long, counts binary, distinct long, total long"


@dataclass(frozen=True)
class GlobalKeyCounts:
    """Corpus-wide counts for each block's distinct keys, in ascending key order."""

    answers: DataFrame

    def size(self) -> tuple[int, int]:
        """Return the number of keys with a positive count and the sum of all counts."""
        sums = [zeroifnull(F.sum(name)) for name in ("distinct", "total")]
        return tuple(self.answers.agg(*sums).first())


class CheckpointedBlocks:
    """Rows serialised into compressed blocks, checkpointed so every pass reads identical blocks."""

    def __init__(self, rows: DataFrame):
        prepare_session(rows.sparkSession)
        serialized = rows.mapInArrow(_serialize_batches, "bytes long, content binary")
        self._blocks = checkpoint_and_free_shuffles(
            serialized.withColumn("block", monotonically_increasing_id())
        )
        # Use one shard per full-size block, so a shard receives about as many keys as a block emits.
        num_full_blocks = self._blocks.agg(F.sum("bytes") / F.max("bytes")).first()[0]
        self._shards = math.ceil(num_full_blocks or 1)

    def tally(
        self, extract_keys: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
    ) -> GlobalKeyCounts:
        """Count keys across all blocks. ``extract_keys`` returns a block's keys and their weights.

        Keys should be uniformly distributed to avoid skew. A zero weight looks up a key's count
        without incrementing it.
        """
        num_shards = self._shards

        def generate_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, content in zip(
                    batch["block"].to_pylist(), batch["content"]
                ):
                    release_memory()
                    yield _build_count_requests(
                        block_id, *extract_keys(_deserialize_batch(content)), num_shards
                    )

        requests = self._blocks.mapInArrow(generate_requests, _REQUEST_SCHEMA)
        return GlobalKeyCounts(
            checkpoint_and_free_shuffles(
                requests.groupBy("shard").applyInArrow(
                    _aggregate_count_requests, _RESPONSE_SCHEMA
                )
            )
        )

    def revisit(
        self,
        key_counts: Sequence[GlobalKeyCounts],
        block_fn: Callable[[pa.RecordBatch, list[np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``block_fn`` to each block's rows and its counts from each entry of ``key_counts``."""
        indices = range(len(key_counts))
        responses = reduce(
            DataFrame.unionByName,
            (
                key_counts[index].answers.withColumn("tally", lit(index))
                for index in indices
            ),
        )

        def process_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            release_memory()
            block_responses = block_responses.sort_by("shard")
            parts = [
                block_responses.filter(pc.field("tally") == index) for index in indices
            ]
            counts = [_decode_counts(part["counts"]) for part in parts]
            return block_fn(_deserialize_batch(block["content"][0]), counts)

        cogrouped = self._blocks.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(process_block, schema)


def _serialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for batch in filter(len, batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch(
            {"bytes": [batch.nbytes], "content": [sink.getvalue().to_pybytes()]}
        )


def _deserialize_batch(content: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(content.as_buffer(), options=options).read_next_batch()


def _build_count_requests(
    block_id: int, keys: np.ndarray, weights: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    keys, inverse = np.unique(keys, return_inverse=True)
    counts = np.bincount(inverse, weights, len(keys)).astype(np.int64)
    shard_ids = ((keys >> 32) * num_shards >> 32).astype(np.int64)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    offsets = np.append(starts, len(keys))
    return pa.record_batch(
        {
            "shard": shard_ids[starts],
            "block": np.full(len(starts), block_id),
            "keys": to_binary(keys, offsets),
            "counts": _encode_counts(counts, offsets),
        }
    )


def _aggregate_count_requests(requests: pa.Table) -> pa.Table:
    keys, offsets = from_binary(requests["keys"], np.uint64)
    inverse = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(inverse, _decode_counts(requests["counts"])).astype(np.int64)
    is_first_row = np.arange(len(requests)) == 0
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "counts": _encode_counts(totals[inverse], offsets),
            "distinct": is_first_row * np.count_nonzero(totals),
            "total": is_first_row * totals.sum(),
        }
    )


def _encode_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each segment of counts as LEB128 varints. Counts below 128 are common and take one byte."""
    byte_widths = np.searchsorted(128 ** np.arange(1, 9), counts, side="right") + 1
    byte_offsets = lengths_to_offsets(byte_widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(counts):
        has_more = counts > 127
        data[positions] = counts & 127 | has_more << 7
        counts = counts[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary(data, byte_offsets[offsets])


def _decode_counts(column: pa.ChunkedArray) -> np.ndarray:
    data = from_binary(column, np.uint8)[0]
    positions = np.flatnonzero(data < 128)
    counts = data[positions].astype(np.int64)
    pending = np.arange(len(counts))
    while len(pending):
        # For the first count, index -1 wraps to the last byte, whose continuation bit is never set.
        has_more = data[positions - 1] > 127
        pending = pending[has_more]
        positions = positions[has_more] - 1
        counts[pending] = counts[pending] << 7 | data[positions] & 127
    return counts
