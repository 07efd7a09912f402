"""Exact top-k inner product search, using branch and bound over a columnar layout.

Queries and candidates are partitioned into blocks, and each task searches one candidate block for
one query block, so neither side is broadcast or has to fit in memory. Within a task, scores are
accumulated a few dimensions at a time. By Cauchy-Schwarz, the rest of a score is at most the
product of the two remaining norms; candidates that cannot reach the k-th best known score are
pruned.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from reelcast.functions.numbers import is_finite
from reelcast.llm.runtime import prepare_session

# Vector components per query or candidate block, e.g. 16,384 vectors of 64 dimensions.
BLOCK_COMPONENTS = 1 << 20

_DIMENSION_BLOCKS = 4
_SEED_CANDIDATES_PER_RESULT = 8
_COMPACTION_THRESHOLD = 0.5


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x), or return null if any is null or non-finite."""
    components = vector.cast("array<double>")
    is_valid = forall(components, is_finite)
    return when(is_valid, transform(components, lambda x: floor(x * scale)))


def find_top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``, so inner products and ties are exact;
    ties go to the smaller id. Rows with a null id, vector or component are dropped. Rows are
    deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded. A query with
    fewer than ``k`` candidates returns all of them. The job fails if an inner product could
    overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    prepare_session(queries.sparkSession)
    n_query_blocks = _compute_block_count(queries)
    n_candidate_blocks = _compute_block_count(candidates)

    def assign_block(n_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")

    def explode_blocks(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, skip_own_id)

    query_df = _select_valid_vectors(queries).withColumns(
        {"asks": lit(True), "row": assign_block(n_query_blocks)}
    )
    candidate_df = _select_valid_vectors(candidates).withColumns(
        {"asks": lit(False), "column": assign_block(n_candidate_blocks)}
    )
    tiles_df = query_df.withColumn(
        "column", explode_blocks(n_candidate_blocks)
    ).unionByName(candidate_df.withColumn("row", explode_blocks(n_query_blocks)))
    tile_top_k_df = tiles_df.groupBy("row", "column").applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = tile_top_k_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(col("rank") <= k)


class ColumnarVectors:
    """Vectors in a columnar layout, with the remaining norms after each block of dimensions."""

    def __init__(self, vectors: np.ndarray):
        self._columns = np.ascontiguousarray(vectors.T)
        self._step = max(1, math.ceil(len(self._columns) / _DIMENSION_BLOCKS))
        block_ends = range(self._step, len(self._columns) + self._step, self._step)
        self._remaining = np.array(
            [np.linalg.norm(self._columns[end:], axis=0) for end in block_ends]
        )
        self._longest = np.linalg.norm(self._columns, axis=0).max(initial=0)

    def top(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` vectors, breaking ties by lowest index."""
        columns = self._columns
        remaining_norms = self._remaining
        step = self._step
        active = np.arange(columns.shape[1])
        scores = np.zeros(len(active), columns.dtype)
        # Allow for rounding error in the norms. The tolerance can only retain extra candidates.
        tolerance = 1e-9 * np.linalg.norm(query) * self._longest
        threshold = -np.inf
        while len(columns):
            scores += query[:step] @ columns[:step]
            query, columns = query[step:], columns[step:]
            tail_norms = remaining_norms[0]
            remaining_norms = remaining_norms[1:]
            if len(active) <= k:
                continue
            # Fully score the current top candidates to get a lower bound on the k-th best score.
            n_seeds = min(len(active), _SEED_CANDIDATES_PER_RESULT * k)
            seeds = np.argpartition(scores, -n_seeds)[-n_seeds:]
            threshold = max(
                threshold,
                np.partition(scores[seeds] + query @ columns[:, seeds], -k)[-k],
            )
            retained = np.flatnonzero(
                scores + np.linalg.norm(query) * tail_norms >= threshold - tolerance
            )
            if len(retained) < _COMPACTION_THRESHOLD * len(active):
                active = active[retained]
                scores = scores[retained]
                columns = columns[:, retained]
                remaining_norms = remaining_norms[:, retained]
        top_k = np.argsort(-scores, kind="stable")[:k]
        return active[top_k], scores[top_k].astype(np.int64)


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    typed_df = rows.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid_df = typed_df.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _compute_block_count(rows: DataFrame) -> int:
    n_vectors, max_dims = rows.agg(count("vector"), F.max(size("vector"))).first()
    return max(1, math.ceil(n_vectors * max(max_dims or 1, 1) / BLOCK_COMPONENTS))


def _search_tile(tile: pa.Table, k: int, skip_own_id: bool) -> pa.Table:
    tile = tile.sort_by("vec_id")
    ids = np.asarray(tile["vec_id"])
    is_query = np.asarray(tile["asks"])
    vectors = _to_lossless_matrix(tile["vector"], is_query)
    candidate_ids = ids[~is_query]
    candidates = ColumnarVectors(vectors[~is_query])

    results = [np.empty((3, 0), np.int64)]
    for query_id, query in zip(ids[is_query], vectors[is_query]):
        indices, scores = candidates.top(query, k + skip_own_id)
        hits = np.array(
            [np.full(len(scores), query_id), candidate_ids[indices], scores]
        )
        results.append(hits[:, hits[1] != query_id][:, :k] if skip_own_id else hits)
    return pa.table(dict(zip(("query_id", "vec_id", "score"), np.hstack(results))))


def _to_lossless_matrix(vectors: pa.ChunkedArray, asks: np.ndarray) -> np.ndarray:
    """Stack vectors as rows, using float64 for speed if all scores stay exact, otherwise int64.

    ``asks`` is a boolean mask of the query rows.
    """
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = np.asarray(
        pc.list_flatten(vectors)
    )
    norms = np.linalg.norm(matrix, axis=1)
    score_bound = norms[asks].max(initial=0) * norms[~asks].max(initial=0)
    if score_bound >= 2.0**63:
        raise OverflowError("Inner products of these vectors may not fit in 64 bits.")
    return matrix.astype(np.float64) if score_bound < 2.0**52 else matrix
