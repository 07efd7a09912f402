"""Tests for top-k inner product search against a brute-force reference."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from reelcast.llm import queries, search, sql
from reelcast.llm.search import ColumnarVectors, quantize, find_top_inner_products
from tests.support import assert_matches_sql, get_physical_plan, make_df

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors: dict, query_ids: list[int], k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], v))
            for vec_id, v in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return rows


@pytest.mark.parametrize(
    "dimensions, largest", [(0, 1), (1, 3), (7, 1), (64, 100), (5, 10**9)]
)
def test_pruning_preserves_top_k_results_and_ties(dimensions, largest):
    vectors = np.random.default_rng(1).integers(
        -largest, largest + 1, (900, dimensions)
    )
    index = ColumnarVectors(vectors)
    for query in vectors[:40]:
        expected = np.argsort(-(vectors @ query), kind="stable")[:5]
        positions, scores = index.top(query, 5)
        assert positions.tolist() == expected.tolist()
        assert scores.tolist() == (vectors @ query)[expected].tolist()


def test_multi_tile_search_handles_ties_duplicates_and_ragged_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(search, "BLOCK_COMPONENTS", 100)
    rng = random.Random(2)
    vectors = {
        n: rng.choices(range(-3, 4), k=rng.choice([0, 4, 6, 6]))
        for n in range(-20, 120)
    }
    vectors |= dict.fromkeys(range(120, 190), [3] * 6) | {7: [2**55, 1]}
    invalid_rows = [(200, None), (205, [1, None]), (None, [9] * 6)]
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, [*vectors.items(), (125, [3] * 6), *invalid_rows]
    )
    vectors_df = vectors_df.withColumns({"rank": lit("x"), "row": lit("y")})
    result_df = find_top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, k=4
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        vectors, range(-20, 190, 5), 4
    )
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Broadcast" not in get_physical_plan(result_df)


def test_handles_few_or_no_candidates(spark):
    vectors_df = make_df(spark, VECTORS_SCHEMA, [(1, [2]), (2, [-3])])
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    assert sorted(find_top_inner_products(vectors_df, vectors_df, 5).collect()) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert (
        find_top_inner_products(vectors_df, vectors_df, 5, skip_own_id=False).count()
        == 4
    )
    assert find_top_inner_products(vectors_df, empty_df, 5).count() == 0
    assert find_top_inner_products(empty_df, empty_df, 5).count() == 0


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [([0.5, -0.001],), ([math.nan],), ([math.inf, 1.0],), ([None],), (None,)]
    result_df = make_df(spark, "v array<float>", rows).select(quantize(col("v"), 256))
    assert [row[0] for row in result_df.collect()] == [
        [128, -1],
        None,
        None,
        None,
        None,
    ]


def test_sample_embeddings_match_sql(spark, data_dir):
    result_df = queries.nearest_embeddings(spark, data_dir)
    assert_matches_sql(result_df, sql.NEAREST_EMBEDDINGS, data_dir)
