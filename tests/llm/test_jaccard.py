"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count_if, lit

from reelcast.llm import jaccard, queries, sql
from reelcast.llm.components import find_connected_components
from reelcast.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from reelcast.llm.pigeonhole import DeletionProbing, PlainProbing
from reelcast.llm.shingles import ShingleSets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components_of,
    make_documents_df,
    apply_random_edits,
    links_of,
    generate_text,
    get_shingles,
)
from tests.support import assert_matches_sql, index_by_key, make_df


def make_near_duplicate_corpus(seed: int) -> list[str | None]:
    """Build small and large near-threshold clusters, an edit chain and texts sharing a passage."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:-1], "ONE", "a b", "a b c", "b a"]
    for length, num_copies, max_edits in [
        (12, 4, 1),
        (60, 6, 2),
        (400, 9, 12),
        (90, 70, 3),
        (30, 45, 0),
    ]:
        original = generate_text(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, max_edits))
            for _ in range(num_copies)
        ]
    texts.append(generate_text(rng, 150))
    for _ in range(20):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    passage = generate_text(rng, 100)
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 60))}" for _ in range(80)]
    rng.shuffle(texts)
    return texts


def allocate(probing_cls, texts: list[str], threshold: str):
    strategy = probing_cls(ShingleSets.hashed(pa.array(texts), 3), Fraction(threshold))
    keys, weights = strategy.keys()
    key_indices = np.unique(keys, return_inverse=True)[1]
    allocation = strategy.allocate(
        np.bincount(key_indices, weights).astype(int)[key_indices]
    )
    indexed, probes = (
        list(map(set, ids.to_pylist()))
        for ids in (allocation.indexed, allocation.probes)
    )
    return indexed, probes, allocation.complete


@pytest.mark.parametrize("probing", [PlainProbing, DeletionProbing])
@pytest.mark.parametrize("threshold", ["0.5", "0.8", "0.85", "0.95"])
def test_complete_allocation_finds_all_similar_pairs(probing, threshold):
    texts = [text or "" for text in make_near_duplicate_corpus(1)]
    indexed, probes, complete = allocate(probing, texts, threshold)
    similar_pairs = links_of(
        {n: get_shingles(text, 3) for n, text in enumerate(texts)}, threshold
    )
    for (a, b), score in similar_pairs.items():
        for probe_id, match_id in [(a, b), (b, a)]:
            assert (
                score == 1
                or not complete[probe_id]
                or probes[probe_id] & indexed[match_id]
            )


def test_deletion_probing_needs_no_probes_for_texts_dominated_by_shared_passage():
    rng = random.Random(2)
    passage = generate_text(rng, 210)
    texts = [f"{passage} {generate_text(rng, 75)}" for _ in range(300)]
    assert allocate(PlainProbing, texts, "0.85")[2].mean() < 0.2
    assert sum(map(bool, allocate(DeletionProbing, texts, "0.85")[1])) == 0


@pytest.mark.parametrize(
    "width, threshold, tile_sets", [(4, "0.85", 16), (5, "0.8", 1024)]
)
def test_groups_match_brute_force(
    spark, small_batches, monkeypatch, width, threshold, tile_sets
):
    monkeypatch.setattr(jaccard, "TILE_SETS", tile_sets)
    texts = make_near_duplicate_corpus(width)
    shingle_sets = {n: get_shingles(text, width) for n, text in enumerate(texts)}
    expected = components_of(shingle_sets, links_of(shingle_sets, threshold))
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), SimilarityConfig(width, float(threshold))
    )
    assert sorted(map(tuple, groups_df.collect())) == [
        (n, len(shingle_sets[n]), expected[n]) for n in shingle_sets
    ]


def test_pairs_and_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SETS", 32)
    texts = make_near_duplicate_corpus(3)
    shingle_sets = {n: get_shingles(text, 5) for n, text in enumerate(texts)}
    expected = links_of(shingle_sets, "0.8")
    pairs_df, members = find_similar_pairs(make_documents_df(spark, texts))
    members = index_by_key(members, "doc_id")
    representative_ids = {
        doc_id for doc_id, row in members.items() if row.set_id == doc_id
    }
    assert {(a, b): score for a, b, score in pairs_df.collect()} == {
        pair: float(score)
        for pair, score in expected.items()
        if representative_ids.issuperset(pair)
    }
    degrees = Counter(doc_id for pair in expected for doc_id in pair)
    assert {n: row.n_links for n, row in members.items()} == {
        n: degrees[n] for n in shingle_sets
    }


def test_large_near_duplicate_group_avoids_quadratic_comparisons(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SETS", 16)
    comparison_counts = []
    original_verify = jaccard._verify

    def verify_spy(candidates_df, *args, **kwargs):
        pair_count = count_if("asks") * count_if("found")
        comparison_counts.extend(
            row[-1]
            for row in candidates_df.groupBy("home", "part").agg(pair_count).collect()
        )
        return original_verify(candidates_df, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    rng = random.Random(4)
    original = generate_text(rng, 300)
    groups_df = find_near_duplicate_groups(
        make_documents_df(
            spark, [apply_random_edits(rng, original, 2) for _ in range(400)]
        )
    )
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert sum(comparison_counts) <= 5 * 400


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    texts_at_threshold = ["a b c d", "A b c d e"]
    rows = [
        (9, texts_at_threshold[0]),
        (4, texts_at_threshold[1]),
        (4, texts_at_threshold[1]),
        (5, "a b c x y"),
    ]
    rows += [(None, "a b c d"), (None, "a b c d"), (6, None), (7, None), (8, "")]
    colliding_columns = dict.fromkeys(["component_id", "row", "set_id"], lit("mine"))
    docs_df = make_df(spark, "doc_id long, text string", rows).withColumns(
        colliding_columns
    )
    deduplicated_df = drop_near_duplicates(docs_df, SimilarityConfig(1, 0.8))
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        None: 2,
        4: 1,
        5: 1,
        6: 1,
        7: 1,
        8: 1,
    }


def test_deduplication_prefers_non_blank_text_among_rows_with_same_id(spark):
    rows = [
        (1, None),
        (1, " \n"),
        (1, "a b c"),
        (1, "x y z"),
        (2, "a b c"),
        (3, ""),
        (3, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, "doc_id long, text string", rows)
    )
    assert sorted(map(tuple, deduplicated_df.collect())) == [(1, "a b c"), (3, "")]


def test_empty_input_has_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_invalid_config_is_rejected():
    for config_args in [(0, 0.8), (5, 0.0), (5, 1.1)]:
        with pytest.raises(ValueError):
            SimilarityConfig(*config_args)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(5).sample(range(100), 60)
    edges = [*zip(path, path[1:]), *((500, n) for n in range(200, 260)), (700, 700)]
    roots_df = find_connected_components(
        make_df(spark, "a long, b long", edges), "a", "b"
    )
    expected = components_of({node for edge in edges for node in edge}, edges)
    assert dict(roots_df.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_sample_corpus_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.duplicate_groups(spark, data_dir), sql.DUPLICATE_GROUPS, data_dir
    )
