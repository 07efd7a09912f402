"""Tests for the quality filter's counts, heuristic rules and held-out accuracy."""

import random

import pytest
from pyspark.sql.functions import col, lit

from reelcast.llm import queries, sql
from reelcast.llm.labels import in_hash_fold, sample_labelled_documents
from reelcast.llm.quality import COUNT_COLUMNS, fit_quality_model, score_quality
from reelcast.sources.tables import load
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_matches_sql, get_physical_plan, make_df

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def lenient(spark):
    """Return a quality model fitted on an empty label set."""
    return fit_quality_model(
        make_documents_df(spark, ["a"]), make_df(spark, LABELS_SCHEMA, [])
    )


def test_counts_match_hand_computed_values(spark, lenient):
    distinct_words = " ".join(f"w{n:02}" for n in range(50))
    cases = {
        None: (0, 0, 0, 0, 0, False),
        " \n \n ": (0, 0, 0, 0, 0, False),
        "a b c a b c d": (7, 7, 0, 0, 6, False),
        "a b": (2, 2, 0, 0, 0, False),
        "c A b c": (4, 4, 0, 0, 0, False),
        "é😀 <#>\né😀 <#>\né😀 <#>\r\n": (6, 15, 9, 1, 6, False),
        "x " * 70_000: (70_000, 70_000, 0, 0, 70_000, False),
        distinct_words: (50, 150, 0, 0, 0, True),
        distinct_words[4:]: (49, 147, 0, 0, 0, False),
        distinct_words + " r" * 50: (100, 200, 0, 0, 50, True),
        distinct_words + " r" * 51: (101, 201, 0, 0, 51, False),
    }
    docs_df = make_documents_df(spark, [*cases] * 2).withColumns(
        {"kept": lit("x"), "n_words": lit("y")}
    )
    scored_df = score_quality(docs_df.coalesce(1), lenient).select(
        *COUNT_COLUMNS, "kept"
    )
    assert list(map(tuple, scored_df.collect())) == [*cases.values()] * 2


def test_filter_evaluates_udf_once_without_shuffle(spark, lenient):
    plan = get_physical_plan(
        score_quality(make_documents_df(spark, ["a"]), lenient).filter("kept")
    )
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan
    assert score_quality(make_documents_df(spark, []), lenient).collect() == []


def test_model_rejects_low_quality_text_that_passes_rules(spark):
    rng = random.Random(1)
    # Synthetic low-quality text: menus, symbol noise and all caps. The last example of each
    # kind is more corrupted than any labelled example.
    corruptions = [
        lambda t, n: t.replace(" ", " | ", n),
        lambda t, n: t.replace(" ", "### ", n),
    ]
    corruptions.append(lambda t, n: t.upper().replace(" ", "!! ", n))
    clean_texts = [generate_text(rng, rng.randint(60, 200)) for _ in range(230)]
    corrupted_texts = [
        corrupt(generate_text(rng, 100), n)
        for n in [*range(30, 60), 100]
        for corrupt in corruptions
    ]
    labels = [(n, 1) for n in range(200)] + [(230 + n, 0) for n in range(90)]
    docs_df = make_documents_df(spark, clean_texts + corrupted_texts)
    scored_rows = score_quality(
        docs_df, fit_quality_model(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    ).collect()
    assert not any(row.base_failed for row in scored_rows)
    assert [row.kept for row in scored_rows] == [True] * len(clean_texts) + [
        False
    ] * len(corrupted_texts)


def test_sample_is_bounded_and_skips_invalid_labels(spark):
    docs_df = make_documents_df(spark, [None, *"bcdefgh"])
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(0, 1), (1, 0), (1, 1), (2, None), (3, 7), (None, 1), (4, 0)],
    )
    sample_df = sample_labelled_documents(
        docs_df.union(docs_df), labels_df, "quality", 10
    )
    assert sorted(sample_df.collect()) == [(0, 1, ""), (1, 1, "b"), (4, 0, "e")]
    assert sample_labelled_documents(docs_df, labels_df, "quality", 2).count() == 2


def test_sample_corpus_matches_sql_and_held_out_labels(spark, data_dir):
    scored_df = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(
        scored_df.drop("kept", "quality_score"), sql.DOCUMENT_COUNTS, data_dir
    )
    held_out_df = scored_df.filter(in_hash_fold(0) & ~col("base_failed"))
    labelled_rows = held_out_df.join(
        load(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert (
        sum(row.kept == row.quality for row in labelled_rows)
        >= 0.95 * len(labelled_rows)
        > 0
    )
