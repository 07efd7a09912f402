"""End-to-end tests on a synthetic corpus with low-quality text, toxicity, duplicates and PII."""

import random

import numpy as np
import pytest
import tokenizers
from pyspark.sql.functions import length, lit

import corpus_pipeline
from reelcast.llm.queries import resolve_tokenizer_path
from reelcast.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import make_df

CLEAN_DOC_COUNT = 120


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Return a data directory and its texts; only the first ``CLEAN_DOC_COUNT`` should be kept."""
    rng = random.Random(1)
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    clean_texts = [
        generate_text(rng, rng.randint(150, 300)) for _ in range(CLEAN_DOC_COUNT)
    ]
    clean_texts[0] += " write to ada@mail.example today"
    low_quality_texts = [generate_text(rng, 100).replace(" ", " | ") for _ in range(30)]
    toxic_texts = [
        apply_random_edits(rng, generate_text(rng, 100), 4, ["idiot", "moron"])
        for _ in range(30)
    ]
    duplicate_texts = [
        *clean_texts[1:6],
        *(apply_random_edits(rng, text, 1) for text in clean_texts[4:12]),
    ]
    texts = [
        *clean_texts,
        *low_quality_texts,
        *toxic_texts,
        *duplicate_texts,
        *EDGE_CASE_TEXTS,
    ]
    labels = [(1, 0)] * CLEAN_DOC_COUNT + [(0, 0)] * 30 + [(1, 1)] * 30
    label_rows = [(doc_id, *label) for doc_id, label in enumerate(labels)]
    labels_df = make_df(spark, "doc_id long, quality int, toxic int", label_rows)
    labels_df.write.parquet(table_path(corpus_dir, "labels"))
    docs_df = make_documents_df(spark, texts).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.coalesce(2).write.parquet(table_path(corpus_dir, "documents"))
    return corpus_dir, texts


def test_pipeline_filters_deduplicates_redacts_and_packs(spark, corpus):
    corpus_dir, texts = corpus
    pieces = (
        corpus_pipeline.run_pipeline(spark, corpus_dir)
        .orderBy("doc_id", "start")
        .collect()
    )
    assert {piece.doc_id for piece in pieces} == set(range(CLEAN_DOC_COUNT))
    reference = tokenizers.Tokenizer.from_file(resolve_tokenizer_path())
    expected = reference.encode(texts[0].replace("ada@mail.example", "<EMAIL>")).ids
    packed = b"".join(piece.token_ids for piece in pieces if piece.doc_id == 0)
    assert np.frombuffer(packed, "<u4").tolist() == [*expected, 1]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, corpus, name, stage
):
    corpus_dir, texts = corpus
    colliding_columns = dict.fromkeys(
        ["kept", "is_toxic", "row", "component_id", "spans"], lit("mine")
    )
    base_df = make_documents_df(spark, [texts[0], None, ""]).withColumns(
        colliding_columns
    )
    docs_df = (
        base_df.union(base_df)
        .withColumn("n_chars", length("text").cast("long"))
        .coalesce(1)
    )
    result_df = stage(spark, docs_df, corpus_dir)
    rows = result_df.collect()
    assert len(rows) == {"quality": 2, "near_duplicates": 3}.get(name, 6)
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes
        assert all(
            row[column] == "mine" for row in rows for column in colliding_columns
        )
        assert all(row.n_chars == len(row.text) for row in rows if row.text)
    assert stage(spark, docs_df.limit(0), corpus_dir).collect() == []
