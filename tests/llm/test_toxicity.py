"""Tests for toxicity features and held-out accuracy. The toxic texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from reelcast.llm import queries
from reelcast.llm.lexicon import NUM_FOLDS, Lexicon, deobfuscate_words
from reelcast.llm.toxicity import features, fit_toxicity_model, score_toxicity
from reelcast.sources.tables import load, table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id long, toxic int"
SYNTHETIC_TOXIC_WORDS = [
    f"zwurg{suffix}" for suffix in ("en", "ish", "ling", "o", "ette")
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(20, 150)) for _ in range(600)]
    for n in range(0, 600, 5):
        texts[n] = apply_random_edits(
            rng,
            texts[n],
            4,
            SYNTHETIC_TOXIC_WORDS if n % 2 else ["idiot", "moron", "scum"],
        )
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in range(600)]
    )
    return fit_toxicity_model(make_documents_df(spark, texts), labels_df)


def test_obfuscated_words_are_normalized_and_flagged():
    words = [
        "1d10t!",
        "S.c.u.m",
        "$tupid",
        "looooser",
        "іdіot",
        "(plain),",
        "2024",
        "a@b2.example",
    ]
    normalized, is_obfuscated = deobfuscate_words(pa.array(words))
    assert normalized.to_pylist() == [
        "idiot",
        "scum",
        "stupid",
        "loser",
        "idiot",
        "plain",
        *words[-2:],
    ]
    assert is_obfuscated.tolist() == [True] * 5 + [False] * 3


def test_features_match_hand_computed_values():
    empty_lexicon = Lexicon(pa.array([], pa.string()), np.empty((0, NUM_FOLDS + 1)))
    texts = pa.array(["YOU are an 1diot!!", "thank you", "morons a b c d e f you?"])
    actual = features(texts, empty_lexicon, np.zeros(3, int))
    assert actual["insult_density"].tolist() == [1 / 4, 0, 1 / 8]
    assert actual["addressed_density"].tolist() == [1 / 4, 0, 0]
    assert actual["disguised_abuse_density"].tolist() == [1 / 4, 0, 0]
    assert actual["second_person_density"].tolist() == [1 / 4, 1 / 2, 1 / 8]
    assert actual["capital_word_share"].tolist() == [1 / 4, 0, 0]
    assert actual["exclamations_per_word"].tolist() == [2 / 4, 0, 0]


def test_flags_unseen_inflections_and_obfuscations_but_not_clean_texts(model):
    rng = random.Random(2)
    clean_texts = [generate_text(rng, rng.randint(20, 100)) for _ in range(100)]
    assert model.score(pa.array(clean_texts)).max() < 0.5
    for toxic_words in (
        ["zwurgatz", "Zwurgei,"],
        ["1d10t", "m0r0n"],
        ["cretin", "vermin"],
    ):
        scores = model.score(
            pa.array(
                [apply_random_edits(rng, text, 5, toxic_words) for text in clean_texts]
            )
        )
        assert (scores >= 0.5).mean() > 0.95, toxic_words


def test_edge_case_rows_get_valid_probabilities(spark, model):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS * 2).withColumn(
        "toxicity", lit("x")
    )
    scores = [row.toxicity for row in score_toxicity(docs_df, model).collect()]
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    assert scores[0] == scores[1] and all(0 <= score < 0.5 for score in scores)
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels, score", [([], 0), ([(0, 1), (1, 1)], 1)])
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    fitted_model = fit_toxicity_model(
        make_documents_df(spark, [None, "a b"]), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert fitted_model.score(pa.array(["you idiot", ""])).tolist() == [score, score]


def test_held_out_accuracy_is_high_without_label_leakage(spark, data_dir, folder):
    scores_df = queries.toxicity_scores(spark, data_dir)
    labels_df = load(spark, data_dir, "labels")
    labelled_df = scores_df.join(labels_df, "doc_id")
    held_out_rows = labelled_df.filter("held_out").collect()
    assert (
        sum(row.predicted == row.toxic for row in held_out_rows)
        >= 0.94 * len(held_out_rows)
        > 0
    )

    flipped_label = when(col("held_out"), 1 - col("toxic")).otherwise(col("toxic"))
    labelled_df.select("doc_id", flipped_label.alias("toxic")).write.parquet(
        table_path(folder, "labels")
    )
    load(spark, data_dir, "documents").repartition(3).write.parquet(
        table_path(folder, "documents")
    )
    assert sorted(queries.toxicity_scores(spark, folder).collect()) == sorted(
        scores_df.collect()
    )
