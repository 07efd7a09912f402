"""Toxicity scoring using boosted trees on dense features, with isotonic calibration."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, struct, xxhash64

from reelcast.llm import lexicon as lists
from reelcast.llm.arrays import lengths_to_offsets
from reelcast.llm.boosting import (
    BoostingParams,
    TreeEnsemble,
    IsotonicCalibrator,
    fit_isotonic,
    fit_trees,
)
from reelcast.llm.labels import (
    SAMPLE_ROWS,
    collect_as_matrix,
    sample_labelled_documents,
)
from reelcast.llm.lexicon import (
    NUM_FOLDS,
    Lexicon,
    is_in_word_list,
    fit_lexicon,
    deobfuscate_words,
)
from reelcast.llm.runtime import (
    with_batch_columns,
    prepare_session,
    checkpoint_and_free_shuffles,
    text_or_empty,
)
from reelcast.llm.words import Words

# Minimum weight of a learned term in each tier. Each tier includes the tiers above it.
TIER_THRESHOLDS = {"possible": 0.35, "likely": 0.55, "strong": 0.75, "certain": 0.9}

# Constraint per feature: 1 means a higher value never lowers the score, 0 means unconstrained.
MONOTONE_CONSTRAINTS = {
    **{
        f"{tier}_{metric}": 1
        for tier in TIER_THRESHOLDS
        for metric in ("density", "kinds")
    },
    "strongest_term": 1,
    "insult_density": 1,
    "profanity_density": 1,
    "addressed_density": 1,
    "disguised_abuse_density": 1,
    "second_person_density": 0,
    "disguised_share": 0,
    "capital_word_share": 0,
    "exclamations_per_word": 0,
    "questions_per_word": 0,
    "masking_signs_per_word": 0,
    "words": 0,
}

# An abusive word within this many words of a second-person pronoun counts as targeting the reader.
PROXIMITY_WINDOW = 4


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity model. Its size is bounded by ``MAX_TERMS`` and the boosting parameters."""

    lexicon: Lexicon
    trees: TreeEnsemble
    calibration: IsotonicCalibrator

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        feature_values = features(texts, self.lexicon, np.full(len(texts), NUM_FOLDS))
        matrix = np.column_stack(
            [feature_values[name] for name in MONOTONE_CONSTRAINTS]
        )
        return self.calibration(self.trees.log_odds(matrix))


def fit_toxicity_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
    params: BoostingParams = BoostingParams(),
) -> ToxicityModel:
    """Fit the model on at most ``sample_rows`` labelled documents, where label 1 means toxic.

    Rows are assigned to folds by text hash. Each fold's features use terms learned from the other
    folds, and the calibrator is fitted on out-of-fold scores. Only dense features and the bounded
    lexicon are collected to the driver. If the sample has a single class, the model always predicts
    that label; if it is empty, the model predicts 0.
    """
    prepare_session(documents_df.sparkSession)
    fold = pmod(xxhash64("text"), lit(NUM_FOLDS))
    sample_df = checkpoint_and_free_shuffles(
        sample_labelled_documents(
            documents_df, labels_df, label_col, sample_rows
        ).withColumn("fold", fold)
    )
    lexicon = fit_lexicon(sample_df)
    features_df = with_batch_columns(
        sample_df,
        struct("text", "fold"),
        lambda batch: features(
            batch.field("text"), lexicon, np.asarray(batch.field("fold"))
        ),
        ", ".join(f"{name} double" for name in MONOTONE_CONSTRAINTS),
    )
    matrix = collect_as_matrix(features_df, ["label", "fold", *MONOTONE_CONSTRAINTS])
    labels = matrix[:, 0]
    fold_ids = matrix[:, 1]
    inputs = matrix[:, 2:]

    constraints = list(MONOTONE_CONSTRAINTS.values())
    oof_log_odds = np.empty(len(matrix))
    for fold_id in range(NUM_FOLDS):
        held_out = fold_ids == fold_id
        trees = fit_trees(inputs[~held_out], labels[~held_out], constraints, params)
        oof_log_odds[held_out] = trees.log_odds(inputs[held_out])
    trees = fit_trees(inputs, labels, constraints, params)
    return ToxicityModel(lexicon, trees, fit_isotonic(oof_log_odds, labels))


def score_toxicity(
    df: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``is_toxic`` (toxicity >= 0.5) columns without a shuffle.

    Each score depends only on the row's full text, and null is scored as an empty string.
    All rows and other columns are preserved.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        scores = broadcast_model.value.score(texts)
        return {"toxicity": scores, "is_toxic": scores >= 0.5}

    return with_batch_columns(
        df, text_or_empty(text_col), score_batch, "toxicity double, is_toxic boolean"
    )


def features(
    texts: pa.Array, lexicon: Lexicon, fold_ids: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the features in ``MONOTONE_CONSTRAINTS`` using out-of-fold term weights."""
    words = Words.split(texts)
    normalized, is_obfuscated = deobfuscate_words(words.vocabulary)
    is_insult = is_in_word_list(normalized, lists.INSULTS)
    is_profane = is_in_word_list(normalized, lists.PROFANITY)
    is_second_person = is_in_word_list(normalized, lists.SECOND_PERSON_PRONOUNS)
    vocab_weights = lexicon.weigh(normalized)

    # Few words match the lexicon or a word list, so only process the matching positions.
    positions = np.flatnonzero(
        (vocab_weights.any(axis=1) | is_insult | is_profane)[words.codes]
    )
    text_indices = words.owners[positions]
    codes = words.codes[positions]
    weights = vocab_weights[codes, fold_ids[text_indices]]
    is_abusive = (
        is_insult[codes] | is_profane[codes] | (weights >= TIER_THRESHOLDS["strong"])
    )
    is_first = np.zeros(len(positions), bool)
    is_first[
        np.unique(text_indices * len(normalized) + codes, return_index=True)[1]
    ] = True
    pronoun_cumsum = lengths_to_offsets(is_second_person[words.codes])
    window_start = np.maximum(positions - PROXIMITY_WINDOW, words.offsets[text_indices])
    window_end = np.minimum(
        positions + PROXIMITY_WINDOW + 1, words.offsets[text_indices + 1]
    )
    is_near_pronoun = pronoun_cumsum[window_end] > pronoun_cumsum[window_start]
    max_weights = np.zeros(len(words))
    np.maximum.at(max_weights, text_indices, weights)

    def count_matches(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[mask], minlength=len(words))

    length = np.maximum(words.counts, 1)
    return {
        **{
            f"{tier}_density": count_matches(weights >= threshold) / length
            for tier, threshold in TIER_THRESHOLDS.items()
        },
        **{
            f"{tier}_kinds": count_matches(is_first & (weights >= threshold))
            for tier, threshold in TIER_THRESHOLDS.items()
        },
        "strongest_term": max_weights,
        "insult_density": count_matches(is_insult[codes]) / length,
        "profanity_density": count_matches(is_profane[codes]) / length,
        "addressed_density": count_matches(is_abusive & is_near_pronoun) / length,
        "disguised_abuse_density": count_matches(is_abusive & is_obfuscated[codes])
        / length,
        "second_person_density": np.diff(pronoun_cumsum[words.offsets]) / length,
        "disguised_share": words.total(is_obfuscated) / length,
        "capital_word_share": words.total(pc.utf8_is_upper(words.vocabulary)) / length,
        "exclamations_per_word": words.characters("!") / length,
        "questions_per_word": words.characters("?") / length,
        "masking_signs_per_word": words.characters("*#@$%") / length,
        "words": words.counts,
    }
