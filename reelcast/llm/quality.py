"""Document quality filter using two heuristic rules and monotone-constrained boosted trees."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelcast.llm.boosting import BoostingParams, TreeEnsemble, fit_trees, sigmoid
from reelcast.llm.labels import (
    SAMPLE_ROWS,
    collect_as_matrix,
    sample_labelled_documents,
)
from reelcast.llm.runtime import with_batch_columns, text_or_empty
from reelcast.llm.words import Words, factorize_ngrams

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The score is non-decreasing (1), non-increasing (-1) or unconstrained (0) in each feature.
MONOTONE_CONSTRAINTS = {
    "words": 0,
    "word_length": 0,
    "words_per_line": 0,
    "sentence_end_share": 0,
    "digit_share": 0,
    "lettered_word_share": 1,
    "distinct_word_share": 1,
    "symbols_per_word": -1,
    "exclamations_per_word": -1,
    "capital_word_share": -1,
    "duplicate_line_share": -1,
    "repeat_word_share": -1,
}

_REPEAT_WINDOW = 3


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
    params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit the model on at most ``sample_rows`` labelled documents, where 1 means high quality.

    Only the sample's features and labels are collected to the driver. With no labels, the model
    rejects nothing.
    """
    sample_df = sample_labelled_documents(documents, labels, label_col, sample_rows)
    schema = ", ".join(f"{name} double" for name in MONOTONE_CONSTRAINTS)
    features_df = with_batch_columns(sample_df, col("text"), statistics, schema)
    matrix = collect_as_matrix(features_df, ["label", *MONOTONE_CONSTRAINTS])
    return fit_trees(
        matrix[:, 1:], matrix[:, 0], list(MONOTONE_CONSTRAINTS.values()), params
    )


def score_quality(
    df: DataFrame, model: TreeEnsemble, text_col: str = "text"
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``base_failed``, ``quality_score`` and ``kept``, without a shuffle.

    A text fails the base rules if it has fewer than 50 words, or if more than half of its words are
    in repeated trigrams. Null or empty text has zero words. Any other text is kept if its score is
    at least 0.5. All rows and all other columns are preserved.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        stats = statistics(texts)
        n_words = stats["n_words"]
        n_repeat_words = stats["n_repeat_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        score = sigmoid(
            model.log_odds(
                np.column_stack([stats[name] for name in MONOTONE_CONSTRAINTS])
            )
        )
        is_kept = ~base_failed & (score >= 0.5)
        return {
            **stats,
            "base_failed": base_failed,
            "kept": is_kept,
            "quality_score": score,
        }

    count_fields = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    schema = f"{count_fields}, base_failed boolean, kept boolean, quality_score double"
    return with_batch_columns(df, text_or_empty(text_col), score_batch, schema)


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``COUNT_COLUMNS`` and the features in ``MONOTONE_CONSTRAINTS`` for each full text."""
    words = Words.split(texts)
    raw_lines = pc.split_pattern(texts, "\n")
    has_word = (
        np.asarray(pc.binary_length(pc.ascii_trim_whitespace(raw_lines.flatten()))) > 0
    )
    lines = Words.select(raw_lines, has_word)

    word_chars = words.total(pc.utf8_length(words.vocabulary))
    n_symbols = words.characters(SYMBOLS)
    n_repeat_words = _count_words_in_repeated_windows(words)
    n_dup_lines = lines.counts - lines.distinct()
    word_divisor = np.maximum(words.counts, 1)
    line_divisor = np.maximum(lines.counts, 1)
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "words": words.counts,
        "word_length": word_chars / word_divisor,
        "words_per_line": words.counts / line_divisor,
        "sentence_end_share": words.characters(".?") / word_divisor,
        "digit_share": words.characters("0123456789") / np.maximum(word_chars, 1),
        "lettered_word_share": words.matching(r"\pL") / word_divisor,
        "distinct_word_share": words.distinct() / word_divisor,
        "symbols_per_word": n_symbols / word_divisor,
        "exclamations_per_word": words.characters("!") / word_divisor,
        "capital_word_share": words.total(pc.utf8_is_upper(words.vocabulary))
        / word_divisor,
        "duplicate_line_share": n_dup_lines / line_divisor,
        "repeat_word_share": n_repeat_words / word_divisor,
    }


def _count_words_in_repeated_windows(words: Words) -> np.ndarray:
    # Word codes are unique per text, so an n-gram spanning two texts can never count as a repeat.
    per_text_codes = pd.factorize(words.owners * len(words.vocabulary) + words.codes)[0]
    ngram_ids = factorize_ngrams(per_text_codes, _REPEAT_WINDOW)
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    in_repeat = np.zeros(len(per_text_codes), bool)
    for offset in range(_REPEAT_WINDOW):
        in_repeat[repeat_starts + offset] = True
    return words.count(in_repeat)
