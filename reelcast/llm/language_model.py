"""Text scoring with an n-gram model of the corpus, implemented as a weighted backoff automaton.

Every history seen in training is a state, every seen n-gram an arc, and each state has a failure
arc to the history without its oldest word. The full model is as large as the corpus, so it is
never materialised in one place: each block of texts fetches the corpus-wide counts of its own
n-grams and builds only the part of the automaton that its texts can reach. No n-gram is pruned.

Probabilities follow hierarchical Dirichlet smoothing,

    P(w | h) = (c(h w) + a(h) P(w | shorter h)) / (c(h) + a(h)),  a(h) = strength * sqrt(c(h)),

where the prior grows with the count, as the number of distinct continuations does. The empty
history gives (c(w) + 0.5) / (N + 0.5 (V + 1)) for N training tokens and a vocabulary of V words
plus one unknown word. N-grams are identified by 64-bit hashes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from reelcast.llm.arrays import lengths_to_offsets, concat_ranges
from reelcast.llm.blocks import CheckpointedBlocks
from reelcast.llm.runtime import text_or_empty
from reelcast.llm.words import Words, hash_ngrams

_SCORES_SCHEMA = (
    "doc_id long, trained_on boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)
_END_HASH = 0x9E3779B97F4A7C15
_EMPTY_HISTORY = 0
_LANE_TOKENS = 128


def score_texts(
    documents: DataFrame, trains: Column, order: int = 3, prior_strength: float = 32.0
) -> DataFrame:
    """Train on the rows where ``trains`` is true, and score the ``text`` of every row.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token.
    Returns per row: ``doc_id``, ``trained_on``, ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, the unigram ``base_score`` and the model's ``score``, both as log10.

    A null or empty text has only the end token, and a null in ``trains`` is false. Duplicate rows
    are each counted and scored. Without training rows every token is unknown and scores 0.
    """
    if order < 1 or prior_strength <= 0:
        raise ValueError("The order must be at least 1 and the strength positive.")
    blocks = CheckpointedBlocks(
        documents.select(
            col("doc_id").cast("long"),
            text_or_empty("text").alias("text"),
            coalesce(trains, lit(False)).alias("trains"),
        )
    )
    ngram_counts = [
        blocks.tally(partial(_extract_training_ngrams, width))
        for width in range(1, order + 1)
    ]
    vocab_size, num_tokens = ngram_counts[0].size()
    return blocks.revisit(
        ngram_counts,
        partial(_score_block, SmoothingParams(num_tokens, vocab_size, prior_strength)),
        _SCORES_SCHEMA,
    )


@dataclass(frozen=True)
class SmoothingParams:
    """Training token count (``tokens``), vocabulary size (``kinds``) and prior ``strength``."""

    tokens: int
    kinds: int
    strength: float

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return the smoothed unigram probability for each word count."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.kinds + 1))

    def prior(self, counts: np.ndarray) -> np.ndarray:
        """Return the pseudocount that each history assigns to its backoff distribution."""
        return self.strength * np.sqrt(np.maximum(counts, 1))


class TokenStream:
    """A block's concatenated tokens, with an end token after each text and before the first."""

    def __init__(self, block: pa.RecordBatch):
        words = Words.split(pc.ascii_lower(block["text"]))
        self.lengths = words.counts + 1
        self.starts = lengths_to_offsets(self.lengths)[:-1] + 1
        self._hashes = np.full(self.lengths.sum() + 1, _END_HASH, np.uint64)
        self._hashes[concat_ranges(self.starts, words.counts)] = words.hashes()[
            words.codes
        ]
        # Maximum n-gram width at each token, extending back to the previous text's end token.
        self._reach = np.append(1, concat_ranges(np.full(len(words), 2), self.lengths))
        self.trains = np.append(
            False, np.repeat(np.asarray(block["trains"]), self.lengths)
        )

    def grams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and hashes of all n-grams of the given width."""
        ends = np.flatnonzero(self._reach >= width)
        return ends, hash_ngrams(self._hashes, width)[ends - width + 1]


@dataclass(frozen=True)
class BackoffAutomaton:
    """Arcs keyed by state and word, and a failure arc per state. Weights are log10."""

    order: int
    alphabet: int
    arcs: pd.Index
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    def traverse(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the weight of each word in a single left-to-right pass over the stream.

        The stream is split into lanes that advance in lockstep. A state depends only on the last
        ``order - 1`` words, so each lane recovers its initial state by reading those words first.
        """
        lane_starts = np.arange(0, len(word_ids), _LANE_TOKENS)
        states = np.full(len(lane_starts), _EMPTY_HISTORY)
        weights = np.empty((len(lane_starts), _LANE_TOKENS))
        for offset in range(1 - self.order, _LANE_TOKENS):
            states, step_weights = self.step(
                states, word_ids.take(lane_starts + offset, mode="clip")
            )
            weights[:, max(offset, 0)] = step_weights
        return weights.ravel()[: len(word_ids)]

    def step(
        self, states: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next states and weights, following failure arcs until each word has an arc.

        The recursion terminates because every word has an arc from the empty history.
        """
        arc_idx = self.arcs.get_indexer(states * self.alphabet + word_ids)
        targets = self.arc_targets[arc_idx]
        weights = self.arc_weights[arc_idx]
        if len(misses := np.flatnonzero(arc_idx < 0)):
            targets[misses], lower_order_weights = self.step(
                self.failure_targets[states[misses]], word_ids[misses]
            )
            weights[misses] = self.failure_weights[states[misses]] + lower_order_weights
        return targets, weights


def build_automaton(
    ngram_ids: list[np.ndarray], counts: list[np.ndarray], smoothing: SmoothingParams
) -> BackoffAutomaton:
    """Build the backoff automaton for a token stream's n-grams.

    For each width, ``ngram_ids`` holds the id of the n-gram ending at each token (-1 if none), and
    ``counts`` holds the training count for each id.
    """
    order = len(ngram_ids)
    word_ids = ngram_ids[0]
    vocab_size = len(counts[0])
    end_token_id = word_ids[0]
    state_offsets = lengths_to_offsets([1, *map(len, counts)])[1:]

    probability = smoothing.unigram(counts[0])
    has_state = (counts[0] > 0) & (order > 1)
    target = np.where(
        has_state, state_offsets[0] + np.arange(vocab_size), _EMPTY_HISTORY
    )
    arcs = [(np.arange(vocab_size), target, np.log10(probability))]
    failure_targets = [np.full(1 + vocab_size, _EMPTY_HISTORY)]

    for level in range(1, order):
        ends = np.flatnonzero(ngram_ids[level] >= 0)
        occurrence_pos = np.empty(len(counts[level]), np.int64)
        occurrence_pos[ngram_ids[level][ends]] = ends
        history = ngram_ids[level - 1][occurrence_pos - 1]
        suffix = ngram_ids[level - 1][occurrence_pos]
        last_word = word_ids[occurrence_pos]
        is_seen = counts[level] > 0

        history_counts = counts[level - 1][history]
        prior = smoothing.prior(history_counts)
        probability = (counts[level] + prior * probability[suffix]) / (
            history_counts + prior
        )
        has_state = is_seen & (last_word != end_token_id) & (order > level + 1)
        target = np.where(
            has_state, state_offsets[level] + np.arange(len(is_seen)), target[suffix]
        )
        keys = (state_offsets[level - 1] + history) * vocab_size + last_word
        arcs.append((keys[is_seen], target[is_seen], np.log10(probability[is_seen])))
        failure_targets.append(state_offsets[level - 1] + suffix)

    history_counts = np.concatenate([[0], *counts[:-1]])
    prior = smoothing.prior(history_counts)
    keys, targets, weights = map(np.concatenate, zip(*arcs))
    return BackoffAutomaton(
        order=order,
        alphabet=vocab_size,
        arcs=pd.Index(keys),
        arc_targets=targets,
        arc_weights=weights,
        failure_targets=np.concatenate(failure_targets[: max(order - 1, 1)]),
        failure_weights=np.log10(prior / (history_counts + prior)),
    )


def _extract_training_ngrams(
    width: int, block: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    stream = TokenStream(block)
    ends, hashes = stream.grams(width)
    return hashes, stream.trains[ends]


def _score_block(
    smoothing: SmoothingParams, block: pa.RecordBatch, counts: list[np.ndarray]
) -> pa.Table:
    stream = TokenStream(block)
    ngram_ids = [np.full(len(stream.trains), -1) for _ in counts]
    for width, ids in enumerate(ngram_ids, start=1):
        ends, hashes = stream.grams(width)
        ids[ends] = np.unique(hashes, return_inverse=True)[1]
    word_ids = ngram_ids[0]
    weights = build_automaton(ngram_ids, counts, smoothing).traverse(word_ids)
    sum_per_text = partial(np.add.reduceat, indices=stream.starts)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "trained_on": block["trains"],
            "n_tokens": stream.lengths,
            "n_known": sum_per_text((counts[0] > 0)[word_ids], dtype=np.int64),
            "train_tokens": np.full(len(block), smoothing.tokens),
            "base_score": sum_per_text(
                np.log10(smoothing.unigram(counts[0]))[word_ids]
            ),
            "score": sum_per_text(weights),
        }
    )
