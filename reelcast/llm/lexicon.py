"""Toxicity lexicons: two static word lists and one learned from labelled texts.

The learned lexicon covers the languages and slang of the corpus itself. Its terms are whole words
and stems, so inflections missing from the labelled texts are still recognised. A stem is kept only
if several words share it, since a single insult says nothing about other words with that prefix.
"""

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, when

from reelcast.llm.words import Words
from reelcast.operators.lineage import create_local_table

# Common English insults and terms of contempt.
INSULTS = """
    asshole bastard bitch clown coward cretin creep degenerate dimwit disgusting dumb dumbass filth
    fool freak halfwit idiot idiotic imbecile jackass jerk loser lowlife moron moronic nitwit
    parasite pathetic prick scum scumbag slut stupid trash ugly vermin whore worthless
""".split()

# Common English swear words.
PROFANITY = (
    "bullshit crap damn fuck fucked fucker fucking goddamn piss shit shitty wtf".split()
)

# English, French, German and Spanish second-person pronouns, excluding homographs of common words.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves you're youre u ur tu toi vous votre dich dir dein deine euch
    tú usted ustedes vosotros contigo
""".split()

# Digits, symbols and Cyrillic letters that replace Latin letters in obfuscated words.
HOMOGLYPH_TABLE = str.maketrans("013457@$!аеіорсух", "oieastasiaeiopcyx", "*._-\u200b")

NUM_FOLDS = 5
MAX_TERMS = 100_000

_STEM_LENGTHS = (4, 5, 6, 7)
_PRIOR_TEXT_COUNT = 3
_INSULT_PSEUDOCOUNT = 30
_TERM_COUNTS_SCHEMA = (
    "term string, fold long, label long, texts long, low long, high long"
)
_MIN_TERM_WEIGHT = 0.35
_EDGE_PUNCTUATION = string.punctuation.replace("@", "").replace("$", "") + "¡¿«»“”‘’…"
_OBFUSCATION_PATTERN = r"[0-9@$!*._\-\x{200b}]|[a-z]\p{Cyrillic}|\p{Cyrillic}[a-z]"
_REPEATED_LETTER_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)


@dataclass(frozen=True)
class Lexicon:
    """Terms weighted by the toxic fraction of the texts that contain them, shrunk towards zero.

    Column ``f`` of ``weights`` is fitted with fold ``f`` held out, which prevents label leakage
    into the features of training texts. The last column is fitted on all folds.
    """

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, normalised_words: pa.Array) -> np.ndarray:
        """Return each word's maximum term weight, per fold."""
        max_weights = np.zeros((len(normalised_words), NUM_FOLDS + 1), np.float32)
        for terms in _extract_terms(normalised_words):
            term_idx = pc.index_in(terms, self.terms)
            matched = np.flatnonzero(term_idx.is_valid())
            max_weights[matched] = np.maximum(
                max_weights[matched], self.weights[np.asarray(term_idx.drop_null())]
            )
        return max_weights


def deobfuscate_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return normalised lowercase words and a mask of the obfuscated ones, such as "1d.iooot"."""
    trimmed = pc.utf8_trim(pc.utf8_lower(words), _EDGE_PUNCTUATION)
    trimmed = pc.utf8_rtrim(trimmed, _EDGE_PUNCTUATION + "$").cast(pa.string())
    maybe_obfuscated = pc.match_substring_regex(
        trimmed, f"{_OBFUSCATION_PATTERN}|{_REPEATED_LETTER_PATTERN}"
    )
    replacements = pa.array(
        map(_deobfuscate_word, np.asarray(trimmed.filter(maybe_obfuscated))),
        pa.string(),
    )
    normalised = pc.replace_with_mask(trimmed, maybe_obfuscated, replacements)
    return normalised, np.asarray(pc.not_equal(normalised, trimmed))


def is_in_word_list(normalised_words: pa.Array, word_list: list[str]) -> np.ndarray:
    """Return a mask of words in ``word_list``, allowing a plural "s" on entries of 4+ characters."""
    plurals = [f"{word}s" for word in word_list if len(word) > 3]
    return np.asarray(pc.is_in(normalised_words, pa.array(word_list + plurals)))


def fit_lexicon(sample: DataFrame) -> Lexicon:
    """Fit term weights from document frequencies by ``fold`` and ``label``, dropping weak terms.

    Each entry in ``INSULTS`` is seeded with a pseudocount of toxic texts, which the sample can
    outweigh. Only the ``MAX_TERMS`` highest-weighted terms are collected to the driver.
    """

    def compute_weight(held_out_fold: int) -> Column:
        doc_freq = when(col("fold") != held_out_fold, col("texts")).otherwise(0)
        return F.sum(doc_freq * col("label")) / (F.sum(doc_freq) + _PRIOR_TEXT_COUNT)

    term_counts = sample.select("text", "fold", "label").mapInArrow(
        _count_terms, _TERM_COUNTS_SCHEMA
    )
    insult_prior = {"fold": -1, "label": 1, "texts": _INSULT_PSEUDOCOUNT}
    seed_rows = [
        {"term": f"{word}{suffix} ", **insult_prior}
        for word in INSULTS
        for suffix in ("", "s")
    ]
    weights = array(*map(compute_weight, range(NUM_FOLDS + 1))).alias("weights")
    top_terms = (
        term_counts.union(
            create_local_table(sample.sparkSession, seed_rows, _TERM_COUNTS_SCHEMA)
        )
        .groupBy("term")
        .agg(weights, (F.min("low") < F.max("high")).alias("is_shared"))
        .filter(col("term").endswith(" ") | col("is_shared"))
        .filter(array_max("weights") >= _MIN_TERM_WEIGHT)
        .orderBy(array_max("weights").desc(), "term")
        .limit(MAX_TERMS)
        .toArrow()
    )
    weight_matrix = np.asarray(
        pc.list_flatten(top_terms["weights"]), np.float32
    ).reshape(-1, NUM_FOLDS + 1)
    return Lexicon(
        top_terms["term"].combine_chunks(),
        np.where(weight_matrix >= _MIN_TERM_WEIGHT, weight_matrix, 0),
    )


def _deobfuscate_word(word: str) -> str:
    """Undo homoglyphs and repeated letters, leaving numbers, addresses and the like unchanged."""
    normalised = re.sub(r"(.)\1{2,}", r"\1", word.translate(HOMOGLYPH_TABLE))
    return normalised if normalised.isalpha() and any(map(str.isalpha, word)) else word


def _extract_terms(normalised_words: pa.Array) -> Iterator[pa.Array]:
    """Yield word prefixes of each stem length, then the whole words, marked by a trailing space."""
    whole_words = pc.binary_join_element_wise(normalised_words, "", " ")
    lengths = pc.utf8_length(whole_words)
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(whole_words, 0, length)
        yield pc.if_else(pc.greater(lengths, length), stems, None)
    yield whole_words


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield document frequency by batch, term, fold and label, with each term's word hash range."""
    for batch in batches:
        words = Words.split(batch["text"])
        words = replace(words, vocabulary=deobfuscate_words(words.vocabulary)[0])
        hashes = (words.hashes() >> 48).astype(np.int64)
        group_ids = 2 * np.asarray(batch["fold"]) + np.asarray(batch["label"])
        for terms in _extract_terms(words.vocabulary):
            encoded = terms.dictionary_encode()
            word_to_term = np.asarray(encoded.indices.fill_null(-1), np.int64)
            min_hash, max_hash = np.full(
                (2, len(encoded.dictionary) + 1), [[1 << 16], [0]]
            )
            np.minimum.at(min_hash, word_to_term, hashes)
            np.maximum.at(max_hash, word_to_term, hashes)

            term_codes = word_to_term[words.codes]
            term_text_keys = np.sort(
                (term_codes * len(words) + words.owners)[term_codes >= 0]
            )
            term_idx, text_idx = np.divmod(
                term_text_keys[np.diff(term_text_keys, prepend=-1) != 0], len(words)
            )
            term_group_keys, doc_freq = np.unique(
                term_idx * 2 * NUM_FOLDS + group_ids[text_idx], return_counts=True
            )
            term_idx, group = np.divmod(term_group_keys, 2 * NUM_FOLDS)
            counts = {"fold": group // 2, "label": group % 2, "texts": doc_freq}
            hash_range = {"low": min_hash[term_idx], "high": max_hash[term_idx]}
            yield pa.record_batch(
                {"term": encoded.dictionary.take(term_idx), **counts, **hash_range}
            )
