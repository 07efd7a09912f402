"""Synthetic documents and pure Python reference implementations of the text operators."""

import random
import re
import string
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï çödé\u00a0text 😀 İ",
    "a\x00b c\x0bd",
    "x " * 60_000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [consonant + vowel for consonant in "bdklmnrstv" for vowel in "aeiou"]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(word + rng.choice([""] * 12 + [",", ".", ".\n"]) for word in words)


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, replacements: list[str] | None = None
) -> str:
    """Insert words at random positions, each replacing zero to two existing words."""
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        new_word = (
            rng.choice(replacements) if replacements else f"edit{rng.randrange(10**6)}"
        )
        words[position : position + rng.randint(0, 2)] = [new_word]
    return " ".join(words)


def split_words(text: str | None, lower: bool = True) -> list[str]:
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(_LOWER) if lower else text)


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words(text)
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    return {tuple(words[start : start + shingle_size]) for start in starts}


def links_of(
    sets: Mapping[int, set], threshold: str
) -> dict[tuple[int, int], Fraction]:
    """Return the Jaccard similarity of every pair that meets the threshold."""
    pairs = combinations(sorted(key for key in sets if sets[key]), 2)
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= Fraction(threshold)
    }


def components_of(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
