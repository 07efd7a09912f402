"""Detect and redact personally identifiable information (PII).

Regular expressions match fixed-format identifiers. A skip-chain conditional random field (CRF)
tags names, usernames and secrets, and propagates the label of a mention with a context cue to its
other occurrences in the text.
"""

from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64

from reelcast.config import SEED
from reelcast.llm.crf import RandomField
from reelcast.llm.identifiers import (
    PREFILTER_PATTERN,
    Span,
    find_identifiers,
    find_missed_account_numbers,
)
from reelcast.llm.mentions import LABELS, MentionGraph, TokenBatch, create_untrained_crf
from reelcast.llm.runtime import with_batch_columns, text_or_empty
from reelcast.llm.tagger_examples import generate_synthetic_examples

SAMPLE_ROWS = 1500

_SPANS_SCHEMA = "spans array<struct<kind: string, start: int, end: int>>"


def fit_tagger(annotated_df: DataFrame, sample_rows: int = SAMPLE_ROWS) -> RandomField:
    """Fit the CRF on at most ``sample_rows`` rows of ``text`` and ``spans``, sampled by hash."""
    examples_df = annotated_df.select(text_or_empty("text").alias("text"), "spans")
    sample = examples_df.orderBy(xxhash64("text", "spans")).limit(sample_rows).collect()
    return _fit((text, [Span(*span) for span in spans or []]) for text, spans in sample)


@cache
def default_tagger() -> RandomField:
    """Return the default CRF, which is fitted on synthetic examples and is corpus-independent."""
    return _fit(generate_synthetic_examples(SAMPLE_ROWS, SEED))


def find_personal_data(
    df: DataFrame, tagger: RandomField | None = None, text: str = "text"
) -> DataFrame:
    """Add ``spans`` with the ``kind``, ``start`` and ``end`` of each PII match, without a shuffle.

    Offsets are zero-based code points, with an exclusive end. Spans are ordered by kind (email, ip,
    card, phone, account, name, username, secret) and then by start. The first five kinds may
    overlap each other; CRF spans never overlap any other span. Null or empty text has no spans.
    All rows and all other columns are preserved.
    """
    crf = tagger or default_tagger()
    return with_batch_columns(
        df, text_or_empty(text), lambda texts: {"spans": tag(texts, crf)}, _SPANS_SCHEMA
    )


def redact_personal_data(
    df: DataFrame, tagger: RandomField | None = None, text: str = "text"
) -> DataFrame:
    """Replace each PII match in the text column with a placeholder such as ``<EMAIL>``.

    Overlapping matches are merged into one placeholder. Null text stays null, and all rows and
    columns are preserved. No shuffle is required.
    """
    crf = tagger or default_tagger()

    def redact_batch(texts: pa.Array) -> dict[str, list[str | None]]:
        return {
            text: list(
                map(_redact_spans, np.asarray(texts), tag(texts.fill_null(""), crf))
            )
        }

    input_col = when(col(text).isNotNull(), text_or_empty(text))
    return with_batch_columns(df, input_col, redact_batch, f"`{text}` string")


def tag(texts: pa.Array, crf: RandomField) -> list[list[Span]]:
    """Return the PII spans of each text in a batch."""
    spans, _, mentions = _analyze_texts(texts)
    labels = crf.marginals(mentions.graph)[0].argmax(axis=1)
    for text_idx, span in sorted(
        mentions.spans(labels), key=lambda match: LABELS.index(match[1].kind)
    ):
        spans[text_idx].append(span)
    return spans


def _analyze_texts(
    texts: pa.Array,
) -> tuple[list[list[Span]], TokenBatch, MentionGraph]:
    """Return identifier spans per text, the tokens, and a graph of the non-identifier tokens."""
    values = np.asarray(texts)
    tokens = TokenBatch(values)
    spans = [[] for _ in values]
    is_identifier = np.zeros(len(tokens.codes), bool)
    for text_idx in np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN)):
        spans[text_idx] += find_identifiers(values[text_idx])
        spans[text_idx] += find_missed_account_numbers(
            values[text_idx], spans[text_idx]
        )
        for span in spans[text_idx]:
            is_identifier[tokens.touching(text_idx, span)] = True
    return spans, tokens, MentionGraph(tokens, is_identifier)


def _fit(examples: Iterable[tuple[str, Sequence[Span]]]) -> RandomField:
    examples = list(examples)
    _, tokens, mentions = _analyze_texts(
        pa.array([text for text, _ in examples], pa.string())
    )
    labels = np.zeros(len(tokens.codes), int)
    for text_idx, (_, spans) in enumerate(examples):
        for span in spans:
            if span.kind in LABELS:
                labels[tokens.touching(text_idx, span)] = LABELS.index(span.kind)
    return create_untrained_crf().fit(mentions.graph, labels[mentions.nodes])


def _redact_spans(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
