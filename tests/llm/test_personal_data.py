"""Tests for PII detection and redaction. All names, addresses, numbers and secrets are fake."""

import hashlib
import itertools
import random
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from reelcast.llm import queries
from reelcast.llm.crf import Graph, RandomField
from reelcast.llm.identifiers import find_identifiers
from reelcast.llm.personal_data import (
    default_tagger,
    find_personal_data,
    fit_tagger,
    redact_personal_data,
    tag,
)
from reelcast.llm.tagger_examples import generate_synthetic_examples
from reelcast.sources.tables import load
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import index_by_key

FRAGMENTS = [
    *"a_@.-+( )é0",
    "1.",
    "255.",
    "256",
    "007",
    "b.c",
    "4111 1111 ",
    "1111-1111",
    "+49 30",
]


def find_identifiers_by_regex(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.sub(r"\D", "", match)]

    def is_valid_card_number(digits: list[int]) -> bool:
        luhn_terms = [
            digit * (1 + index % 2) for index, digit in enumerate(reversed(digits))
        ]
        return (
            16 <= len(digits) <= 19
            and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: is_valid_card_number(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_pii(text: str, tagger: RandomField | None = None) -> list[tuple[str, str]]:
    (spans,) = tag(pa.array([text]), tagger or default_tagger())
    return [(kind, text[start:end]) for kind, start, end in spans]


@settings(deadline=None, max_examples=1000, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert list(find_identifiers(text)) == find_identifiers_by_regex(text)


def test_handles_adjacent_identifiers_and_long_character_runs():
    assert list(find_identifiers("a@b.c_d@e.f")) == [("email", 0, 5), ("email", 5, 11)]
    assert not list(find_identifiers("a" * 300_000 + " @ " + "7" * 300_000 + ".1.1.1"))


def test_detects_card_number_adjacent_to_other_digits():
    assert detect_pii(
        "10.0.0.12 4111111111111111 or 4111111111111111, not 4111111111111112"
    ) == [
        ("ip", "10.0.0.12"),
        ("card", "4111111111111111"),
        ("account", "4111111111111111"),
    ]


def test_belief_propagation_is_exact_on_tree_and_approximate_on_cycle():
    rng = np.random.default_rng(1)
    crf = RandomField(rng.normal(size=(4, 3)), rng.normal(scale=0.5, size=(2, 3, 3)))
    for num_edges, tolerance in [(3, 1e-3), (4, 0.03)]:
        src, dst, edge_types = np.array([[0, 1, 2, 0], [1, 2, 3, 3], [0, 0, 0, 1]])[
            :, :num_edges
        ]
        exact = np.zeros((4, 3))
        for labels in map(np.array, itertools.product(range(3), repeat=4)):
            edge_score = crf.edge_weights[edge_types, labels[src], labels[dst]].sum()
            exact[range(4), labels] += np.exp(
                crf.node_weights[range(4), labels].sum() + edge_score
            )
        beliefs, _ = crf.marginals(Graph(np.arange(4)[:, None], src, dst, edge_types))
        assert beliefs == pytest.approx(exact / exact[0].sum(), abs=tolerance)


def test_skip_edges_propagate_labels_to_distant_and_similar_mentions():
    filler = generate_text(random.Random(1), 3000)
    text = (
        f"Okafor left Paris. {filler} we met Dr. Okafor there. {filler} so OKAFOR won."
    )
    assert detect_pii(text) == [
        ("name", "Okafor"),
        ("name", "Okafor"),
        ("name", "OKAFOR"),
    ]
    assert detect_pii(text.replace("Dr. ", "")) == []


def test_label_propagation_between_mentions_requires_skip_potentials():
    crf = default_tagger()
    crf_without_skips = replace(
        crf, edge_weights=crf.edge_weights * [[[1]], [[1]], [[0]], [[0]]]
    )
    texts = [
        f"so zorbel went on and on, with {cue}zorbel"
        for cue in ("user: ", "pwd: ", "token ")
    ]

    def get_first_mention_labels(tagger: RandomField) -> list[list[str]]:
        return [
            [s.kind for s in spans if s.start == 3]
            for spans in tag(pa.array(texts), tagger)
        ]

    assert get_first_mention_labels(crf) == [["username"], ["secret"], []]
    assert (
        get_first_mention_labels(crf_without_skips)
        == get_first_mention_labels(crf_without_skips)[:1] * 3
    )


def test_context_cues_distinguish_secrets_usernames_and_ordinary_words():
    text = "😀 password: swordfish, try swordfish. The token is expired. Ask @jdoe or Maria Vento."
    expected = [
        ("name", "Maria Vento"),
        ("username", "jdoe"),
        *[("secret", "swordfish")] * 2,
    ]
    assert detect_pii(text) == expected


def test_texts_in_batch_are_tagged_independently():
    texts = [
        "signed by Dr.",
        "Okafor left",
        "Dr. Okafor",
        "",
        "Okafor",
        "password=",
        "abc123xyz",
    ]
    batch_spans = tag(pa.array(texts), default_tagger())
    assert batch_spans == [tag(pa.array([text]), default_tagger())[0] for text in texts]
    assert list(map(len, batch_spans)) == [0, 0, 1, 0, 0, 0, 0]


def test_tagger_fitted_on_dataframe_is_accurate_on_held_out_examples(spark):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    annotated_df = spark.createDataFrame(
        [*generate_synthetic_examples(500, seed=1), (None, None)], schema
    )
    texts, expected = zip(*generate_synthetic_examples(200, seed=2))
    predicted = tag(pa.array(texts), fit_tagger(annotated_df, sample_rows=450))
    true_positives = sum(
        len(set(pred_spans) & set(true_spans))
        for pred_spans, true_spans in zip(predicted, expected)
    )
    assert true_positives > 0.9 * max(sum(map(len, predicted)), sum(map(len, expected)))


def test_redacts_pii_and_handles_edge_case_rows(spark):
    text = "Dear Ada Vento, mail a@b.example or call +1 10.20.30.40 55."
    docs_df = make_documents_df(spark, [text, text, *EDGE_CASE_TEXTS]).withColumn(
        "spans", lit("x")
    )
    redacted = [row.text for row in redact_personal_data(docs_df).collect()]
    assert (
        redacted == ["Dear <NAME>, mail <EMAIL> or call <PHONE>."] * 2 + EDGE_CASE_TEXTS
    )
    span_counts = [len(row.spans) for row in find_personal_data(docs_df).collect()]
    assert span_counts == [4, 4] + [0] * len(EDGE_CASE_TEXTS)
    assert find_personal_data(docs_df.limit(0)).collect() == []


def test_sample_corpus_report_includes_all_regex_spans_and_no_ordinary_words(
    spark, data_dir
):
    report = index_by_key(queries.personal_data_report(spark, data_dir), "doc_id")
    extra_kinds = []
    for row in load(spark, data_dir, "documents").collect():
        regex_spans, report_row = (
            find_identifiers_by_regex(row.text or ""),
            report[row.doc_id],
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in regex_spans)
        assert (
            report_row.base_sha256
            == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert sum(report_row[1:5]) == len(regex_spans) and report_row.spans.startswith(
            serialized_spans
        )
        for kind, start, end in re.findall(
            r"(\w+):(\d+):(\d+)", report_row.spans.removeprefix(serialized_spans)
        ):
            assert re.fullmatch(r"(?=.*\d)\w{16,}", row.text[int(start) : int(end)])
            extra_kinds.append(kind)
    assert set(extra_kinds) == {"account", "secret"}
