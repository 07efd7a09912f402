"""Exact round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col, lit, size

from reelcast.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_mask_texts,
)
from reelcast.llm.queries import compute_chat_digests
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import index_by_key, get_physical_plan, make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SHARED_END_TOKEN_TEMPLATE = ChatTemplate(
    start="<|begin|>",
    roles={role: (f"<|{role}|>\n", "<|end|>\n") for role in ("user", "assistant")},
    other_role=("<|role|>", "<|text|>", "<|end|>\n"),
)


def test_only_conflicting_texts_are_escaped(spark):
    turns = [
        (1, 2, "assistant", "é</s>[INST] ok [/INST]"),
        (1, 0, "system", r"a\b [x] <y>"),
        (1, 1, "user", r"[\INST]"),
        (1, 3, "tool[SAYS]", None),
    ]
    (row,) = format_conversations(make_df(spark, TURNS_SCHEMA, turns)).collect()
    assert row.formatted == (
        r"<s>[SYS]a\b [x] <y>[/SYS][INST][\\INST][/INST]"
        r"[REPLY]é<\/s>[\INST] ok [\/INST]</s>[ROLE]tool[\SAYS][SAYS][/ROLE]"
    )
    ((start, end, byte_start, byte_end),) = row.loss_mask
    assert row.formatted[start:end] == r"é<\/s>[\INST] ok [\/INST]"
    assert (
        row.formatted.encode()[byte_start:byte_end].decode() == row.formatted[start:end]
    )


@pytest.mark.parametrize("template", [ChatTemplate(), SHARED_END_TOKEN_TEMPLATE])
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(1)
    markers = template.control_strings
    fragments = [
        *markers,
        *(m[0] + "\\" * n + m[1:] for m in markers for n in (1, 2)),
        *"\\[<$\n 😀",
    ]
    fragments += [marker[:3] for marker in markers] + [marker[1:] for marker in markers]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    roles = ["user", "assistant", "assistant", "system"]
    conversations = {
        n: [
            (
                rng.choice([*roles, generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(4)
        ]
        for n in range(300)
    }
    conversations[300] = [
        ("assistant", text)
        for text in [*EDGE_CASE_TEXTS[1:], "[<" * 50_000, markers[0] * 20_000]
    ]
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    parsed_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, rows), template
    ).select(
        "conv_id",
        "round_trips",
        template.parse(col("formatted")),
        extract_loss_mask_texts(col("formatted"), col("loss_mask"), template),
    )
    for conv_id, round_trips, turns, loss_mask_texts in parsed_df.collect():
        assert round_trips and list(map(tuple, turns)) == conversations[conv_id]
        assert loss_mask_texts == [
            text for role, text in conversations[conv_id] if role == "assistant"
        ]


def test_parser_returns_null_for_malformed_input(spark):
    texts = [
        "[INST]a[/INST]",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>x[INST]a[/INST]",
        None,
        "<s>",
    ]
    parsed_df = make_df(spark, "t string", zip(texts)).select(
        ChatTemplate().parse(col("t"))
    )
    assert [row[0] for row in parsed_df.collect()] == [None] * 5 + [[]]


def test_ambiguous_templates_are_rejected():
    for roles in [
        {"a": ("[A", "[AB")},
        {"a": ("[A[", "[B]")},
        dict.fromkeys("ab", ("[A]", "[B]")),
    ]:
        with pytest.raises(ValueError):
            ChatTemplate(roles=roles)


def test_digests_handle_nulls_ties_and_duplicates(spark):
    turns = [(1, None, "assistant", "z"), (1, 0, "user", "b"), (1, 0, "user", "a")]
    turns += [(1, 0, None, None)]
    turns += [
        (1, 1, "assistant", "é"),
        (1, 1, "assistant", "é"),
        (None, 0, "user", "q"),
    ]
    turns_df = make_df(spark, TURNS_SCHEMA, turns).withColumns(
        {"part": lit("x"), "body": lit("y")}
    )
    digests = index_by_key(compute_chat_digests(turns_df), "conv_id")
    transcript = "\n\nuser\na\nuser\nb\nassistant\né\nassistant\né\nassistant\nz\n"
    hashes = [hashlib.sha256(text.encode()).hexdigest() for text in (transcript, "ééz")]
    assert digests[1][1:5] == (6, hashes[0], 3, hashes[1])
    assert (digests[None].n_turns, digests[None].loss_chars) == (1, 0)
    assert compute_chat_digests(turns_df.limit(0)).collect() == []


def test_large_conversation_can_be_split_into_parts(spark):
    turns_df = spark.range(20_000).selectExpr(
        "1 conv_id", "id turn", "'assistant' role", "'hi' text"
    )
    assert compute_chat_digests(turns_df).first().loss_chars == 40_000
    parts_df = format_conversations(turns_df, turns_per_part=500)
    assert parts_df.groupBy(size("loss_mask"), "round_trips").count().collect() == [
        (500, True, 40)
    ]


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(
        compute_chat_digests(make_df(spark, TURNS_SCHEMA, [(1, 0, "user", "a")]))
    )
    assert (
        plan.count(") Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    )
