"""Render conversations with a chat template and validate them by round-trip parsing.

Text containing one of the template's control strings could inject another turn. Every turn is
therefore rendered, reparsed and compared with its source; on a mismatch, it is rendered again
with stronger escaping. A control string is escaped by inserting a backslash after its first
character, and the parser removes one such backslash. Only built-in Spark SQL functions are used.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    inline,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    split_part,
    struct,
    substring,
    transform,
    when,
)

from reelcast.llm.runtime import text_or_empty

# Opening and closing control strings for each role in the default template.
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Chat grammar: ``start``, followed by each turn's text wrapped in its role's delimiters.

    A role not in ``roles`` is written by name between the first two ``other_role`` delimiters.
    """

    start: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_DELIMITERS.copy)
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    trained_role: str = "assistant"

    def __post_init__(self):
        tokens = self.control_strings
        openers = [opener for opener, _ in self.roles.values()] + [self.other_role[0]]
        suffix_chars = "".join(token[1:] for token in tokens)
        if (
            any(
                len(token) < 2 or "\\" in token or token[0] in suffix_chars
                for token in tokens
            )
            or any(
                longer.startswith(shorter)
                for longer, shorter in permutations(tokens, 2)
            )
            or len(set(openers)) < len(openers)
        ):
            raise ValueError(
                "Control strings must not overlap, and no two roles share an opener."
            )

    @property
    def control_strings(self) -> list[str]:
        """All strings reserved by the grammar, in sorted order."""
        role_tokens = (
            token for delimiters in self.roles.values() for token in delimiters
        )
        return sorted({self.start, *role_tokens, *self.other_role})

    def render(self, role: Column, text: Column) -> Column:
        """Render a turn as ``head``, ``body`` and ``tail`` with the least escaping that round-trips.

        Three strategies are tried in order: no escaping; escaping control strings; and also adding
        a backslash to control strings that already look escaped, which always round-trips.
        """
        escape_fns: list[Callable[[Column], Column]] = [
            lambda value: value,
            lambda value: regexp_replace(value, self._first_character(""), r"$0\\"),
            lambda value: regexp_replace(
                value, self._first_character(r"\\*+"), r"$0\\"
            ),
        ]
        expected_turns = array(_build_turn_struct(role, text))

        def validate_round_trip(parts: Column) -> Column:
            rendered = concat(
                lit(self.start), parts["head"], parts["body"], parts["tail"]
            )
            return when(self.parse(rendered) == expected_turns, parts)

        candidates = [
            self._marked(role, escape(role), escape(text)) for escape in escape_fns
        ]
        return coalesce(
            *[_let_bind(candidate, validate_round_trip) for candidate in candidates]
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a rendered conversation into turns, or null if it does not match the grammar."""

        def extract_turns(text: Column) -> Column:
            def parse_if_full_match(turns: Column) -> Column:
                is_full_match = concat(lit(self.start), array_join(turns, "")) == text
                return when(
                    is_full_match, transform(turns, lambda turn: self._read_turn(turn))
                )

            return _let_bind(
                regexp_extract_all(text, lit(self._turn_pattern()), 0),
                parse_if_full_match,
            )

        return _let_bind(formatted, extract_turns)

    def unescape(self, text: Column) -> Column:
        """Remove one backslash from every escaped control string."""
        return regexp_replace(text, "(" + self._first_character(r"\\++") + r")\\", "$1")

    def _first_character(self, backslash_pattern: str) -> str:
        """Build a regex for a control string's first character, with ``backslash_pattern`` after it."""
        suffixes_by_char: dict[str, list[str]] = {}
        for token in self.control_strings:
            suffixes_by_char.setdefault(re.escape(token[0]), []).append(
                re.escape(token[1:])
            )
        return "|".join(
            f"{c}(?={backslash_pattern}(?:{'|'.join(suffixes)}))"
            for c, suffixes in suffixes_by_char.items()
        )

    def _turn_pattern(self) -> str:
        """Build a regex for one turn. Content excludes control strings, so it never backtracks."""
        tokens = self.control_strings
        first_chars = re.escape("".join(sorted({token[0] for token in tokens})))
        content_pattern = f"(?:[^{first_chars}]++|(?!{'|'.join(map(re.escape, tokens))})[{first_chars}])*+"
        delimiter_groups = [*self.roles.values(), self.other_role]
        return "|".join(
            content_pattern.join(map(re.escape, group)) for group in delimiter_groups
        )

    def _marked(self, role: Column, escaped_role: Column, body: Column) -> Column:
        role_prefix, role_suffix, tail = map(lit, self.other_role)
        head = concat(role_prefix, escaped_role, role_suffix)
        for name, (opener, closer) in self.roles.items():
            head = when(role == name, opener).otherwise(head)
            tail = when(role == name, closer).otherwise(tail)
        return struct(head.alias("head"), body.alias("body"), tail.alias("tail"))

    def _read_turn(self, turn: Column) -> Column:
        def strip_delimiters(opener: str, closer: str) -> Column:
            return substring(
                turn, len(opener) + 1, F.length(turn) - len(opener + closer)
            )

        role_prefix, role_suffix, closer = self.other_role
        role_and_text = [
            split_part(strip_delimiters(role_prefix, closer), lit(role_suffix), lit(n))
            for n in (1, 2)
        ]
        parsed = _build_turn_struct(*map(self.unescape, role_and_text))
        for name, delimiters in self.roles.items():
            role_turn = _build_turn_struct(
                lit(name), self.unescape(strip_delimiters(*delimiters))
            )
            parsed = when(turn.startswith(delimiters[0]), role_turn).otherwise(parsed)
        return parsed


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render each conversation's rows (``conv_id``, ``turn``, ``role``, ``text``) as one string.

    Returns ``conv_id``, ``part``, ``formatted``, ``round_trips`` (whether the string parses back to
    its source rows) and ``loss_mask``: the start and end offsets in ``formatted`` of each
    trained-role turn's text, in code points and UTF-8 bytes, zero-based and end-exclusive.

    Turns are rendered and validated map-side; only grouping them requires a shuffle. Each output
    row holds a whole conversation, so set ``turns_per_part`` if one may be too large for a task:
    each range of that many turn numbers then becomes its own row and is processed independently.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicates are kept. Rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input returns no rows.
    """
    part = (
        floor(col("turn") / turns_per_part) if turns_per_part else lit(0).cast("long")
    )
    normalized_df = turns_df.select(
        "conv_id",
        "turn",
        part.alias("part"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    rendered_df = normalized_df.select(
        "*", inline(array(template.render(col("role"), col("text"))))
    )
    # The text almost always equals the body, so null it out to avoid shuffling it twice.
    rendered_df = rendered_df.withColumn("text", nullif("text", "body"))
    text = coalesce("text", "body")
    rendered_turn = concat("head", "body", "tail")

    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        asc_nulls_last("turn"), "role", text
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def compute_body_span(
        length_fn: Callable[[Column | str], Column], prefix: str
    ) -> list[Column]:
        end = (
            length_fn(lit(template.start))
            + F.sum(length_fn(rendered_turn)).over(cumulative_window)
            - length_fn("tail")
        )
        return [
            (end - length_fn("body")).alias(f"{prefix}start"),
            end.alias(f"{prefix}end"),
        ]

    span = struct(
        *compute_body_span(F.length, ""), *compute_body_span(octet_length, "byte_")
    )
    turn_struct = struct(
        row_number().over(turn_window).alias("position"),
        rendered_turn.alias("rendered"),
        _build_turn_struct(col("role"), text).alias("source"),
        when(col("role") == template.trained_role, span).alias("span"),
    )
    formatted = concat(lit(template.start), array_join("turns.rendered", ""))
    conversations_df = (
        rendered_df.repartition("conv_id", "part")
        .select("conv_id", "part", turn_struct.alias("turn"))
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .withColumn("formatted", formatted)
    )
    return conversations_df.select(
        "conv_id",
        "part",
        "formatted",
        array_compact("turns.span").alias("loss_mask"),
        template.parse(col("formatted"))
        .eqNullSafe(col("turns.source"))
        .alias("round_trips"),
    )


def extract_loss_mask_texts(
    formatted: Column, loss_mask: Column, template: ChatTemplate
) -> Column:
    """Return the unescaped text of each span in a loss mask."""

    def extract_spans(formatted_bytes: Column) -> Column:
        def extract_span_text(span: Column) -> Column:
            start = span["byte_start"] + 1
            length = span["byte_end"] - span["byte_start"]
            return template.unescape(
                substring(formatted_bytes, start, length).cast("string")
            )

        return transform(loss_mask, extract_span_text)

    return _let_bind(formatted.cast("binary"), extract_spans)


def _build_turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return transform(array(value), body)[0]
