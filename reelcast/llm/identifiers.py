"""Detect structured PII: email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A text span with zero-based, end-exclusive code point offsets."""

    kind: str
    start: int
    end: int


def _extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _is_valid_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * n, 10)) for n in digits[-2::-2])
    ) % 10 == 0


def _is_valid_card_number(match: str) -> bool:
    return 16 <= len(digits := _extract_digits(match)) <= 19 and _passes_luhn(digits)


# Regex and validator for each identifier kind. The lookbehinds do not affect the matches: they
# stop the engine from retrying at every character of a long run of letters or digits.
_IDENTIFIER_PATTERNS: dict[str, tuple[str, Callable[[str], bool]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_valid_ip_address),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
}
_COMPILED_PATTERNS = {
    kind: (regex.compile(pattern), validator)
    for kind, (pattern, validator) in _IDENTIFIER_PATTERNS.items()
}
_LONG_NUMBER = regex.compile(r"\b[0-9]{15,19}\b")

IDENTIFIER_KINDS = tuple(_IDENTIFIER_PATTERNS)

# Every identifier contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


def find_identifiers(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, skipping those that fail validation."""
    for kind, (pattern, is_valid) in _COMPILED_PATTERNS.items():
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield Span(kind, *match.span())


def find_missed_account_numbers(
    text: str, detected_spans: Iterable[Span]
) -> list[Span]:
    """Find long numbers that pass the Luhn check but are not covered by a card span.

    The card pattern misses a number adjacent to other digits because it greedily consumes them too.
    """
    card_offsets = {
        offset
        for kind, start, end in detected_spans
        if kind == "card"
        for offset in range(start, end)
    }
    candidates = (
        match
        for match in _LONG_NUMBER.finditer(text)
        if match.start() not in card_offsets
    )
    return [
        Span("account", *match.span())
        for match in candidates
        if _passes_luhn(_extract_digits(match[0]))
    ]
