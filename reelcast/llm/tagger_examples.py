"""Synthetic annotated texts for training the PII tagger when a corpus has no annotations.

All names, usernames and secrets are generated from random syllables and characters.
"""

import random
import re
import string
from collections.abc import Iterator

from reelcast.llm.identifiers import Span
from reelcast.llm.mentions import WORD_ROLES

# Entity type of each template slot that holds PII. Other slots and literal text are not PII.
_SLOT_KINDS = {
    **dict.fromkeys(
        ["full", "given", "known", "surname", "SURNAME", "surnames"], "name"
    ),
    **dict.fromkeys(["handle", "odd_handle"], "username"),
    **dict.fromkeys(["password", "odd_password", "key"], "secret"),
}

# Each group pairs templates that introduce a value with templates that repeat it without a cue.
_TEMPLATES = [
    (
        [
            "{title} {surname}",
            "{title}. {surname}",
            "{title}. {full}",
            "{title} {full}",
        ],
        ["{surname}", "{surname}", "{surname}'s", "{SURNAME}", "the {surnames}"],
    ),
    (
        [
            "{name field}{is}{full}",
            "{name field} is {full}",
            "named {full}",
            "{full} {speech}",
        ],
        ["{surname}", "{full}", "{given}", "{SURNAME}"],
    ),
    (
        ["{greeting} {given},", "{greeting} {full},", "{greeting},\n{full}\n"],
        ["{given}"],
    ),
    (
        ["{known}", "{known} {speech}", "{greeting} {known}", "{title}. {known}"],
        ["{surname}"],
    ),
    (["{user field}{is}{handle}", "@{handle}"], ["{handle}"]),
    (["{user field} {odd_handle}", "{user field} is {odd_handle}"], ["{odd_handle}"]),
    (["{secret field}{is}{password}", "api_key{is}{password}"], ["{password}"]),
    (
        ["{secret field} is {odd_password}", "{secret field} {odd_password}"],
        ["{odd_password}"],
    ),
    (["{key}", "{key}", "{word}{is}{key}", "{secret field}{is}{key}"], ["{key}"]),
    (
        [
            "{cue} {word}",
            "{cue} is {word}",
            "{cue}, {word}",
            "{field}. {Word}",
            "{cue} {number}",
        ],
        ["{word}", "{word}", "{Word}"],
    ),
    (
        [
            "{headline}",
            "{headline}",
            "{HEADLINE}",
            "{word}: {Word}",
            "{word}{is}{code}",
            "{code}",
        ],
        ["{Word}", "{code}", "{headline}", "{Word}.{word}"],
    ),
]


def generate_synthetic_examples(
    count: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield texts that mix rendered templates with filler words, along with their PII spans."""
    rng = random.Random(seed)
    for _ in range(count):
        segments = []
        for intro_templates, repeat_templates in rng.sample(_TEMPLATES, 3):
            slots = _generate_slot_values(rng)
            templates = [
                rng.choice(intro_templates),
                *rng.choices(repeat_templates, k=rng.choice([0, 0, 1, 2, 6])),
            ]
            segments += [(template, slots) for template in templates]
        rng.shuffle(segments)

        text, spans = "", []
        for template, slots in segments:
            for position, part in enumerate(re.split("[{}]", template)):
                value = slots[part] if position % 2 else part
                if position % 2 and part in _SLOT_KINDS:
                    spans.append(
                        Span(_SLOT_KINDS[part], len(text), len(text) + len(value))
                    )
                text += value
            text += _generate_filler(rng)
        yield text, spans


def _generate_slot_values(rng: random.Random) -> dict[str, str]:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    slots = {role: rng.choice(words.split()) for role, words in WORD_ROLES.items()}
    fields = [slots[role] for role in slots if role.endswith("field")]
    alphanumeric = string.ascii_letters + string.digits
    given = _generate_word(rng).title()
    surname = _generate_word(rng).title()
    word = _generate_word(rng)
    middle = rng.choice(
        [" ", " ", " ", f" {_generate_word(rng).title()} ", " K. ", " O'"]
    )
    code = random_string(rng.choice([alphanumeric, "0123456789abcdef"]), 4, 32) + "7f"
    handle_with_digits = (
        _generate_word(rng)
        + rng.choice(["", "_", "."])
        + random_string("abc123", 2, 4)
        + "4"
    )
    password_with_digits = rng.choice(
        [code, code, f"{_generate_word(rng).title()}4{rng.choice('!#&')}{code[-4:]}"]
    )
    api_keys = [
        "AKIA" + random_string(string.ascii_uppercase, 16, 16),
        "ghp_" + code.rjust(20, "x"),
    ]
    headline = " ".join(
        _generate_word(rng).title() for _ in range(rng.choice([2, 2, 3, 5, 12]))
    )
    return slots | {
        "field": rng.choice(fields),
        "cue": rng.choice([*fields, slots["title"], slots["greeting"]]),
        "is": rng.choice([": ", "=", " = ", ' = "', '": "']),
        "given": given,
        "surname": surname,
        "SURNAME": surname.upper(),
        "surnames": f"{surname}s",
        "full": given + middle + surname,
        "known": slots["given name"].title() + middle + surname,
        "handle": rng.choice(
            [
                handle_with_digits,
                _generate_word(rng),
                f"{_generate_word(rng)}_{_generate_word(rng)}",
            ]
        ),
        "odd_handle": handle_with_digits,
        "password": rng.choice(
            [
                *[password_with_digits] * 3,
                _generate_word(rng),
                random_string(string.ascii_letters, 8, 30),
                "135790",
            ]
        ),
        "odd_password": password_with_digits,
        "key": rng.choice(api_keys),
        "word": word,
        "Word": word.title(),
        "headline": headline,
        "HEADLINE": headline.upper(),
        "code": random_string(alphanumeric, 2, 40) + "3",
        "number": random_string(string.digits, 1, 6),
    }


def _generate_word(rng: random.Random) -> str:
    syllables = range(rng.randint(2, 4))
    return "".join(rng.choice("bdfgklmnprtvz") + rng.choice("aeiou") for _ in syllables)


def _generate_filler(rng: random.Random) -> str:
    """Return a few random words with a separator at each end, possibly with sentence breaks."""
    stopwords = f"{WORD_ROLES['function']} {WORD_ROLES['copula']}".split()
    separators = [" "] * 6 + [", ", ". ", ". ", ".\n", "! "]
    case_styles = [str] * 6 + [
        str.title,
        str.upper,
        lambda word: word.title().swapcase(),
    ]
    filler = rng.choice(separators)
    for _ in range(rng.randint(1, 5)):
        word = rng.choice(case_styles)(
            rng.choice(
                [_generate_word(rng), _generate_word(rng), rng.choice(stopwords), "y"]
            )
        )
        filler += (
            word[0].upper() + word[1:] if "." in filler[-2:] else word
        ) + rng.choice(separators)
    return filler
