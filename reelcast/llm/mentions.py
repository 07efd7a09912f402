"""Skip-chain CRF graphs over tokens that could be a name, a username or a secret.

The nodes are the tokens with a cue, as in "Dr. Okafor", the same or similar tokens elsewhere in
their text, and the capitalised tokens just before any of those. Chain edges join adjacent nodes
and skip edges join distant ones. All other tokens are fixed to the label "none" and serve only as
features of their neighbours, so a text without any cue produces no nodes.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelcast.llm.arrays import lengths_to_offsets, to_binary
from reelcast.llm.crf import Graph, RandomField
from reelcast.llm.identifiers import Span

LABELS = ("none", "name", "username", "secret")
EDGE_KINDS = ("spaced", "joined", "same token", "similar token")

# Context words that help label adjacent tokens, in English, French, German and Spanish.
WORD_ROLES = {
    "title": "dr frau herr madame mademoiselle mme monsieur mr mrs ms prof señor señora sr sra",
    "greeting": "bonjour cheers dear hallo hello hi hola regards sincerely thanks",
    "name field": "author customer name named nom nombre patient signed surname",
    "user field": "benutzername login nickname user username usuario utilisateur",
    "secret field": "apikey bearer contraseña passphrase passwd password passwort pwd secret token",
    "speech": "asked declared explained replied said says wrote",
    "copula": "is ist est es was",
    "function": """a about after all an and are as at be but by for from he her his how i if in it
        me my no not of on or our she sir so that the their then there they this to us we what
        when who with you your""",
    "given name": """ahmed alice andrew anna anthony barbara carlos carmen charles christopher
        daniel david elizabeth emily emma fatima françois james jennifer jessica john jorge josé
        joseph juan julia karen klaus laura linda lucía maria maría mary matthew michael miguel
        mohammed nancy olga olivia patricia paul pierre priya richard robert sarah sophie stefan
        susan thomas ursula william wolfgang""",
}

# Classes of tokens and of the gaps between them. Order matters: the first full match is used.
_SHAPE_PATTERNS = {
    "lower": r"[\p{Ll}\p{Lo}\pM-]+",
    "initial": r"\p{Lu}",
    "capitalised": r"(\p{Lu}[\p{Ll}\pM]+-?){1,3}",
    "number": r"[\pN+/_-]+",
    "key": r"AKIA[A-Z0-9]{16}|(gh[opsu]_|github_pat_|[rs]k[-_]|xox[abpr]-|AIza|eyJ)[\w-]{16,}",
    "upper": r"[\p{Lu}\pM_-]+",
    "letters": r"\PN+",
    "short mix": r".{1,7}",
    "medium mix": r".{1,15}",
    "long mix": r".+",
}
_GAP_PATTERNS = {
    "space": r"[ \t\xa0]+",
    "full stop": r"\. +",
    "comma": r",\s+",
    "assignment": r"""["']? *(=|:|:=|=>) *["']?""",
    "at sign": r"(.*[\s(])@",
    "joint": r"[.'’!#$%&*]{1,2}",
    "other": r".*",
}
_SECRET_FIELD_PATTERN = (
    r".+(password|passwd|secret|token)|.*(api|access|secret|private|auth)[_-]?key"
)

_ROLES = ("plain", *WORD_ROLES)
_SHAPE_IDS = {name: idx for idx, name in enumerate([*_SHAPE_PATTERNS, "absent"])}
_GAP_IDS = {name: idx for idx, name in enumerate([*_GAP_PATTERNS, "copula"])}
_CUE_ROLE_IDS = [_ROLES.index(role) for role in list(WORD_ROLES)[:5]]
_FIELD_ROLE_IDS = [_ROLES.index(role) for role in _ROLES if role.endswith("field")]
_GIVEN_NAME_ROLE_ID = _ROLES.index("given name")

# A feature is indexed by its template id, the token's shape and two context attributes.
_FEATURE_SPACE = (6, len(_SHAPE_IDS), max(len(_SHAPE_IDS), len(_ROLES)), len(_GAP_IDS))


def create_untrained_crf() -> RandomField:
    """Return a CRF with all-zero weights, sized for mention graphs."""
    node_weights = np.zeros((np.prod(_FEATURE_SPACE), len(LABELS)))
    return RandomField(
        node_weights, np.zeros((len(EDGE_KINDS), len(LABELS), len(LABELS)))
    )


class TokenBatch:
    """The tokens (runs of letters, digits and ``_+/-``) of a batch of texts, with their classes.

    The texts are concatenated between sentinel tokens of the shape "absent", so every real token
    has two neighbours and neither belongs to another text.
    """

    def __init__(self, texts: Sequence[str]):
        joined = "\n0\n".join(["", *texts, ""])
        self.text_starts = (
            lengths_to_offsets(np.fromiter(map(len, texts), np.int64) + 3) + 3
        )
        is_token_char = _build_token_char_mask()[
            np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ]
        boundaries = np.flatnonzero(is_token_char[1:] != is_token_char[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]

        utf8_bytes = np.frombuffer(joined.encode(), np.uint8)
        continuation_offsets = np.flatnonzero(utf8_bytes >> 6 == 2)
        code_points_before = continuation_offsets - np.arange(len(continuation_offsets))
        byte_boundaries = boundaries + np.searchsorted(
            code_points_before, boundaries, side="right"
        )
        segments = to_binary(utf8_bytes, np.append(0, byte_boundaries)).view(
            pa.string()
        )
        is_token = np.arange(len(segments)) % 2 == 1
        gaps, tokens = (
            segments.filter(mask).dictionary_encode() for mask in (~is_token, is_token)
        )

        self.lowered = pc.utf8_lower(tokens.dictionary)
        self.codes = np.asarray(tokens.indices)
        self._gaps = _classify_by_pattern(gaps.dictionary, _GAP_PATTERNS)[gaps.indices]
        self.roles = _assign_roles(self.lowered)[self.codes]
        self.shapes = _classify_by_pattern(tokens.dictionary, _SHAPE_PATTERNS)[
            self.codes
        ]
        self.shapes[np.searchsorted(self.starts, self.text_starts - 2)] = _SHAPE_IDS[
            "absent"
        ]
        self.owners = np.cumsum(self.shapes == _SHAPE_IDS["absent"]) - 1

    def lead_ins(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the role and gap preceding each token. In "name is Ada", the copula is the gap."""
        prev_roles = np.roll(self.roles, 1)
        gaps = self._gaps.copy()
        after_copula = np.flatnonzero(prev_roles == _ROLES.index("copula"))
        after_copula = after_copula[
            np.isin(self.roles[after_copula - 2], _FIELD_ROLE_IDS)
        ]
        prev_roles[after_copula], gaps[after_copula] = (
            self.roles[after_copula - 2],
            _GAP_IDS["copula"],
        )
        return prev_roles, gaps

    def touching(self, text_idx: int, span: Span) -> slice:
        """Return the slice of tokens that overlap ``span`` in the given text."""
        first = np.searchsorted(
            self.ends, self.text_starts[text_idx] + span.start, side="right"
        )
        return slice(
            first, np.searchsorted(self.starts, self.text_starts[text_idx] + span.end)
        )


class MentionGraph:
    """The skip-chain graph of a batch. Tokens flagged in ``is_resolved`` never become nodes."""

    def __init__(self, tokens: TokenBatch, is_resolved: np.ndarray):
        self._tokens = tokens
        roles, shapes = tokens.roles, tokens.shapes
        prev_roles, gaps = tokens.lead_ins()
        is_eligible = (
            ~is_resolved
            & (shapes != _SHAPE_IDS["absent"])
            & np.isin(roles, [0, _GIVEN_NAME_ROLE_ID])
        )
        has_entity_shape = is_eligible & ~np.isin(
            shapes, [_SHAPE_IDS["lower"], _SHAPE_IDS["number"]]
        )
        is_continuation = has_entity_shape & np.isin(
            gaps, [_GAP_IDS["space"], _GAP_IDS["joint"]]
        )
        is_continuation |= (
            has_entity_shape
            & (gaps == _GAP_IDS["full stop"])
            & np.roll(shapes == _SHAPE_IDS["initial"], 1)
        )
        is_continuation |= (
            is_eligible
            & (gaps == _GAP_IDS["joint"])
            & (tokens.ends - tokens.starts > 2)
        )

        follows_cue = (
            np.isin(prev_roles, _CUE_ROLE_IDS) & (gaps != _GAP_IDS["other"])
        ) | (gaps == _GAP_IDS["at sign"])
        precedes_speech_verb = np.roll(roles, -1) == _ROLES.index("speech")
        has_entity_signal = (
            (roles == _GIVEN_NAME_ROLE_ID)
            | precedes_speech_verb
            | (shapes == _SHAPE_IDS["key"])
        )
        has_cue = (is_eligible & follows_cue) | (has_entity_shape & has_entity_signal)
        # Propagate each cue across the given and middle names to the surname.
        for _ in range(2):
            has_cue |= is_continuation & np.roll(has_cue, 1)

        skip_sources, skip_targets = self._skips(has_cue, is_eligible)
        is_node = has_cue.copy()
        is_node[skip_targets] = True
        is_node |= np.roll(is_node & is_continuation, -1) & has_entity_shape
        self.nodes = nodes = np.flatnonzero(is_node)
        chain_targets = np.flatnonzero(is_continuation & is_node & np.roll(is_node, 1))
        is_similar = tokens.codes[skip_sources] != tokens.codes[skip_targets]
        templates = [
            (0, has_cue[nodes], 0),
            (shapes[nodes], roles[nodes], 0),
            (shapes[nodes], 0, gaps[nodes]),
            (shapes[nodes], prev_roles[nodes], gaps[nodes]),
            (shapes[nodes], shapes[nodes - 1], gaps[nodes]),
            (shapes[nodes], roles[nodes + 1], gaps[nodes + 1]),
        ]
        feature_coords = [
            (template_id, *values) for template_id, values in enumerate(templates)
        ]
        self.graph = Graph(
            features=np.column_stack(
                [
                    np.ravel_multi_index(coords, _FEATURE_SPACE)
                    for coords in feature_coords
                ]
            ),
            first=np.searchsorted(nodes, np.append(chain_targets - 1, skip_sources)),
            second=np.searchsorted(nodes, np.append(chain_targets, skip_targets)),
            kinds=np.append(gaps[chain_targets] == _GAP_IDS["joint"], 2 + is_similar),
        )

    def spans(self, labels: np.ndarray) -> Iterator[tuple[int, Span]]:
        """Yield the text index and span of each run of chained nodes with one label, except "none"."""
        tokens, graph = self._tokens, self.graph
        continues_span = np.zeros(len(labels) + 1, bool)
        continues_span[
            graph.second[
                (graph.kinds < 2) & (labels[graph.first] == labels[graph.second])
            ]
        ] = 1
        first_nodes = np.flatnonzero((labels > 0) & ~continues_span[:-1])
        last_nodes = np.flatnonzero((labels > 0) & ~continues_span[1:])
        for label, first_token, last_token in zip(
            labels[first_nodes], self.nodes[first_nodes], self.nodes[last_nodes]
        ):
            text_idx = tokens.owners[first_token]
            bounds = (
                np.array([tokens.starts[first_token], tokens.ends[last_token]])
                - tokens.text_starts[text_idx]
            )
            yield text_idx, Span(LABELS[label], *bounds.tolist())

    def _skips(
        self, has_cue: np.ndarray, is_eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return skip edges to each mention from the previous, or else next, cued one of its form.

        Tokens share a normalised form when they differ only in case or a trailing "s" or number. A
        form with n mentions gets n - 1 edges, and every mention is one hop from a cue.
        """
        tokens = self._tokens
        stems = pc.utf8_rtrim(tokens.lowered, "0123456789_-s")
        forms = pc.if_else(pc.less(pc.utf8_length(stems), 3), tokens.lowered, stems)
        form_ids = np.asarray(forms.dictionary_encode().indices)[tokens.codes]
        is_linkable = is_eligible & (tokens.ends - tokens.starts > 1)
        positions = np.flatnonzero(
            is_linkable & np.isin(form_ids, form_ids[has_cue], kind="table")
        )
        keys = tokens.owners[positions] * len(forms) + form_ids[positions]
        order = np.argsort(keys, kind="stable")
        positions, keys = positions[order], keys[order]

        cued_idx = np.flatnonzero(has_cue[positions])
        rank = np.searchsorted(cued_idx, np.arange(len(positions)))
        prev_cued = cued_idx.take(rank - 1, mode="clip")
        next_cued = cued_idx.take(rank, mode="clip")
        source_idx = np.where(keys[prev_cued] == keys, prev_cued, next_cued)
        has_edge = (keys[source_idx] == keys) & (
            source_idx != np.arange(len(positions))
        )
        return positions[source_idx[has_edge]], positions[has_edge]


@cache
def _build_token_char_mask() -> np.ndarray:
    """Return a boolean lookup table of the code points that can be part of a token."""
    mask = np.char.isalnum(np.arange(0x110000, dtype=np.uint32).view("U1"))
    mask[[*map(ord, "_+/-"), *range(0x300, 0x370)]] = True
    return mask


def _classify_by_pattern(values: pa.Array, patterns: Mapping[str, str]) -> np.ndarray:
    class_ids = np.empty(len(values), np.int8)
    unmatched = np.arange(len(values))
    for class_id, pattern in enumerate(patterns.values()):
        is_match = np.asarray(
            pc.match_substring_regex(values.take(unmatched), f"(?s)^(?:{pattern})$")
        )
        class_ids[unmatched[is_match]], unmatched = class_id, unmatched[~is_match]
    return class_ids


def _assign_roles(lowercase_tokens: pa.Array) -> np.ndarray:
    role_by_word = {
        word: role for role, words in WORD_ROLES.items() for word in words.split()
    }
    word_idx = pc.index_in(lowercase_tokens, pa.array(list(role_by_word))).fill_null(-1)
    roles = np.array([*map(_ROLES.index, role_by_word.values()), 0], np.int8)[word_idx]
    is_secret_field = pc.match_substring_regex(
        lowercase_tokens, f"^(?:{_SECRET_FIELD_PATTERN})$"
    )
    return np.where(is_secret_field, np.int8(_ROLES.index("secret field")), roles)
