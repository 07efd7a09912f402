"""Batch byte-pair encoding (BPE) that uses a trie to reuse work across shared prefixes.

A token sequence is a valid encoding if and only if every adjacent pair is compatible, meaning that
encoding the pair's concatenated text yields the same two tokens. A prefix's encoding can therefore
be represented by its last token: the unique suffix compatible with the last token of the preceding
prefix. A depth-first traversal computes this state once per prefix for all words in its subtree.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property, lru_cache

# Radix trie node: maps the first symbol of each edge to (edge label, child node).
Trie = dict[str, tuple[str, "Trie"]]

_NO_MERGE = (-1, "", "")
_PAIR_CACHE_SIZE = 1 << 18


class MergeTable:
    """The tokens reachable from a list of BPE merges, with a compatibility check for adjacent pairs.

    If set, the ``word_end`` suffix distinguishes a word-final symbol from the same symbol mid-word.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        merges: Iterable[Sequence[str]],
        word_end: str = "",
    ):
        self._word_end = word_end
        # Maps each reachable token to the (rank, left, right) of the merge that produces it.
        self._made_by = {
            token: _NO_MERGE for token in ids if len(token.removesuffix(word_end)) == 1
        }
        defined_tokens = set(self._made_by)
        for rank, (left, right) in enumerate(merges):
            if left not in defined_tokens or right not in defined_tokens:
                raise ValueError(
                    f"Merge {rank} joins a token that no earlier merge makes."
                )
            defined_tokens.add(left + right)
            if (
                left in self._made_by
                and right in self._made_by
                and self._stay_apart(left, right)
            ):
                self._made_by[left + right] = (rank, left, right)
        self._ids = {token: ids[token] for token in self._made_by}

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each distinct word with its token ids, in depth-first order. Words must be non-empty."""
        words = set(words)
        trie: Trie = {}
        for word in words:
            _trie_insert(trie, word)

        last_tokens = [""]
        stack = [("", edge) for edge in trie.values()]
        while stack:
            parent_prefix, (label, node) = stack.pop()
            prefix = parent_prefix + label
            # The state for the full prefix is only needed by child nodes, so leaves skip it.
            del last_tokens[len(parent_prefix) + 1 :]
            for end in range(len(last_tokens), len(prefix) + bool(node)):
                last_tokens.append(self._last_token(prefix, end, "", last_tokens))
            if prefix in words:
                yield prefix, self._read_back(prefix, last_tokens)
            stack.extend((prefix, edge) for edge in node.values())

    def _last_token(
        self, text: str, end: int, suffix: str, last_tokens: list[str]
    ) -> str:
        token = suffix
        vocab = self._ids
        is_compatible = self._may_follow
        for start in range(end - 1, -1, -1):
            token = text[start] + token
            if token in vocab and (
                not start or is_compatible(last_tokens[start], token)
            ):
                return token
        raise ValueError(f"The vocabulary lacks the symbol {text[end - 1]!r}.")

    def _read_back(self, word: str, last_tokens: list[str]) -> list[int]:
        tokens = [self._last_token(word, len(word), self._word_end, last_tokens)]
        end = len(word) + len(self._word_end)
        while end := end - len(tokens[-1]):
            tokens.append(last_tokens[end])
        return [self._ids[token] for token in reversed(tokens)]

    @cached_property
    def _may_follow(self) -> Callable[[str, str], bool]:
        return lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether encoding ``left + right`` never merges across the token boundary.

        Merges adjacent to the boundary are undone in descending rank order. At each step, the two
        boundary tokens must not have a merge that takes priority over the one just undone. Rank
        ties are broken in favour of the leftmost merge.
        """
        merge_by_token = self._made_by
        rank_limit = math.inf
        while True:
            rank, merge_left, _ = merge_by_token.get(left + right, _NO_MERGE)
            if merge_left == left and rank < rank_limit:
                return False
            left_rank, _, inner_left = merge_by_token[left]
            right_rank, inner_right, _ = merge_by_token[right]
            if left_rank > right_rank:
                left, rank_limit = inner_left, left_rank
            elif inner_right:
                right, rank_limit = inner_right, right_rank + 1
            else:
                return True


def _trie_insert(node: Trie, word: str) -> None:
    """Insert a word into the radix trie, splitting edges as needed so that it ends at a node."""
    while word:
        if word[0] not in node:
            node[word[0]] = (word, {})
            return
        label, child = node[word[0]]
        if not word.startswith(label):
            prefix_len = 1
            while word[prefix_len : prefix_len + 1] == label[prefix_len]:
                prefix_len += 1
            label, child = label[:prefix_len], {
                label[prefix_len]: (label[prefix_len:], child)
            }
            node[word[0]] = (label, child)
        node, word = child, word[len(label) :]
