"""Linear-time byte-pair encoding of a word, using backtracking instead of applying merges.

A token sequence is the BPE encoding of its characters if and only if every adjacent pair is compatible:
re-encoding the pair on its own yields the same two tokens. The encoder greedily takes the longest token
compatible with the previous one, and backtracks to a shorter token when it reaches a dead end.
"""

from collections.abc import Iterable, Mapping, Sequence

import ahocorasick

# Code point offset that maps word-final characters to distinct symbols in a private use plane.
_FINAL = 0x100000

_MAX_CACHED_PAIRS = 400_000


class WordEncoder:
    """Backtracking BPE encoder for one vocabulary. Tokens are identified internally by rank (merge order)."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Iterable[Sequence[str]],
        end_of_word_suffix: str = "",
    ):
        patterns = {token: token for token in vocabulary if len(token) == 1}
        if end_of_word_suffix:
            patterns |= {
                char + end_of_word_suffix: chr(_FINAL + ord(char)) for char in patterns
            }
        self._shift = _FINAL if end_of_word_suffix else 0
        self._letters = len(patterns)
        self._parts: list[tuple[int, int] | None] = [None] * self._letters
        self._merged: dict[tuple[int, int], int] = {}
        self._known_pairs: dict[int, bool] = {}

        ranks = {token: rank for rank, token in enumerate(patterns)}
        merge_inputs = set()
        for left, right in merges:
            if left + right in merge_inputs and left + right not in ranks:
                raise ValueError(
                    f"The token {left + right!r} is merged further before it is made."
                )
            merge_inputs |= {left, right}
            # A token that is not the encoding of its own characters is unreachable and must not be matched.
            if (
                left in ranks
                and right in ranks
                and self._compatible(pair := (ranks[left], ranks[right]))
            ):
                ranks[left + right] = self._merged[pair] = len(self._parts)
                patterns[left + right] = patterns[left] + patterns[right]
                self._parts.append(pair)

        self._ids = [vocabulary[token] for token in patterns]
        self._lengths = [len(pattern) for pattern in patterns.values()]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, pattern in enumerate(patterns.values()):
            self._automaton.add_word(pattern, token)
        self._automaton.make_automaton()
        self._shorter = [
            self._longest(pattern[:-1])[0] for pattern in patterns.values()
        ]

    def _longest(self, word: str) -> list[int]:
        """Return the longest token starting at each position of ``word``, followed by a -1 sentinel."""
        longest = [-1] * (len(word) + 1)
        lengths = self._lengths
        for end_idx, token in self._automaton.iter(word):
            longest[end_idx + 1 - lengths[token]] = token
        return longest

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Undo both tokens' merges in reverse order, checking that no merge across their boundary takes priority."""
        rank_limit = len(self._parts)
        while self._merged.get(pair, rank_limit) >= rank_limit:
            left, right = pair
            if left < self._letters > right:
                return True
            if left > right:
                rank_limit = left
                pair = (self._parts[left][1], right)
            else:
                # Merges of equal rank apply left to right, so the one across the boundary wins a tie here.
                rank_limit = right + 1
                pair = (left, self._parts[right][0])
        return False

    def encode(self, word: str) -> list[int]:
        """Encode a non-empty word into token ids."""
        word_length = len(word)
        lengths = self._lengths
        prefixes = self._shorter
        pair_cache = self._known_pairs
        if len(pair_cache) > _MAX_CACHED_PAIRS:
            pair_cache.clear()
        longest = self._longest(word[:-1] + chr(self._shift + ord(word[-1])))
        tokens, pos, token = [], 0, longest[0]
        # Only one sequence of compatible tokens reaches any position, so no position is explored twice.
        while pos < word_length:
            if token < 0:
                token = tokens.pop()
                pos, token = pos - lengths[token], prefixes[token]
                continue
            if tokens:
                is_compatible = pair_cache.get(key := tokens[-1] << 24 | token)
                if is_compatible is None:
                    is_compatible = pair_cache[key] = self._compatible(
                        (tokens[-1], token)
                    )
                if not is_compatible:
                    token = prefixes[token]
                    continue
            tokens.append(token)
            pos += lengths[token]
            token = longest[pos]
        return [self._ids[token] for token in tokens]
