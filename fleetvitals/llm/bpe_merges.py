"""Byte-pair encoding (BPE) without replaying merges.

A token sequence is the byte-pair encoding of its text if and only if every adjacent pair is compatible, meaning that
the pair's text encodes to exactly those two tokens. The encoder therefore takes the longest matching token, checks
it against the previous token, and backtracks to shorter tokens and then to earlier positions. Failed positions are
never revisited, so encoding runs in linear time (van Antwerpen and Neubeck, 2024).
"""

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from fleetvitals.llm.arrays import to_list_array, get_binary_buffers, lengths_to_offsets

# A symbol is a byte value. If the vocabulary uses end-of-word markers, this offset is added to a word's last byte.
WORD_END = 256
_NUM_SYMBOLS = 2 * WORD_END
_NO_TOKEN = -1
_LANE_LENGTH = 200
# Below this many unfinished pieces, a vectorized step is slower than processing each piece individually.
_MIN_VECTORIZED_PIECES = 100


class _LookupCache:
    """A fixed-size, direct-mapped cache for a lookup table that is too large to precompute."""

    _SLOTS = 1_048_573

    def __init__(self, compute: Callable[[np.ndarray], Sequence[int]]):
        self._compute = compute
        self._keys, self._values = np.full(self._SLOTS, -1), np.zeros(
            self._SLOTS, np.int32
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = keys % self._SLOTS
        values = self._values.take(slots)
        if len(misses := np.flatnonzero(self._keys.take(slots) != keys)):
            codes, new_keys = pd.factorize(keys[misses])
            computed = np.asarray(self._compute(new_keys))
            self._keys[new_keys % self._SLOTS], self._values[new_keys % self._SLOTS] = (
                new_keys,
                computed,
            )
            values[misses] = computed[codes]
        return values


class TokenAutomaton:
    """An Aho-Corasick automaton over reversed tokens. One backward pass finds the longest match at each position."""

    def __init__(self, token_symbols: Mapping[int, tuple[int, ...]]):
        self._reach = max(map(len, token_symbols.values()))
        token_ids = {symbols: token for token, symbols in token_symbols.items()}
        suffixes = sorted(
            {
                symbols[start:]
                for symbols in token_ids
                for start in range(len(symbols) + 1)
            },
            key=len,
        )
        states = {suffix: state for state, suffix in enumerate(suffixes)}
        failure_links, longest_matches = [0], [_NO_TOKEN]
        for suffix in suffixes[1:]:
            prefix = suffix[:-1]
            while prefix not in states:
                prefix = prefix[:-1]
            failure_links.append(states[prefix])
            longest_matches.append(
                token_ids.get(suffix, longest_matches[states[prefix]])
            )
        # Entry i is the incoming edge of state i. The root has no incoming edge.
        self._edges = pd.Index(
            [
                -1,
                *(
                    states[suffix[1:]] * _NUM_SYMBOLS + suffix[0]
                    for suffix in suffixes[1:]
                ),
            ]
        )
        self._fallback = np.array(failure_links)
        self._longest = np.array(longest_matches, np.int32)

    def longest_tokens(
        self, symbols: np.ndarray, is_piece_end: np.ndarray
    ) -> np.ndarray:
        """Return the longest token starting at each position that does not cross a piece boundary.

        The text is split into lanes that are processed in lockstep. Each lane starts one maximum token length
        early, so its state is independent of the starting point by the time it reaches its own range.
        """
        matches = np.empty(len(symbols), np.int32)
        states = np.zeros(-(-len(symbols) // _LANE_LENGTH), np.int64)
        for step in reversed(range(min(_LANE_LENGTH + self._reach, len(symbols)))):
            positions = slice(step, None, _LANE_LENGTH)
            lane_states = states[: len(symbols[positions])]
            lane_states[is_piece_end[positions]] = 0
            lane_states[:] = self._transitions[
                lane_states * _NUM_SYMBOLS + symbols[positions]
            ]
            matches[positions] = self._longest.take(lane_states)
        return matches

    @cached_property
    def _transitions(self) -> _LookupCache:
        return _LookupCache(self._follow)

    def _follow(self, edges: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, symbol) pair, following failure links where there is no edge."""
        targets = self._edges.get_indexer(edges)
        if len(unmatched := np.flatnonzero(targets < 0)):
            states, symbols = np.divmod(edges[unmatched], _NUM_SYMBOLS)
            targets[unmatched] = self._follow(
                self._fallback[states] * _NUM_SYMBOLS + symbols
            )
        return targets


class BacktrackingEncoder:
    """A BPE encoder built from a symbol-to-token mapping and ``(left, right, merged)`` merges in rank order."""

    def __init__(
        self,
        alphabet: Mapping[int, int],
        merges: Sequence[tuple[int, int, int]],
        vocabulary_size: int,
    ):
        self._marks_word_ends = max(alphabet) >= WORD_END
        self._size = vocabulary_size
        self._never = len(merges) + 1
        self._ranks = [-1] * vocabulary_size
        self._parts: dict[int, tuple[int, int]] = {}
        self._merge_ranks: dict[int, int] = {}
        token_symbols = {token: (symbol,) for symbol, token in alphabet.items()}
        for rank, (left, right, merged) in enumerate(merges):
            # A merge whose parts can never be adjacent is never applied, so exclude its token from matching.
            if (
                left in token_symbols
                and right in token_symbols
                and self.are_compatible(left, right)
            ):
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
                self._ranks[merged], self._parts[merged] = rank, (left, right)
                self._merge_ranks[left * vocabulary_size + right] = rank
        self._automaton = TokenAutomaton(token_symbols)
        self.lengths = np.array(
            [len(token_symbols.get(token, ())) for token in range(vocabulary_size)]
        )
        self.next_shorter = np.array(_longest_prefixes(token_symbols, vocabulary_size))

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece as a list of token ids."""
        offsets, data = get_binary_buffers(pieces)
        is_piece_end = np.zeros(len(data), bool)
        is_piece_end[offsets[offsets > 0] - 1] = True
        symbols = data + is_piece_end * np.int16(WORD_END * self._marks_word_ends)
        search = _BacktrackingSearch(
            self, self._automaton.longest_tokens(symbols, is_piece_end), is_piece_end
        )
        tokens = search.run(offsets[:-1][np.diff(offsets) > 0].astype(np.int64))
        return to_list_array(
            lengths_to_offsets(tokens != _NO_TOKEN)[offsets],
            tokens[tokens != _NO_TOKEN],
        )

    @cached_property
    def compatibility(self) -> _LookupCache:
        """Cached lookup of whether two tokens can be adjacent, keyed by ``pair(left, right)``."""
        return _LookupCache(
            lambda pairs: [
                self.are_compatible(*divmod(pair, self._size))
                for pair in pairs.tolist()
            ]
        )

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * self._size + right

    def are_compatible(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing merges in reverse rank order."""
        ranks, rank_limit = self._ranks, self._never
        while (
            self._merge_ranks.get(left * self._size + right, self._never) >= rank_limit
        ):
            if ranks[left] > ranks[right]:
                rank_limit = ranks[left]
                left = self._parts[left][1]
            elif ranks[right] >= 0:
                # Equal-rank merges apply left to right, so a merge across the boundary wins a tie with this one.
                rank_limit = ranks[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False


class _BacktrackingSearch:
    """A backtracking search over a batch of pieces, tracking a position and a candidate token for each.

    A valid candidate advances the position; otherwise the next shorter token is tried. If none remains, the position
    is marked as a dead end and the search backtracks one token. Steps are vectorized until only a few pieces remain.
    """

    def __init__(
        self,
        encoder: BacktrackingEncoder,
        longest_matches: np.ndarray,
        is_piece_end: np.ndarray,
    ):
        self._encoder = encoder
        self._longest = longest_matches
        self._ends_piece = is_piece_end
        self._starting, self._ending = np.full(
            (2, len(longest_matches)), _NO_TOKEN, np.int32
        )
        self._dead_ends = np.zeros(len(longest_matches) + 1, bool)

    def run(self, positions: np.ndarray) -> np.ndarray:
        """Encode the pieces that start at ``positions`` and return the token starting at each byte position."""
        tokens = self._longest[positions]
        while len(positions) >= _MIN_VECTORIZED_PIECES:
            positions, tokens = self._step(positions, tokens)
        for position, token in zip(positions.tolist(), tokens.tolist()):
            self._finish(position, token)
        return self._starting

    def _step(
        self, positions: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        encoder = self._encoder
        prev_tokens = self._ending.take(positions)
        ends = positions + encoder.lengths.take(tokens)
        next_tokens = encoder.next_shorter.take(tokens)
        is_valid = ~self._dead_ends.take(ends)
        to_check = np.flatnonzero(is_valid & (prev_tokens != _NO_TOKEN))
        is_valid[to_check] = encoder.compatibility[
            encoder.pair(prev_tokens.take(to_check), tokens.take(to_check))
        ]
        self._starting[positions] = np.where(is_valid, tokens, _NO_TOKEN)

        is_done = is_valid & self._ends_piece.take(ends - 1)
        advance = np.flatnonzero(is_valid & ~is_done)
        backtrack = np.flatnonzero(~is_valid & (next_tokens == _NO_TOKEN))
        next_positions = ends.take(advance)
        self._ending[next_positions], self._dead_ends[positions[backtrack]] = (
            tokens.take(advance),
            True,
        )
        positions[advance], next_tokens[advance] = next_positions, self._longest.take(
            next_positions
        )
        positions[backtrack], next_tokens[backtrack] = (
            positions[backtrack] - encoder.lengths[prev_tokens[backtrack]],
            prev_tokens[backtrack],
        )
        return positions[~is_done], next_tokens[~is_done]

    def _finish(self, position: int, token: int) -> None:
        encoder = self._encoder
        while True:
            prev_token = self._ending.item(position)
            end = position + encoder.lengths.item(token)
            if not self._dead_ends[end] and (
                prev_token == _NO_TOKEN or encoder.are_compatible(prev_token, token)
            ):
                self._starting[position] = token
                if self._ends_piece[end - 1]:
                    return
                self._ending[end], position, token = token, end, self._longest.item(end)
            elif (token := encoder.next_shorter.item(token)) == _NO_TOKEN:
                self._starting[position], self._dead_ends[position] = _NO_TOKEN, True
                position = position - encoder.lengths.item(prev_token)
                token = prev_token


def _longest_prefixes(
    token_symbols: Mapping[int, tuple[int, ...]], vocabulary_size: int
) -> list[int]:
    """For each token, return the longest token that is a proper prefix of it."""
    token_ids = {symbols: token for token, symbols in token_symbols.items()} | {
        (): _NO_TOKEN
    }
    prefixes = [_NO_TOKEN] * vocabulary_size
    for token, symbols in token_symbols.items():
        prefix = symbols[:-1]
        while prefix not in token_ids:
            prefix = prefix[:-1]
        prefixes[token] = token_ids[prefix]
    return prefixes
