"""Vectorised byte-pair encoding using speculative matching and verification.

Greedy longest match proposes each word's tokens. They equal the BPE result if and only if every
adjacent pair is compatible, meaning that encoding the pair's characters reproduces the pair
(Berglund and van der Merwe, 2023). Only words with an incompatible pair fall back to exact merging.

Words are stored as two parallel flat arrays: token ids and the word index of each token.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from functools import cached_property

import numpy as np
import pandas as pd

from tallyhouse.llm.batches import lengths_to_offsets

Words = tuple[np.ndarray, np.ndarray]

# The vectorised loops run once per token of the longest word. Words with more characters than this
# are processed individually to limit the number of iterations.
LONG_WORD = 200


class MergeTable:
    """BPE merge rules, given as (left, right, merged) rows of token ids in rank order."""

    def __init__(self, merges: np.ndarray, n_tokens: int):
        left, right, self._merged = merges.reshape(-1, 3).T
        self._n_tokens = n_tokens
        self._no_merge = len(merges)
        self._pairs = pd.Index(left * n_tokens + right)
        # Per token: the rank of the merge that creates it (-1 for a character) and its two inputs.
        self._birth, self._left, self._right = np.full((3, n_tokens), -1)
        ranks = np.arange(len(merges))
        self._birth[self._merged] = ranks
        self._left[self._merged], self._right[self._merged] = left, right
        is_forward_ref = np.maximum(self._birth[left], self._birth[right]) >= ranks
        if is_forward_ref.any() or (self._birth[self._merged] != ranks).any():
            raise ValueError(
                "Each token must be made by one merge, before any merge uses it"
            )
        self._build_trie(merges)

    def encode(self, char_ids: np.ndarray, word_idx: np.ndarray) -> Words:
        """Encode words, given as character ids, into BPE tokens."""
        tokens, token_word_idx = self.longest_matches(char_ids, word_idx)
        pair_idx = np.flatnonzero(token_word_idx[:-1] == token_word_idx[1:])
        failed = token_word_idx[
            pair_idx[~self.compatible(tokens[pair_idx], tokens[pair_idx + 1])]
        ]
        is_valid = ~np.isin(token_word_idx, failed)
        needs_merge = np.isin(word_idx, failed)
        merged = self.merge(char_ids[needs_merge], word_idx[needs_merge])
        return _concat_in_word_order(
            [(tokens[is_valid], token_word_idx[is_valid]), merged]
        )

    def longest_matches(self, char_ids: np.ndarray, word_idx: np.ndarray) -> Words:
        """Tokenise by greedy longest-prefix match, vectorised across words."""
        pos, ends = _word_boundaries(word_idx)
        is_long = ends - pos > LONG_WORD
        matches = [(char_ids[:0], word_idx[:0])]
        for start, end in zip(pos[is_long], ends[is_long]):
            tokens = self._match_long_word(char_ids[start:end])
            matches.append((tokens, word_idx[start].repeat(len(tokens))))
        pos, ends = pos[~is_long], ends[~is_long]
        while len(pos):
            tokens, next_pos = self._longest_from(char_ids, pos, ends)
            matches.append((tokens, word_idx[pos]))
            pos = next_pos[next_pos < ends]
            ends = ends[next_pos < ends]
        return _concat_in_word_order(matches)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether encoding each token pair's characters reproduces that pair.

        Merges at the pair's boundary are undone in reverse rank order. A pair is incompatible if,
        at any step, a merge across the boundary would have preceded the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        rank_limit = np.full(len(left), self._no_merge)
        while len(pending):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_compatible[pending[crosses_boundary]] = False
            left_rank = self._birth[left]
            right_rank = self._birth[right]
            # Merges of equal rank are applied left to right.
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
            active = ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            pending = pending[active]
            left = left[active]
            right = right[active]
            rank_limit = rank_limit[active]
        return is_compatible

    def merge(self, char_ids: np.ndarray, word_idx: np.ndarray) -> Words:
        """Run exact BPE. Each iteration applies every word's lowest-rank merge at all positions."""
        starts, ends = _word_boundaries(word_idx)
        is_long = ends - starts > LONG_WORD
        finished = [(char_ids[:0], word_idx[:0])]
        for start, end in zip(starts[is_long], ends[is_long]):
            tokens = self._merge_long_word(char_ids[start:end])
            finished.append((tokens, word_idx[start].repeat(len(tokens))))
        is_short = ~is_long.repeat(ends - starts)
        tokens = char_ids[is_short]
        word_idx = word_idx[is_short]
        ranks = np.empty(len(tokens), int)
        stale = np.arange(len(tokens))
        while len(tokens):
            is_last = np.append(word_idx[:-1] != word_idx[1:], True)
            ranks[stale] = self._ranks(
                tokens[stale], tokens.take(stale + 1, mode="clip")
            )
            ranks[is_last] = self._no_merge
            lengths = np.diff(np.flatnonzero(is_last), prepend=-1)
            min_rank = np.minimum.reduceat(
                ranks, lengths_to_offsets(lengths)[:-1]
            ).repeat(lengths)
            active = min_rank < self._no_merge
            finished.append((tokens[~active], word_idx[~active]))

            pos = np.flatnonzero((ranks == min_rank) & active)
            # Pairs overlap in a run of identical tokens, so merge only every other pair.
            run_start = np.maximum.accumulate(
                np.where(np.diff(pos, prepend=-2) > 1, pos, 0)
            )
            pos = pos[(pos - run_start) % 2 == 0]
            tokens[pos], active[pos + 1] = self._merged[ranks[pos]], False
            ranks[pos] = ranks[pos - 1] = -1
            tokens = tokens[active]
            word_idx = word_idx[active]
            ranks = ranks[active]
            stale = np.flatnonzero(ranks < 0)
        return _concat_in_word_order(finished)

    def _longest_from(
        self, char_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Words:
        """Return the longest token at each start, bounded by its end, and the next position."""
        tokens, next_pos = char_ids[starts], starts + 1
        active = np.arange(len(starts))
        node = tokens.copy()
        cursor = starts + 1
        while len(active):
            char_id = char_ids.take(cursor, mode="clip")
            edge = self._edges.get_indexer(node * self._n_tokens + char_id)
            can_extend = (edge >= 0) & (cursor < ends[active])
            active = active[can_extend]
            edge = edge[can_extend]
            cursor = cursor[can_extend] + 1
            node = self._n_tokens + edge
            token = self._token_at[edge]
            is_token = token >= 0
            tokens[active[is_token]], next_pos[active[is_token]] = (
                token[is_token],
                cursor[is_token],
            )
        return tokens, next_pos

    def _match_long_word(self, char_ids: np.ndarray) -> np.ndarray:
        """Find the longest match at every position, then chain the matches from position 0."""
        end = len(char_ids)
        tokens, match_ends = self._longest_from(
            char_ids, np.arange(end), np.full(end, end)
        )
        next_pos, starts = match_ends.tolist(), [0]
        while next_pos[starts[-1]] < end:
            starts.append(next_pos[starts[-1]])
        return tokens[starts]

    def _merge_long_word(self, char_ids: np.ndarray) -> np.ndarray:
        """Run exact BPE on a single word using a linked list and a heap of merge ranks.

        A merge only enables later merges, so each rank is processed once. The value -1 marks both
        removed tokens and the sentinel that terminates the list at either end.
        """
        tokens = [*char_ids.tolist(), -1]
        prev_pos = list(range(-1, len(char_ids)))
        next_pos = list(range(1, len(char_ids) + 2))
        positions_by_rank: dict[int, list[int]] = defaultdict(list)
        for pos, rank in enumerate(self._ranks(char_ids[:-1], char_ids[1:]).tolist()):
            positions_by_rank[rank].append(pos)
        rank_heap = sorted(positions_by_rank)
        pair_ranks = self._rank_of_pair
        while rank_heap and (rank := heapq.heappop(rank_heap)) < self._no_merge:
            merged = int(self._merged[rank])
            left = int(self._left[merged])
            right = int(self._right[merged])
            for pos in sorted(positions_by_rank.pop(rank)):
                if tokens[pos] != left or tokens[right_pos := next_pos[pos]] != right:
                    continue
                tokens[pos], tokens[right_pos], next_pos[pos] = (
                    merged,
                    -1,
                    next_pos[right_pos],
                )
                prev_pos[next_pos[pos]] = pos
                for first, second in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                    if (
                        new_rank := pair_ranks.get((tokens[first], tokens[second]))
                    ) is not None:
                        if new_rank not in positions_by_rank:
                            heapq.heappush(rank_heap, new_rank)
                        positions_by_rank[new_rank].append(first)
        return np.array([token for token in tokens if token >= 0])

    @cached_property
    def _rank_of_pair(self) -> dict[tuple[int, int], int]:
        return {
            divmod(pair, self._n_tokens): rank for rank, pair in enumerate(self._pairs)
        }

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._n_tokens + right)
        return np.where(ranks < 0, self._no_merge, ranks)

    def _build_trie(self, merges: np.ndarray) -> None:
        """Build a trie of the tokens that BPE reproduces from their own characters.

        Other tokens can never appear in valid output. A character's node id is its token id, and
        an edge's target node id is the edge index plus the vocabulary size.
        """
        token_chars: dict[int, tuple[int, ...]] = {}
        for left, right, token in merges.tolist():
            token_chars[token] = token_chars.get(left, (left,)) + token_chars.get(
                right, (right,)
            )
        char_ids = np.array(
            [char_id for word in token_chars.values() for char_id in word], int
        )
        word_idx = np.arange(len(token_chars)).repeat(
            [len(word) for word in token_chars.values()]
        )
        reachable = self._merged[np.bincount(self.merge(char_ids, word_idx)[1]) == 1]

        edges: dict[int, int] = {}
        terminal_edges = []
        for token in reachable.tolist():
            node, *rest = token_chars[token]
            for char_id in rest:
                node = self._n_tokens + edges.setdefault(
                    node * self._n_tokens + char_id, len(edges)
                )
            terminal_edges.append(node - self._n_tokens)
        self._edges = pd.Index(list(edges), dtype=int)
        self._token_at = np.full(len(edges), -1)
        self._token_at[terminal_edges] = reachable


def _word_boundaries(word_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offset of each word."""
    boundaries = np.flatnonzero(np.diff(word_idx, prepend=-1, append=-1))
    return boundaries[:-1], boundaries[1:]


def _concat_in_word_order(parts: list[Words]) -> Words:
    tokens, word_idx = map(np.concatenate, zip(*parts))
    order = np.argsort(word_idx, kind="stable")
    return tokens[order], word_idx[order]
