"""Vectorised byte-pair encoding (BPE) that replays the vocabulary's merges in rank order.

The tokens of all words are stored in one doubly linked list. An inverted index maps each merge to the
positions of its token pair. Each merge is applied at all of its positions at once, and only the pairs that
the new tokens form with their neighbours are added to the index. Entries invalidated by an earlier merge
are skipped when they are popped (lazy deletion).
"""

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from riskframe.llm.ragged import Ragged, run_bounds, stable_argsort

_NONE = -1


class Merges:
    """Merge rules derived from a vocabulary. Two tokens that concatenate to a third merge at that token's rank."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self.size = len(tokens)
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        rules = [
            (ranks[token[:split]], ranks[token[split:]], ranks[token])
            for token in tokens
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(rules, np.int32).reshape(-1, 3).T
        self._pairs = pd.Index(self._key(left, right))
        self._merged = np.append(merged, np.int32(_NONE))

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of the token that each pair merges into, or -1 if the pair has no merge rule."""
        return self._merged[self._pairs.get_indexer(self._key(left, right))]

    def _key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self.size + 1) + right


def replay(merges: Merges, words: Ragged) -> Ragged:
    """Encode each word's bytes as token ids. Within a word the lowest rank merges first, and ties go left to right."""
    return _MergeReplay(merges, words).run()


class _MergeReplay:
    def __init__(self, merges: Merges, words: Ragged) -> None:
        # End each word with a sentinel that never merges. The last sentinel also precedes the first word, at index -1.
        separated = words.lookup(merges.of_byte).append_to_each(merges.size)
        self._merges = merges
        self._tokens = separated.values
        self._word_starts = separated.bounds
        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._pending = np.full(len(positions), _NONE, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []
        self._post(positions[:-1], merges.rank_of(self._tokens[:-1], self._tokens[1:]))

    def run(self) -> Ragged:
        while self._ranks:
            rank = heapq.heappop(self._ranks)
            positions = np.concatenate(self._index.pop(rank))
            positions = positions[self._pending[positions] == rank]
            if len(positions):
                self._merge(rank, self._ready(rank, np.sort(positions)))
        remaining = np.flatnonzero(self._tokens != self._merges.size)
        return Ragged(
            self._tokens[remaining], np.searchsorted(remaining, self._word_starts)
        )

    def _ready(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Return the positions that can merge in one batch with the same result as merging left to right."""
        # In a run of overlapping pairs, such as "aaaa", only every other pair merges.
        indices = np.arange(len(positions))
        overlaps = np.append(False, self._after[positions[:-1]] == positions[1:])
        candidates = positions[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]
        word_idx = np.searchsorted(self._word_starts, candidates, "right")
        is_first_in_word = np.append(True, word_idx[1:] != word_idx[:-1])
        if is_first_in_word.all() or not self._may_open_lower_rank(rank, candidates):
            return candidates
        deferred = np.setdiff1d(
            positions, candidates[is_first_in_word], assume_unique=True
        )
        self._post(deferred, self._pending[deferred])
        return candidates[is_first_in_word]

    def _may_open_lower_rank(self, rank: int, positions: np.ndarray) -> bool:
        """Return whether merging at these positions could create a pair with a lower rank.

        That pair would have to merge before the word's next pair of this rank. Trained vocabularies have no such pairs.
        """
        merged = np.full(len(positions), rank)
        left = np.concatenate([self._tokens[self._before[positions]], merged, [rank]])
        right = np.concatenate(
            [merged, self._tokens[self._after[self._after[positions]]], [rank]]
        )
        new_ranks = self._merges.rank_of(left, right)
        return bool(((new_ranks != _NONE) & (new_ranks < rank)).any())

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        removed = self._after[positions]
        following = self._after[removed]
        self._tokens[positions], self._tokens[removed], self._pending[removed] = (
            rank,
            self._merges.size,
            _NONE,
        )
        self._after[positions], self._before[following] = following, positions
        preceding = self._before[positions]
        left_unmerged = np.append(True, preceding[1:] != positions[:-1])
        left = np.append(preceding[left_unmerged], positions)
        right = np.append(positions[left_unmerged], following)
        self._post(left, self._merges.rank_of(self._tokens[left], self._tokens[right]))

    def _post(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Record the pending merge at each position and add it to the inverted index."""
        self._pending[positions] = ranks
        order = stable_argsort(ranks + 1)
        positions, ranks = positions[order], ranks[order]
        bounds = run_bounds(ranks)
        for rank, (start, end) in zip(
            ranks[bounds[:-1]].tolist(), pairwise(bounds.tolist()), strict=True
        ):
            if rank in self._index:
                self._index[rank].append(positions[start:end])
            elif rank != _NONE:
                self._index[rank] = [positions[start:end]]
                heapq.heappush(self._ranks, rank)
