"""Subword segmentation lattices and the forward-backward algorithm over them."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from riskframe.llm.ragged import Ragged, run_bounds, stable_argsort

_LATTICE_BYTES = 1 << 18


class PieceTrie:
    """A trie that finds all occurrences of vocabulary pieces, vectorised over every position in a buffer."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.size = len(pieces)
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)},
            key=lambda p: (len(p), p),
        )
        node_ids = {prefix: index for index, prefix in enumerate(prefixes)}
        self._piece = np.full(len(prefixes), -1, np.int32)
        self._piece[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))
        # Set one bit per (node, byte) edge. Nodes are in breadth-first order, so the n-th set bit leads to node n.
        edges = np.array(
            [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]],
            np.uint64,
        )
        self._has_child = np.zeros(4 * len(prefixes), np.uint64)
        np.bitwise_or.at(self._has_child, edges >> 6, 1 << (edges & 63))
        self._children_up_to = np.cumsum(
            np.bitwise_count(self._has_child), dtype=np.int64
        )

    def matches(self, words: Ragged) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each piece length with the start offsets and piece ids of its matches within words."""
        starts = np.arange(len(words.values))
        ends = np.repeat(words.bounds[1:], words.lengths)
        nodes, length = np.zeros(len(starts), np.int64), 0
        while len(starts):
            byte = words.values[starts + length]
            bitmap_index = 4 * nodes + (byte >> 6)
            shifted_bits = self._has_child[bitmap_index] >> (byte & 63)
            matched = np.flatnonzero((shifted_bits & 1) == 1)
            nodes = (
                self._children_up_to[bitmap_index[matched]]
                - np.bitwise_count(shifted_bits[matched])
                + 1
            )
            starts, length = starts[matched], length + 1
            pieces = self._piece[nodes]
            yield length, starts[pieces >= 0], pieces[pieces >= 0]
            in_bounds = starts + length < ends[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]


class Lattice:
    """A segmentation graph for a batch of words, with a state at each byte boundary and an arc per matching piece.

    Arcs are processed in steps. All arcs in a step have the same length and the same offset within their words,
    so they update different states and depend only on earlier steps.
    """

    def __init__(self, trie: PieceTrie, words: Ragged) -> None:
        lengths, starts, pieces = zip(*trie.matches(words), strict=True)
        lengths = np.repeat(lengths, [len(offsets) for offsets in starts])
        starts = np.concatenate(starts)
        step_keys = words.places()[starts] * (lengths.max() + 1) + lengths
        order = stable_argsort(step_keys)
        self._steps = run_bounds(step_keys[order])
        self.pieces = np.concatenate(pieces)[order]
        self.words = words.owners()[starts[order]]
        self._sources = starts[order] + self.words
        self._targets = self._sources + lengths[order]
        self._first = words.bounds[:-1] + np.arange(words.rows)
        self._last = words.bounds[1:] + np.arange(words.rows)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute each word's log-likelihood under each model, summing over segmentations with the forward algorithm.

        ``log_probs`` has one row per piece and one column per model.
        """
        return self._forward(log_probs)[self._last]

    def arc_posteriors(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each arc is part of its word's segmentation under a single model."""
        forward = self._forward(log_probs)
        backward = self._sweep(
            log_probs, self._last, self._targets, self._sources, self._steps[::-1]
        )
        log_joint = (
            forward[self._sources] + log_probs[self.pieces] + backward[self._targets]
        )
        return np.exp(log_joint - forward[self._last][self.words])

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        return self._sweep(
            log_probs, self._first, self._sources, self._targets, self._steps
        )

    def _sweep(
        self,
        log_probs: np.ndarray,
        start_states: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: np.ndarray,
    ) -> np.ndarray:
        state_scores = np.full((self._last[-1] + 1, *log_probs.shape[1:]), -np.inf)
        state_scores[start_states] = 0
        for bounds in pairwise(steps):
            arcs = slice(*sorted(bounds))
            incoming_scores = state_scores.take(sources[arcs], axis=0) + log_probs.take(
                self.pieces[arcs], axis=0
            )
            state_scores[targets[arcs]] = np.logaddexp(
                state_scores.take(targets[arcs], axis=0), incoming_scores
            )
        return state_scores


def build_lattices(trie: PieceTrie, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
    """Yield ``(slice, lattice)`` for consecutive chunks of non-empty words, each small enough to fit in the CPU cache."""
    chunk_ids = Ragged.from_binary(words).bounds[:-1] // _LATTICE_BYTES
    for start, end in pairwise(run_bounds(chunk_ids)):
        yield slice(start, end), Lattice(trie, Ragged.from_binary(words[start:end]))
