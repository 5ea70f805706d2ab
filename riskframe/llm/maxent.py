"""A maximum-entropy language model with feature hashing and a hierarchical (class-factored) softmax.

Words are the leaves of a class tree, and a word's probability is the product of one small softmax per class
on its path (Goodman, "Classes for Fast Maximum Entropy Training", 2001). The logits of each softmax are the
unigram log priors of its branches plus one weight row per context feature. The row is selected by hashing
the feature with the class, so the model size is independent of the corpus (Mikolov et al., 2011). With zero
weights it reduces to the unigram model.

Every word has its own leaf, regardless of vocabulary size. Words of equal mass are grouped into complete
subtrees (bundles) whose classes and priors are computed from the word ids, so only the tree above the
bundles is stored.
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from riskframe.llm.ragged import Ragged, lengths_to_bounds

# Sixteen 32-bit weights fill one cache line.
BRANCHES = 16
_BRANCH_BITS = BRANCHES.bit_length() - 1
# Context lags per feature: a bigram, a trigram, and skip-grams that skip one and two words.
FEATURES = ((1,), (1, 2), (2,), (3,))

# A row's step size is 1 / precision, and its precision grows with every example that uses it.
PRIOR_PRECISION = 12.0
_PRECISION_PER_EXAMPLE = 0.25
_BATCH_TOKENS = 16_384
# 2**64 divided by the golden ratio, the standard constant for multiplicative (Fibonacci) hashing.
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordBundles(NamedTuple):
    """Groups of equal-mass words that form complete subtrees.

    Bundle ``i`` contains ``BRANCHES ** depths[i]`` words starting at id ``bounds[i]``, each with mass ``masses[i]``.
    """

    bounds: np.ndarray
    depths: np.ndarray
    masses: np.ndarray
    n_single: int
    """Number of leading single-word bundles, whose bundle index equals the word id."""

    @classmethod
    def of(cls, masses: np.ndarray, run_lengths: np.ndarray) -> Self:
        """Split each run of equal-mass words into bundles according to the base-``BRANCHES`` digits of its length."""
        exponents = np.arange(int(run_lengths.max()).bit_length() // _BRANCH_BITS + 1)
        digits = (run_lengths[:, None] >> _BRANCH_BITS * exponents) % BRANCHES
        depths = np.repeat(np.tile(exponents, len(run_lengths)), digits.ravel())
        n_single = int(np.flatnonzero(depths).min(initial=len(depths)))
        return cls(
            lengths_to_bounds(BRANCHES**depths),
            depths,
            np.repeat(masses, digits.sum(axis=1)),
            n_single,
        )

    @property
    def n_words(self) -> int:
        return int(self.bounds[-1])

    def holding(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the index of the bundle that contains each word."""
        bundle_ids = word_ids.astype(np.int64)
        needs_lookup = np.flatnonzero(word_ids >= self.n_single)
        bundle_ids[needs_lookup] = (
            np.searchsorted(self.bounds, bundle_ids[needs_lookup], side="right") - 1
        )
        return bundle_ids


class ClassTree(NamedTuple):
    """A Huffman tree that gives frequent words short paths. Nodes are numbered with bundles first, then classes."""

    parent: np.ndarray
    branch: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def of(cls, masses: np.ndarray) -> Self:
        n_classes = max(1, -(-(len(masses) - 1) // (BRANCHES - 1)))
        parent = np.full(len(masses) + n_classes, -1)
        branch = np.zeros(len(masses) + n_classes, np.int64)
        log_priors = np.full((n_classes, BRANCHES), -np.inf, np.float32)
        heap = sorted(zip(masses.tolist(), range(len(masses)), strict=True))
        for class_id in range(n_classes):
            n_children = len(heap) - (n_classes - 1 - class_id) * (BRANCHES - 1)
            weights, children = map(
                np.array,
                zip(*(heapq.heappop(heap) for _ in range(n_children)), strict=True),
            )
            parent[children], branch[children] = class_id, np.arange(n_children)
            log_priors[class_id, :n_children] = np.log(weights / weights.sum())
            heapq.heappush(heap, (weights.sum(), len(masses) + class_id))
        return cls(parent, branch, log_priors)

    @property
    def n_bundles(self) -> int:
        return len(self.parent) - len(self.log_shares)


class _SoftmaxStep(NamedTuple):
    """One hierarchical softmax step: token indices, weight rows used, output probabilities and target branches."""

    tokens: np.ndarray
    rows: np.ndarray
    probabilities: np.ndarray
    taken: np.ndarray


class MaxEnt(NamedTuple):
    bundles: WordBundles
    tree: ClassTree
    weights: np.ndarray
    precision: np.ndarray

    @classmethod
    def untrained(
        cls, masses: np.ndarray, hash_bits: int, run_lengths: np.ndarray | None = None
    ) -> Self:
        """Create a zero-weight (unigram) model from word masses, with ``2 ** hash_bits`` rows per feature type.

        ``run_lengths`` gives the number of consecutive words that share each mass, one by default.
        """
        bundles = WordBundles.of(
            masses,
            np.ones(len(masses), np.int64) if run_lengths is None else run_lengths,
        )
        tree = ClassTree.of(bundles.masses * np.diff(bundles.bounds))
        n_rows = len(FEATURES) << hash_bits
        return cls(
            bundles,
            tree,
            np.zeros((n_rows, BRANCHES), np.float32),
            np.full(n_rows, PRIOR_PRECISION),
        )

    def copy(self) -> "MaxEnt":
        """Return a copy with each weight row aligned to a cache line."""
        buffer = np.empty(self.weights.size + BRANCHES, np.float32)
        start = -buffer.ctypes.data % self.weights[0].nbytes // buffer.itemsize
        weights = buffer[start : start + self.weights.size].reshape(self.weights.shape)
        weights[:] = self.weights
        # An unpickled array has its own dtype instance. A plain copy would preserve it and make np.add.at
        # fall back to its buffered loop, which is over ten times slower.
        return MaxEnt(
            self.bundles, self.tree, weights, self.precision.astype(np.float64)
        )

    def log_probabilities(self, sequences: Ragged) -> np.ndarray:
        """Return the natural log probability of each token given the preceding tokens in its sequence."""
        history = self._history(sequences)
        log_probs = np.zeros(len(sequences.values))
        for start in range(0, len(log_probs), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            for step in self._choices(history[batch]):
                log_probs[batch][step.tokens] += np.log(
                    step.probabilities.take(step.taken)
                )
        return log_probs

    def learn(self, sequences: Ragged) -> None:
        """Run one epoch of mini-batch gradient ascent in place. Mini-batches are strided across all sequences."""
        history = self._history(sequences)
        n_batches = -(-len(sequences.values) // _BATCH_TOKENS)
        # Viewing the weights as complex numbers updates two per index, which halves the cost of the scatter-add.
        weight_pairs = self.weights.view(np.complex64).ravel()
        n_pairs = BRANCHES // 2
        columns = np.tile(np.arange(n_pairs), _BATCH_TOKENS)
        for batch_idx in range(n_batches):
            for step in self._choices(history[batch_idx::n_batches]):
                gradient = step.probabilities.ravel()
                gradient[step.taken] -= 1
                for rows in step.rows:
                    np.add.at(self.precision, rows, _PRECISION_PER_EXAMPLE)
                    update = np.repeat(
                        -1 / self.precision.take(rows).astype(np.float32), BRANCHES
                    )
                    update *= gradient
                    flat_idx = np.repeat(n_pairs * rows, n_pairs)
                    flat_idx += columns[: len(flat_idx)]
                    np.add.at(weight_pairs, flat_idx, update.view(np.complex64))

    def _history(self, sequences: Ragged) -> np.ndarray:
        """Build a matrix whose column n holds the word id n positions before each token.

        Positions before the start of a sequence are padded with a dedicated beginning-of-sequence id.
        """
        id_type = np.min_scalar_type(self.bundles.n_words)
        history = np.empty(
            (len(sequences.values), max(map(max, FEATURES)) + 1), id_type
        )
        history[:, 0] = word_ids = sequences.values.astype(id_type)
        for lag in range(1, history.shape[1]):
            word_ids = np.roll(word_ids, 1)
            word_ids[sequences.bounds[:-1][sequences.lengths > 0]] = (
                self.bundles.n_words
            )
            history[:, lag] = word_ids
        return history

    def _choices(self, history: np.ndarray) -> Iterator[_SoftmaxStep]:
        """Yield the softmax at each step of the tokens' paths through the class tree."""
        history = history.T.copy()
        features = np.zeros((len(FEATURES), history.shape[1]), np.uint64)
        for feature, lags in zip(features, FEATURES, strict=True):
            for lag in lags:
                feature[:] = (
                    feature + history[lag].astype(np.uint64) + 1
                ) * _GOLDEN_RATIO_MULTIPLIER
                feature ^= feature >> 29
        rows_per_feature = len(self.weights) // len(FEATURES)
        row_offsets = rows_per_feature * np.arange(len(FEATURES))[:, None]
        shift = 65 - rows_per_feature.bit_length()

        for token_idx, classes, branches, scores in self._climb(history[0]):
            hashes = features.take(token_idx, axis=1)
            hashes += classes.view(np.uint64)
            hashes *= _GOLDEN_RATIO_MULTIPLIER
            hashes >>= shift
            rows = hashes.view(np.int64) + row_offsets
            for row in rows:
                scores += self.weights.take(row, axis=0)
            np.exp(scores, out=scores)
            scores *= np.repeat(1 / np.einsum("ij->i", scores), BRANCHES).reshape(
                scores.shape
            )
            yield _SoftmaxStep(
                token_idx, rows, scores, BRANCHES * np.arange(len(token_idx)) + branches
            )

    def _climb(self, word_ids: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Traverse from leaves to root, yielding each step's active token indices, classes, branches and log priors."""
        nodes = self.bundles.holding(word_ids)
        n_stored = len(self.tree.log_shares)
        depths = self.bundles.depths.take(nodes)
        for level in range(depths.max(initial=0)):
            token_idx = np.flatnonzero(depths > level)
            starts = self.bundles.bounds.take(nodes[token_idx])
            parents, branches = np.divmod(
                (word_ids[token_idx].astype(np.int64) - starts) >> _BRANCH_BITS * level,
                BRANCHES,
            )
            # Each level within the bundles has its own range of class ids, following those of the stored classes.
            classes = n_stored + level * self.bundles.n_words + starts + parents
            yield token_idx, classes, branches, np.zeros(
                (len(token_idx), BRANCHES), np.float32
            )

        token_idx = np.arange(len(word_ids))
        while len(token_idx):
            classes = self.tree.parent.take(nodes)
            yield token_idx, classes, self.tree.branch.take(
                nodes
            ), self.tree.log_shares.take(classes, axis=0)
            non_root = np.flatnonzero(classes < n_stored - 1)
            token_idx = token_idx[non_root]
            nodes = classes[non_root] + self.tree.n_bundles
