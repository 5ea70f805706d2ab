"""Count the pages containing each token run (n-gram), across page groups processed by separate tasks.

Most runs occur in only one group, and their hashes would be larger than the text, so groups are compared in two rounds:

1. Each group sends its signatures (``marks``). A run's signature is a short hash of its minimizer (Roberts et al.,
   2004), which adjacent runs often share. Equal runs have equal signatures, so a run can be pruned if its
   signature appears in no other group.
2. Each group sends the 64-bit hashes and counts of the remaining runs. Signature collisions only increase the payload.

In both rounds a group sends one packet per bucket, and responses refer to entries by index instead of repeating hashes.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from riskframe.llm.ragged import Ragged, lengths_to_bounds, run_bounds
from riskframe.llm.words import Words, map_strings

Packets = Mapping[int, bytes]

# Every page contains the empty run, so its count is the total number of pages.
_EMPTY_RUN = np.zeros(1, np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_HASH = 2**64 - 1
_LENGTH_BYTES = 4


class GroupRuns:
    """Runs of ``min_run`` tokens in a page group. A host's groups must use the same ``n_marks`` and ``n_buckets``."""

    def __init__(
        self, pages: Words, min_run: int, n_marks: int, n_buckets: int
    ) -> None:
        self._codes = pages.codes
        self._min_run = min_run
        self._n_marks = n_marks
        self._n_buckets = n_buckets
        self._starts, self._hashes, minimizers = _hash_runs(pages, min_run)
        self._marks = minimizers % np.uint64(n_marks)

    def marks(self) -> Packets:
        """Encode the distinct signatures in each bucket for :func:`shared_marks`."""
        buckets = self._buckets(_sorted_unique(self._marks), self._n_marks)
        return {
            bucket: _rice_encode(_delta_encode(offsets))
            for bucket, _, offsets in buckets
        }

    def counts(self, shared_bitmaps: Packets, page_mask: Sequence[bool]) -> Packets:
        """Encode runs with shared signatures for :func:`run_totals`, counting only pages selected by ``page_mask``."""
        signatures, signature_indices = np.unique(self._marks, return_inverse=True)
        is_shared = np.zeros(len(signatures), bool)
        for bucket, span, offsets in self._buckets(signatures, self._n_marks):
            if bucket in shared_bitmaps:
                is_shared[span] = np.unpackbits(
                    np.frombuffer(shared_bitmaps[bucket], np.uint8), count=len(offsets)
                )
        is_candidate = is_shared[signature_indices]

        hashes, hash_indices = self._numbered()
        pair_keys = (
            hash_indices[is_candidate] * len(page_mask)
            + self._codes.owners()[self._starts[is_candidate]]
        )
        run_ids, page_ids = np.divmod(
            _sorted_unique(np.append(np.arange(len(page_mask)), pair_keys)),
            len(page_mask),
        )
        unmasked_counts = np.bincount(run_ids)
        page_counts = np.bincount(run_ids, np.asarray(page_mask)[page_ids])
        return {
            bucket: _rice_encode(
                _delta_encode(offsets[indices]),
                _delta_encode(indices),
                page_counts[span][indices],
            )
            for bucket, span, offsets in self._buckets(hashes, _MAX_HASH)
            if len(indices := np.flatnonzero(unmasked_counts[span]))
        }

    def in_host(self, totals: Packets) -> tuple[np.ndarray, int]:
        """Return each token's maximum total over its covering runs, and the host's page count. Missing totals are 0."""
        hashes, hash_indices = self._numbered()
        page_counts = np.zeros(len(hashes), np.int64)
        for bucket, span, _ in self._buckets(hashes, _MAX_HASH):
            if bucket in totals:
                deltas, counts = _rice_decode(totals[bucket], 2)
                page_counts[span][np.cumsum(deltas)] = counts
        counts = page_counts[hash_indices]
        max_counts = np.zeros(len(self._codes.values), np.int64)
        starts = self._starts[counts > 0]
        counts = counts[counts > 0]
        for offset in range(self._min_run):
            max_counts[starts + offset] = np.maximum(
                max_counts[starts + offset], counts
            )
        return max_counts, int(page_counts[0])

    def _numbered(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct hashes, with the empty run first, and each run's index into them."""
        hashes, hash_indices = np.unique(
            np.append(_EMPTY_RUN, self._hashes), return_inverse=True
        )
        return hashes, hash_indices[1:]

    def _buckets(
        self, sorted_values: np.ndarray, max_value: int
    ) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Partition values into equal-width ranges, yielding (bucket id, input slice, offsets from the range start)."""
        buckets, offsets = np.divmod(
            sorted_values, np.uint64(max(max_value // self._n_buckets, 1))
        )
        for start, end in pairwise(run_bounds(buckets)):
            yield int(buckets[start]), slice(start, end), offsets[start:end]


def shared_marks(packets: Sequence[bytes]) -> list[bytes | None]:
    """For one bucket, return each group's bitmap of signatures shared with other groups, or None if it has none."""
    group_signatures = [np.cumsum(*_rice_decode(packet, 1)) for packet in packets]
    _, inverse, group_counts = np.unique(
        np.concatenate(group_signatures), return_inverse=True, return_counts=True
    )
    bitmaps = np.split(
        group_counts[inverse] > 1,
        lengths_to_bounds(list(map(len, group_signatures)))[1:-1],
    )
    return [
        np.packbits(bitmap).tobytes() if bitmap.any() else None for bitmap in bitmaps
    ]


def run_totals(packets: Sequence[bytes]) -> list[bytes | None]:
    """Sum one bucket's page counts by run, returning for each group the totals above both 1 and its local count."""
    hash_deltas, index_deltas, counts = zip(
        *(_rice_decode(packet, 3) for packet in packets), strict=True
    )
    runs = np.unique(
        np.concatenate(list(map(np.cumsum, hash_deltas))), return_inverse=True
    )[1]
    totals = np.split(
        np.bincount(runs, np.concatenate(counts))[runs],
        lengths_to_bounds(list(map(len, counts)))[1:-1],
    )
    responses = []
    for deltas, local_counts, total in zip(index_deltas, counts, totals, strict=True):
        mask = total > np.maximum(local_counts, 1)
        responses.append(
            _rice_encode(_delta_encode(np.cumsum(deltas)[mask]), total[mask])
            if mask.any()
            else None
        )
    return responses


def _hash_runs(pages: Words, min_run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, hash and minimizer of each run within a page.

    The minimizer is the smallest hash among the run's k-grams, where k is ``min_run // 2 + 1``.
    """
    codes = pages.codes
    kgram_length = min_run // 2 + 1
    tokens = map_strings(
        xxh3_64_intdigest, pages.distinct.cast(pa.binary()), pa.uint64()
    ).to_numpy()[codes.values]
    starts = np.flatnonzero(
        codes.places() + min_run <= np.repeat(codes.lengths, codes.lengths)
    )
    hashes, padded = np.zeros(len(tokens), np.uint64), np.pad(tokens, (0, min_run))
    for offset in range(min_run):
        hashes = (hashes + padded[offset : offset + len(tokens)]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 29
        if offset + 1 == kgram_length:
            minimizers = np.minimum.reduce(
                [hashes[starts + shift] for shift in range(min_run - offset)]
            )
    return starts, hashes[starts], minimizers


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_bounds(sorted_values)[:-1]]


def _delta_encode(sorted_values: np.ndarray) -> np.ndarray:
    return np.diff(sorted_values.astype(np.uint64), prepend=np.uint64(0))


def _rice_encode(*columns: np.ndarray) -> bytes:
    """Rice-encode equal-length columns of non-negative integers.

    The low bits are stored first, at a width derived from each column's mean, followed by the quotients in unary.
    """
    widths, remainders, quotients = [], [], []
    for column in columns:
        values = column.astype("<u8")
        width = min(max(int(values.mean()), 1), _MAX_HASH).bit_length() - 1
        widths.append(width)
        remainders.append(
            np.unpackbits(values.view(np.uint8), bitorder="little")
            .reshape(-1, 64)[:, :width]
            .ravel()
        )
        quotients.append(values >> width)
    ends = np.cumsum(np.concatenate(quotients) + 1)
    unary = np.zeros(ends[-1], np.uint8)
    unary[ends - 1] = 1
    header = len(columns[0]).to_bytes(_LENGTH_BYTES) + bytes(widths)
    return header + np.packbits(np.concatenate([*remainders, unary])).tobytes()


def _rice_decode(packet: bytes, n_columns: int) -> list[np.ndarray]:
    length = int.from_bytes(packet[:_LENGTH_BYTES])
    widths = list(packet[_LENGTH_BYTES : _LENGTH_BYTES + n_columns])
    bits = np.unpackbits(
        np.frombuffer(packet, np.uint8, offset=_LENGTH_BYTES + n_columns)
    )
    *remainders, unary = np.split(bits, length * np.cumsum(widths))
    quotients = (
        (np.diff(np.flatnonzero(unary), prepend=-1) - 1)
        .astype(np.uint64)
        .reshape(n_columns, length)
    )
    columns = []
    for width, remainder, quotient in zip(widths, remainders, quotients, strict=True):
        padded_bits = np.zeros((length, 64), np.uint8)
        padded_bits[:, :width] = remainder.reshape(length, width)
        columns.append(
            quotient << width | np.packbits(padded_bits, bitorder="little").view("<u8")
        )
    return columns
