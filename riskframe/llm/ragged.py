"""Ragged arrays backed by a flat NumPy array, with conversions to and from Arrow."""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
import numpy.typing as npt
import pyarrow as pa


class Ragged(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> Self:
        return cls(lists.flatten().to_numpy(), list_bounds(lists))

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: npt.DTypeLike = np.uint8) -> Self:
        """Create a zero-copy ``dtype`` view of a string or binary array. The array must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), self.rows, [None, offsets, pa.py_buffer(self.values)]
        )

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.rows), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each row as float64."""
        totals = np.zeros(self.rows)
        is_nonempty = self.lengths > 0
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.bounds[:-1][is_nonempty], dtype=np.float64
        )
        return totals

    def lookup(self, table: np.ndarray) -> "Ragged":
        """Replace each value with the entry of ``table`` at that index."""
        return Ragged(table.take(self.values), self.bounds)

    def expand(self, table: "Ragged") -> "Ragged":
        """Replace each value with the row of ``table`` at that index, flattening the results within each row."""
        gathered = Ragged.from_lists(table.to_lists().take(self.values))
        return Ragged(gathered.values, gathered.bounds[self.bounds])

    def append_to_each(self, value: int) -> "Ragged":
        return Ragged(
            np.insert(self.values, self.bounds[1:], value),
            self.bounds + np.arange(len(self.bounds)),
        )


def lengths_to_bounds(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_bounds(lists: pa.ListArray) -> np.ndarray:
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort non-negative integers. Downcasting lets NumPy use radix sort."""
    return np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
