"""Ragged arrays: variable-length rows stored in one flat array for vectorized NumPy operations."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    order = np.argsort(values)
    is_start = run_starts(values[order])
    duplicated = np.empty(len(values), bool)
    duplicated[order] = ~(is_start & np.roll(is_start, -1))
    return duplicated


def count_up_to(sorted_keys: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Count the keys <= each limit. Large inputs are searched in order for CPU cache locality."""
    if min(len(sorted_keys), limits.size) < 1000:
        return np.searchsorted(sorted_keys, limits, "right")
    order = np.argsort(limits, axis=None)
    counts = np.empty(limits.size, np.int64)
    counts[order] = np.searchsorted(sorted_keys, limits.ravel()[order], "right")
    return counts.reshape(limits.shape)


def find(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in `sorted_keys`, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(queries.shape, -1)
    indices = count_up_to(sorted_keys, queries) - 1
    return np.where(sorted_keys[indices] == queries, indices, -1)


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` that is true inside any of the half-open ranges."""
    boundaries = np.concatenate([[0], starts, ends, [size]])
    deltas = np.repeat([0, 1, -1, 0], [1, len(starts), len(ends), 1])
    order = np.argsort(boundaries, kind="stable")
    return np.repeat(np.cumsum(deltas[order])[:-1] > 0, np.diff(boundaries[order]))


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Self:
        """Build from the bytes of a string or binary column. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array, field: str | None = None) -> Self:
        """Build from a list column, or one field of its structs. Nulls become empty rows."""
        values = lists.flatten().field(field) if field else lists.flatten()
        return cls(
            values.to_numpy(),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in `values`."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def with_values(self, values: np.ndarray) -> Self:
        return Ragged(values, self.offsets)

    def positions(self, mask: np.ndarray) -> Self:
        """Return the positions in `values` where `mask` is true, grouped by row."""
        indices = np.flatnonzero(mask)
        return Ragged(indices, np.searchsorted(indices, self.offsets))

    def count(self, mask: np.ndarray) -> np.ndarray:
        return self.positions(mask).lengths

    def where(self, mask: np.ndarray) -> Self:
        indices = self.positions(mask)
        return indices.with_values(self.values[indices.values])

    def sums(self) -> np.ndarray:
        totals = np.zeros(len(self), self.values.dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return totals

    def take(self, rows: np.ndarray) -> Self:
        lengths = self.lengths[rows]
        return Ragged(
            self.values[concat_ranges(self.offsets[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def expand(self, table: Self) -> Self:
        """Treat each value as a row index into `table` and replace it with that row's values."""
        expanded = table.take(self.values)
        return Ragged(expanded.values, expanded.offsets[self.offsets])

    def distinct(self) -> Self:
        """Return each row's distinct values in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = run_starts(values)
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return self.with_values(values).where(is_first)

    def starts_window(self, width: int) -> np.ndarray:
        """Return a mask of the positions that start a window of `width` values within one row."""
        fits = np.ones(len(self.values), bool)
        tail_lengths = np.minimum(self.lengths, width - 1)
        fits[concat_ranges(self.offsets[1:] - tail_lengths, tail_lengths)] = False
        return fits

    def runs(self, mask: np.ndarray) -> tuple[Self, Self]:
        """Return the start and end positions in `values` of each row's runs of true in `mask`."""
        is_start, is_end = mask.copy(), mask.copy()
        is_start[1:] &= ~mask[:-1]
        is_end[:-1] &= ~mask[1:]
        non_empty = self.lengths > 0
        first = self.offsets[:-1][non_empty]
        last = self.offsets[1:][non_empty] - 1
        is_start[first], is_end[last] = mask[first], mask[last]
        starts = self.positions(is_start)
        return starts, starts.with_values(np.flatnonzero(is_end) + 1)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_structs(self, **fields: np.ndarray | pa.Array) -> pa.Array:
        """Build a list-of-structs column from `fields`, using this array's row offsets."""
        structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), structs)

    def to_binary(self) -> pa.Array:
        """Return a binary column holding the raw in-memory bytes of each row."""
        offsets = self.offsets * self.values.itemsize
        values = np.ascontiguousarray(self.values)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_spans(self, mask: np.ndarray) -> pa.Array:
        """Return each row's `runs` as (`start`, `end`) structs, relative to the row start."""
        starts, ends = self.runs(mask)
        row_offsets = self.offsets[starts.owners]
        return starts.to_structs(
            start=starts.values - row_offsets, end=ends.values - row_offsets
        )
