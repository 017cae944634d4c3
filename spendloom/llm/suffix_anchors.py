"""Select a sparse set of anchor suffixes that covers all windows of a text.

A window is any `length` consecutive bytes. An anchor at position `a` covers the `spread` windows
that start from `a - spread + 1` to `a`. All of them contain its core, the `length - spread + 1`
bytes starting at `a`, and their union is its context. Each window selects the anchor whose core
has the minimum hash (winnowing). Selection depends only on the window's content, so equal windows
have anchors with equal cores, at the same offset from the window start.
"""

from dataclasses import dataclass
from functools import lru_cache
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from spendloom.llm.frames import SLICE_BYTES, SPANS_TYPE, Columns
from spendloom.llm.hashing import GOLDEN_RATIO_64, mix, winnow
from spendloom.llm.ragged import Ragged, coverage_mask, lengths_to_offsets, run_starts

ANCHORS_SCHEMA = (
    f"anchors array<struct<position: long, core: long>>, spans {SPANS_TYPE}"
)

_REFINEMENT = 16
_COMPARE_BATCH_SIZE = 10_000
_POWERS_BATCH_SIZE = 3 * SLICE_BYTES // 2


@dataclass(frozen=True)
class AnchorSelector:
    length: int
    spread: int

    @classmethod
    def widest(cls, length: int) -> Self:
        """Return the sparsest selector whose cores span at least a third of a window."""
        return cls(length, 1 << max(2 * length // 3, 1).bit_length() - 1)

    @property
    def core(self) -> int:
        return self.length - self.spread + 1

    @property
    def finer(self) -> Self:
        """A selector with fewer windows per anchor, and so with longer, more selective cores."""
        return AnchorSelector(self.length, max(self.spread // _REFINEMENT, 1))

    def choose(self, texts: Ragged) -> Columns:
        """Select anchors for all windows of `texts` and return `ANCHORS_SCHEMA` columns."""
        hashes = _SubstringHashes(texts.values)
        anchors = winnow(hashes.sliding(texts, self.core), self.spread)
        return self._settled_within(texts, hashes, anchors)

    def refine(self, texts: Ragged, anchors: Ragged) -> Columns:
        """Return `ANCHORS_SCHEMA` columns for `finer` anchors covering the windows of `anchors`."""
        shifts = np.arange(0, self.spread, self.finer.spread)
        shifted = Ragged(
            (anchors.values[:, None] - shifts).ravel(), anchors.offsets * len(shifts)
        )
        in_bounds = (shifted.values >= 0) & (
            shifted.values + self.finer.core <= texts.lengths[shifted.owners]
        )
        refined = shifted.where(in_bounds).distinct()
        return self.finer._settled_within(
            texts, _SubstringHashes(texts.values), refined
        )

    def _settled_within(
        self, texts: Ragged, hashes: "_SubstringHashes", anchors: Ragged
    ) -> Columns:
        """Return the `anchors` to compare across the corpus and the `spans` repeated in the batch.

        Anchors with the same context are known duplicates, so only one representative is kept. This
        keeps copied texts, common passages and runs such as `ha ha ha` out of the shuffle.
        """
        row_offsets = texts.offsets[anchors.owners]
        positions = row_offsets + anchors.values
        starts = np.maximum(positions - self.spread + 1, row_offsets)
        ends = np.minimum(positions + self.length, texts.offsets[anchors.owners + 1])
        keep_mask = ends - starts >= self.length

        context_hashes = (
            hashes.between(starts, ends)
            + mix(positions - starts)
            + mix(ends - starts << 32)
        )
        order = np.flatnonzero(keep_mask)[np.argsort(context_hashes[keep_mask])]
        duplicate_ranks = np.flatnonzero(~run_starts(context_hashes[order]))
        current = order[duplicate_ranks]
        previous = order[duplicate_ranks - 1]
        is_equal = _equal_slices(
            texts.values, starts[current], starts[previous], (ends - starts)[current]
        )
        keep_mask[current[is_equal]] = False
        repeated = np.append(current[is_equal], previous[is_equal])

        retained = anchors.where(keep_mask)
        positions = positions[keep_mask]
        core_hashes = mix(hashes.between(positions, positions + self.core)).view(
            np.int64
        )
        return {
            "anchors": retained.to_structs(position=retained.values, core=core_hashes),
            "spans": texts.to_spans(
                coverage_mask(len(texts.values), starts[repeated], ends[repeated])
            ),
        }


class _SubstringHashes:
    """Polynomial hashes of any substring of a batch, used only to select candidates to compare."""

    def __init__(self, data: np.ndarray):
        powers, self._inverses = _powers(
            (len(data) // _POWERS_BATCH_SIZE + 1) * _POWERS_BATCH_SIZE
        )
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[1 : len(data) + 1], out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def sliding(self, texts: Ragged, width: int) -> Ragged:
        """Return the hash of every `width`-byte sliding window in each text."""
        hashes = self._sums[width:] - self._sums[:-width]
        hashes *= self._inverses[: len(hashes)]
        in_bounds = texts.starts_window(width)[: len(hashes)]
        return Ragged(
            hashes[in_bounds],
            lengths_to_offsets(np.maximum(texts.lengths - width + 1, 0)),
        )


@lru_cache(1)
def _powers(count: int) -> list[np.ndarray]:
    bases = GOLDEN_RATIO_64, pow(int(GOLDEN_RATIO_64), -1, 1 << 64)
    return [np.cumprod(np.full(count, base, np.uint64)) for base in bases]


def _equal_slices(
    data: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return whether each pair of slices of `data`, given by starts and length, is equal."""
    width = lengths.max(initial=1)
    is_equal = np.empty(len(lengths), bool)
    windows = sliding_window_view(np.pad(data, (0, width)), width)
    for start in range(0, len(lengths), _COMPARE_BATCH_SIZE):
        batch = slice(start, start + _COMPARE_BATCH_SIZE)
        mismatches = windows[left_starts[batch]] != windows[right_starts[batch]]
        is_equal[batch] = ~mismatches.any(axis=1) | (
            mismatches.argmax(axis=1) >= lengths[batch]
        )
    return is_equal
