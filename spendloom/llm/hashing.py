"""Compute 64-bit hashes of the words and n-grams in a batch of texts.

Operators compare words by these hashes. Two distinct strings collide with probability about 2**-64.
"""

import re

import numpy as np

from spendloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_starts

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class ByteClass:
    """Lookup table for testing bytes against a single-byte regular expression."""

    def __init__(self, pattern: bytes):
        self._table = bytes(
            bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256)
        )

    def __call__(self, data: np.ndarray) -> np.ndarray:
        return np.frombuffer(data.tobytes().translate(self._table), bool)


NOT_BLANK = ByteClass(rb"[^\x20\x09-\x0D]")
LETTER = ByteClass(rb"[A-Za-z\x80-\xFF]")


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection whose output bits depend on all input bits."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def ascii_lower(texts: Ragged) -> Ragged:
    return texts.with_values(np.frombuffer(texts.values.tobytes().lower(), np.uint8))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each `data[start:end]` slice, reading eight bytes at a time."""
    blocks = np.ndarray(len(data) + 1, "<u8", data.tobytes() + bytes(8), strides=1)

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix(
            (blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_slices = np.flatnonzero(lengths > 8)
    counts = (lengths[long_slices] - 1) // 8
    slice_ids = np.repeat(long_slices, counts)
    block_offsets = 8 * concat_ranges(1, counts)
    tail_hashes = hash_blocks(
        starts[slice_ids] + block_offsets, lengths[slice_ids] - block_offsets
    )
    hashes[long_slices] += Ragged(tail_hashes, lengths_to_offsets(counts)).sums()
    return hashes


def hash_words(texts: Ragged, word_bytes: ByteClass) -> Ragged:
    """Hash the words of each text, where a word is a maximal run of `word_bytes`."""
    starts, ends = texts.runs(word_bytes(texts.values))
    return starts.with_values(hash_slices(texts.values, starts.values, ends.values))


def hash_ngrams(words: Ragged, width: int) -> Ragged:
    """Hash every n-gram of `width` words in each text, in order."""
    count = max(len(words.values) - width + 1, 0)
    hashes = np.full(count, width, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += words.values[offset : offset + count]
    valid = words.starts_window(width)[:count]
    return Ragged(
        mix(hashes[valid]), lengths_to_offsets(np.maximum(words.lengths - width + 1, 0))
    )


def winnow(hashes: Ragged, window: int) -> Ragged:
    """Return the positions in each row of the minimum hash of every sliding `window`.

    Selection depends only on the window's content, so identical windows select the same position.
    """
    # Pack the position into the low 32 bits so the minimum also gives the argmin, leftmost on ties.
    minima = (hashes.values >> 32 << 32) | np.arange(
        len(hashes.values), dtype=np.uint64
    )
    width = 1
    while width < window:
        step = min(width, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    minima = minima[hashes.starts_window(window)[: len(minima)]]
    positions = (minima[run_starts(minima)] & 0xFFFFFFFF).astype(np.int64)
    selected = Ragged(positions, np.searchsorted(positions, hashes.offsets))
    return selected.with_values(positions - hashes.offsets[selected.owners])
