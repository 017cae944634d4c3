"""Exact BPE token counts by rank-synchronous merging.

The distinct words of a batch are stored in one ragged array. In each iteration, every word merges
all occurrences of its lowest-ranked pair. Once no pair can be merged, the number of remaining
symbols is the word's token count. This needs no shuffle and builds no token lists. Null and empty
texts have no tokens, and invalid UTF-8 counts as the replacement character.
"""

import numpy as np
from pyspark.sql import DataFrame

from spendloom.llm.frames import Columns, map_texts
from spendloom.llm.ragged import Ragged, find, lengths_to_offsets, run_starts
from spendloom.llm.vocabulary import BATCH_BYTES, Vocabulary


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return (`doc_id`, `n_bytes`, `n_tokens`) for each document, without BOS or EOS tokens."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, RankedMerges(vocabulary.merges))
    )

    def count_batch(texts: Ragged) -> Columns:
        vocab, merges = tokenizer_bc.value
        pre_tokenized = vocab.split(texts)
        counts = merges.surviving_symbols(pre_tokenized.words)
        for level in (pre_tokenized.chunks, pre_tokenized.texts):
            counts = level.with_values(counts[level.values]).sums()
        return {"n_bytes": texts.lengths, "n_tokens": counts}

    return map_texts(
        docs.select("doc_id", "text"),
        count_batch,
        "n_bytes long, n_tokens long",
        size=BATCH_BYTES,
    )


class RankedMerges:
    """A vocabulary's merge rules, stored as arrays for vectorized rank lookups."""

    def __init__(self, merges: np.ndarray):
        left, right, self._merged = merges.T
        pairs = left << 32 | right
        order = np.argsort(pairs)
        self._no_rank = len(merges)
        self._pairs, self._ranks = pairs[order], np.append(order, self._no_rank).astype(
            np.int32
        )

    def surviving_symbols(self, words: Ragged) -> np.ndarray:
        """Count each word's symbols after applying all merges. Words must be non-empty."""
        counts = words.lengths.copy()
        active_words = np.arange(len(words))
        symbols = words.values.copy()
        # Merge rank of each symbol paired with the next one.
        ranks = self._rank_at(symbols, np.arange(len(symbols)))
        while len(active_words):
            lengths = counts[active_words]
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = self._no_rank
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks < self._no_rank
            mask = np.repeat(can_merge, lengths)
            positions = _drop_overlapping_positions(
                np.flatnonzero(mask & (ranks == np.repeat(min_ranks, lengths)))
            )

            symbols[positions] = self._merged[ranks[positions]]
            ranks[positions], mask[positions + 1] = -1, False
            counts[active_words] -= np.diff(np.searchsorted(positions, offsets))
            symbols = symbols[mask]
            ranks = ranks[mask]
            active_words = active_words[can_merge]

            merged_positions = np.flatnonzero(ranks < 0)
            stale_positions = np.concatenate([merged_positions, merged_positions - 1])
            ranks[stale_positions] = self._rank_at(symbols, stale_positions)
        return counts

    def _rank_at(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        pairs = symbols[positions].astype(np.int64) << 32 | symbols.take(
            positions + 1, mode="wrap"
        )
        return self._ranks[find(self._pairs, pairs)]


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in a consecutive run, so `aaa` merges only its first pair."""
    is_run_start = run_starts(positions - np.arange(len(positions)))
    return positions[
        (positions - np.maximum.accumulate(positions * is_run_start)) % 2 == 0
    ]
