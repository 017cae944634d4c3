"""Detect benchmark contamination in training texts by winnowing (Schleimer et al., 2003).

Both sides use the minimum k-gram hash of each window as a fingerprint. A shared window selects the
same k-gram on both sides, so joining on fingerprints and extending each match over the surrounding
words finds every shared window. A fixed-size Bloom filter drops most non-matching training
fingerprints before the shuffle; the benchmark itself is joined, so it can be any size.

Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. An item shorter
than a window is treated as a single window, and an item with no words matches nothing. Items with
the same id count as one. An item with a null id still flags words but is omitted from `item_ids`.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.frames import (
    KEY_TYPE,
    SPANS_TYPE,
    Columns,
    with_row_key,
    map_slices,
    map_texts,
    stored,
    anti_join_keys,
)
from spendloom.llm.hashing import (
    ByteClass,
    ascii_lower,
    hash_ngrams,
    hash_words,
    winnow,
)
from spendloom.llm.ragged import Ragged, lengths_to_offsets

_WORD_BYTES = ByteClass(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

_FINGERPRINTS_SCHEMA = """n_words long, fingerprints array<struct<
    fingerprint: long, position: long, width: long, before: array<long>, after: array<long>>>"""

# Sentinels for out-of-bounds words. They differ so that no match extends past a text boundary.
_BEYOND_DOCUMENT, _BEYOND_ITEM = 0, 1
# The six fingerprint bits at each of these offsets select a bit to set in one Bloom filter word.
_FILTER_SHIFTS = (24, 30, 36)


@dataclass(frozen=True)
class Decontaminator:
    """Detects any `window_words` consecutive words of a benchmark item in the documents.

    The other fields affect only performance.
    """

    window_words: int = 10
    gram_words: int = 7
    filter_words: int = 1 << 20

    def __post_init__(self) -> None:
        if not 1 <= self.gram_words <= self.window_words:
            raise ValueError("gram_words must lie between 1 and window_words")

    def find(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return (`doc_id`, `n_words`, `n_hit`, `spans` of matched words, sorted `item_ids`)."""
        scanned, hits = self._hits(docs, benchmark)
        hits_by_doc = hits.groupBy("key").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.collect_set(F.struct("start", "end")).alias("spans"),
        )
        ids_type = hits_by_doc.schema["item_ids"].dataType.simpleString()
        schema = f"key {KEY_TYPE}, n_hit long, spans {SPANS_TYPE}, item_ids {ids_type}"
        merged = map_slices(hits_by_doc, _merge_spans, schema, column="spans")
        return scanned.join(stored(merged), "key", "left").select(
            "doc_id",
            "n_words",
            F.zeroifnull("n_hit").alias("n_hit"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )

    def keep(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the documents that share no window with any benchmark item."""
        _, hits = self._hits(docs, benchmark)
        return anti_join_keys(docs, hits)

    def _hits(
        self, docs: DataFrame, benchmark: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return all scanned documents and the extended matches that cover a full window."""
        items = map_texts(
            benchmark.select("item_id", "text"), self._of_items, _FINGERPRINTS_SCHEMA
        )
        min_match_words = F.least("n_words", F.lit(self.window_words)).alias("needed")
        items = items.select("item_id", min_match_words, F.inline("fingerprints"))
        items = stored(items.drop("position").distinct())
        short_items = (
            items.where(F.col("needed") < self.window_words).select("needed").distinct()
        )
        short_widths = [width for (width,) in short_items.collect()]
        bloom = docs.sparkSession.sparkContext.broadcast(self._filter(items))

        def fingerprint_docs(texts: Ragged) -> Columns:
            return self._of_documents(texts, short_widths, bloom.value)

        scanned = stored(
            map_texts(with_row_key(docs), fingerprint_docs, _FINGERPRINTS_SCHEMA)
        )
        item_renames = {"before": "item_before", "after": "item_after"}
        candidates = scanned.select("key", F.inline("fingerprints")).join(
            items.withColumnsRenamed(item_renames), ["fingerprint", "width"]
        )
        start = F.col("position") - self._agreeing("before", "item_before")
        end = F.col("position") + F.col("width") + self._agreeing("after", "item_after")
        hits = candidates.withColumns({"start": start, "end": end})
        return scanned, hits.where(F.col("end") - F.col("start") >= F.col("needed"))

    def _agreeing(self, doc_col: str, item_col: str) -> Column:
        """Count the consecutive context words that match on both sides, nearest first."""
        n_context = self.window_words - self.gram_words
        mismatches = [
            F.when(F.col(doc_col)[i] != F.col(item_col)[i], i) for i in range(n_context)
        ]
        return F.coalesce(*mismatches, F.lit(n_context))

    def _filter(self, items: DataFrame) -> np.ndarray:
        """Build a blocked Bloom filter of item fingerprints, with `filter_words` 64-bit words."""
        bits = " | ".join(
            f"(1L << int(fingerprint >> {shift} & 63))" for shift in _FILTER_SHIFTS
        )
        slot = F.pmod("fingerprint", F.lit(self.filter_words)).alias("slot")
        slot_bits = (
            items.groupBy(slot).agg(F.bit_or(F.expr(bits)).alias("bits")).toArrow()
        )
        bloom = np.zeros(self.filter_words, np.int64)
        bloom[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy()
        return bloom

    def _of_items(self, texts: Ragged) -> Columns:
        words = hash_words(ascii_lower(texts), _WORD_BYTES)
        selected = [self._winnowed(words)]
        for width in range(1, self.window_words):
            ngrams = _winnow_ngrams(words, width, window=1)
            selected.append(ngrams[:, words.lengths[ngrams[0]] == width])
        return self._with_neighbours(words, np.hstack(selected), _BEYOND_ITEM)

    def _of_documents(
        self, texts: Ragged, short_widths: list[int], bloom: np.ndarray
    ) -> Columns:
        words = hash_words(ascii_lower(texts), _WORD_BYTES)
        short_ngrams = [
            _winnow_ngrams(words, width, window=1) for width in short_widths
        ]
        candidates = np.hstack([self._winnowed(words), *short_ngrams])
        for shift in _FILTER_SHIFTS:
            fingerprints = candidates[-1]
            bit = bloom[fingerprints % len(bloom)] >> (fingerprints >> shift & 63) & 1
            candidates = candidates[:, np.flatnonzero(bit)]
        return self._with_neighbours(words, candidates, _BEYOND_DOCUMENT)

    def _winnowed(self, words: Ragged) -> np.ndarray:
        return _winnow_ngrams(
            words, self.gram_words, self.window_words - self.gram_words + 1
        )

    def _with_neighbours(
        self, words: Ragged, ngrams: np.ndarray, sentinel: int
    ) -> Columns:
        rows, positions, widths, fingerprints = ngrams[
            :, np.argsort(ngrams[0], kind="stable")
        ]
        steps = np.arange(self.window_words - self.gram_words)

        def gather_words(indices: np.ndarray) -> Ragged:
            in_bounds = (indices >= 0) & (indices < words.lengths[rows, None])
            hashes = words.values.view(np.int64)[
                (indices + words.offsets[rows, None]) * in_bounds
            ]
            flat = np.where(in_bounds, hashes, sentinel).ravel()
            return Ragged(flat, np.arange(len(rows) + 1) * len(steps))

        per_text = Ragged(
            rows, lengths_to_offsets(np.bincount(rows, minlength=len(words)))
        )
        return {
            "n_words": words.lengths,
            "fingerprints": per_text.to_structs(
                fingerprint=fingerprints,
                position=positions,
                width=widths,
                before=gather_words(positions[:, None] - 1 - steps).to_lists(),
                after=gather_words((positions + widths)[:, None] + steps).to_lists(),
            ),
        }


def _winnow_ngrams(words: Ragged, width: int, window: int) -> np.ndarray:
    """Return a matrix with one (text index, position, width, hash) column per winnowed n-gram."""
    ngrams = hash_ngrams(words, width)
    selected = winnow(ngrams, window)
    hashes = ngrams.values.view(np.int64)[
        ngrams.offsets[selected.owners] + selected.values
    ]
    return np.stack(
        [selected.owners, selected.values, np.full(len(hashes), width), hashes]
    )


def _merge_spans(piece: pa.RecordBatch) -> Columns:
    starts, ends = [
        Ragged.of_lists(piece["spans"], field) for field in ("start", "end")
    ]
    # With starts and ends sorted independently, a start beyond the previous end begins a new span.
    row_base = starts.owners << 32
    sorted_starts = np.sort(starts.values + row_base)
    sorted_ends = np.sort(ends.values + row_base)
    is_new_span = np.append(True, sorted_starts[1:] > sorted_ends[:-1])
    merged = starts.with_values(sorted_starts - row_base).where(is_new_span)
    merged_ends = (sorted_ends - row_base)[np.roll(is_new_span, -1)]
    return {
        "key": piece["key"],
        "n_hit": merged.with_values(merged_ends - merged.values).sums(),
        "spans": merged.to_structs(start=merged.values, end=merged_ends),
        "item_ids": piece["item_ids"],
    }
