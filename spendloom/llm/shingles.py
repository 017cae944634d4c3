"""Build word shingle sets from texts and prune those that cannot be similar to any other set.

A set is at least `percent` similar to another only if that share of its shingles occurs elsewhere.
Most texts fall far below this threshold, and screening a third of their shingles rules them out.
Only the remaining candidate sets are materialized in full. Pruning has no false negatives: a
shingle counts as unique only after it has been checked against the whole corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.frames import (
    Columns,
    broadcast_if_small,
    bucket_count,
    group_by_bucket,
    with_row_key,
    map_slices,
    map_texts,
    stored,
)
from spendloom.llm.hashing import (
    GOLDEN_RATIO_64,
    NOT_BLANK,
    ascii_lower,
    hash_ngrams,
    hash_words,
    mix,
)
from spendloom.llm.ragged import Ragged, lengths_to_offsets, run_starts

_POSTINGS_PER_BUCKET = 500_000
_POSTING_BATCH_BYTES = 2 << 20
# Sentinel owner for all texts in a batch that share a shingle, so a hot shingle is sent only once.
_MULTIPLE_OWNERS = 0


@dataclass(frozen=True)
class Shingler:
    """Builds shingles of `words` words, splitting on ASCII whitespace and lowercasing A to Z."""

    words: int
    percent: int

    def sets(self, texts: Ragged) -> Ragged:
        """Return each text's distinct shingle hashes. Short texts are padded to one shingle."""
        words = hash_words(ascii_lower(texts), NOT_BLANK)
        padding = np.maximum(self.words - words.lengths, 0) * (words.lengths > 0)
        padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
        shingles = hash_ngrams(
            Ragged(padded, lengths_to_offsets(words.lengths + padding)), self.words
        )
        return shingles.distinct()

    def summarize(self, docs: DataFrame) -> DataFrame:
        """Return `key`, `doc_id`, `row` ID, set `size`, 128-bit set `digest` and `n_screened`."""

        def summarize_batch(texts: Ragged) -> Columns:
            sets = self.sets(texts)
            halves = [sets, sets.with_values(mix(sets.values + GOLDEN_RATIO_64))]
            digest = [half.sums().view(np.int64) for half in halves]
            return {
                "size": sets.lengths,
                "digest": pa.StructArray.from_arrays(digest, ["high", "low"]),
                "n_screened": sets.count(self._is_screened(sets.values)),
            }

        schema = "size long, digest struct<high: long, low: long>, n_screened long"
        summaries = map_texts(with_row_key(docs), summarize_batch, schema)
        return stored(summaries.withColumn("row", F.monotonically_increasing_id()))

    def linkable(self, docs: DataFrame, summaries: DataFrame) -> DataFrame:
        """Return (`set_id`, `digest`, `size`, `tokens`) per distinct set that may have a match."""
        distinct_sets = (
            summaries.where(F.col("size") > 0)
            .groupBy("digest", "size", "n_screened")
            .agg(F.min("row").alias("set_id"), F.min("key").alias("key"))
        )
        shared_counts = self._shared_counts(
            docs, summaries.agg(F.sum("n_screened")).first()[0] or 0
        )
        n_unique = F.col("n_screened") - F.zeroifnull("n_shared")
        candidates = stored(
            distinct_sets.join(
                shared_counts, F.col("key.text") == F.col("owner"), "left"
            )
            .where(self.can_reach(F.col("size") - n_unique, F.col("size")))
            .select("key", "set_id", "digest", "size")
        )
        texts = (
            with_row_key(docs)
            .join(broadcast_if_small(candidates), "key")
            .drop("key", "doc_id")
        )

        def tokenize(batch: Ragged) -> Columns:
            sets = self.sets(batch)
            return {"tokens": sets.with_values(sets.values.view(np.int64)).to_lists()}

        return stored(
            map_texts(texts, tokenize, "tokens array<long>").dropDuplicates(["set_id"])
        )

    def can_reach(self, overlap: Column, union: Column) -> Column:
        return 100 * overlap.cast("long") >= self.percent * union.cast("long")

    def _is_screened(self, hashes: np.ndarray) -> np.ndarray:
        """Select a fixed share of the hash space, well above a set's allowed unique share."""
        return (hashes >> 48) < min(1.7 * (100 - self.percent) / 100, 1) * 2**16

    def _shared_counts(self, docs: DataFrame, n_postings: int) -> DataFrame:
        """Return (`owner`, `n_shared`), an upper bound on a text's screened shingles that recur."""
        n_buckets = bucket_count(docs.sparkSession, n_postings, _POSTINGS_PER_BUCKET)

        def build_postings(batch: pa.RecordBatch) -> Columns:
            owners, first_indices = np.unique(
                batch["owner"].to_numpy(), return_index=True
            )
            sets = self.sets(Ragged.of_texts(batch["text"].take(first_indices)))
            sets = sets.where(self._is_screened(sets.values))
            return _bucket_postings(sets.values, owners[sets.owners], n_buckets)

        keyed_texts = docs.select(F.xxhash64("text").alias("owner"), "text")
        schema = "bucket long, tokens binary, owners binary"
        postings = map_slices(
            keyed_texts, build_postings, schema, size=_POSTING_BATCH_BYTES
        )
        shared_owners = group_by_bucket(postings).applyInArrow(
            _find_shared_token_owners, "owner long"
        )
        return shared_owners.groupBy("owner").agg(F.count("*").alias("n_shared"))


def _is_shared(tokens: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Return a mask of the postings whose token has more than one owner."""
    order = np.argsort(tokens)
    is_group_start = run_starts(tokens[order])
    group_ids = np.cumsum(is_group_start) - 1
    has_multiple_owners, shared = np.zeros((2, len(tokens)), bool)
    has_multiple_owners[group_ids[run_starts(owners[order]) & ~is_group_start]] = True
    shared[order] = has_multiple_owners[group_ids]
    return shared


def _bucket_postings(tokens: np.ndarray, owners: np.ndarray, n_buckets: int) -> Columns:
    """Partition a batch's postings and pack them into one row per bucket.

    Postings that share a token within the batch are detected as shared in any bucket, so they all
    go to the same arbitrary one. The token's own bucket gets one sentinel posting in their place.
    """
    shared_in_batch = _is_shared(tokens, owners)
    shared_tokens = np.unique(tokens[shared_in_batch])
    tokens = np.concatenate([tokens, shared_tokens])
    bucket_ids = ((tokens >> 32) % n_buckets).astype(np.int64)
    bucket_ids[: len(shared_in_batch)][shared_in_batch] = owners.sum() % n_buckets
    owners = np.concatenate([owners, np.full(len(shared_tokens), _MULTIPLE_OWNERS)])
    order = np.argsort(bucket_ids, kind="stable")
    used_buckets, counts = np.unique(bucket_ids, return_counts=True)
    # Keep the low 32 bits, as the high bits select the bucket. Collisions only add false positives.
    return {
        "bucket": used_buckets,
        "tokens": Ragged(
            tokens[order].astype(np.uint32), lengths_to_offsets(counts)
        ).to_binary(),
        "owners": Ragged(owners[order], lengths_to_offsets(counts)).to_binary(),
    }


def _find_shared_token_owners(bucket: pa.Table) -> pa.Table:
    tokens, owners = [
        Ragged.of_texts(bucket[name].combine_chunks()).values.view(dtype)
        for name, dtype in (("tokens", np.uint32), ("owners", np.int64))
    ]
    return pa.table(
        {"owner": owners[_is_shared(tokens, owners) & (owners != _MULTIPLE_OWNERS)]}
    )
