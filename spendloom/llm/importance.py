"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

Tokens (words and punctuation runs) and their bigrams are hashed into buckets. One generative model
is fitted on the target's bucket counts and another on the raw corpus's. A text's importance weight
is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the
top k samples k texts without replacement, in proportion to their weights.

Texts with no tokens have a null weight and are never sampled. The noise is derived from the seed,
id and text, so the sample is deterministic regardless of partitioning. Duplicate rows get
consecutive ranks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.frames import (
    Columns,
    count_keys,
    semi_join_keys,
    with_row_key,
    map_texts,
    stored,
)
from spendloom.llm.hashing import ByteClass, ascii_lower, hash_ngrams, hash_slices
from spendloom.llm.ragged import Ragged
from spendloom.operators.running import with_running_sums

_WORD_BYTES = ByteClass(rb"[\w\x80-\xFF]")
_PUNCTUATION = ByteClass(rb"[^\w\s\x80-\xFF]")


@dataclass(frozen=True)
class ImportanceResampler:
    """Samples documents by importance weights computed from hashed n-gram features.

    `smoothing` is the count a bucket needs before its observed ratio outweighs a prior ratio of 1.
    """

    buckets: int = 1 << 18
    smoothing: float = 5.0
    seed: int = 0

    def draw(self, docs: DataFrame, target: DataFrame, share: float) -> DataFrame:
        """Return (`doc_id`, `n_features`, `log_weight`, `rank`, `kept`) for every row.

        `share` is the fraction of rows to sample and flag as `kept`.
        """
        return self._draw(docs, target, share).drop("key")

    def keep(self, docs: DataFrame, target: DataFrame, share: float) -> DataFrame:
        """Return the documents sampled by `draw`, including their duplicates past the cutoff."""
        return semi_join_keys(docs, self._draw(docs, target, share).where("kept"))

    def log_ratios(self, docs: DataFrame, target: DataFrame) -> np.ndarray:
        """Return per-bucket log probability ratios of `target` to `docs`; 0 for an empty target."""
        raw_counts = self._counts(docs)
        target_counts = self._counts(target)
        expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
        return np.log(target_counts + self.smoothing) - np.log(
            expected_counts + self.smoothing
        )

    def features(self, texts: Ragged) -> list[Ragged]:
        """Return the hash buckets of each text's unigrams and bigrams."""
        texts = ascii_lower(texts)
        words, punct = [
            texts.runs(match(texts.values)) for match in (_WORD_BYTES, _PUNCTUATION)
        ]
        starts, ends = [
            np.sort(
                np.concatenate([word_bounds.values, punct_bounds.values]), kind="stable"
            )
            for word_bounds, punct_bounds in zip(words, punct, strict=True)
        ]
        offsets = words[0].offsets + punct[0].offsets
        tokens = Ragged(hash_slices(texts.values, starts, ends), offsets)
        return [
            ngrams.with_values((ngrams.values % self.buckets).astype(np.int32))
            for ngrams in (tokens, hash_ngrams(tokens, 2))
        ]

    def _counts(self, docs: DataFrame) -> np.ndarray:
        def extract_buckets(batch: pa.RecordBatch) -> np.ndarray:
            features = self.features(Ragged.of_texts(batch["text"]))
            return np.concatenate([ids.values for ids in features])

        bucket_counts = count_keys(docs.select("text"), extract_buckets).toArrow()
        counts = np.zeros(self.buckets)
        counts[bucket_counts["key"].to_numpy()] = bucket_counts["count"].to_numpy()
        return counts

    def _draw(self, docs: DataFrame, target: DataFrame, share: float) -> DataFrame:
        if not 0 <= share <= 1:
            raise ValueError("share must lie between 0 and 1")
        ratios = docs.sparkSession.sparkContext.broadcast(self.log_ratios(docs, target))

        def score(texts: Ragged) -> Columns:
            features = self.features(texts)
            counts = sum(ids.lengths for ids in features)
            weights = sum(
                ids.with_values(ratios.value[ids.values]).sums() for ids in features
            )
            return {
                "n_features": counts,
                "log_weight": pa.array(weights, mask=counts == 0),
            }

        scored = stored(
            map_texts(with_row_key(docs), score, "n_features long, log_weight double")
        )
        order = [(F.col("log_weight") + self._gumbel_noise()).desc_nulls_last(), "key"]
        ranked = with_running_sums(scored, [], order, {"rank": F.lit(1)})
        is_sampled = F.col("rank") <= round(share * scored.count())
        return ranked.withColumn("kept", is_sampled & (F.col("n_features") > 0))

    def _gumbel_noise(self) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64("key", F.lit(self.seed)), 12)
        return -F.log(-F.log((bits + 0.5) / 2**52))
