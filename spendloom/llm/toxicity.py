"""Toxicity scoring of deobfuscated text.

A single slur makes a text toxic regardless of its length, so the classifier is a noisy-OR over
cues. A cue is a deobfuscated word or stem that occurs mostly in toxic texts, significantly more
often than chance. It must also be a top explanatory feature of at least one toxic text, which
excludes harmless words from heavily duplicated toxic texts. A stem applies only to words that are
not cues themselves, and is estimated from those, so `loser` does not raise the score of `loses`.
Scores depend only on the text.

Texts without cues, including null and empty ones, score the toxic rate of examples without cues.
Labels with a null id or value are ignored, ids with conflicting labels count as toxic, and exact
duplicates and most near-duplicates count once. With no labels, or only toxic ones, nothing can be
learned and all texts score 0.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.deobfuscation import Deobfuscator, valid_text
from spendloom.llm.frames import (
    Columns,
    broadcast_if_small,
    count_keys,
    map_texts,
    stored,
)
from spendloom.llm.hashing import LETTER, hash_ngrams, hash_slices, hash_words
from spendloom.llm.ragged import Ragged, find

# Stem lengths, from most to least specific.
_STEM_BYTES = (6, 4)
_MIN_STRENGTH = 0.5
# Maximum explanatory words per toxic text, and the fraction of the top word's evidence each needs.
_EXPLANATIONS, _SHARE_OF_BEST = 3, 0.5
# Counters per cue: clean texts containing it, toxic texts containing it, and explanatory words.
_TALLIES = _CLEAN, _TOXIC, _EXPLAINS = range(3)


@dataclass(frozen=True)
class ToxicFeatures:
    """Hashed `features`, sorted by descending `evidence`.

    `strength` is the probability that each feature makes a text toxic.
    """

    features: np.ndarray
    evidence: np.ndarray
    strength: np.ndarray
    background: float = 0.0

    def __len__(self) -> int:
        return len(self.features)

    def of_words(self, deobfuscated: Ragged) -> Ragged:
        """Return the feature indices of each word with a cue; `len(self)` means no match."""
        order = np.argsort(self.features)
        words = _extract_features(deobfuscated)
        indices = np.append(order, len(self))[find(self.features[order], words.values)]
        return words.with_values(indices).where(indices.min(axis=1) < len(self))

    def of_texts(self, words: Ragged) -> Ragged:
        """Return each text's distinct cues, using the most specific cue of each word."""
        first_match = np.argmax(words.values < len(self), axis=1)
        return words.with_values(
            words.values[np.arange(len(first_match)), first_match]
        ).distinct()

    def score(self, deobfuscated: Ragged) -> Columns:
        cues = self.of_texts(self.of_words(deobfuscated))
        log_p_clean = cues.with_values(np.log1p(-self.strength[cues.values])).sums()
        return {
            "score": 1 - (1 - self.background) * np.exp(log_p_clean),
            "n_cues": cues.lengths,
        }


@dataclass(frozen=True)
class ToxicityModel:
    deobfuscator: Deobfuscator
    cues: ToxicFeatures

    def score(self, docs: DataFrame) -> DataFrame:
        """Return (`doc_id`, `score` in [0, 1], `n_cues`) in a single pass without a shuffle."""
        model_bc = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: Ragged) -> Columns:
            return model_bc.value.cues.score(
                model_bc.value.deobfuscator.restore_batch(texts)
            )

        return map_texts(
            docs.select("doc_id", valid_text()),
            score_batch,
            "score double, n_cues long",
        )


@dataclass(frozen=True)
class ToxicityClassifier:
    """Fits up to `max_cues` features on up to `max_examples` labelled ids, sampled by hash.

    `min_evidence` is the minimum log-likelihood ratio of a cue versus an ordinary word.
    """

    max_examples: int = 20_000
    max_cues: int = 200_000
    min_evidence: float = 6.0

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit the deobfuscator on all `docs`, and cues on those in `labels` (`doc_id`, `toxic`)."""
        deobfuscator = Deobfuscator.fit(docs)
        examples = self._examples(docs, labels, deobfuscator)
        return ToxicityModel(
            deobfuscator,
            _select_explanatory_features(self._candidates(examples), examples),
        )

    def _examples(
        self, docs: DataFrame, labels: DataFrame, deobfuscator: Deobfuscator
    ) -> DataFrame:
        """Build (deobfuscated `text`, `toxic`) examples, deduplicated by MinHash and label."""
        toxic = F.max(F.col("toxic").cast("boolean")).alias("toxic")
        doc_labels = (
            labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(toxic)
        )
        sample = stored(
            doc_labels.orderBy(F.xxhash64("doc_id")).limit(self.max_examples)
        )
        train_df = docs.select("doc_id", valid_text()).join(
            broadcast_if_small(sample), "doc_id"
        )
        deobfuscator_bc = docs.sparkSession.sparkContext.broadcast(deobfuscator)

        def deobfuscate(texts: Ragged) -> Columns:
            deobfuscated = deobfuscator_bc.value.restore_batch(texts)
            return {
                "text": deobfuscated.to_binary(),
                "min_hash": _compute_min_hashes(deobfuscated),
            }

        examples = map_texts(
            train_df.drop("doc_id"), deobfuscate, "text binary, min_hash long"
        )
        return stored(
            examples.groupBy("min_hash", "toxic").agg(F.min("text").alias("text"))
        )

    def _candidates(self, examples: DataFrame) -> ToxicFeatures:
        prior = examples.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
        if prior in (None, 0, 1):
            return ToxicFeatures(np.zeros(0, np.int64), np.zeros(0), np.zeros(0))
        counts = (
            count_keys(examples, _extract_labelled_features)
            .groupBy(F.shiftright("key", 1).alias("feature"))
            .agg(
                F.sum("count").alias("n"),
                F.sum(F.col("key") % 2 * F.col("count")).alias("toxic"),
            )
        )
        n_toxic = F.col("toxic")
        n_clean = F.col("n") - F.col("toxic")
        rate = (n_toxic + prior) / (F.col("n") + 1)
        evidence = n_toxic * F.log(rate / prior) + n_clean * F.log(
            (1 - rate) / (1 - prior)
        )
        strength = (rate - prior) / (1 - prior)
        top_features = (
            counts.select(
                "feature", evidence.alias("evidence"), strength.alias("strength")
            )
            .where(
                (F.col("evidence") >= self.min_evidence)
                & (F.col("strength") >= _MIN_STRENGTH)
            )
            .orderBy(F.desc("evidence"), "feature")
            .limit(self.max_cues)
        )
        return ToxicFeatures(
            *[column.to_numpy() for column in top_features.toArrow().columns]
        )


def _select_explanatory_features(
    candidates: ToxicFeatures, examples: DataFrame
) -> ToxicFeatures:
    """Keep candidates that explain a toxic text, re-estimating each on the texts it applies to."""
    candidates_bc = examples.sparkSession.sparkContext.broadcast(candidates)
    cell_counts = count_keys(
        examples, lambda piece: _compute_count_cells(candidates_bc.value, piece)
    ).toArrow()
    counts = np.zeros((len(_TALLIES), len(candidates) + 1))
    counts.flat[cell_counts["key"].to_numpy()] = cell_counts["count"].to_numpy()

    (n_clean, n_toxic, n_explanatory), no_cue_counts = counts[:, :-1], counts[:, -1]
    strength = np.minimum(
        (n_toxic + candidates.strength) / (n_toxic + n_clean + 1), candidates.strength
    )
    mask = (n_explanatory > 0) & (strength >= _MIN_STRENGTH)
    background = (
        no_cue_counts[_TOXIC] / no_cue_counts.sum() if no_cue_counts[_CLEAN] else 0.0
    )
    return ToxicFeatures(
        candidates.features[mask], candidates.evidence[mask], strength[mask], background
    )


def _compute_count_cells(cues: ToxicFeatures, examples: pa.RecordBatch) -> np.ndarray:
    """Return the flat indices to increment in a `_TALLIES`-by-cue count matrix.

    The last column counts texts without any cue.
    """
    is_toxic = examples["toxic"].to_numpy(zero_copy_only=False)
    words = cues.of_words(Ragged.of_texts(examples["text"]))
    text_cues = cues.of_texts(words)
    best_cues = words.values.min(axis=1)

    ranked = words.with_values(best_cues).distinct()
    first = ranked.offsets[words.owners]
    last = first + np.minimum(ranked.lengths[words.owners], _EXPLANATIONS) - 1
    is_near_best = (
        cues.evidence[best_cues] >= _SHARE_OF_BEST * cues.evidence[ranked.values[first]]
    )
    explanatory = words.values[
        is_toxic[words.owners] & is_near_best & (best_cues <= ranked.values[last])
    ]

    labels = np.where(is_toxic, _TOXIC, _CLEAN)
    cells = [
        (labels[text_cues.owners], text_cues.values),
        (labels[text_cues.lengths == 0], len(cues)),
        (_EXPLAINS, explanatory[explanatory < len(cues)]),
    ]
    return np.concatenate([counter * (len(cues) + 1) + cue for counter, cue in cells])


def _extract_features(texts: Ragged) -> Ragged:
    """Return a row of 62-bit hashes per word: the whole word, followed by its stems."""
    starts, ends = texts.runs(LETTER(texts.values))
    stops = [
        ends.values,
        *[np.minimum(ends.values, starts.values + size) for size in _STEM_BYTES],
    ]
    hashes = np.stack(
        [hash_slices(texts.values, starts.values, stop) for stop in stops], axis=1
    )
    # Invert stem hashes to distinguish a stem from a whole word with the same spelling.
    hashes[:, 1:] = ~hashes[:, 1:]
    return starts.with_values((hashes >> 2).view(np.int64))


def _compute_min_hashes(texts: Ragged) -> np.ndarray:
    """Return the minimum hash over each text's word trigrams and the full text.

    Most near-duplicates share this value.
    """
    min_hashes = hash_slices(texts.values, texts.offsets[:-1], texts.offsets[1:])
    trigrams = hash_ngrams(hash_words(texts, LETTER), 3)
    np.minimum.at(min_hashes, trigrams.owners, trigrams.values)
    return min_hashes.view(np.int64)


def _extract_labelled_features(piece: pa.RecordBatch) -> np.ndarray:
    """Return each text's distinct features, with its label packed into the lowest bit."""
    words = _extract_features(Ragged.of_texts(piece["text"]))
    features = Ragged(
        words.values.ravel(), words.offsets * words.values.shape[1]
    ).distinct()
    return (
        features.values << 1
        | piece["toxic"].to_numpy(zero_copy_only=False)[features.owners]
    )
