"""Remove long duplicate substrings using a distributed merge sort of suffixes.

1. Select the anchor suffixes that cover each text's windows; see `suffix_anchors`. An anchor with
   a unique core cannot start a repeat, so it is not sorted.
2. Each task sorts its remaining suffixes and shuffles them as front-coded runs, partitioned into
   buckets by core.
3. Each bucket merges its runs with a loser tree that skips known common prefixes; see
   `sorted_runs`. This produces its partition of the sparse suffix array and the LCP array.
4. A window is repeated if another suffix matches its anchor both forward to the window's end,
   according to the LCP array, and backward to the window's start.

To handle skew, anchors whose core is too frequent for one bucket are replaced with finer ones,
whose longer cores spread them across buckets. If an entire window is that frequent, it is marked
as repeated based on its hash alone.

Texts are compared as bytes, and matches never cross text boundaries. All occurrences are removed,
including the first, so no copy of a duplicated text is retained. A span boundary may split a
multi-byte character, so the output is binary.

Passages of many short words can fall below the byte threshold. The same sort finds them after each
word is replaced with its 64-bit hash, which turns a word count into a fixed byte count.
"""

import zlib
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.frames import (
    KEY_TYPE,
    SPANS_TYPE,
    Columns,
    bucket_count,
    group_by_bucket,
    with_row_key,
    map_slices,
    map_texts,
    stored,
)
from spendloom.llm.hashing import NOT_BLANK, hash_words
from spendloom.llm.ragged import (
    Ragged,
    coverage_mask,
    is_duplicated,
    lengths_to_offsets,
)
from spendloom.llm.sorted_runs import Run, merge
from spendloom.llm.suffix_anchors import ANCHORS_SCHEMA, AnchorSelector

_RUNS_SCHEMA = f"""spread long, bucket long, shared array<short>, tails array<binary>,
    backwards array<binary>, places array<struct<key: {KEY_TYPE}, position: long>>"""
_RUN_BATCH_BYTES = 4 << 20
_HASH_BYTES = 8

# Maps texts to the bytes to compare. The result is recomputed in each task and never persisted.
_View = Callable[[Ragged], Ragged]


@dataclass(frozen=True)
class SuffixDedup:
    """Removes repeated substrings of at least `min_bytes`. Other fields only tune partitioning."""

    min_bytes: int = 400
    suffixes_per_bucket: int = 20_000
    suffixes_per_core: int = 2_000

    def __post_init__(self) -> None:
        if not 0 < self.min_bytes < 1 << 15:
            raise ValueError("min_bytes must lie between 1 and 32767")

    def remove(self, docs: DataFrame, report_words: int | None = None) -> DataFrame:
        """Remove repeats and return `doc_id`, `n_bytes`, the removed `spans` and the `kept` bytes.

        If `report_words` is set, also return the byte spans of repeated `passages` of at least that
        many words, ignoring whitespace differences, and their `n_repeated_words`. These are only
        reported and do not affect what is removed.
        """
        texts = with_row_key(docs)
        id_type = docs.schema["doc_id"].dataType.simpleString()
        schema = f"doc_id {id_type}, n_bytes long, spans {SPANS_TYPE}, kept binary"
        joined = texts
        process_batch = _remove_repeated_spans
        # Run the larger sort first, before the other one has written intermediate data to disk.
        if report_words is not None:
            word_dedup = replace(self, min_bytes=report_words * _HASH_BYTES)
            joined = joined.join(
                word_dedup._spans(texts, _word_hashes, "hash_spans"), "key", "left"
            )
            schema = f"{schema}, passages {SPANS_TYPE}, n_repeated_words long"
            process_batch = _remove_spans_and_find_passages
        joined = joined.join(self._spans(texts, _identity, "spans"), "key", "left")
        return map_slices(joined.drop("key"), process_batch, schema)

    def _spans(self, texts: DataFrame, view: _View, output_col: str) -> DataFrame:
        """Collect the repeated spans into `output_col` for each `key` whose `view` has any."""
        spans = F.collect_set(F.struct("start", "end")).alias(output_col)
        return stored(
            self._repeats(texts.drop("doc_id"), view).groupBy("key").agg(spans)
        )

    def _repeats(self, texts: DataFrame, view: _View) -> DataFrame:
        """Return possibly overlapping (`key`, `start`, `end`) spans that cover all repeats."""
        anchoring = AnchorSelector.widest(self.min_bytes)
        anchored = stored(
            map_texts(texts, partial(_choose_anchors, anchoring, view), ANCHORS_SCHEMA)
        )
        resolved_spans, runs = [], []
        while True:
            candidates = stored(texts.join(self._recurring(anchored), "key"))
            totals = [F.sum(F.size(name)) for name in ("rare", "common")]
            n_rare, n_common = candidates.agg(*totals).first()
            resolved_spans.append(anchored.select("key", F.inline("spans")))
            runs.append(self._runs(candidates, anchoring, view, n_rare or 0))
            skewed = candidates.where(F.size("common") > 0).drop("rare")
            if not n_common:
                break
            if anchoring.spread == 1:
                windows = skewed.select("key", F.explode("common").alias("start"))
                resolved_spans.append(
                    windows.withColumn("end", F.col("start") + self.min_bytes)
                )
                break
            refine = partial(_refine_anchors, anchoring, view)
            refined = map_slices(skewed, refine, f"key {KEY_TYPE}, {ANCHORS_SCHEMA}")
            texts = skewed.drop("common")
            anchored = stored(refined)
            anchoring = anchoring.finer

        def search_bucket(bucket: pa.Table) -> pa.Table:
            return _find_repeated_spans(
                AnchorSelector(self.min_bytes, bucket["spread"][0].as_py()), bucket
            )

        buckets = group_by_bucket(reduce(DataFrame.union, runs), "spread")
        matched_spans = buckets.applyInArrow(
            search_bucket, f"key {KEY_TYPE}, start long, end long"
        )
        return reduce(DataFrame.union, resolved_spans, matched_spans)

    def _recurring(self, anchored: DataFrame) -> DataFrame:
        """Return each `key`'s anchors with recurring cores, split into `rare` and `common`."""
        anchors = anchored.select("key", F.inline("anchors"))
        core_counts = stored(anchors.groupBy("core").count().where(F.col("count") > 1))
        is_common = F.col("count") > self.suffixes_per_core
        positions = [
            F.collect_set(F.when(condition, F.col("position"))).alias(name)
            for name, condition in (("rare", ~is_common), ("common", is_common))
        ]
        return stored(anchors.join(core_counts, "core").groupBy("key").agg(*positions))

    def _runs(
        self,
        candidates: DataFrame,
        anchoring: AnchorSelector,
        view: _View,
        n_suffixes: int,
    ) -> DataFrame:
        buckets = bucket_count(
            candidates.sparkSession, n_suffixes, self.suffixes_per_bucket
        )
        rare_candidates = candidates.where(F.size("rare") > 0).drop("common")
        build_runs = partial(_build_sorted_runs, anchoring, view, buckets)
        return map_slices(
            rare_candidates, build_runs, _RUNS_SCHEMA, size=_RUN_BATCH_BYTES
        )


def _identity(texts: Ragged) -> Ragged:
    return texts


def _word_hashes(texts: Ragged) -> Ragged:
    hashes = hash_words(texts, NOT_BLANK)
    return Ragged(hashes.values.view(np.uint8), hashes.offsets * _HASH_BYTES)


def _choose_anchors(anchoring: AnchorSelector, view: _View, texts: Ragged) -> Columns:
    return anchoring.choose(view(texts))


def _refine_anchors(
    anchoring: AnchorSelector, view: _View, piece: pa.RecordBatch
) -> Columns:
    texts = view(Ragged.of_texts(piece["text"]))
    anchors = Ragged.of_lists(piece["common"])
    return {"key": piece["key"], **anchoring.refine(texts, anchors)}


def _build_sorted_runs(
    anchoring: AnchorSelector, view: _View, buckets: int, piece: pa.RecordBatch
) -> Columns:
    """Build one run per bucket. Suffixes are truncated to a window and carry their left context."""
    texts = view(Ragged.of_texts(piece["text"])).to_binary().to_pylist()
    anchors = Ragged.of_lists(piece["rare"])
    by_bucket = defaultdict(list)
    for index, (row, pos) in enumerate(
        zip(anchors.owners, anchors.values.tolist(), strict=True)
    ):
        suffix = texts[row][pos : pos + anchoring.length]
        left_context = texts[row][max(pos - anchoring.spread + 1, 0) : pos][::-1]
        by_bucket[zlib.crc32(suffix[: anchoring.core]) % buckets].append(
            (suffix, left_context, index)
        )

    columns = [zip(*sorted(entries), strict=True) for entries in by_bucket.values()]
    suffixes, left_contexts, indices = zip(*columns, strict=True)
    lcps, tails = zip(*map(Run.of, suffixes), strict=True)
    order = Ragged.of_lists(pa.array(indices))
    keys = piece["key"].take(anchors.owners[order.values])
    return {
        "spread": np.full(len(by_bucket), anchoring.spread),
        "bucket": np.array(list(by_bucket)),
        "shared": pa.array(lcps, pa.list_(pa.int16())),
        "tails": pa.array(tails, pa.list_(pa.binary())),
        "backwards": pa.array(left_contexts, pa.list_(pa.binary())),
        "places": order.to_structs(key=keys, position=anchors.values[order.values]),
    }


def _find_repeated_spans(anchoring: AnchorSelector, bucket: pa.Table) -> pa.Table:
    """Return the span covered by each suffix's repeated windows, omitting suffixes with none."""
    runs = list(map(Run, bucket["shared"].to_pylist(), bucket["tails"].to_pylist()))
    run_ids, indices, lcps = np.array(list(merge(runs))).T
    suffix_array = (
        lengths_to_offsets([len(run.tails) for run in runs])[run_ids] + indices
    )
    left_contexts, locations = [
        bucket[name].combine_chunks().flatten().take(suffix_array)
        for name in ("backwards", "places")
    ]
    nearest, farthest = _compute_repeat_distances(
        anchoring, lcps, left_contexts.to_pylist()
    )
    positions = locations.field("position").to_numpy()
    spans = {
        "start": positions - farthest,
        "end": positions - nearest + anchoring.length,
    }
    return pa.table({"key": locations.field("key"), **spans}).filter(farthest >= 0)


def _compute_repeat_distances(
    anchoring: AnchorSelector, lcps: np.ndarray, left_contexts: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far before each sorted suffix its nearest and farthest repeated windows start.

    Both distances are -1 if it has none. Windows at the same distance are equal if their suffixes
    share an LCP interval and so do their left contexts (the preceding bytes, reversed) once sorted.
    """
    order = sorted(range(len(left_contexts)), key=left_contexts.__getitem__)
    left_lcps = np.array(Run.of([left_contexts[i] for i in order]).shared)
    left_ranks = np.argsort(order)
    max_right_lcps = np.maximum(lcps, np.roll(lcps, -1))
    max_left_lcps = np.maximum(left_lcps, np.roll(left_lcps, -1))[left_ranks]

    nearest, farthest = np.full((2, len(lcps)), -1)
    for distance in range(anchoring.spread):
        right_length = anchoring.length - distance
        candidates = np.flatnonzero(
            (max_right_lcps >= right_length) & (max_left_lcps >= distance)
        )
        right_intervals = np.cumsum(lcps < right_length)[candidates]
        left_intervals = np.cumsum(left_lcps < distance)[left_ranks[candidates]]
        repeated = candidates[is_duplicated(right_intervals << 32 | left_intervals)]
        nearest[repeated[farthest[repeated] < 0]] = distance
        farthest[repeated] = distance
    return nearest, farthest


def _remove_repeated_spans(piece: pa.RecordBatch) -> Columns:
    texts = Ragged.of_texts(piece["text"])
    starts, ends = [
        Ragged.of_lists(piece["spans"], field) for field in ("start", "end")
    ]
    row_offsets = texts.offsets[starts.owners]
    is_removed = coverage_mask(
        len(texts.values), row_offsets + starts.values, row_offsets + ends.values
    )
    lengths = texts.lengths - texts.count(is_removed)
    return {
        "doc_id": piece["doc_id"],
        "n_bytes": texts.lengths,
        "spans": texts.to_spans(is_removed),
        "kept": Ragged(
            texts.values[~is_removed], lengths_to_offsets(lengths)
        ).to_binary(),
    }


def _remove_spans_and_find_passages(piece: pa.RecordBatch) -> Columns:
    """Apply `_remove_repeated_spans` and map repeated word-hash spans back to text byte offsets."""
    texts = Ragged.of_texts(piece["text"])
    word_starts, word_ends = texts.runs(NOT_BLANK(texts.values))
    starts, ends = [
        Ragged.of_lists(piece["hash_spans"], field) for field in ("start", "end")
    ]
    word_offsets = word_starts.offsets[starts.owners]
    # Different hashes can share leading or trailing bytes, so count only those fully inside a span.
    bounds = (
        starts.values + _HASH_BYTES - 1
    ) // _HASH_BYTES, ends.values // _HASH_BYTES
    is_repeated = coverage_mask(
        len(word_starts.values), word_offsets + bounds[0], word_offsets + bounds[1]
    )
    passage_starts, passage_ends = word_starts.runs(is_repeated)
    row_offsets = texts.offsets[passage_starts.owners]
    start = word_starts.values[passage_starts.values]
    end = word_ends.values[passage_ends.values - 1]
    return {
        **_remove_repeated_spans(piece),
        "passages": passage_starts.to_structs(
            start=start - row_offsets, end=end - row_offsets
        ),
        "n_repeated_words": word_starts.count(is_repeated),
    }
