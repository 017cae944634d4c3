"""Test the operators' shared utilities against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from spendloom.llm.frames import group_by_bucket, slice_batches
from spendloom.llm.hashing import NOT_BLANK, hash_words, winnow
from spendloom.llm.ragged import Ragged
from tests.llm import brute_force

ROWS = st.lists(st.lists(st.integers(0, 3), max_size=12), max_size=5)


def make_ragged(rows):
    return Ragged.of_lists(pa.array(rows, pa.list_(pa.uint64())))


@settings(max_examples=200)
@given(ROWS)
def test_sums_and_distinct_are_computed_per_row(rows):
    assert make_ragged(rows).sums().tolist() == list(map(sum, rows))
    assert make_ragged(rows).distinct().to_lists().to_pylist() == [
        sorted(set(row)) for row in rows
    ]


@settings(max_examples=200)
@given(st.lists(st.none() | st.text("aaaab\0é \n", max_size=40), min_size=1))
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashes = hash_words(
        Ragged.of_texts(pa.array(["cut off", *texts]).slice(1)), NOT_BLANK
    )
    words = [word for text in texts for word in brute_force.words(text)]
    assert hashes.lengths.tolist() == [len(brute_force.words(text)) for text in texts]
    pairs = set(zip(words, hashes.values.tolist(), strict=True))
    assert len(pairs) == len(set(words)) == len(np.unique(hashes.values))


@settings(max_examples=200)
@given(ROWS, st.integers(1, 7))
def test_winnowing_selects_leftmost_minimum_per_window(rows, width):
    hashes = make_ragged([[value << 40 for value in row] for row in rows])
    windows_by_row = [
        enumerate(brute_force.sliding_windows(row, width)) for row in rows
    ]
    expected = [
        sorted({i + window.index(min(window)) for i, window in windows})
        for windows in windows_by_row
    ]
    assert winnow(hashes, width).to_lists().to_pylist() == expected


def test_slices_preserve_rows_and_contain_at_most_one_oversized_text():
    texts = [None, "ab", "x" * 50, "y" * 50, "", "cd", "ef"]
    batch = pa.record_batch({"text": texts})
    chunks = [chunk["text"].to_pylist() for chunk in slice_batches([batch], size=8)]
    assert sum(chunks, []) == texts
    assert max(sum(len(text or "") for text in chunk) for chunk in chunks) < 60


def test_buckets_are_evenly_distributed_across_partitions(spark):
    def get_partition_id(bucket: pa.Table) -> pa.Table:
        return pa.table({"task": [TaskContext.get().partitionId()]})

    buckets = group_by_bucket(
        spark.range(240).selectExpr("id % 24 AS bucket", "0 AS other"), "other"
    )
    bucket_counts_df = (
        buckets.applyInArrow(get_partition_id, "task long").groupBy("task").count()
    )
    assert [count for _, count in bucket_counts_df.collect()] == [3] * 8
