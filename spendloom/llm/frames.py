"""Shared Spark helpers for the text operators: row keys, materialization and Arrow batching."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendloom.llm.ragged import Ragged, lengths_to_offsets, run_starts
from spendloom.session import preferred_settings
from spendloom.workspace import materialize

Columns = Mapping[str, np.ndarray | pa.Array]

KEY_TYPE = "struct<id: long, text: long>"
SPANS_TYPE = "array<struct<start: long, end: long>>"

# NumPy uses tens of bytes per byte of text. This keeps its arrays close to the CPU cache size.
SLICE_BYTES = 1 << 20
MAX_BROADCAST_CELLS = 500_000
_COUNTED_KEYS_PER_TASK = 2_000_000

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def row_key(docs: DataFrame) -> Column:
    """Build a document key that tolerates null or reused ids. Duplicate rows share a key."""
    return F.struct(
        F.xxhash64(docs["doc_id"]).alias("id"), F.xxhash64(docs["text"]).alias("text")
    )


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add the row key and return (`key`, `doc_id`, `text`)."""
    return docs.select(row_key(docs).alias("key"), "doc_id", "text")


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared folder and clean up its upstream shuffle files."""
    with preferred_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def broadcast_if_small(df: DataFrame, cells: Column | None = None) -> DataFrame:
    """Broadcast a materialized join input if its count is small; otherwise Spark shuffles it.

    Rows must be narrow, unless `cells` gives the number of small elements in each row.
    """
    size = df.count() if cells is None else df.agg(F.sum(cells)).first()[0] or 0
    return F.broadcast(df) if size <= MAX_BROADCAST_CELLS else df


def semi_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is in the `key` column of `keys`."""
    keys = broadcast_if_small(stored(keys.select("key").distinct()))
    return docs.join(keys, row_key(docs) == keys["key"], "left_semi")


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is not in the `key` column of `keys`."""
    keys = broadcast_if_small(stored(keys.select("key").distinct()))
    return docs.join(keys, row_key(docs) == keys["key"], "left_anti")


def bucket_count(spark: SparkSession, n_items: int, items_per_bucket: int) -> int:
    """Return the buckets needed for `n_items`, as a multiple of the shuffle partition count."""
    n_partitions = _shuffle_partitions(spark)
    return n_partitions * max(ceil(n_items / items_per_bucket / n_partitions), 1)


def group_by_bucket(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `bucket` and `keys`, partitioning buckets round-robin to avoid skew from hashing."""
    bucketed = df.withColumn("bucket", F.col("bucket").cast("int"))
    partitioned = bucketed.repartitionById(
        _shuffle_partitions(df.sparkSession), "bucket"
    )
    return partitioned.groupBy("bucket", *keys)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `size` bytes or elements of `column`.

    Python workers are reused across tasks, so unused Arrow memory is released after each batch.
    """
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        row_offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
        starts = np.flatnonzero(run_starts(row_offsets // size))
        for start, length in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, length)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    column: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice from `slice_batches`. It must return columns in `schema` order."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, size):
            yield pa.record_batch(dict(func(batch)))

    return df.mapInArrow(map_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[Ragged], Columns],
    added_schema: str,
    column: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Replace a string or binary `column` with the columns that `func` computes from its bytes.

    `added_schema` is the DDL schema of the new columns.
    """
    added_fields = StructType.fromDDL(added_schema)
    df = df.drop(*set(added_fields.names) - {column})
    passthrough = df.drop(column).schema

    def map_batch(batch: pa.RecordBatch) -> Columns:
        computed = func(Ragged.of_texts(batch[column]))
        return {name: batch[name] for name in passthrough.names} | dict(computed)

    return map_slices(
        df, map_batch, StructType([*passthrough, *added_fields]), column, size
    )


def count_keys(
    df: DataFrame, extract_keys: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return (`key`, `count`) for the integers from `extract_keys`, pre-aggregating per task."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by("key", use_threads=False)
        return groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        for batch in slice_batches(batches):
            keys, counts = np.unique(extract_keys(batch), return_counts=True)
            pending.append(pa.table({"key": keys.astype(np.int64), "count": counts}))
            if sum(map(len, pending)) > _COUNTED_KEYS_PER_TASK:
                pending = [merge_counts(pending)]
                if 2 * len(pending[0]) > _COUNTED_KEYS_PER_TASK:
                    yield from pending.pop().to_batches()
        if pending:
            yield from merge_counts(pending).to_batches()

    partial_counts = df.mapInArrow(count_partition, "key long, count long")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
