"""Repartition rows into bounded-size partitions with one shuffle that later steps can reuse."""

import math
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.operators.joins import null_safe_join
from spendloom.schemas import DATE, INT, schema_of

SALT_COLUMN = "_share"

# A task can group and sort this many rows of a few hundred bytes in memory without spilling.
ROWS_PER_TASK = 500_000

_NUM_BUCKETS = 4096
_SKEW_THRESHOLD = 10_000


def count_rows_per_day(df: DataFrame, day_column: str) -> dict[date, int]:
    """Return the row count per day. The collected result is bounded by the number of days."""
    return dict(df.groupBy(day_column).count().collect())


def repartition_by_day(
    df: DataFrame, day_column: str, keys: Sequence[str], sizes: Mapping[date, int]
) -> DataFrame:
    """Repartition `df` by day, splitting large days by a hash of `keys`.

    `sizes` holds row counts from `count_rows_per_day`, or estimates. The added `SALT_COLUMN`
    identifies each split. Grouping by it, the day and the keys needs no further shuffle, nor does
    writing the result by day. There is no map-side aggregation, so the input should have no hot
    keys.
    """
    splits_per_day = [math.ceil(size / ROWS_PER_TASK) for size in sizes.values()]
    layout = df.sparkSession.createDataFrame(
        pa.table(
            {
                day_column: list(sizes),
                "_pieces": splits_per_day,
                "_last": list(accumulate(splits_per_day)),
            }
        ),
        schema_of(**{day_column: DATE}, _pieces=INT, _last=INT),
    )
    salt = F.zeroifnull(F.col("_last") - F.pmod(F.hash(*keys), "_pieces"))
    joined = null_safe_join(df, F.broadcast(layout), [day_column], "left")
    # Small splits share a partition. Target half capacity to leave headroom for an extra split.
    target_partitions = math.ceil(2 * sum(sizes.values()) / ROWS_PER_TASK)
    num_partitions = min(
        sum(splits_per_day),
        max(target_partitions, df.sparkSession.sparkContext.defaultParallelism),
    )
    return joined.select(*df.columns, salt.alias(SALT_COLUMN)).repartitionById(
        num_partitions or 1, SALT_COLUMN
    )


def crowded(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching all hot keys, or None if there are none.

    Keys are counted in a fixed number of hash buckets to keep the shuffle small, so the predicate
    may also match a few other keys through hash collisions.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = max(2 * sum(bucket_sizes.values()) / _NUM_BUCKETS, _SKEW_THRESHOLD)
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size >= threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


def deduplicate_hot_keys(
    df: DataFrame, keys: Sequence[str], sizes: Mapping[date, int]
) -> DataFrame:
    """Deduplicate keys that could cause oversized partitions. Other keys may keep duplicates."""
    is_hot = (
        crowded(df, keys) if max(sizes.values(), default=0) > ROWS_PER_TASK else None
    )
    if is_hot is None:
        return df
    return df.where(~is_hot).union(df.where(is_hot).dropDuplicates(list(keys)))
