"""Ordered window calculations for groups too large for a single task.

A regular window processes each group in one task. These operators range-partition the rows evenly,
apply the window within each partition, and carry each group's state across partition boundaries.
A boundary splits at most one group, so there are fewer carry rows than partitions. Rows with equal
sort keys land in the same partition, so sort keys should be mostly unique.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spendloom.functions.numbers import ColumnOrName
from spendloom.operators.joins import lookup_join
from spendloom.workspace import materialize

_SLICE, _STEP = "_slice", "_step"


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a running sum per group for each measure, including the current row; nulls count as 0."""
    partitioned = _range_partition(df, keys, order_by)
    partition_state = partitioned.groupBy(_SLICE, *keys).agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()]
    )
    carry_window = _preceding_rows_window(keys, _SLICE)
    carry = F.struct(*[F.sum(name).over(carry_window).alias(name) for name in measures])
    joined = _join_partition_carry(
        partitioned,
        partition_state,
        keys,
        F.when(F.count("*").over(carry_window) > 0, carry),
    )

    running_window = _preceding_rows_window([_SLICE, *keys], _STEP).rowsBetween(
        Window.unboundedPreceding, 0
    )
    totals = [
        (
            F.zeroifnull(F.sum(expr).over(running_window))
            + F.zeroifnull(F.col("_carry")[name])
        ).alias(name)
        for name, expr in measures.items()
    ]
    return joined.select(*df.columns, *totals)


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add `output_column` with the last non-null `value` from the preceding rows in each group."""
    partitioned = _range_partition(df, keys, order_by)
    partition_state = partitioned.groupBy(_SLICE, *keys).agg(
        F.max_by(value, F.when(value.isNotNull(), F.col(_STEP))).alias(output_column)
    )
    carry = F.last(output_column, ignorenulls=True).over(
        _preceding_rows_window(keys, _SLICE)
    )
    joined = _join_partition_carry(partitioned, partition_state, keys, carry)

    previous_in_partition = F.last(value, ignorenulls=True).over(
        _preceding_rows_window([_SLICE, *keys], _STEP)
    )
    return joined.select(
        *df.columns, F.coalesce(previous_in_partition, "_carry").alias(output_column)
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to keep them stable across reads.
    id_columns = {
        _SLICE: F.spark_partition_id(),
        _STEP: F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*keys, *order_by).withColumns(id_columns))


def _preceding_rows_window(keys: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_partition_carry(
    partitioned: DataFrame,
    partition_state: DataFrame,
    keys: Sequence[str],
    carry: Column,
) -> DataFrame:
    carry_df = partition_state.select(_SLICE, *keys, carry.alias("_carry")).dropna(
        subset="_carry"
    )
    return lookup_join(partitioned, carry_df, [_SLICE, *keys])
