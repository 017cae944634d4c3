"""Test repartitioning into partitions of bounded size, with and without a hot key."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendloom.operators import dealing
from spendloom.operators.dealing import (
    crowded,
    repartition_by_day,
    count_rows_per_day,
    deduplicate_hot_keys,
)
from spendloom.schemas import DATE, LONG, schema_of
from spendloom.sinks.partitioned_table import PartitionedTable
from tests.comparison import assert_same_rows
from tests.rows import day, list_data_files, create_df, collect_tuples

SCHEMA = schema_of(date=DATE, key=LONG)
REGULAR_ROWS = [(day(0), key) for key in range(2_000)] + [
    (day(1), key) for key in range(10)
]
HOT_KEY_ROWS = [(day(0), None)] * 12_000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 500)


def test_splits_large_day_by_key_and_keeps_small_day_in_one_partition(spark):
    input_rows = [*REGULAR_ROWS, *REGULAR_ROWS, (None, 1)]
    df = create_df(spark, SCHEMA, input_rows)
    repartitioned_df = repartition_by_day(
        df, "date", ["key"], count_rows_per_day(df, "date")
    )
    assignments = collect_tuples(
        repartitioned_df.select("date", "key", F.spark_partition_id())
    )
    assert Counter(row[:2] for row in assignments) == Counter(input_rows)
    assert len(set(assignments)) == len(set(input_rows))
    assert (
        len({partition_id for date, _, partition_id in assignments if date == day(1)})
        == 1
    )
    assert (
        max(Counter(partition_id for _, _, partition_id in assignments).values()) < 600
    )


def test_distinguishes_hot_key_from_regular_keys(spark):
    assert crowded(create_df(spark, SCHEMA, REGULAR_ROWS), SCHEMA.names) is None
    df = create_df(spark, SCHEMA, REGULAR_ROWS + HOT_KEY_ROWS)
    assert (
        len(HOT_KEY_ROWS)
        <= df.where(crowded(df, SCHEMA.names)).count()
        < len(HOT_KEY_ROWS) + 10
    )


def test_deduplicates_hot_key_rows(spark):
    df = create_df(spark, SCHEMA, REGULAR_ROWS + HOT_KEY_ROWS)
    deduplicated_df = deduplicate_hot_keys(
        df, SCHEMA.names, count_rows_per_day(df, "date")
    )
    assert_same_rows(deduplicated_df, [*REGULAR_ROWS, HOT_KEY_ROWS[0]])


def test_appends_each_key_once_when_day_is_split_across_tasks(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA)
    for batch in ([], REGULAR_ROWS[::2] * 2, REGULAR_ROWS * 2 + HOT_KEY_ROWS):
        table.append_new(create_df(spark, SCHEMA, batch), SCHEMA.names)
    assert_same_rows(table.read(), [*REGULAR_ROWS, HOT_KEY_ROWS[0]])
    assert len(list_data_files(f"{table.path}/date={day(1)}")) == 2
