"""Test JDBC reads and writes against the embedded database that ships with Spark."""

from dataclasses import replace
from datetime import datetime
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from spendloom.functions.dates import DayRange
from spendloom.schemas import DATE, FUNNEL, LONG, schema_of
from spendloom.sources.database import Database
from tests.comparison import assert_same_rows
from tests.rows import day, create_df, funnel_row

CLICKS_SCHEMA = schema_of(account_key=LONG, date=DATE, clicks=LONG)
KEYS = ["account_key", "date"]
INITIAL_ROWS = [(1, day(0), 10), (1, day(0), 10), (2, day(0), 20), (1, day(1), 30)]


@pytest.fixture(scope="module")
def database(spark):
    return Database.of_session(spark)


def test_values_round_trip_in_any_time_zone(spark, database):
    # Cover both DST transitions, whether the timestamps are interpreted as local time or UTC.
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        *[datetime(2024, 11, 3, h, 30, 0, 1) for h in (1, 8, 9)],
    ]
    names = ["", None, " é\n🚀 ", "x" * 40_000]
    rows = [
        funnel_row(campaign_name=n, loaded_at=t)
        for n, t in zip(names, timestamps, strict=True)
    ]
    funnel_df = create_df(spark, FUNNEL, rows)
    database.create_if_absent("odd_values", funnel_df)
    database.create_if_absent("odd_values", funnel_df)
    assert_same_rows(database.read("odd_values", FUNNEL), funnel_df.collect())


def test_reads_single_day_in_parallel_with_predicate_pushdown(spark, database, capsys):
    rows = [(n, day(n % 2), n) for n in range(400)]
    database.create_if_absent("two_days", create_df(spark, CLICKS_SCHEMA, rows))
    day_df = database.read("two_days", CLICKS_SCHEMA, DayRange(day(0), day(0)))
    assert_same_rows(day_df, rows[::2])
    assert (
        day_df.select(F.spark_partition_id()).distinct().count() == database.connections
    )
    day_df.explain("formatted")
    assert "*LessThanOrEqual(date,2024-02-07)" in capsys.readouterr().out


def test_failed_insert_rolls_back_delete(spark, database):
    columns = '"account_key" BIGINT, "date" DATE, "clicks" BIGINT CHECK ("clicks" >= 0)'
    database.transact(f"CREATE TABLE made_elsewhere ({columns})")
    database.replace_groups(
        "made_elsewhere", create_df(spark, CLICKS_SCHEMA, INITIAL_ROWS), KEYS
    )
    with pytest.raises(Py4JJavaError, match="Constraint"):
        database.replace_groups(
            "made_elsewhere", create_df(spark, CLICKS_SCHEMA, [(1, day(0), -1)]), KEYS
        )
    assert_same_rows(database.read("made_elsewhere", CLICKS_SCHEMA), INITIAL_ROWS)

    database.replace_groups(
        "made_elsewhere", create_df(spark, CLICKS_SCHEMA, [(1, day(0), 11)]), KEYS
    )
    assert_same_rows(
        database.read("made_elsewhere", CLICKS_SCHEMA),
        [(1, day(0), 11), *INITIAL_ROWS[2:]],
    )


def test_large_load_commits_each_day_atomically(spark, database):
    columns = '"account_key" BIGINT, "date" DATE, "clicks" BIGINT CHECK ("clicks" >= 0)'
    database.transact(f"CREATE TABLE in_steps ({columns})")
    batched_db = replace(database, rows_per_transaction=1)
    batched_db.replace_groups(
        "in_steps", create_df(spark, CLICKS_SCHEMA, INITIAL_ROWS), KEYS
    )
    updated_rows = [(1, day(0), 11), (1, day(1), 31), (2, day(1), -1)]
    with pytest.raises(Py4JJavaError, match="Constraint"):
        batched_db.replace_groups(
            "in_steps", create_df(spark, CLICKS_SCHEMA, updated_rows), KEYS
        )
    assert_same_rows(
        database.read("in_steps", CLICKS_SCHEMA), [updated_rows[0], *INITIAL_ROWS[2:]]
    )


def test_task_retry_does_not_duplicate_rows_in_target_table(spark, database):
    original_jdbc = DataFrameWriter.jdbc
    staging_tables = []

    def duplicate_first_write(self, url, table, properties):
        staging_tables.append(table)
        for _ in range(2 if len(staging_tables) == 1 else 1):
            original_jdbc(self, url, table, "append", properties)

    with patch.object(DataFrameWriter, "jdbc", duplicate_first_write):
        database.create_if_absent(
            "retried", create_df(spark, CLICKS_SCHEMA, INITIAL_ROWS)
        )
    assert_same_rows(database.read("retried", CLICKS_SCHEMA), INITIAL_ROWS)
    assert not any(map(database.has_table, staging_tables))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_rejects_embedded_database_with_out_of_process_executors(master):
    session = SimpleNamespace(sparkContext=SimpleNamespace(master=master), conf={})
    with pytest.raises(RuntimeError, match="spark.spendloom.jdbc.url"):
        Database.of_session(session)


def test_reads_single_day_of_externally_created_table_in_parallel(spark, database):
    rows = [(key, day(0), 1) for key in [None, *range(-100, 100)]]
    create_df(spark, CLICKS_SCHEMA, rows).write.jdbc(database.url, "foreign_day")
    day_df = database.read("foreign_day", CLICKS_SCHEMA, DayRange(day(0), day(0)))
    assert_same_rows(day_df, rows)
    assert (
        day_df.select(F.spark_partition_id()).distinct().count() == database.connections
    )
