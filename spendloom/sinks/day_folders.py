"""Helpers for listing `<column>=<yyyy-MM-dd>` partitions and clearing stale ones after a write."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import SparkSession

from spendloom.functions.dates import DayRange
from spendloom.schemas import STRING, schema_of
from spendloom.sources.tables import create_empty_df
from spendloom.workspace import Folder


def list_day_partitions(
    spark: SparkSession,
    path: str,
    column: str = "date",
    day_range: DayRange | None = None,
) -> set[date]:
    """Return the partition dates under `path`, optionally limited to `day_range`."""
    partition_specs = [name.partition("=") for name in Folder(spark, path).names()]
    days = {
        date.fromisoformat(day) for name, _, day in partition_specs if name == column
    }
    return (
        {day for day in days if day_range.first <= day <= day_range.last}
        if day_range
        else days
    )


def truncate_table(spark: SparkSession, path: str) -> None:
    """Remove all rows under `path`. The empty write is partitioned, so it creates no data file."""
    empty_writer = create_empty_df(
        spark, schema_of(value=STRING, part=STRING)
    ).write.partitionBy("part")
    empty_writer.option("partitionOverwriteMode", "static").mode("overwrite").text(path)


@contextmanager
def replacing(
    spark: SparkSession, path: str, column: str, days: DayRange | None
) -> Iterator[None]:
    """Truncate the partitions in `days` (all if None) that the block does not overwrite.

    Dynamic partition overwrite alone leaves stale rows in partitions that receive no new data.
    """
    target_days = list_day_partitions(spark, path, column, days)
    folders = [Folder(spark, f"{path}/{column}={day}") for day in sorted(target_days)]
    previous_listings = [folder.names() for folder in folders]
    yield
    for folder, old_names in zip(folders, previous_listings, strict=True):
        if any(name.startswith("part-") for name in old_names & folder.names()):
            truncate_table(spark, folder.path)
