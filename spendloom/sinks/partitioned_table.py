"""A file-based, date-partitioned table with idempotent writes."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendloom.errors import UnfinishedWriteError
from spendloom.functions.dates import DayRange, is_in_days
from spendloom.operators.dealing import (
    SALT_COLUMN,
    repartition_by_day,
    count_rows_per_day,
    deduplicate_hot_keys,
)
from spendloom.operators.joins import lookup_join, null_safe_join
from spendloom.schemas import STRING, schema_of
from spendloom.session import partition_discovery_settings
from spendloom.sinks.day_folders import truncate_table, replacing, list_day_partitions
from spendloom.sources.tables import create_empty_df
from spendloom.workspace import Folder, materialize, scratch_space

log = logging.getLogger(__name__)

_SLICE = "slice"
_PENDING = ".pending"
_RECOVERED = ".recovered"
_VACATED = "_vacated-"


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table stored under `<path>/<day_column>=<yyyy-MM-dd>`.

    A write reads and replaces only the partitions present in its input, so cost scales with the
    change rather than the table. Finding those partitions evaluates the input more than once, so
    cache expensive DataFrames.

    Spark can only overwrite whole partitions. In a `sliced` table, each file has its own
    subpartition within its day, so `upsert` rewrites only the files containing a replaced group.
    """

    spark: SparkSession
    path: str
    schema: StructType
    day_column: str = "date"
    file_format: str = "parquet"
    format_options: Mapping[str, str] = field(default_factory=dict)
    sliced: bool = False

    def days(self) -> set[date]:
        """Return the dates that have a partition directory."""
        return list_day_partitions(self.spark, self.path, self.day_column)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read `days`, or all days if None. A table that was never written reads as empty."""
        if self._unfinished_rewrites():
            raise UnfinishedWriteError(
                f"{self.path} is not whole; run its last write again"
            )
        existing_days = self.days()
        return self._read_days(
            existing_days if days is None else existing_days.intersection(days)
        ).drop(_SLICE)

    def replace_days(self, df: DataFrame, as_dealt: bool = False) -> None:
        """Overwrite the date partitions present in `df`.

        Set `as_dealt` to skip the shuffle when `df` is already partitioned by day.
        """
        self._require_whole_days()
        self.recover()
        self._overwrite(self._conformed(df) if as_dealt else self._arranged(df))

    def replace_range(
        self, df: DataFrame, days: DayRange | None, as_dealt: bool = False
    ) -> None:
        """Overwrite `days` (all if None) with `df`, truncating partitions that get no new rows."""
        self.recover()
        filtered_df = df.where(days.contains(self.day_column)) if days else df
        with replacing(self.spark, self.path, self.day_column, days):
            self.replace_days(filtered_df, as_dealt)

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Write new partitions as is; rewrite existing ones with `merge_fn(existing, incoming)`."""
        self._require_whole_days()
        self.recover()
        overlapping_days = self._stored_days_of(df)
        is_existing_day = is_in_days(self.day_column, overlapping_days)
        self._overwrite(self._arranged(df.where(~is_existing_day)))
        if overlapping_days:
            self._rewrite(
                self._arranged(
                    merge_fn(
                        self._read_days(overlapping_days), df.where(is_existing_day)
                    )
                )
            )

    def append_new(
        self,
        df: DataFrame,
        keys: Sequence[str],
        scan_filter: Column | None = None,
        sizes: Mapping[date, int] | None = None,
    ) -> None:
        """Deduplicate `df` and append the rows whose `keys` are not yet in their date partition.

        `scan_filter` prunes the scan. It must match every existing row with an incoming row's keys.
        `sizes` takes the exact result of `count_rows_per_day`, if the caller already has it.
        """
        self.recover()
        sizes = count_rows_per_day(df, self.day_column) if sizes is None else sizes
        new_df = deduplicate_hot_keys(self._conformed(df), keys, sizes)
        with scratch_space(self.spark):
            if overlapping_days := self.days().intersection(sizes):
                existing_df = self._read_days(overlapping_days)
                existing_df = (
                    existing_df
                    if scan_filter is None
                    else existing_df.where(scan_filter)
                )
                # An anti join alone would shuffle the existing partitions. With a semi join first,
                # a small incoming batch is broadcast and the partitions are only scanned.
                matched_keys_df = lookup_join(
                    existing_df.select(*keys), new_df.select(*keys), keys, "semi"
                )
                new_df = null_safe_join(new_df, matched_keys_df, keys, "anti")
            # A single shuffle both co-locates duplicates and partitions the rows by day.
            repartitioned_df = repartition_by_day(new_df, self.day_column, keys, sizes)
            self._append(
                self._in_new_slices(
                    repartitioned_df.dropDuplicates([SALT_COLUMN, *keys]).drop(
                        SALT_COLUMN
                    )
                )
            )

    def append_as_dealt(self, df: DataFrame) -> None:
        """Append `df` without a shuffle. Each Spark partition writes one file per day it holds."""
        self.recover()
        self._append(self._in_new_slices(self._conformed(df)))

    def upsert(
        self, df: DataFrame, keys: Sequence[str], version_columns: Sequence[str] = ()
    ) -> None:
        """Upsert `df`, replacing whole groups of existing rows with the same day and `keys`.

        An existing group is kept if its `version_columns` are greater than the incoming group's.
        Only partitions containing a replaced group are rewritten; new groups are appended. Groups
        left by an interrupted append count as existing on the next run and are replaced in full.
        """
        self.recover()
        df = self._conformed(df)
        join_keys = list(dict.fromkeys([self.day_column, *keys]))
        overlapping_days = self._stored_days_of(df)
        if not overlapping_days:
            self._append(self._arranged(df))
            return
        with scratch_space(self.spark):
            existing_df = self._read_days(overlapping_days).withColumn(
                "_folder", self._folder_name()
            )
            conflicts_df = materialize(
                _find_conflicting_groups(existing_df, df, join_keys, version_columns)
            )
            replaced_df = conflicts_df.where("_replaced").withColumn(
                "_home", F.array_min("_folders")
            )
            self._append(
                self._arranged(null_safe_join(df, conflicts_df, join_keys, "anti"))
            )

            # Collects one row per directory, so it is no larger than the listing of these days.
            by_partition = replaced_df.withColumn(
                "name", F.explode("_folders")
            ).groupBy("name")
            receives_updates = dict(
                by_partition.agg(F.bool_or(F.col("name") == F.col("_home"))).collect()
            )
            if receives_updates:
                unchanged_df = null_safe_join(
                    self._read_folders(sorted(receives_updates)),
                    replaced_df,
                    join_keys,
                    "anti",
                )
                updates_df = null_safe_join(df, replaced_df, join_keys, "inner")
                updates_df = updates_df.withColumn(
                    _SLICE, F.substring_index("_home", "=", -1)
                )
                merged_df = unchanged_df.union(
                    updates_df.select(unchanged_df.columns)
                ).hint("rebalance", *self._levels())
                self._rewrite(
                    merged_df,
                    vacated=[
                        name for name in receives_updates if not receives_updates[name]
                    ],
                )

    def compact(self, days: Iterable[date]) -> None:
        """Compact the small files that frequent appends leave in `days` into fewer, larger ones."""
        self.recover()
        days = self.days().intersection(days)
        partitions_to_clear = self._day_folders(days) if self.sliced else []
        self._rewrite(self._arranged(self.read(days)), vacated=partitions_to_clear)

    def recover(self) -> None:
        """Replay interrupted rewrites from the journal. Called at the start of every write."""
        for entry_id in self._unfinished_rewrites():
            log.warning("finishing a stopped rewrite of %s", self.path)
            self._publish(entry_id)
            self._journal().mark(entry_id + _RECOVERED)

    def _rewrite(self, partitioned_df: DataFrame, vacated: Sequence[str] = ()) -> None:
        """Overwrite partitions with rows derived from them. `vacated` partitions may end up empty.

        Spark replaces a partition by deleting it and then moving the new one in. A failure between
        the two would lose data, so the rows are first staged in the journal for `recover`.
        """
        journal, entry_id = self._journal(), uuid4().hex
        staging_dir = Folder(self.spark, f"{journal.path}/{entry_id}")
        with partition_discovery_settings(partitioned_df.sparkSession):
            partitioned_df.write.partitionBy(*self._levels()).parquet(staging_dir.path)
        for name in vacated:
            staging_dir.mark(_VACATED + quote(name, safe=""))
        journal.mark(entry_id + _PENDING)
        self._publish(entry_id)
        journal.remove(entry_id + _PENDING)
        journal.remove(entry_id)

    def _journal(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_journal")

    def _unfinished_rewrites(self) -> list[str]:
        names = self._journal().names()
        return [
            n for n in names if n + _PENDING in names and n + _RECOVERED not in names
        ]

    def _publish(self, entry_id: str) -> None:
        """Apply a journal entry. Its files are partitioned like the table, avoiding a shuffle."""
        staging_dir = Folder(self.spark, f"{self._journal().path}/{entry_id}")
        for marker in staging_dir.names():
            if marker.startswith(_VACATED):
                name = unquote(marker.removeprefix(_VACATED))
                truncate_table(self.spark, f"{self.path}/{name}")
        with partition_discovery_settings(self.spark):
            self._overwrite(
                self.spark.read.schema(self._stored_schema()).parquet(staging_dir.path)
            )

    def _levels(self) -> list[str]:
        """Return the partition columns, outermost first."""
        return [self.day_column, _SLICE] if self.sliced else [self.day_column]

    def _stored_schema(self) -> StructType:
        return schema_of(self.schema, **({_SLICE: STRING} if self.sliced else {}))

    def _require_whole_days(self) -> None:
        if self.sliced:
            raise ValueError(f"{self.path} has slices, which an overwrite would miss")

    def _folder_name(self) -> Column:
        return F.concat_ws(
            "/", *[F.concat_ws("=", F.lit(name), name) for name in self._levels()]
        )

    def _day_folders(self, days: set[date]) -> list[str]:
        return [f"{self.day_column}={day}" for day in sorted(days)]

    def _stored_days_of(self, df: DataFrame) -> set[date]:
        existing_days = self.days()
        return existing_days and existing_days & get_distinct_days(df, self.day_column)

    def _read_days(self, days: set[date]) -> DataFrame:
        return self._read_folders(self._day_folders(days))

    def _read_folders(self, names: Sequence[str]) -> DataFrame:
        schema = self._stored_schema()
        if not names:
            return create_empty_df(self.spark, schema)
        partition_paths = [f"{self.path}/{name}" for name in names]
        reader = self.spark.read.options(basePath=self.path, **self.format_options)
        with partition_discovery_settings(self.spark):
            return reader.load(partition_paths, self.file_format, schema).to(schema)

    def _conformed(self, df: DataFrame) -> DataFrame:
        if missing_columns := set(self.schema.names) - set(df.columns):
            raise ValueError(
                f"rows for {self.path} lack the columns {sorted(missing_columns)}"
            )
        return df.to(self.schema)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Conform and rebalance `df`: a small day gets one file, a large one spans many tasks."""
        return self._in_new_slices(
            self._conformed(df).hint("rebalance", self.day_column)
        )

    def _in_new_slices(self, df: DataFrame) -> DataFrame:
        slice_id = F.concat(F.lit(f"w{uuid4().hex[:16]}-"), F.spark_partition_id())
        return df.withColumn(_SLICE, slice_id) if self.sliced else df

    def _overwrite(self, partitioned_df: DataFrame) -> None:
        self._write(partitioned_df, "overwrite", {"partitionOverwriteMode": "dynamic"})

    def _append(self, partitioned_df: DataFrame) -> None:
        # With the default attempt ID, this would also commit files left over from a killed write.
        attempt_options = {"mapreduce.job.application.attempt.id": uuid4().int % 2**31}
        self._write(partitioned_df, "append", attempt_options)

    def _write(
        self, partitioned_df: DataFrame, mode: str, options: Mapping[str, str | int]
    ) -> None:
        writer = partitioned_df.write.partitionBy(*self._levels()).options(
            **self.format_options
        )
        with partition_discovery_settings(partitioned_df.sparkSession):
            writer.save(self.path, self.file_format, mode, **options)


def get_distinct_days(df: DataFrame, day_column: str) -> set[date]:
    """Collect the distinct dates in `df`. The result stays small regardless of the row count."""
    return {day for (day,) in df.select(day_column).distinct().collect()}


def _find_conflicting_groups(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Return groups in both inputs, with `_folders` and whether the existing one is `_replaced`."""
    version = F.struct(*version_columns) if version_columns else F.lit(0)
    # Deduplicate first; otherwise taking the max of a struct would sort every row.
    existing_versions_df = existing_df.select(
        *keys, "_folder", version.alias("_stored")
    ).distinct()
    incoming_versions_df = incoming_df.select(*keys, version.alias("_fresh")).distinct()
    groups = existing_versions_df.unionByName(
        incoming_versions_df, allowMissingColumns=True
    ).groupBy(*keys)
    return groups.agg(
        (F.max("_fresh") >= F.max("_stored")).alias("_replaced"),
        F.collect_set("_folder").alias("_folders"),
    ).dropna(subset="_replaced")
