"""Daily ad set summary, updated incrementally from newly loaded funnel rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.dates import timestamp_ntz_literal
from spendloom.functions.numbers import round_to_six_decimals
from spendloom.funnel.rows import (
    ADSET_KEYS,
    MEASURES,
    TEXT_MEASURES,
    get_named_campaign_rows,
    totals,
)
from spendloom.schemas import DATE, DOUBLE, INT, LONG, STRING, schema_of
from spendloom.settings import SUMMARY_CUTOFFS
from spendloom.sinks.partitioned_table import PartitionedTable
from spendloom.sources.tables import read_funnel
from spendloom.workspace import Folder, cached, generate_output_path

_KEYS = ["date", *ADSET_KEYS]

_CUTOFF_FORMAT = "%Y%m%dT%H%M%S%f"
_STARTED, _FINISHED = ".started", ".finished"


@dataclass(frozen=True)
class AdsetSummary:
    """Row counts and measure totals per date and ad set, partitioned by date at `path`."""

    spark: SparkSession
    path: str

    @property
    def table(self) -> PartitionedTable:
        """The summary table. `last_run` is the most recent run that contributed to each row."""
        key_types = dict.fromkeys(ADSET_KEYS, STRING)
        measure_types = dict.fromkeys(MEASURES, DOUBLE)
        schema = schema_of(
            date=DATE, **key_types, row_count=LONG, **measure_types, last_run=INT
        )
        return PartitionedTable(self.spark, self.path, schema)

    def add(self, funnel_df: DataFrame, run_number: int) -> None:
        """Merge rows into the summary, skipping summary rows that already include `run_number`."""
        increments_df = (
            get_named_campaign_rows(funnel_df)
            .groupBy(*_KEYS)
            .agg(F.count("*").alias("row_count"), *totals(*MEASURES))
            .withColumn("last_run", F.lit(run_number))
        )

        def add_increment(name: str) -> Column:
            needs_update = F.col("old.last_run").isNull() | (
                F.col("old.last_run") < run_number
            )
            return F.zeroifnull(f"old.{name}") + F.zeroifnull(
                F.when(needs_update, F.col(f"new.{name}"))
            )

        def merge_increments(
            existing_df: DataFrame, incoming_df: DataFrame
        ) -> DataFrame:
            joined_df = existing_df.alias("old").join(
                incoming_df.alias("new"), _KEYS, "full"
            )
            return joined_df.select(
                *_KEYS,
                round_to_six_decimals(add_increment("spend")).alias("spend"),
                *[
                    add_increment(name).alias(name)
                    for name in ["row_count", *TEXT_MEASURES]
                ],
                F.greatest("old.last_run", "new.last_run").alias("last_run"),
            )

        with cached(increments_df):
            self.table.merge(increments_df, merge_increments)

    def advance(
        self,
        funnel_df: DataFrame,
        until: datetime | None = None,
        load_ranges: Sequence[Row] = (),
    ) -> None:
        """Add the rows loaded after the previous run's cutoff, up to and including `until`.

        The cutoff defaults to the latest `loaded_at`. It is logged before the merge begins, so an
        interrupted run is completed with the same rows before a later one starts. `load_ranges`,
        from `collect_file_load_ranges`, lets a run skip files that contain none of its rows.
        """
        run_log = Folder(self.spark, f"{self.path}/_runs")
        if until is None:
            load_ranges = load_ranges or collect_file_load_ranges(funnel_df)
            until = _latest_load_time(load_ranges)
        if until and all(cutoff < until for cutoff in _list_cutoffs(run_log, _STARTED)):
            run_log.mark(until.strftime(_CUTOFF_FORMAT) + _STARTED)

        finished_cutoffs = _list_cutoffs(run_log, _FINISHED)
        previous_cutoff = None
        for run_number, cutoff in enumerate(_list_cutoffs(run_log, _STARTED), start=1):
            if cutoff not in finished_cutoffs:
                pruned_df = _prune_files(
                    funnel_df, load_ranges, previous_cutoff, cutoff
                )
                self.add(
                    _filter_by_load_time(pruned_df, previous_cutoff, cutoff), run_number
                )
                run_log.mark(cutoff.strftime(_CUTOFF_FORMAT) + _FINISHED)
            previous_cutoff = cutoff


def collect_file_load_ranges(funnel_df: DataFrame) -> list[Row]:
    """Collect the `first` and `last` load time of each `file`, at most one row per file.

    Spark does not push TIMESTAMP_NTZ filters down to Parquet, so without these ranges every run
    would scan the whole funnel.
    """
    by_file = funnel_df.groupBy(F.expr(_file_id(funnel_df)).alias("file"))
    ranges_df = by_file.agg(
        F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")
    )
    return ranges_df.dropna().collect()


def adset_daily_upsert(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime | None] = SUMMARY_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the daily ad set summary and return it.

    Each cutoff defines one run, which adds the rows loaded since the previous run. Late-arriving
    rows count toward their own date, and reruns are idempotent.
    """
    summary = AdsetSummary(
        spark, output or generate_output_path(spark, "adset_summary")
    )
    funnel_df = read_funnel(spark, data_dir)
    load_ranges = collect_file_load_ranges(funnel_df) if len(cutoffs) > 1 else ()
    for cutoff in cutoffs:
        summary.advance(funnel_df, cutoff, load_ranges)
    return summary.table.read()


def _list_cutoffs(run_log: Folder, suffix: str) -> list[datetime]:
    timestamps = [
        name.removesuffix(suffix) for name in run_log.names() if name.endswith(suffix)
    ]
    return sorted(
        datetime.strptime(timestamp, _CUTOFF_FORMAT) for timestamp in timestamps
    )


def _latest_load_time(load_ranges: Sequence[Row]) -> datetime | None:
    return max((row.last for row in load_ranges), default=None)


def _file_id(df: DataFrame) -> str:
    """Build SQL for a numeric ID of each row's source file, or 0 if there is no file metadata."""
    try:
        df.metadataColumn("_metadata")
    except AnalysisException:
        return "0"
    return "xxhash64(_metadata.file_path)"


def _prune_files(
    funnel_df: DataFrame,
    load_ranges: Sequence[Row],
    after: datetime | None,
    until: datetime,
) -> DataFrame:
    """Exclude only files known to be out of range, so newly added files are still read."""
    excluded_ids = [
        row.file
        for row in load_ranges
        if row.first > until or (after and row.last <= after)
    ]
    if not excluded_ids:
        return funnel_df
    # Use SQL because `isin` is slow to build for many values.
    return funnel_df.where(
        f"{_file_id(funnel_df)} NOT IN ({', '.join(map(str, excluded_ids))})"
    )


def _filter_by_load_time(
    funnel_df: DataFrame, after: datetime | None, until: datetime
) -> DataFrame:
    loaded_df = funnel_df.where(F.col("loaded_at") <= timestamp_ntz_literal(until))
    return (
        loaded_df.where(F.col("loaded_at") > timestamp_ntz_literal(after))
        if after
        else loaded_df
    )
