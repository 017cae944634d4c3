"""Landing zone that stores raw vendor responses so that any load can be replayed."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.dates import DayRange
from spendloom.ingest.payloads import entries_sql, parse_bodies, expr_by_vendor
from spendloom.ingest.vendors import DEFAULT_VENDORS, Vendor, belongs_to
from spendloom.operators.joins import lookup_join
from spendloom.schemas import DATE, LONG, REPORT_RESPONSES, STRING, schema_of
from spendloom.session import run_concurrently, partition_discovery_settings
from spendloom.sinks.partitioned_table import PartitionedTable
from spendloom.sources.tables import build_file_stream_reader, read_responses
from spendloom.workspace import cached, generate_output_path, scratch_space

# `body` is stored as a JSON string so that a malformed payload cannot corrupt the next line.
# `fetched_at` is stored as a string because Spark's JSON timestamp format drops microseconds.
_LANDING_SCHEMA = schema_of(
    response_id=LONG, account_key=LONG, fetched_at=STRING, body=STRING, ds=DATE
)

_RESPONSES_PER_FILE = 5_000

_JSON_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    # Allow bodies of any length, and fail on corrupt files instead of returning null rows.
    "maxStringLen": str(2**31 - 1),
    "mode": "FAILFAST",
}


@dataclass(frozen=True)
class LandingZone:
    """Stores responses as gzipped JSON Lines under `<root>/<network>/ds=<yyyy-MM-dd>`."""

    spark: SparkSession
    root: str
    vendors: Sequence[Vendor] = DEFAULT_VENDORS

    def land(self, responses: DataFrame) -> None:
        """Append responses that are not already in the landing zone.

        Bodies are scanned once, and a single shuffle handles both deduplication and file layout.
        """
        vendor_responses = responses.where(belongs_to(self.vendors)).select(
            *REPORT_RESPONSES.names
        )
        counts = vendor_responses.groupBy("network", "ds").count().collect()
        if not counts:
            return
        files_per_day = ceil(max(count for _, _, count in counts) / _RESPONSES_PER_FILE)
        partition_keys = ["network", "ds", "file"]
        with scratch_space(self.spark):
            partitioned_df = (
                self._unseen(vendor_responses, {day for _, day, _ in counts})
                .withColumn(
                    "file", F.pmod(F.xxhash64("response_id"), F.lit(files_per_day))
                )
                .repartition(*partition_keys)
                .dropDuplicates([*partition_keys, "response_id"])
            )
            with partition_discovery_settings(self.spark), cached(partitioned_df):
                tasks = {
                    v.network: partial(self._land_network, v, partitioned_df)
                    for v in self.vendors
                }
                run_concurrently(self.spark, tasks)

    def read(self, days: DayRange | None = None) -> DataFrame:
        """Read responses for `days` (default: all days) in the schema the loaders expect."""
        return self._read(days and days.days())

    def stream(self, files_per_batch: int = 10_000) -> DataFrame:
        """Read landed responses as a streaming DataFrame with the same schema as `read`."""
        reader = build_file_stream_reader(self.spark, files_per_batch).options(
            **_JSON_OPTIONS
        )
        # A file stream infers partition columns from the files present at startup. Parsing the
        # date from each file path also works for a network that has no files yet.
        day = F.to_date(
            F.regexp_extract("_metadata.file_path", r"/ds=([^/]+)/[^/]+$", 1)
        )
        patterns = [
            f"{self._folders(vendor).path}/ds=*/part-*" for vendor in self.vendors
        ]
        streams = [
            reader.json(pattern, _LANDING_SCHEMA).withColumn("ds", day)
            for pattern in patterns
        ]
        return self._as_responses(streams)

    def _folders(self, vendor: Vendor) -> PartitionedTable:
        path = f"{self.root}/{vendor.network}"
        return PartitionedTable(
            self.spark, path, _LANDING_SCHEMA, "ds", "json", _JSON_OPTIONS
        )

    def _read(self, days: Collection[date] | None) -> DataFrame:
        return self._as_responses(
            [self._folders(vendor).read(days) for vendor in self.vendors]
        )

    def _unseen(self, responses: DataFrame, days: set[date]) -> DataFrame:
        if not any(days & self._folders(vendor).days() for vendor in self.vendors):
            return responses
        # Semi-join on IDs alone first, which usually leaves few or none to anti-join to full rows.
        existing_ids = (
            self._read(days)
            .select("response_id")
            .join(responses, "response_id", "semi")
        )
        return lookup_join(responses, existing_ids, ["response_id"], "anti")

    def _land_network(self, vendor: Vendor, partitioned_df: DataFrame) -> None:
        self._folders(vendor).append_as_dealt(
            partitioned_df.where(belongs_to([vendor]))
        )

    def _as_responses(self, vendor_dfs: Sequence[DataFrame]) -> DataFrame:
        labelled_dfs = [
            df.withColumn("network", F.lit(vendor.network))
            for vendor, df in zip(self.vendors, vendor_dfs, strict=True)
        ]
        responses = reduce(DataFrame.unionByName, labelled_dfs).select(
            *REPORT_RESPONSES.names
        )
        return responses.withColumn("fetched_at", F.to_timestamp_ntz("fetched_at"))


def count_records(
    responses: DataFrame, vendors: Sequence[Vendor] = DEFAULT_VENDORS
) -> DataFrame:
    """Count each response's records without validation; null if the body has no record array."""
    count = expr_by_vendor(vendors, lambda vendor: f"array_size({entries_sql(vendor)})")
    return parse_bodies(responses, vendors).select(
        "response_id",
        "network",
        "ds",
        "account_key",
        count.cast("long").alias("record_count"),
    )


def landed_json_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write raw responses to the landing zone, then read them back and count their records.

    Returns one row per distinct response. The record count is null if the body has no record
    array. Reruns do not create duplicates.
    """
    zone = LandingZone(spark, output or generate_output_path(spark, "landing"))
    zone.land(read_responses(spark, data_dir))
    return count_records(zone.read())
