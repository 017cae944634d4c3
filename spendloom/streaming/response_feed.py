"""Streaming jobs that ingest and monitor vendor responses."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.numbers import sum_money, ratio
from spendloom.ingest.daily_tables import Warehouse
from spendloom.ingest.payloads import (
    ACCOUNT_DAY_KEYS,
    RESPONSE_ORDER,
    UNREADABLE,
    is_valid_response,
    validate,
)
from spendloom.ingest.vendors import DEFAULT_VENDORS, Vendor
from spendloom.operators.joins import lookup_join
from spendloom.operators.running import with_previous_value
from spendloom.schemas import (
    DATE,
    DOUBLE,
    LONG,
    RESPONSE_HEADER,
    STRING,
    TIMESTAMP,
    schema_of,
)
from spendloom.sinks.partitioned_table import PartitionedTable, get_distinct_days
from spendloom.sources.tables import stream_table
from spendloom.streaming.job import StreamJob
from spendloom.workspace import cached

_VERDICT_SCHEMA = schema_of(RESPONSE_HEADER, verdict=STRING)

_HEALTH_SCHEMA = schema_of(
    network=STRING,
    hour_start=TIMESTAMP,
    responses=LONG,
    failures=LONG,
    unreadable=LONG,
    failure_rate=DOUBLE,
    fetch_day=DATE,
)

_FAILURE_SCHEMA = schema_of(
    response_id=LONG,
    network=STRING,
    account_key=LONG,
    ds=DATE,
    recovery_id=LONG,
    recovery_seconds=LONG,
)


class IncrementalIngest(StreamJob):
    """Incrementally updates the daily tables with the same logic and results as the batch loads."""

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        vendors: Sequence[Vendor] = DEFAULT_VENDORS,
    ):
        super().__init__(spark, location)
        self.vendors = vendors
        self.warehouse = Warehouse(spark, self.location)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Micro-batches get no filter pushdown, so per-network loads would each scan every file.
        self.warehouse.load_together(self.vendors, batch)

    def result(self) -> DataFrame:
        vendor_dfs = [
            self.warehouse.common_rows(vendor, ["spend"]) for vendor in self.vendors
        ]
        combined_df = reduce(DataFrame.unionByName, vendor_dfs)
        return combined_df.groupBy("network", "account_key", "date", "response_id").agg(
            F.count("*").alias("row_count"), sum_money("spend").alias("spend")
        )


class PayloadHealth(StreamJob):
    """Counts distinct responses and failures per network and fetch hour."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return validate(stream).withColumn(
            "fetch_day", F.col("fetched_at").cast("date")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        log_table = self.table(
            "verdicts", schema_of(_VERDICT_SCHEMA, fetch_day=DATE), "fetch_day"
        )
        with cached(batch):
            self._health().replace_days(
                compute_hourly_health(_append_and_read_log(log_table, batch))
            )

    def result(self) -> DataFrame:
        return self._health().read().drop("fetch_day")

    def _health(self) -> PartitionedTable:
        return self.table("health", _HEALTH_SCHEMA, "fetch_day")


class FailureRecovery(StreamJob):
    """Tracks failed responses, each unresolved until a valid one follows for its account-day."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return validate(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        log_table = self.table("verdicts", _VERDICT_SCHEMA, "ds")
        with cached(batch):
            verdicts = _append_and_read_log(log_table, batch)
            failed_keys = (
                verdicts.where(~is_valid_response())
                .select(*ACCOUNT_DAY_KEYS)
                .distinct()
            )
            affected_keys = failed_keys.intersect(
                batch.select(*ACCOUNT_DAY_KEYS).distinct()
            )
            history = lookup_join(verdicts, affected_keys, ACCOUNT_DAY_KEYS, "semi")
        with cached(match_failures_to_recoveries(history)) as failures:
            self._failures().upsert(failures, ["response_id"])

    def result(self) -> DataFrame:
        return self._failures().read()

    def _failures(self) -> PartitionedTable:
        return self.table("failures", _FAILURE_SCHEMA, "ds")


def compute_hourly_health(verdicts: DataFrame) -> DataFrame:
    """Aggregate deduplicated response verdicts by network and hour."""
    # Avoid `date_trunc`, which would convert the timestamp through the session time zone.
    hours = F.make_dt_interval(hours=F.hour("fetched_at"))
    hour_start = (F.col("fetch_day").cast("timestamp_ntz") + hours).alias("hour_start")
    counts = verdicts.groupBy("network", "fetch_day", hour_start).agg(
        F.count("*").alias("responses"),
        F.count_if(~is_valid_response()).alias("failures"),
        F.count_if(F.col("verdict") == UNREADABLE).alias("unreadable"),
    )
    return counts.withColumn("failure_rate", ratio("failures", "responses"))


def match_failures_to_recoveries(verdicts: DataFrame) -> DataFrame:
    """Match each failure in deduplicated `verdicts` to the first valid response at or after it."""
    # In descending time order, with valid responses first on ties, the recovery is the nearest
    # preceding valid response.
    sort_order = [
        F.desc("fetched_at"),
        is_valid_response().desc(),
        F.desc("response_id"),
    ]
    valid_response = F.when(is_valid_response(), F.struct(*RESPONSE_ORDER))
    matched_df = with_previous_value(
        verdicts, ACCOUNT_DAY_KEYS, sort_order, valid_response, "recovery"
    )
    time_to_recovery = F.col("recovery.fetched_at") - F.col("fetched_at")
    return matched_df.where(~is_valid_response()).select(
        "response_id",
        *ACCOUNT_DAY_KEYS,
        F.col("recovery.response_id").alias("recovery_id"),
        time_to_recovery.cast("long").alias("recovery_seconds"),
    )


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each network's daily table, handling out-of-order responses.

    Returns one row per loaded account-day with its current response ID, row count and total spend.
    """
    responses = stream_table(spark, data_dir, "report_responses")
    return IncrementalIngest(spark, output).run(responses, every)


def stream_payload_health(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor vendor response failure rates to detect outages before they affect reports.

    Returns one row per network and fetch hour. Redelivered responses are counted once.
    """
    responses = stream_table(spark, data_dir, "report_responses")
    return PayloadHealth(spark, output).run(responses, every)


def stream_failure_recovery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track time to recovery for failed requests, and which failures are still unresolved.

    Returns one row per failed response. `recovery_id` identifies the first valid response for the
    same account-day at or after the failure, and is null until one arrives.
    """
    responses = stream_table(spark, data_dir, "report_responses")
    return FailureRecovery(spark, output).run(responses, every)


def _append_and_read_log(log_table: PartitionedTable, batch: DataFrame) -> DataFrame:
    """Append the batch's new responses to the log and return all rows in the batch's partitions."""
    log_table.append_new(batch, ["response_id"])
    return log_table.read(get_distinct_days(batch, log_table.day_column))
