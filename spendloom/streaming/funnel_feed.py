"""Streaming jobs for funnel deduplication and ad set spend alerts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.dates import timestamp_ntz_literal, is_in_days, shift_days
from spendloom.funnel.rows import ADSET_KEYS, get_named_campaign_rows, totals
from spendloom.reports.spend_changes import SPENDS, day_over_day
from spendloom.schemas import BOOLEAN, DATE, DOUBLE, FUNNEL, LONG, STRING, schema_of
from spendloom.sinks.partitioned_table import PartitionedTable, get_distinct_days
from spendloom.sources.tables import stream_table
from spendloom.streaming.job import StreamJob
from spendloom.workspace import cached, materialize

ALERT_THRESHOLD = 100

_ADSET_DAY_SCHEMA = schema_of(**dict.fromkeys(ADSET_KEYS, STRING), date=DATE)
_SPEND_LOG_SCHEMA = schema_of(_ADSET_DAY_SCHEMA, batch_id=LONG, spend=DOUBLE)
_ALERT_SCHEMA = schema_of(
    _ADSET_DAY_SCHEMA, **dict.fromkeys(SPENDS, DOUBLE), withdrawn=BOOLEAN
)


class CleanFunnel(StreamJob):
    """Deduplicates funnel rows, using the output table as deduplication state.

    Duplicates share `loaded_at`, so the table is partitioned by load date. Each batch only scans
    rows in its own load time range, however many past dates its late-arriving rows cover.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Spark supports Parquet data skipping on numeric columns, but not on TIMESTAMP_NTZ.
        load_second = F.timestamp_diff(
            "SECOND", timestamp_ntz_literal(datetime.min), "loaded_at"
        )
        return stream.withColumns(
            {"load_day": F.to_date("loaded_at"), "load_second": load_second}
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Not cached: a backlog would compete with the aggregation for memory and is cheap to reread.
        clean_table = self._clean()
        candidate_filter = _in_batch_load_window(batch) if clean_table.days() else None
        clean_table.append_new(batch, FUNNEL.names, candidate_filter)

    def result(self) -> DataFrame:
        return self._clean().read().to(FUNNEL)

    def _clean(self) -> PartitionedTable:
        return self.table(
            "clean", schema_of(FUNNEL, load_day=DATE, load_second=LONG), "load_day"
        )


class SpendAlerts(StreamJob):
    """Flags ad sets whose spend changes by at least `threshold` dollars day over day.

    Each batch's totals are appended to a log, and only the ad sets in the batch are re-evaluated.
    A late-arriving row can create, update or withdraw alerts for its own date and the next.
    Withdrawn alerts are soft-deleted so they remain visible to consumers who already acted on them.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        threshold: float = ALERT_THRESHOLD,
    ):
        super().__init__(spark, location)
        self.threshold = threshold
        self.spend_log = self.table("spend_log", _SPEND_LOG_SCHEMA)
        self.alerts = self.table("alerts", _ALERT_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_named_campaign_rows(stream.select(*_ADSET_DAY_SCHEMA.names, "spend"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.alerts.recover()
        daily_spend = batch.groupBy(*_ADSET_DAY_SCHEMA.names).agg(*totals("spend"))
        with cached(daily_spend.withColumn("batch_id", F.lit(batch_id))) as batch_spend:
            self.alerts.upsert(
                materialize(self._changed_alerts(batch_spend, batch_id)), ADSET_KEYS
            )
            self.spend_log.append_new(
                batch_spend, [*_ADSET_DAY_SCHEMA.names, "batch_id"]
            )

    def result(self) -> DataFrame:
        return self.alerts.read().where(~F.col("withdrawn")).drop("withdrawn")

    def _changed_alerts(self, batch_spend: DataFrame, batch_id: int) -> DataFrame:
        batch_days = get_distinct_days(batch_spend, "date")
        affected_days = batch_days | shift_days(batch_days, 1)
        logged_spend = self.spend_log.read(affected_days | shift_days(batch_days, -1))
        prior_spend = logged_spend.where(F.col("batch_id") < batch_id).join(
            batch_spend, ADSET_KEYS, "semi"
        )

        changes = day_over_day(prior_spend.unionByName(batch_spend)).withColumnRenamed(
            "report_day", "date"
        )
        breaches = changes.where(
            is_in_days("date", affected_days)
            & (F.abs("spend_change") >= self.threshold)
        )
        active_df = breaches.withColumn("withdrawn", F.lit(False))

        existing_df = (
            self.alerts.read(affected_days)
            .where(~F.col("withdrawn"))
            .join(batch_spend, ADSET_KEYS, "semi")
        )
        withdrawn_df = existing_df.join(
            active_df, _ADSET_DAY_SCHEMA.names, "anti"
        ).withColumn("withdrawn", F.lit(True))
        return active_df.join(existing_df, _ALERT_SCHEMA.names, "anti").unionByName(
            withdrawn_df
        )


def stream_funnel_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate the funnel stream so that repeated loads do not double-count spend.

    Duplicates match on every column and are detected no matter how late they arrive.
    """
    return CleanFunnel(spark, output).run(
        stream_table(spark, data_dir, "funnel"), every
    )


def stream_spend_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = ALERT_THRESHOLD,
    every: str | None = None,
) -> DataFrame:
    """Maintain alerts for ad sets with large day-over-day spend changes.

    Returns one row per ad set and date where spend differs from the previous day by at least
    `threshold` dollars. Both days must have data. Alerts are updated as late rows arrive.
    """
    return SpendAlerts(spark, output, threshold).run(
        stream_table(spark, data_dir, "funnel"), every
    )


def _in_batch_load_window(batch: DataFrame) -> Column:
    """Build a predicate matching rows within any of the batch's per-day load time ranges."""
    daily_bounds = (
        batch.groupBy("load_day")
        .agg(F.min("load_second"), F.max("load_second"))
        .collect()
    )
    predicates = [
        f"load_second BETWEEN {first} AND {last}" for _, first, last in daily_bounds
    ]
    return F.expr(" OR ".join(predicates) or "false")
