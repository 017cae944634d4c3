"""Streaming daily aggregations. State holds one row per day and network or edition."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spendloom.functions.dates import month_start
from spendloom.functions.metrics import cost_per_install
from spendloom.funnel.rows import totals, with_numeric_measures
from spendloom.reports.audience import headline_sums, segment_day
from spendloom.schemas import DATE, DOUBLE, LONG, STRING, schema_of
from spendloom.session import session_settings
from spendloom.sinks.partitioned_table import PartitionedTable
from spendloom.sources.tables import stream_table
from spendloom.streaming.job import StreamJob
from spendloom.workspace import cached

_MAX_STATE_STORES = 16


class DailyTotals(StreamJob):
    """A streaming aggregation that upserts changed rows into a table partitioned by month."""

    keys: list[str]
    schema: StructType

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Aggregate the stream by `keys` into rows matching `schema`."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start with shuffle partitions capped, avoiding thousands of empty state stores on a cluster."""
        setting = "spark.sql.shuffle.partitions"
        num_partitions = min(int(self.spark.conf.get(setting)), _MAX_STATE_STORES)
        with session_settings(self.spark, {setting: num_partitions}):
            return super().start(stream, every)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.withColumn("month", month_start("date"))) as updates_df:
            self._totals().upsert(updates_df, self.keys)

    def result(self) -> DataFrame:
        return self._totals().read().drop("month")

    def _totals(self) -> PartitionedTable:
        return self.table("totals", schema_of(self.schema, month=DATE), "month")


class NetworkTotals(DailyTotals):
    """Computes row count, spend, installs and cost per install by date and network."""

    keys = ["date", "network"]
    schema = schema_of(
        date=DATE,
        network=STRING,
        row_count=LONG,
        spend=DOUBLE,
        installs=DOUBLE,
        cpi=DOUBLE,
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            with_numeric_measures(stream.where(F.col("network").isNotNull()))
            .groupBy(*self.keys)
            .agg(F.count("*").alias("row_count"), *totals("spend", "installs"))
            .select("*", cost_per_install())
        )


class AudienceTotals(DailyTotals):
    """Computes headline audience KPIs by edition and date."""

    keys = ["edition", "date"]
    schema = schema_of(
        edition=STRING,
        date=DATE,
        mhu=LONG,
        dau_28=LONG,
        mhdau=LONG,
        dau=LONG,
        installs=LONG,
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_df = stream.where(F.col("edition").isNotNull())
        return valid_df.groupBy("edition", segment_day()).agg(*headline_sums())


def stream_network_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update daily spend, installs and cost per install by network.

    Returns one row per date and network. Late-arriving rows always count towards their event date.
    """
    return NetworkTotals(spark, output).run(
        stream_table(spark, data_dir, "funnel"), every
    )


def stream_kpi_overview(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each edition's daily audience KPIs as market-level rows arrive.

    Returns one row per edition and date, with the same metrics as `kpi_overview`.
    """
    return AudienceTotals(spark, output).run(
        stream_table(spark, data_dir, "kpi_segments"), every
    )
