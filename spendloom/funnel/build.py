"""Join each network's spend with its attributed installs, after ingestion and before reporting.

Installs come only from the attribution feed. Vendors also report installs, but with different
counting rules and naming, so combining the two would double-count some. Names must match exactly;
`funnel_match_audit` reports the spend and installs left unmatched.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.functions.dates import DayRange
from spendloom.functions.numbers import sum_money, ratio, total
from spendloom.funnel.rows import MEASURES, sum_of
from spendloom.ingest.unified import VendorRows
from spendloom.ingest.vendors import DEFAULT_VENDORS, Vendor, belongs_to
from spendloom.operators.dealing import (
    SALT_COLUMN,
    crowded,
    repartition_by_day,
    count_rows_per_day,
)
from spendloom.operators.joins import lookup_join
from spendloom.schemas import FUNNEL
from spendloom.sinks.delimited import plain_decimal
from spendloom.sinks.partitioned_table import PartitionedTable
from spendloom.sources.tables import read_table
from spendloom.workspace import materialize, generate_output_path, scratch_space

_DETAILS = ["campaign_name", "adset_name", "country_code"]
_KEYS = ["date", "network", *_DETAILS]
_UNBILLED = {name: f"unbilled_{name}" for name in _DETAILS}


@dataclass(frozen=True)
class FunnelSources:
    """Funnel inputs: `spend` by date, network and detail dimensions, and attributed `installs`."""

    spend: DataFrame
    installs: DataFrame
    vendors: Sequence[Vendor] = DEFAULT_VENDORS

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        days: DayRange | None,
        warehouse: str | None,
    ) -> "FunnelSources":
        """Read current vendor spend, other networks' spend and installs, for `days` or all dates."""
        vendor_spend = VendorRows(spark, data_dir, warehouse).read(
            *_DETAILS, "spend", days=days
        )
        # Materialize because the rows are counted before aggregation and parsing is expensive.
        vendor_spend = materialize(vendor_spend.select(*_KEYS, "spend", "fetched_at"))
        other_spend, installs = [
            read_table(spark, data_dir, name).where(
                days.contains("date") if days else F.lit(True)
            )
            for name in ("other_network_spend", "attributed_installs")
        ]
        return cls(
            vendor_spend.unionByName(other_spend, allowMissingColumns=True), installs
        )

    def joined(self) -> DataFrame:
        """Join spend and paid installs at each network's finest billing grain, partitioned by day.

        Unmatched rows from either side are kept, as in a full outer join, so both spend and
        install totals are preserved.
        """
        regular, skewed = self._entries()
        totals = _sum_spend_and_installs(regular, [SALT_COLUMN, *_KEYS]).drop(
            SALT_COLUMN
        )
        return (
            totals
            if skewed is None
            else totals.union(
                _sum_spend_and_installs(skewed, _KEYS).hint("rebalance", "date")
            )
        )

    def funnel(self) -> DataFrame:
        """Convert `joined` to the funnel schema.

        `loaded_at` defaults to the end of the day for rows without a vendor response.
        """
        end_of_day = F.date_add("date", 1).cast("timestamp_ntz")
        columns = {
            "total_predicted_value": plain_decimal(F.col("total_predicted_value")),
            "loaded_at": F.coalesce("fetched_at", end_of_day),
        }
        return self.joined().withColumns(columns).to(FUNNEL)

    def allocated(self) -> DataFrame:
        """Allocate spend across the installs' own dimensions, keeping spend without installs."""
        regular, skewed = self._entries()
        # Only one group per billing key has spend, so the max equals the total.
        aggs = {"billed_spend": F.max("spend"), "billed_installs": F.sum("installs")}
        window = Window.partitionBy(SALT_COLUMN, *_KEYS)
        groups = _sum_spend_and_installs(
            regular, [SALT_COLUMN, *_KEYS, *_UNBILLED.values()]
        )
        allocations = _allocate_spend(
            groups.withColumns({name: agg.over(window) for name, agg in aggs.items()})
        )
        if skewed is None:
            return allocations
        # A window would shuffle all groups of a skewed billing key to a single task.
        groups = materialize(
            _sum_spend_and_installs(skewed, [*_KEYS, *_UNBILLED.values()])
        )
        billing_totals = groups.groupBy(*_KEYS).agg(
            *[agg.alias(name) for name, agg in aggs.items()]
        )
        return allocations.union(
            _allocate_spend(lookup_join(groups, billing_totals, _KEYS))
        )

    def match_rates(self) -> DataFrame:
        """Compute matched and unmatched totals and the install match rate per date and network."""
        has_installs = F.col("installs") > 0
        has_spend = F.col("spend").isNotNull()
        by_network = self.joined().groupBy("date", "network")
        totals = by_network.agg(
            sum_money("spend", has_installs).alias("matched_spend"),
            sum_money("spend", ~has_installs).alias("spend_without_installs"),
            total("installs", has_spend).alias("matched_installs"),
            total("installs", ~has_spend).alias("installs_without_spend"),
        )
        installs = F.col("matched_installs") + F.col("installs_without_spend")
        return totals.withColumn(
            "install_match_rate", ratio("matched_installs", installs)
        )

    def _entries(self) -> tuple[DataFrame, DataFrame | None]:
        """Union spend and installs, then split into repartitioned regular rows and any skewed rows.

        Most billing keys have too few rows to benefit from map-side aggregation, so they are
        shuffled once for all later steps. Skewed keys, such as a whole day of a network with no
        detail dimensions, are not repartitioned, so that many tasks can aggregate them.
        """
        spend = self.spend.select(*_KEYS, "spend", "fetched_at")
        combined = spend.unionByName(self._paid_installs(), allowMissingColumns=True)
        row_counts = count_rows_per_day(combined, "date")
        is_skewed = crowded(combined, _KEYS)
        if is_skewed is None:
            return repartition_by_day(combined, "date", _KEYS, row_counts), None
        return repartition_by_day(
            combined.where(~is_skewed), "date", _KEYS, row_counts
        ), combined.where(is_skewed)

    def _paid_installs(self) -> DataFrame:
        """Align paid installs with the billing keys, moving unbilled dimensions to `_UNBILLED`."""
        is_unbilled = {
            n: belongs_to([v for v in self.vendors if not v.field_for(n)])
            for n in _DETAILS
        }
        return self.installs.where(F.col("network").isNotNull()).withColumns(
            {name: F.when(~is_unbilled[name], F.col(name)) for name in _DETAILS}
            | {
                _UNBILLED[name]: F.when(is_unbilled[name], F.col(name))
                for name in _DETAILS
            }
            | {"is_install": F.lit(True)}
        )


def _sum_spend_and_installs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate spend and deduplicated installs by `keys`. An all-null measure sums to null."""
    fetched_at = F.max("fetched_at").alias("fetched_at")
    # Deduplicate installs and collapse each billing key's spend into a single row.
    grouped = df.groupBy(*df.drop("spend", "fetched_at").columns)
    deduplicated = grouped.agg(sum_of("spend"), fetched_at)
    return deduplicated.groupBy(*keys).agg(
        F.max("spend").alias("spend"),
        F.count("is_install").alias("installs"),
        sum_of("d7_retained", F.col("d7_active").cast("long")),
        sum_of("total_predicted_value", "predicted_value"),
        fetched_at,
    )


def _allocate_spend(groups: DataFrame) -> DataFrame:
    """Allocate `billed_spend` by install share. A billing key with no installs keeps its spend."""
    has_installs = F.col("installs") > 0
    share = F.when(has_installs, ratio("installs", "billed_installs")).otherwise(1.0)
    install_dimensions = {
        name: F.coalesce(name, unbilled) for name, unbilled in _UNBILLED.items()
    }
    return (
        groups.where(has_installs | (F.col("billed_installs") == 0))
        .withColumns({**install_dimensions, "spend": F.col("billed_spend") * share})
        .select(*_KEYS, *MEASURES)
    )


def build_funnel(
    spark: SparkSession,
    data_dir: str,
    days: DayRange | None = None,
    output: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Write and return a funnel table of all networks' spend and attributed installs.

    Each run overwrites the partitions for `days`, or the whole table if omitted. The result uses
    the funnel schema, so every report runs on it unchanged. Organic installs are excluded.
    """
    table = PartitionedTable(
        spark, output or generate_output_path(spark, "funnel"), FUNNEL
    )
    with scratch_space(spark):
        funnel = FunnelSources.read(spark, data_dir, days, warehouse).funnel()
        table.replace_range(funnel, days, as_dealt=True)
    return table.read()


def spend_allocation(
    spark: SparkSession,
    data_dir: str,
    days: DayRange | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Allocate spend to campaigns, ad sets and countries where a vendor provides no breakdown.

    Each `build_funnel` row is split across its installs' dimensions in proportion to install count.
    Spend without installs keeps its row, so daily totals are preserved.
    """
    return FunnelSources.read(spark, data_dir, days, warehouse).allocated()


def funnel_match_audit(
    spark: SparkSession,
    data_dir: str,
    days: DayRange | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Report the spend and installs that `build_funnel` could not match.

    Returns one row per date and network. A falling `install_match_rate` indicates missing spend or
    a naming mismatch between the attribution feed and a network.
    """
    return FunnelSources.read(spark, data_dir, days, warehouse).match_rates()
