"""Reconcile vendor metrics with the funnel and check their internal consistency."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.numbers import round_to_six_decimals, exact_sum, ratio
from spendloom.ingest.unified import VendorRows
from spendloom.ingest.vendors import DEFAULT_VENDORS, DIGITAL_TURBINE, belongs_to
from spendloom.sources.tables import read_funnel

_CENT = Decimal("0.01")


def reconcile_spend(vendor_stats: DataFrame, funnel: DataFrame) -> DataFrame:
    """Compare vendor and funnel spend per date, network and campaign name.

    A difference of less than one cent counts as a `match`.
    """
    keys = ["date", "network", "campaign_name"]
    vendor_spend = vendor_stats.select(
        *keys, F.zeroifnull("spend").alias("vendor_spend")
    )
    funnel_spend = funnel.select(*keys, F.zeroifnull("spend").alias("funnel_spend"))
    # Grouping the union acts as a null-safe full outer join with a single shuffle.
    totals = (
        vendor_spend.unionByName(funnel_spend, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *[exact_sum(name).alias(name) for name in ("vendor_spend", "funnel_spend")]
        )
    )
    difference = round_to_six_decimals(
        F.zeroifnull("funnel_spend") - F.zeroifnull("vendor_spend")
    )
    status = (
        F.when(F.col("funnel_spend").isNull(), "vendor_only")
        .when(F.col("vendor_spend").isNull(), "funnel_only")
        .when(F.abs(difference) < _CENT, "match")
        .otherwise("differs")
    )
    return totals.withColumns({"difference": difference, "status": status})


def count_reported_cpi_errors(vendor_stats: DataFrame) -> DataFrame:
    """Count rows whose `cpi` is missing or off by more than a cent, per account and campaign."""
    installs = F.col("installs")
    # Multiplying instead of dividing keeps the check exact, so an error of exactly one cent passes.
    implied_spend = F.col("cpi").try_cast("decimal(17,9)") * installs
    spend_error = F.abs(implied_spend - F.col("spend").try_cast("decimal(28,9)"))
    # Fall back to doubles for values that overflow the decimal types.
    approx_cpi_error = round_to_six_decimals(
        F.abs(F.col("cpi") - ratio("spend", installs))
    )
    exceeds_tolerance = F.coalesce(
        spend_error > installs * _CENT, approx_cpi_error > _CENT
    )
    return (
        vendor_stats.where(F.col("spend").isNotNull() & (installs > 0))
        .groupBy("account_key", "campaign_id")
        .agg(
            F.count("*").alias("rows_checked"),
            F.count_if(F.col("cpi").isNull()).alias("cpi_missing"),
            F.count_if(exceeds_tolerance).alias("cpi_wrong"),
            ratio(exact_sum("spend"), F.sum(installs)).alias("cpi"),
        )
    )


def reconcile_funnel_spend(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Find discrepancies between funnel spend and vendor-billed spend.

    Returns one row per date, network and campaign name in either source. The `status` is `match`,
    `differs`, `vendor_only` or `funnel_only`.
    """
    vendor_stats = VendorRows(spark, data_dir, warehouse).read("campaign_name", "spend")
    return reconcile_spend(
        vendor_stats, read_funnel(spark, data_dir).where(belongs_to(DEFAULT_VENDORS))
    )


def vendor_cpi_audit(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Validate the cost per install reported by digital_turbine, which is loaded unchanged.

    Returns one row per account and campaign, with counts of missing and incorrect values and the
    recomputed CPI.
    """
    source = VendorRows(spark, data_dir, warehouse, [DIGITAL_TURBINE])
    return count_reported_cpi_errors(
        source.read("campaign_id", "spend", "installs", "cpi")
    )
