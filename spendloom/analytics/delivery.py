"""Ad delivery breakdowns that require the granularity of the vendor reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.functions.dates import week_start
from spendloom.functions.metrics import cost_per_install
from spendloom.functions.numbers import exact_sum, ratio, total
from spendloom.funnel.rows import totals
from spendloom.ingest.unified import VendorRows
from spendloom.ingest.vendors import DEFAULT_VENDORS, FACEBOOK
from spendloom.operators.joins import lookup_join
from spendloom.workspace import materialize

# Ad hierarchy levels, from top to bottom, mapped to their id columns.
_LEVELS = {
    "account": "account_key",
    "campaign": "campaign_id",
    "adset": "adset_id",
    "ad": "ad_id",
}

_AD_COLUMNS = ["campaign_id", "adset_id", "ad_id", "spend", "impressions", "clicks"]


def aggregate_by_country(df: DataFrame) -> DataFrame:
    """Aggregate weekly metrics by network and country, including the share of network spend."""
    weekly = df.groupBy(
        week_start("date").alias("week_start"), "network", "country_code"
    ).agg(*totals("spend", "clicks", "installs"))
    network_spend = exact_sum("spend", Window.partitionBy("week_start", "network"))
    return weekly.select(
        "*",
        cost_per_install(),
        ratio("installs", "clicks").alias("install_rate"),
        ratio("spend", network_spend).alias("spend_share"),
    )


def rollup_by_ad_level(df: DataFrame) -> DataFrame:
    """Roll up delivery and cost to each level. Reach and frequency are omitted as non-additive."""
    id_cols = list(_LEVELS.values())
    measures = ["spend", "impressions", "clicks"]
    ad_totals = df.groupBy(*id_cols).agg(*totals(*measures))
    depth = len(id_cols) - F.bit_count(F.grouping_id())
    rollup = ad_totals.groupingSets(
        [id_cols[: i + 1] for i in range(len(id_cols))], *id_cols
    ).agg(
        F.element_at(F.lit(list(_LEVELS)), depth).alias("level"),
        *totals(*measures),
    )
    return rollup.select(
        "level",
        *id_cols,
        "spend",
        "impressions",
        "clicks",
        ratio("clicks", "impressions").alias("ctr"),
        ratio("spend", "clicks").alias("cpc"),
        (ratio("spend", "impressions") * 1000).alias("cpm"),
    )


def aggregate_by_ad_age(df: DataFrame, min_history_days: int = 7) -> DataFrame:
    """Compute each campaign's CTR by `age_weeks`, the number of full weeks since an ad's launch.

    A first impression counts as a launch only if the account's data starts at least
    `min_history_days` earlier. Other ads may predate the data, so their age is null.
    """
    campaign_keys = ["account_key", "campaign_id"]
    is_served = F.col("ad_id").isNotNull() & (F.col("impressions") > 0)
    delivery_aggs = [
        total(name, is_served).alias(name) for name in ("impressions", "clicks")
    ]
    ad_days = materialize(
        df.groupBy(*campaign_keys, "ad_id", "date").agg(*delivery_aggs)
    )
    account_starts = ad_days.groupBy("account_key").agg(
        F.min("date").alias("observed_from")
    )

    first_day = F.min("date").over(Window.partitionBy(*campaign_keys, "ad_id"))
    launch_known = F.datediff(first_day, "observed_from") >= min_history_days
    ctr_by_age = (
        lookup_join(ad_days.where(is_served), account_starts, ["account_key"])
        .withColumn(
            "age_weeks",
            F.when(launch_known, F.floor(F.datediff("date", first_day) / 7)),
        )
        .groupBy(*campaign_keys, "age_weeks")
        .agg(*totals("impressions", "clicks"))
        .withColumn("ctr", ratio("clicks", "impressions"))
    )
    age, ctr = F.col("age_weeks"), F.col("ctr")
    first_week_ctr = F.max(F.when(age == 0, ctr)).over(
        Window.partitionBy(*campaign_keys)
    )
    return ctr_by_age.withColumn(
        "ctr_kept", F.when(age.isNotNull(), ratio(ctr, first_week_ctr))
    )


def country_performance(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report cost per install by country for vendors that provide a country breakdown.

    One row per week (starting Monday), network and country, using the latest valid response for
    each account-day.
    """
    vendors = [vendor for vendor in DEFAULT_VENDORS if vendor.field_for("country_code")]
    source = VendorRows(spark, data_dir, warehouse, vendors)
    return aggregate_by_country(
        source.read("country_code", "spend", "clicks", "installs")
    )


def ad_hierarchy_rollup(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report Facebook ad delivery and cost, with subtotals for drill-down.

    One row per account, campaign, ad set and ad over all days. Ids below a row's `level` are null,
    so use `level` to distinguish a subtotal from a missing id.
    """
    return rollup_by_ad_level(
        VendorRows(spark, data_dir, warehouse, [FACEBOOK]).read(*_AD_COLUMNS)
    )


def ad_fatigue(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Measure Facebook ad fatigue per campaign to help schedule creative refreshes.

    One row per campaign and ad age in weeks. `ctr_kept` is the ratio of CTR to first-week CTR.
    Ads already running in their account's first week of data are grouped under a null age.
    """
    return aggregate_by_ad_age(
        VendorRows(spark, data_dir, warehouse, [FACEBOOK]).read(*_AD_COLUMNS)
    )
