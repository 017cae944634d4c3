"""Campaign spend pacing, anomaly detection and concentration.

Rows are pre-aggregated by campaign and day, so each campaign's window partition has one row per
day regardless of campaign size.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.functions.dates import month_start
from spendloom.functions.numbers import exact_sum, ratio
from spendloom.funnel.rows import CAMPAIGN_KEYS, get_named_campaign_rows, totals
from spendloom.operators.running import with_running_sums
from spendloom.schemas import MONEY
from spendloom.sources.tables import read_funnel
from spendloom.workspace import materialize

# Scales the median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def aggregate_campaign_days(funnel: DataFrame) -> DataFrame:
    """Compute exact `spend` and `installs` totals per campaign and date."""
    return (
        get_named_campaign_rows(funnel)
        .groupBy(*CAMPAIGN_KEYS, "date")
        .agg(*totals("spend", "installs"))
    )


def compute_pacing(funnel: DataFrame) -> DataFrame:
    """Compute daily, trailing seven-calendar-day and month-to-date spend for each campaign."""
    day = F.unix_date("date")
    window_7d = Window.partitionBy(*CAMPAIGN_KEYS).orderBy(day).rangeBetween(-6, 0)
    window_mtd = Window.partitionBy(*CAMPAIGN_KEYS, month_start("date")).orderBy(day)
    totals_7d = {
        "spend_7d": exact_sum("spend", window_7d),
        "installs_7d": F.sum("installs").over(window_7d),
    }
    return (
        aggregate_campaign_days(funnel)
        .withColumns(totals_7d)
        .withColumn("cpi_7d", ratio("spend_7d", "installs_7d"))
        .withColumn("spend_mtd", exact_sum("spend", window_mtd))
        .drop("installs")
    )


def detect_spend_anomalies(
    funnel: DataFrame, threshold: float = 3.5, min_days: int = 15
) -> DataFrame:
    """Return campaign-days whose spend has an absolute robust z-score above `threshold`.

    Uses the median and MAD so that outliers cannot mask themselves by skewing the baseline.
    """
    window = Window.partitionBy(*CAMPAIGN_KEYS)
    deviation = F.col("spend") - F.col("median_spend")
    return (
        aggregate_campaign_days(funnel)
        .select(*CAMPAIGN_KEYS, "date", "spend")
        .withColumns(
            {
                "median_spend": F.median("spend").over(window),
                "days": F.count("*").over(window),
            }
        )
        .where(F.col("days") >= min_days)
        .withColumn("spread", F.median(F.abs(deviation)).over(window))
        .withColumn("score", ratio(deviation, F.col("spread") * _MAD_TO_SIGMA))
        .where(F.abs("score") > threshold)
        .drop("days", "spread")
    )


def compute_spend_concentration(funnel: DataFrame) -> DataFrame:
    """Rank campaigns with positive spend globally, with individual and cumulative spend shares."""
    campaign_totals = (
        get_named_campaign_rows(funnel).groupBy(*CAMPAIGN_KEYS).agg(*totals("spend"))
    )
    campaigns = materialize(campaign_totals.where(F.col("spend") > 0))
    spend = F.col("spend").cast(MONEY)
    total_spend = campaigns.agg(F.sum(spend)).scalar()
    sum_exprs = {"position": F.lit(1), "spend_so_far": spend}
    return with_running_sums(
        campaigns, [], [F.desc("spend"), *CAMPAIGN_KEYS], sum_exprs
    ).select(
        "position",
        *CAMPAIGN_KEYS,
        "spend",
        ratio("spend", total_spend).alias("spend_share"),
        ratio("spend_so_far", total_spend).alias("cumulative_share"),
    )


def campaign_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's spend rate for comparison with its budget.

    One row per campaign and day with data: daily spend, trailing seven-day spend and cost per
    install, and month-to-date spend.
    """
    return compute_pacing(read_funnel(spark, data_dir))


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a campaign's spend was unusually high or low.

    One row per anomalous campaign-day. Campaigns with fewer than 15 days of data or near-constant
    spend (zero MAD) are skipped.
    """
    return detect_spend_anomalies(read_funnel(spark, data_dir))


def campaign_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of total spend is concentrated in the top campaigns.

    One row per campaign with spend, ranked across all networks and days, with its individual and
    cumulative share.
    """
    return compute_spend_concentration(read_funnel(spark, data_dir))
