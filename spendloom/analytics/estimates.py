"""Approximate funnel aggregations that trade a documented error for small per-group state."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.functions.dates import week_start
from spendloom.functions.numbers import ratio
from spendloom.funnel.rows import get_named_campaign_rows, with_numeric_measures
from spendloom.sources.tables import read_funnel

# 2**14 registers give a relative standard error of about 0.8%.
_SKETCH_BITS = 14

# Quantile rank error is at most 1/1000 of the group size.
_QUANTILE_ACCURACY = 1000
_PERCENTILES = (10, 50, 90, 99)


def estimate_active_adsets(funnel: DataFrame) -> DataFrame:
    """Estimate daily and trailing 28-day distinct counts of ad sets with spend, per network.

    Daily HyperLogLog sketches are merged for the trailing count, which avoids rescanning rows.
    """
    adset_hash = F.xxhash64("campaign_name", "adset_name")
    daily_sketches = (
        get_named_campaign_rows(funnel.where(F.col("spend") > 0))
        .groupBy("network", "date")
        .agg(F.hll_sketch_agg(adset_hash, _SKETCH_BITS).alias("sketch"))
    )
    window_28d = (
        Window.partitionBy("network").orderBy(F.unix_date("date")).rangeBetween(-27, 0)
    )
    return daily_sketches.select(
        "network",
        "date",
        F.hll_sketch_estimate("sketch").alias("adsets_1d"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window_28d)).alias(
            "adsets_28d"
        ),
    )


def estimate_cpi_quantiles(funnel: DataFrame) -> DataFrame:
    """Estimate quantiles of row-level cost per install by network and week."""
    paid = with_numeric_measures(
        funnel.where(F.col("network").isNotNull() & (F.col("spend") > 0))
    )
    with_cpi = paid.withColumn(
        "cpi", F.when(F.col("installs") > 0, ratio("spend", "installs"))
    )
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    weekly = with_cpi.groupBy("network", week_start("date").alias("week_start")).agg(
        F.count("cpi").alias("row_count"),
        F.percentile_approx("cpi", probabilities, _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_cols = [
        F.col("quantiles")[i].alias(f"cpi_p{p}") for i, p in enumerate(_PERCENTILES)
    ]
    return (
        weekly.where(F.col("row_count") > 0)
        .select("*", *quantile_cols)
        .drop("quantiles")
    )


def find_heavy_hitter_campaigns(
    funnel: DataFrame, min_share: float = 0.002, tolerance: float = 0.001
) -> DataFrame:
    """Find all campaign names with at least `min_share` of positive spend.

    Names up to `tolerance` below that share may be included. Per-task partial aggregation is
    cheaper than maintaining a heavy-hitter sketch in Python, so the only error is floating-point
    rounding. The threshold is the midpoint of the tolerance band.
    """
    paid = funnel.where(F.col("campaign_name").isNotNull() & (F.col("spend") > 0))
    campaigns = paid.groupBy("campaign_name").agg(
        F.sum("spend").alias("spend_estimate")
    )
    with_total = campaigns.withColumn(
        "total_spend", campaigns.agg(F.sum("spend_estimate")).scalar()
    )
    threshold = F.col("total_spend") * (min_share - tolerance / 2)
    return with_total.where(F.col("spend_estimate") >= threshold)


def approx_active_adsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active ad sets per network to gauge the breadth of ad testing.

    One row per network and date, with daily and trailing 28-day counts accurate to within a few
    percent.
    """
    return estimate_active_adsets(read_funnel(spark, data_dir))


def approx_cpi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of cost per install, which the report's averages hide.

    One row per network and week. All funnel rows with spend and installs are weighted equally.
    """
    return estimate_cpi_quantiles(read_funnel(spark, data_dir))


def approx_heavy_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaign names that account for at least 0.2% of total spend.

    One row per name, across networks and days. Names slightly below the threshold may be included,
    but none below 0.1%.
    """
    return find_heavy_hitter_campaigns(read_funnel(spark, data_dir))
