"""Estimate campaign efficiency, controlling for differences in install cost between countries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.funnel.rows import CAMPAIGN_KEYS, get_named_campaign_rows, totals
from spendloom.operators.joins import null_safe_join
from spendloom.sources.tables import read_funnel
from spendloom.workspace import cached, materialize

_MAX_ITERATIONS = 1000


def fit_efficiency(funnel: DataFrame, tolerance: float = 0.009) -> DataFrame:
    """Fit installs as spend times a `campaign_factor` times a `country_factor`.

    Uses iterative proportional fitting. Each iteration matches every campaign's install total
    exactly, then rescales the country factors, until no country's relative error exceeds
    `tolerance`. Only the country factors are materialized between iterations.
    """
    aggregated = (
        get_named_campaign_rows(funnel.where(F.col("country_code").isNotNull()))
        .groupBy(*CAMPAIGN_KEYS, "country_code")
        .agg(*totals("spend", "installs"))
    )
    cells = materialize(
        aggregated.where((F.col("spend") > 0) & (F.col("installs") > 0))
    )

    # A country's unadjusted installs per dollar is a good initial estimate of its factor.
    initial_factor = (F.sum("installs") / F.sum("spend")).alias("country_factor")
    country_factors = materialize(cells.groupBy("country_code").agg(initial_factor))
    # Repartition by campaign once to avoid a shuffle for the window in every iteration.
    num_partitions = max(len(cells.inputFiles()), 1)
    with cached(
        cells.repartition(num_partitions, *CAMPAIGN_KEYS).sortWithinPartitions(
            *CAMPAIGN_KEYS
        )
    ) as partitioned:
        for _ in range(_MAX_ITERATIONS):
            fitted = _fit_campaign_factors(
                partitioned, country_factors.select("country_code", "country_factor")
            )
            fitted_to_actual = F.sum("fitted_installs") / F.sum("installs")
            country_factors = materialize(
                fitted.groupBy("country_code").agg(
                    (F.max("country_factor") / fitted_to_actual).alias(
                        "country_factor"
                    ),
                    F.abs(fitted_to_actual - 1).alias("error"),
                )
            )
            if country_factors.where(F.col("error") > tolerance).isEmpty():
                return fitted
    raise ArithmeticError(f"the factors did not settle within {_MAX_ITERATIONS} passes")


def country_adjusted_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute campaign efficiency that is comparable across high- and low-cost countries.

    Returns one row per campaign and country with spend and installs. A higher `campaign_factor`
    means more installs per dollar at equal prices; only ratios between factors are meaningful.
    """
    return fit_efficiency(read_funnel(spark, data_dir))


def _fit_campaign_factors(cells: DataFrame, country_factors: DataFrame) -> DataFrame:
    # Each window partition has one row per country, regardless of campaign size.
    campaign_window = Window.partitionBy(*CAMPAIGN_KEYS)
    baseline_installs = F.col("spend") * F.col("country_factor")
    factor = F.sum("installs").over(campaign_window) / F.sum(baseline_installs).over(
        campaign_window
    )
    return (
        null_safe_join(cells, country_factors, ["country_code"], "inner")
        .select(*cells.columns, factor.alias("campaign_factor"), "country_factor")
        .withColumn("fitted_installs", baseline_installs * F.col("campaign_factor"))
    )
