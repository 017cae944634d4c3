"""Acquisition cost across networks: by week and country, and blended over all installs."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.functions.dates import week_start
from spendloom.functions.metrics import (
    COHORT_LTV_MULTIPLIER,
    cost_per_install,
    d7_retention,
    margin_metrics,
)
from spendloom.functions.numbers import ratio, total
from spendloom.funnel.rows import MEASURES, totals, with_numeric_measures
from spendloom.reports.audience import lasting_installs, segment_day
from spendloom.reports.cohorts import is_matured
from spendloom.settings import EDITION, REPORT_DAY
from spendloom.sources.tables import read_funnel, read_segments

_DIMENSIONS = ["week_start", "network", "country_code"]


def build_cohort_cube(
    funnel: DataFrame, ltv_multiplier: float = COHORT_LTV_MULTIPLIER
) -> DataFrame:
    """Build a cube of cohort metrics over install week, network and country.

    `rolled_up` is the grouping id (bits 4, 2 and 1), which distinguishes subtotals from null keys.
    """
    # The cube expands each input row into eight, so pre-aggregate to its finest grain first.
    weekly = with_numeric_measures(funnel).withColumn("week_start", week_start("date"))
    pre_aggregated = weekly.groupBy(*_DIMENSIONS).agg(*totals(*MEASURES))
    cube = pre_aggregated.cube(*_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *totals(*MEASURES)
    )
    cpi, ultv, roas = margin_metrics(ltv_multiplier)
    return cube.select(
        "rolled_up", *_DIMENSIONS, "spend", "installs", cpi, d7_retention(), ultv, roas
    )


def compute_blended_costs(funnel: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute daily paid install share, blended CPI and cost per medium or heavy user (MHU)."""
    paid_totals = (
        with_numeric_measures(funnel.where(F.col("network").isNotNull()))
        .groupBy("date")
        .agg(*totals("spend"), total("installs").alias("paid_installs"))
    )
    all_installs = segments.groupBy(segment_day()).agg(
        total("installs").alias("total_installs")
    )
    mhu_installs = lasting_installs(segments).fillna({"mhu_installs": 0})
    daily = paid_totals.join(all_installs, "date", "full").join(
        mhu_installs, "date", "left"
    )
    return daily.select(
        "date",
        "spend",
        "paid_installs",
        "total_installs",
        "mhu_installs",
        ratio("paid_installs", "total_installs").alias("paid_share"),
        ratio("spend", "total_installs").alias("blended_cpi"),
        ratio("spend", "mhu_installs").alias("cost_per_mhu"),
    )


def decompose_cpi_change(funnel: DataFrame) -> DataFrame:
    """Decompose each network's week-over-week `cpi` change into price and mix effects.

    `price_effect` is the extra cost per install this week relative to last week's country CPIs.
    `mix_effect` is the remainder, attributed to changes in country mix.
    """

    def previous_week(value: Column, *keys: str) -> Column:
        week_window = Window.partitionBy(*keys).orderBy(F.unix_date("week_start"))
        return F.max(value).over(week_window.rangeBetween(-7, -7))

    attributed = with_numeric_measures(funnel.where(F.col("network").isNotNull()))
    weekly = attributed.withColumn("week_start", week_start("date"))
    country_totals = weekly.groupBy(*_DIMENSIONS).agg(*totals("spend", "installs"))
    baseline_cpi = previous_week(cost_per_install(), "network", "country_code")
    network_totals = (
        country_totals.withColumn(
            "surcharge", F.col("spend") - F.col("installs") * baseline_cpi
        )
        .groupBy("week_start", "network")
        .agg(*totals("spend", "installs", "surcharge"))
    )
    cpi = cost_per_install()
    cpi_prev = previous_week(cost_per_install(), "network")
    price_effect = F.when(cpi_prev.isNotNull(), ratio("surcharge", "installs"))
    return network_totals.select(
        "week_start",
        "network",
        cpi_prev.alias("cpi_prev"),
        cpi,
        price_effect.alias("price_effect"),
        (cpi - cpi_prev - price_effect).alias("mix_effect"),
    )


def weekly_cohort_cube(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Return matured cohort metrics with all subtotals precomputed for dashboard filtering.

    One row per install week, network and country, plus subtotals for every subset of these
    dimensions. Includes only days that have matured by the report day.
    """
    return build_cohort_cube(read_funnel(spark, data_dir).where(is_matured(report_day)))


def blended_acquisition_cost(
    spark: SparkSession, data_dir: str, edition: str = EDITION
) -> DataFrame:
    """Report daily acquisition cost over all of an edition's installs, paid and organic.

    One row per day with spend or audience data: the paid share, the cost per install, and the cost
    per user in the medium or heavy segment 27 days after install.
    """
    segments = read_segments(spark, data_dir).where(F.col("edition") == edition)
    return compute_blended_costs(read_funnel(spark, data_dir), segments)


def cpi_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute changes in each network's cost per install to price and country mix.

    One row per network and week. `price_effect` and `mix_effect` sum to the week-over-week
    change.
    """
    return decompose_cpi_change(read_funnel(spark, data_dir))
