"""Unit economics and spend activity per ad set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.functions.metrics import (
    RANKING_LTV_MULTIPLIER,
    cost_per_d7,
    d7_retention,
    margin_metrics,
    projected_ltv,
)
from spendloom.funnel.rows import ADSET_KEYS, MEASURES, get_named_campaign_rows, totals
from spendloom.reports.cohorts import is_matured
from spendloom.settings import REPORT_DAY
from spendloom.sources.tables import read_funnel


def compute_unit_economics(
    funnel: DataFrame, ltv_multiplier: float = RANKING_LTV_MULTIPLIER
) -> DataFrame:
    """Compute totals and cost, retention and value metrics for each ad set."""
    adset_totals = (
        get_named_campaign_rows(funnel).groupBy(*ADSET_KEYS).agg(*totals(*MEASURES))
    )
    return adset_totals.select(
        *ADSET_KEYS,
        "spend",
        "installs",
        "d7_retained",
        projected_ltv(ltv_multiplier),
        *margin_metrics(ltv_multiplier),
        d7_retention(),
        cost_per_d7(),
    )


def find_adset_flights(funnel: DataFrame) -> DataFrame:
    """Find each ad set's flights: maximal runs of consecutive days with positive spend."""
    daily = (
        get_named_campaign_rows(funnel)
        .groupBy(*ADSET_KEYS, "date")
        .agg(*totals("spend", "installs"))
    )
    # Each window partition has one row per day, regardless of the ad set's input row count.
    adset_window = Window.partitionBy(*ADSET_KEYS).orderBy("date")
    active_days = daily.where(F.col("spend") > 0).withColumns(
        {
            # Gaps and islands: date minus row number is constant within a flight and identifies it.
            "flight": F.unix_date("date") - F.row_number().over(adset_window),
            "idle_days": F.datediff("date", F.lag("date").over(adset_window)) - 1,
        }
    )
    flights = active_days.groupBy(*ADSET_KEYS, "flight").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count("*").cast("int").alias("day_count"),
        *totals("spend", "installs"),
        F.min_by("idle_days", "date").alias("idle_days_before"),
    )
    return flights.drop("flight")


def spend_since_last_install(funnel: DataFrame, min_spending_days: int) -> DataFrame:
    """Find ad sets with zero installs on their last `min_spending_days` or more spending days.

    A day with a null or unparseable count may have had installs, so the streak starts after it.
    """
    is_unknown = F.bool_or(F.col("installs").isNull()).alias("is_unknown")
    daily = (
        get_named_campaign_rows(funnel)
        .groupBy(*ADSET_KEYS, "date")
        .agg(*totals("spend", "installs"), is_unknown)
    )
    adset_window = Window.partitionBy(*ADSET_KEYS)
    day = F.col("date")
    has_installs = F.col("installs") > 0
    with_boundaries = daily.withColumns(
        {
            "last_install_day": F.max(F.when(has_installs, day)).over(adset_window),
            "before_run": F.max(F.when(has_installs | F.col("is_unknown"), day)).over(
                adset_window
            ),
        }
    )
    spending_day = F.when(F.col("spend") > 0, day)
    return (
        with_boundaries.where(
            F.col("before_run").isNull() | (day > F.col("before_run"))
        )
        .groupBy(*ADSET_KEYS, "last_install_day")
        .agg(
            F.min(spending_day).alias("first_day"),
            F.max(spending_day).alias("last_day"),
            F.count(spending_day).alias("spending_days"),
            *totals("spend"),
        )
        .where((F.col("spending_days") >= min_spending_days) & (F.col("spend") > 0))
    )


def adset_unit_economics(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Return the report's cost, retention and value metrics for all ad sets, not just ten.

    One row per ad set, aggregated over all days that have matured by the report day, with no
    minimum install threshold.
    """
    return compute_unit_economics(
        read_funnel(spark, data_dir).where(is_matured(report_day))
    )


def adset_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each ad set's flights so that their performance can be compared.

    One row per run of consecutive spending days, with its spend, installs and the number of idle
    days since the previous flight.
    """
    return find_adset_flights(read_funnel(spark, data_dir))


def fruitless_spend(
    spark: SparkSession,
    data_dir: str,
    report_day: date = REPORT_DAY,
    min_spending_days: int = 3,
) -> DataFrame:
    """Find ongoing zero-install spend, which the worst ad set ranking's install threshold hides.

    One row per ad set with no installs on its last `min_spending_days` or more spending days as of
    the report day, with the streak's first day, last day and total spend.
    """
    funnel = read_funnel(spark, data_dir)
    return spend_since_last_install(
        funnel.where(F.col("date") <= report_day), min_spending_days
    )
