"""Reliability checks for the best and worst ad set rankings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.metrics import (
    COHORT_LTV_MULTIPLIER,
    RANKING_LTV_MULTIPLIER,
    margin_metrics,
    projected_ltv,
)
from spendloom.functions.numbers import ratio
from spendloom.funnel.rows import (
    ADSET_KEYS,
    MARGIN_MEASURES,
    get_named_campaign_rows,
    totals,
)
from spendloom.reports.cohorts import MATURED_COHORTS, is_matured
from spendloom.reports.rankings import Ranking
from spendloom.settings import REPORT_DAY
from spendloom.sources.tables import read_funnel
from spendloom.workspace import materialize


def compute_post_ranking_margins(
    funnel: DataFrame, ranking: Ranking, last_matured: date
) -> DataFrame:
    """Compute metrics for each day's ranked ad sets over the window after the ranking window.

    Days after `last_matured` are excluded because they have spend but no predicted value yet.
    """
    ranked = materialize(ranking.by_day(funnel))
    window = ranking.window.following()
    matured = get_named_campaign_rows(funnel.where(F.col("date") <= last_matured))
    # Safe to broadcast: there are only two short rankings per calendar day.
    matched = matured.join(F.broadcast(ranked.select(*ADSET_KEYS)), ADSET_KEYS, "semi")
    *_, roas = margin_metrics(ranking.ltv_multiplier)
    post_ranking_metrics = (
        matched.withColumn("report_day", F.explode(window.report_days("date")))
        .groupBy("report_day", *ADSET_KEYS)
        .agg(*totals(*MARGIN_MEASURES))
        .select("report_day", *ADSET_KEYS, "installs", roas.alias("roas_after"))
        .withColumnRenamed("installs", "installs_after")
    )
    matured_days = (
        F.datediff(F.lit(last_matured), F.date_sub("report_day", window.oldest)) + 1
    )
    days_covered = F.least(
        F.greatest(matured_days, F.lit(0)), F.lit(window.oldest - window.newest + 1)
    )
    ranking_rows = ranked.select(
        "report_day", "ranking", "position", *ADSET_KEYS, "roas"
    )
    return ranking_rows.join(
        post_ranking_metrics, ["report_day", *ADSET_KEYS], "left"
    ).select(
        *ranking_rows.columns,
        days_covered.alias("days_covered"),
        "installs_after",
        "roas_after"
    )


def compute_break_even(funnel: DataFrame) -> DataFrame:
    """Compute each ad set's totals, break-even LTV multiplier and profitability `verdict`."""
    adsets = (
        get_named_campaign_rows(funnel)
        .groupBy(*ADSET_KEYS)
        .agg(*totals(*MARGIN_MEASURES))
    )
    cohort_breaks_even, ranking_breaks_even = [
        projected_ltv(multiplier) >= F.col("spend")
        for multiplier in (COHORT_LTV_MULTIPLIER, RANKING_LTV_MULTIPLIER)
    ]
    verdict = (
        F.when(cohort_breaks_even != ranking_breaks_even, "disputed")
        .when(cohort_breaks_even, "pays")
        .otherwise("loses")
    )
    return adsets.withColumns(
        {
            "break_even_multiplier": ratio("spend", "total_predicted_value"),
            "verdict": verdict,
        }
    )


def ranking_follow_through(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Backtest the rankings to check whether best and worst performance persisted or was noise.

    One row per `campaign_ranking_history` row. `roas_after` applies the ranking's rules to the nine
    days after the nine-day ranking window, limited to days that have matured by the report day.
    `days_covered` counts those days. `roas_after` is null if they have no installs.
    """
    last_matured = MATURED_COHORTS.before(report_day).last
    return compute_post_ranking_margins(
        read_funnel(spark, data_dir), Ranking(), last_matured
    )


def adset_break_even(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Identify ad sets whose profitability is sensitive to the choice of LTV multiplier.

    The cohort table and the rankings use different multipliers. Over all its matured days, each ad
    set `pays` under both, `loses` under both, or is `disputed`.
    """
    return compute_break_even(
        read_funnel(spark, data_dir).where(is_matured(report_day))
    )
