"""Reallocation of each network's budget to its highest-value ad sets, preserving the total."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.numbers import round_to_six_decimals, ratio
from spendloom.funnel.rows import ADSET_KEYS
from spendloom.operators.joins import lookup_join
from spendloom.operators.running import with_running_sums
from spendloom.reports.rankings import Ranking
from spendloom.schemas import MONEY
from spendloom.settings import REPORT_DAY
from spendloom.sources.tables import read_funnel
from spendloom.workspace import materialize


def reallocate_budget(
    adsets: DataFrame, floor: float = 0.5, ceiling: float = 2.0
) -> DataFrame:
    """Add `new_spend` to ad sets with a positive `spend` and `predicted_value`.

    `new_spend` is the predicted value times a per-network scaling factor, clamped between `floor`
    and `ceiling` times the current spend. The factor is chosen to preserve the network's total.
    """
    if not 0 <= floor <= 1 <= ceiling:
        raise ValueError(
            "no reallocation keeps the total unless 0 <= floor <= 1 <= ceiling"
        )
    adsets = materialize(adsets)
    spend = F.col("spend")
    value = F.col("predicted_value")
    new_spend = F.least(
        F.greatest(value * F.col("factor"), spend * floor), spend * ceiling
    )
    factors = _solve_scaling_factors(adsets, floor, ceiling)
    return lookup_join(adsets, factors, ["network"]).select(
        *ADSET_KEYS, spend, value, new_spend.alias("new_spend")
    )


def budget_reallocation(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Recommend a reallocation of each network's budget by predicted value, preserving its total.

    Returns one row per ranked ad set with positive spend and predicted value. `new_spend` is
    between half and twice the current spend.
    """
    ranked = Ranking().contenders(read_funnel(spark, data_dir), report_day)
    value = round_to_six_decimals(F.col("total_predicted_value")).alias(
        "predicted_value"
    )
    adsets = ranked.select(*ADSET_KEYS, "spend", value)
    return reallocate_budget(
        adsets.where((F.col("spend") > 0) & (F.col("predicted_value") > 0))
    )


def _solve_scaling_factors(
    adsets: DataFrame, floor: float, ceiling: float
) -> DataFrame:
    """Solve for each network's scaling factor exactly, in one sweep instead of an iterative search.

    A network's total spend is piecewise linear in the factor, with two breakpoints per ad set: one
    where it leaves its floor and one where it reaches its ceiling. On each segment, `freed` is the
    current spend of ad sets above their floor, `capped` is that of ad sets at their ceiling, and
    `slope` is the predicted value of those in between. The solution lies on the last segment that
    starts at or below the current total.
    """
    # Use decimals so that adding and subtracting the same values returns the slope to exactly 0.
    spend = F.col("spend").cast(MONEY)
    value = F.col("predicted_value").cast(MONEY)

    def make_breakpoint(bound: float, **deltas: Column) -> Column:
        delta_columns = [delta.alias(name) for name, delta in deltas.items()]
        return F.struct((ratio(spend, value) * bound).alias("at"), *delta_columns)

    breakpoints = F.array(
        make_breakpoint(
            floor, slope_change=value, freed_change=spend, capped_change=F.lit(0)
        ),
        make_breakpoint(
            ceiling, slope_change=-value, freed_change=F.lit(0), capped_change=spend
        ),
    )
    running_sums = with_running_sums(
        adsets.select(
            "network", F.xxhash64(*ADSET_KEYS).alias("adset"), F.inline(breakpoints)
        ),
        ["network"],
        ["at", "adset"],
        {name: F.col(f"{name}_change") for name in ("slope", "freed", "capped")},
    )
    budgets = adsets.groupBy("network").agg(F.sum(spend).alias("budget"))
    clamped_spend = (F.col("budget") - F.col("freed")) * floor + F.col(
        "capped"
    ) * ceiling
    remaining_budget = F.col("budget") - clamped_spend
    factor = F.coalesce(ratio(remaining_budget, "slope"), "at")
    return (
        lookup_join(running_sums, budgets, ["network"])
        .where(F.col("slope") * F.col("at") <= remaining_budget)
        .groupBy("network")
        .agg(F.max_by(factor, F.col("freed") + F.col("capped")).alias("factor"))
    )
