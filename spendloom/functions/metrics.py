"""Per-install cost and revenue metrics, computed as ratios of sums after aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendloom.functions.numbers import ratio

# Convert predicted value to lifetime value. The cohort table and rankings use different factors.
COHORT_LTV_MULTIPLIER = 3.04
RANKING_LTV_MULTIPLIER = 4.17


def cost_per_install() -> Column:
    """Compute `cpi` from aggregated `spend` and `installs`."""
    return ratio("spend", "installs").alias("cpi")


def projected_ltv(multiplier: float) -> Column:
    """Compute `projected_ltv` (lifetime value) from aggregated `total_predicted_value`."""
    return (F.col("total_predicted_value") * multiplier).alias("projected_ltv")


def margin_metrics(multiplier: float) -> list[Column]:
    """Compute `cpi`, `ultv` (lifetime value per install) and `roas`.

    `roas` is `ultv` minus `cpi`: a margin in dollars per install, not the usual ratio.
    """
    cpi = cost_per_install()
    ultv = ratio(projected_ltv(multiplier), "installs")
    return [cpi, ultv.alias("ultv"), (ultv - cpi).alias("roas")]


def d7_retention() -> Column:
    """Compute `d7_rr`, the fraction of installs retained on day 7."""
    return ratio("d7_retained", "installs").alias("d7_rr")


def cost_per_d7() -> Column:
    """Compute `cpd7`, the spend per user retained on day 7."""
    return ratio("spend", "d7_retained").alias("cpd7")
