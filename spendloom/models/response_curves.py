"""Model how a campaign's installs respond to its daily spend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.analytics.campaigns import aggregate_campaign_days
from spendloom.funnel.rows import CAMPAIGN_KEYS
from spendloom.sources.tables import read_funnel


def fit_response_curves(funnel: DataFrame, min_days: int = 15) -> DataFrame:
    """Regress log installs on log spend per campaign, using days with both spend and installs.

    An `elasticity` below 1 means diminishing returns. The fit uses aggregate functions, so all
    campaigns are fitted in one pass. Campaigns with constant spend are excluded.
    """
    daily = aggregate_campaign_days(funnel).where(
        (F.col("spend") > 0) & (F.col("installs") > 0)
    )
    x, y = F.log("spend"), F.log("installs")
    installs_vary = F.min("installs") < F.max("installs")
    fits = daily.groupBy(*CAMPAIGN_KEYS).agg(
        F.count("*").alias("day_count"),
        F.when(installs_vary, F.regr_intercept(y, x))
        .otherwise(F.min(y))
        .alias("intercept"),
        F.when(installs_vary, F.regr_slope(y, x)).otherwise(0.0).alias("elasticity"),
        F.when(installs_vary, F.regr_r2(y, x)).alias("r_squared"),
        (F.min("spend") < F.max("spend")).alias("spend_varies"),
    )
    return fits.where(F.col("spend_varies") & (F.col("day_count") >= min_days)).drop(
        "spend_varies"
    )


def spend_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate spend elasticity to identify campaigns with diminishing returns.

    Returns one row per campaign with at least 15 days of spend and installs. `elasticity` is the
    percentage change in installs for a 1% increase in spend.
    """
    return fit_response_curves(read_funnel(spark, data_dir))
