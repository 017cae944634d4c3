"""Predict a cohort's day-7 retention and value from features available on its install date.

Both use the same multiplicative model: the overall rate per install times a factor for each of
network, country, campaign and ad set. Factors are fitted sequentially on the remaining error and
shrunk towards 1, more strongly for groups with few installs. An unseen ad set therefore falls back
to its campaign's rate, and an unseen campaign to that of its network and country.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.numbers import ratio
from spendloom.funnel.rows import ADSET_KEYS, CAMPAIGN_KEYS, get_named_campaign_rows
from spendloom.operators.joins import null_safe_join
from spendloom.settings import COHORT_TRAINING_END
from spendloom.sources.tables import read_funnel
from spendloom.workspace import materialize

_CELL_KEYS = [*ADSET_KEYS, "country_code"]
_COHORT_COLUMNS = ["date", *_CELL_KEYS, "installs"]
_LEVELS = (["network"], ["country_code"], CAMPAIGN_KEYS, ADSET_KEYS)

# Prior strength: at this many installs, a group's observed rate and its prior weigh about the same.
PRIOR_INSTALLS = 100


def predict_per_install(
    funnel: DataFrame, outcome: str, training_end: date
) -> DataFrame:
    """Return the cohorts after `training_end` with their predicted `outcome` per install as `rate`.

    Trains only on earlier cohorts with no null outcomes. For evaluation, the result also includes
    the training set's `overall_rate` and each cohort's `observed` total, where available.
    """
    train_df = materialize(
        _aggregate_labelled_cells(funnel.where(F.col("date") <= training_end), outcome)
    )
    observed = F.greatest(F.sum("observed"), F.lit(0.0))
    overall_rate = train_df.agg(ratio(observed, F.sum("installs"))).first()[0] or 0.0
    prior = PRIOR_INSTALLS * overall_rate

    predict_df = _aggregate_cohorts(funnel.where(F.col("date") > training_end), outcome)
    train_df, predict_df = [
        df.withColumn("rate", F.lit(overall_rate)) for df in (train_df, predict_df)
    ]
    for level_keys in _LEVELS:
        expected = F.sum(F.col("installs") * F.col("rate"))
        factor = ratio(observed + prior, expected + prior)
        factors = materialize(train_df.groupBy(*level_keys).agg(factor.alias("factor")))
        train_df, predict_df = [
            _apply_level_factors(df, factors, level_keys)
            for df in (train_df, predict_df)
        ]
    return predict_df.withColumn("overall_rate", F.lit(overall_rate))


def d7_retention_model(
    spark: SparkSession, data_dir: str, training_end: date = COHORT_TRAINING_END
) -> DataFrame:
    """Predict the day-7 retention of each recent cohort before it matures.

    Returns one row per date after `training_end`, ad set and country with installs.
    """
    cohorts = predict_per_install(
        read_funnel(spark, data_dir), "d7_retained", training_end
    )
    return cohorts.select(
        *_COHORT_COLUMNS, F.least("rate", F.lit(1.0)).alias("predicted_d7_rr")
    )


def early_value_model(
    spark: SparkSession, data_dir: str, training_end: date = COHORT_TRAINING_END
) -> DataFrame:
    """Predict the value per install of each recent cohort so new ad sets can be evaluated early.

    Returns one row per date after `training_end`, ad set and country with installs.
    """
    funnel = read_funnel(spark, data_dir)
    cohorts = predict_per_install(funnel, "total_predicted_value", training_end)
    return cohorts.select(*_COHORT_COLUMNS, F.col("rate").alias("value_per_install"))


def _aggregate_cohorts(funnel: DataFrame, outcome: str) -> DataFrame:
    """Aggregate rows with installs by date, ad set and country."""
    observed = F.when(F.count(outcome) == F.count("*"), F.sum(outcome))
    return (
        get_named_campaign_rows(funnel)
        .where(F.col("installs") > 0)
        .groupBy("date", *_CELL_KEYS)
        .agg(F.sum("installs").alias("installs"), observed.alias("observed"))
    )


def _aggregate_labelled_cells(funnel: DataFrame, outcome: str) -> DataFrame:
    labelled = _aggregate_cohorts(funnel, outcome).where(F.col("observed").isNotNull())
    return labelled.groupBy(*_CELL_KEYS).agg(
        F.sum("installs").alias("installs"), F.sum("observed").alias("observed")
    )


def _apply_level_factors(
    df: DataFrame, factors: DataFrame, level_keys: list[str]
) -> DataFrame:
    joined = null_safe_join(df, factors, level_keys, "left")
    rate = F.col("rate") * F.coalesce("factor", F.lit(1.0))
    return joined.withColumn("rate", rate).drop("factor")
