"""Evaluate model predictions on holdout data against naive baselines."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.analytics.engagement import MARKET_KEYS, compute_wow_dau_growth
from spendloom.functions.numbers import ratio
from spendloom.models.cohort_rates import predict_per_install
from spendloom.models.forecast import forecast_from_cutoffs
from spendloom.settings import AUDIENCE_TRAINING_END, COHORT_TRAINING_END
from spendloom.sources.tables import read_funnel, read_segments
from spendloom.workspace import materialize


def compute_forecast_errors(
    segments: DataFrame, training_ends: Sequence[date]
) -> DataFrame:
    """Compute next-week forecast errors as fractions of actual DAU, per cutoff and edition.

    Only market-days with a known `dau` for both that day and a week earlier are scored.
    """
    daily = materialize(compute_wow_dau_growth(segments).drop("growth"))
    scored = forecast_from_cutoffs(daily, training_ends).join(
        daily.dropna(), [*MARKET_KEYS, "date"]
    )
    error, naive_error = [
        F.col(name) - F.col("dau") for name in ("dau_forecast", "dau_week_ago")
    ]
    return scored.groupBy("training_end", "edition").agg(
        F.count("*").alias("market_days"),
        ratio(F.sum(error), F.sum("dau")).alias("bias"),
        ratio(F.sum(F.abs(error)), F.sum("dau")).alias("forecast_error"),
        ratio(F.sum(F.abs(naive_error)), F.sum("dau")).alias("last_week_error"),
    )


def compute_prediction_errors(
    funnel: DataFrame, outcome: str, training_end: date
) -> DataFrame:
    """Compute prediction errors per network for holdout cohorts with an observed `outcome`."""
    installs = F.col("installs")

    def sum_squared_error(prediction_column: str) -> Column:
        return F.sum(
            installs * F.pow(F.col(prediction_column) - F.col("observed") / installs, 2)
        )

    labelled = predict_per_install(funnel, outcome, training_end).dropna(
        subset="observed"
    )
    return labelled.groupBy(F.lit(outcome).alias("outcome"), "network").agg(
        F.count("*").alias("cohorts"),
        ratio(F.sum("observed"), F.sum(installs)).alias("actual_rate"),
        ratio(F.sum(installs * F.col("rate")), F.sum(installs)).alias("predicted_rate"),
        ratio(sum_squared_error("rate"), sum_squared_error("overall_rate")).alias(
            "relative_error"
        ),
    )


def dau_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    training_end: date = AUDIENCE_TRAINING_END,
    weeks: int = 4,
) -> DataFrame:
    """Backtest the DAU forecast at weekly cutoffs up to and including `training_end`.

    Returns one row per cutoff and edition. The forecast beats the seasonal naive baseline
    (repeating the previous week) where `forecast_error` is below `last_week_error`.
    """
    training_ends = [training_end - timedelta(weeks=n) for n in range(weeks)]
    return compute_forecast_errors(read_segments(spark, data_dir), training_ends)


def cohort_model_scorecard(
    spark: SparkSession, data_dir: str, training_end: date = COHORT_TRAINING_END
) -> DataFrame:
    """Evaluate the retention and value models on cohorts that have matured since training.

    Returns one row per outcome and network. `relative_error` is the install-weighted squared error
    divided by that of always predicting the overall rate, so values below 1 beat the baseline.
    """
    funnel = read_funnel(spark, data_dir)
    outcomes = ["d7_retained", "total_predicted_value"]
    scores = [
        compute_prediction_errors(funnel, outcome, training_end) for outcome in outcomes
    ]
    return reduce(DataFrame.unionByName, scores)
