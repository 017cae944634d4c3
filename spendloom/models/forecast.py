"""Forecast daily active users (DAU) for each market."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.analytics.engagement import MARKET_KEYS, market_days
from spendloom.functions.numbers import ratio
from spendloom.settings import AUDIENCE_TRAINING_END
from spendloom.sources.tables import read_segments

# Half-life of the exponential decay applied to observation weights.
HALF_LIFE_DAYS = 21

# Number of refits that reweight observations by their residuals from the previous fit.
REWEIGHTING_ITERATIONS = 3

_FIT_KEYS = [*MARKET_KEYS, "training_end"]


def forecast_from_cutoffs(
    daily: DataFrame,
    training_ends: Sequence[date],
    horizon: int = 7,
    min_days: int = 28,
) -> DataFrame:
    """Compute `dau_forecast` for `horizon` days after each `training_end`, using data up to it.

    Fits weekday intercepts and one linear trend by weighted least squares for each market with
    enough history. Recent days get more weight. Outliers are downweighted, since missing or
    duplicate rows have no predictive value. All fits share one shuffle of the daily totals.
    """
    t = F.datediff("date", "training_end")
    history = (
        daily.withColumn("training_end", F.explode(F.lit(list(training_ends))))
        .where(t <= 0)
        .select(
            *_FIT_KEYS,
            F.dayofweek("date").alias("weekday"),
            t.alias("t"),
            F.zeroifnull("dau").alias("y"),
        )
        .repartition(*_FIT_KEYS)
    )
    recency_weight = F.pow(2.0, F.col("t") / HALF_LIFE_DAYS)
    fitted = _fit_weighted_trend(history.withColumn("weight", recency_weight))
    for _ in range(REWEIGHTING_ITERATIONS):
        fitted = _fit_weighted_trend(
            fitted.withColumn("weight", recency_weight * _compute_robust_weight())
        )

    coefficients = (
        fitted.groupBy(*_FIT_KEYS, "weekday")
        .agg(
            F.count("*").alias("days"),
            *[F.max(name).alias(name) for name in ("level", "trend")],
        )
        .groupBy(*_FIT_KEYS)
        .agg(
            F.sum("days").alias("days"),
            F.max("trend").alias("trend"),
            F.map_from_entries(F.collect_list(F.struct("weekday", "level"))).alias(
                "levels"
            ),
            F.avg("level").alias("mean_level"),
        )
    )
    forecast_dates = F.array(
        *[F.date_add("training_end", n) for n in range(1, horizon + 1)]
    )
    level = F.coalesce(F.try_element_at("levels", F.dayofweek("date")), "mean_level")
    forecast = F.greatest(level + F.col("trend") * t, F.lit(0.0))
    return (
        coefficients.where(F.col("days") >= min_days)
        .withColumn("date", F.explode(forecast_dates))
        .select(*_FIT_KEYS, "date", forecast.alias("dau_forecast"))
    )


def forecast_users(segments: DataFrame, training_end: date) -> DataFrame:
    """Forecast DAU for the week after `training_end`, without scanning later rows."""
    daily = market_days(segments.where(F.col("dt") <= training_end.isoformat()), "dau")
    return forecast_from_cutoffs(daily, [training_end]).drop("training_end")


def dau_forecast(
    spark: SparkSession, data_dir: str, training_end: date = AUDIENCE_TRAINING_END
) -> DataFrame:
    """Forecast every market's daily active users for the seven days after `training_end`.

    Returns one row per edition, market and date, for markets with at least 28 days of history.
    """
    return forecast_users(read_segments(spark, data_dir), training_end)


def _fit_weighted_trend(history: DataFrame) -> DataFrame:
    """Add the market slope (`trend`) and weekday intercept (`level`) of a weighted `y ~ t` fit."""
    market_window = Window.partitionBy(*_FIT_KEYS)
    weekday_window = Window.partitionBy(*_FIT_KEYS, "weekday")
    weight = F.col("weight")
    weekday_weight = F.sum(weight).over(weekday_window)
    weekday_means = {
        f"mean_{name}": ratio(
            F.sum(weight * F.col(name)).over(weekday_window), weekday_weight
        )
        for name in ("t", "y")
    }
    t = F.col("t") - F.col("mean_t")
    y = F.col("y") - F.col("mean_y")
    trend = ratio(
        F.sum(weight * t * y).over(market_window),
        F.sum(weight * t * t).over(market_window),
    )
    return (
        history.withColumns(weekday_means)
        .withColumn("trend", F.zeroifnull(trend))
        .withColumn("level", F.col("mean_y") - F.col("trend") * F.col("mean_t"))
    )


def _compute_robust_weight() -> Column:
    """Return a Cauchy weight that downweights outliers.

    The weight is 1 on the fitted line and 0.5 at about twice the market's median absolute residual.
    """
    abs_residual = F.abs(F.col("y") - F.col("level") - F.col("trend") * F.col("t"))
    median_abs_residual = F.median(abs_residual).over(Window.partitionBy(*_FIT_KEYS))
    return 1 / (1 + F.pow(abs_residual / (2 * median_abs_residual + 1), 2))
