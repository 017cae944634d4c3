"""Estimate organic installs and each network's incremental installs per dollar.

Daily installs are modelled as an organic baseline plus each network's spend times its rate, using
non-negative least squares (NNLS). Spark aggregates spend by network and day and selects the
networks that would improve the fit. Only those are collected to the driver, so the local problem
scales with the number of days rather than the number of rows or networks.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.numbers import sum_money, ratio, total
from spendloom.reports.audience import segment_day
from spendloom.settings import EDITION
from spendloom.sources.tables import read_funnel, read_segments
from spendloom.workspace import materialize

# A column cannot improve the fit if the residual's projection onto it is below this fraction of
# the target's norm.
_TOLERANCE = 1e-9


def fit_install_lift(
    funnel: DataFrame, segments: DataFrame, batch_size: int = 100
) -> DataFrame:
    """Return each network's `spend` and `installs_per_dollar`, plus daily `organic_installs`."""
    spend = (
        funnel.where(F.col("network").isNotNull())
        .groupBy("date", "network")
        .agg(sum_money("spend").alias("spend"))
    )
    installs = segments.groupBy(segment_day()).agg(total("installs").alias("installs"))
    network_days = materialize(
        spend.join(installs, "date").withColumn("day", F.unix_date("date"))
    )

    installs_by_day = network_days.select("day", "installs").distinct().collect()
    target = pd.Series(dict(installs_by_day), dtype=float)
    organic, rates = _fit_with_forward_selection(
        network_days, target.sort_index(), batch_size
    )
    return network_days.groupBy("network").agg(
        sum_money("spend").alias("spend"),
        _lookup_or_zero(rates, F.col("network")).alias("installs_per_dollar"),
        F.lit(organic).alias("organic_installs"),
    )


def install_lift_model(
    spark: SparkSession, data_dir: str, edition: str = EDITION
) -> DataFrame:
    """Estimate each network's incremental installs per dollar without relying on attribution.

    Returns one row per network, fitted on days with both spend and the edition's total installs.
    `organic_installs` is the daily baseline at zero spend.
    """
    segments = read_segments(spark, data_dir).where(F.col("edition") == edition)
    return fit_install_lift(read_funnel(spark, data_dir), segments)


def non_negative_least_squares(
    design: np.ndarray, target: np.ndarray, steps_per_column: int = 10
) -> np.ndarray:
    """Minimize `||design @ x - target||` subject to `x >= 0` (Lawson-Hanson active set method)."""
    norms = np.linalg.norm(design, axis=0)
    normalized = design / norms
    x = np.zeros(len(norms))
    for _ in range(steps_per_column * len(x) + 1):
        projections = np.where(x > 0, 0, normalized.T @ (target - normalized @ x))
        if projections.max() <= _TOLERANCE * np.linalg.norm(target):
            return x / norms
        is_free = x > 0
        is_free[projections.argmax()] = True
        x = _solve_free_columns(is_free, x, normalized, target)
    raise ArithmeticError("the least squares fit did not settle")


def _solve_free_columns(
    is_free: np.ndarray, x: np.ndarray, design: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Step from `x` towards the free columns' unconstrained solution, dropping any that reach 0."""
    while True:
        solution = np.zeros_like(x)
        solution[is_free] = np.linalg.lstsq(design[:, is_free], target)[0]
        (infeasible,) = np.nonzero(solution < 0)
        if not infeasible.size:
            return solution
        step_sizes = x[infeasible] / (x[infeasible] - solution[infeasible])
        x = x + step_sizes.min() * (solution - x)
        is_free[infeasible[step_sizes.argmin()]] = False


def _fit_with_forward_selection(
    network_days: DataFrame, target: pd.Series, batch_size: int
) -> tuple[float, pd.Series]:
    """Add the best candidate networks and refit until no remaining network improves the fit."""
    organic = max(target.mean(), 0.0) if len(target) else 0.0
    rates = pd.Series(dtype=float)
    residual = target - organic
    threshold = _TOLERANCE * float(np.linalg.norm(target))
    while candidates := _select_candidate_networks(
        network_days, residual, threshold, batch_size
    ):
        spend = _pivot_spend_by_day(
            network_days, [*rates.index, *candidates], target.index
        )
        design = np.column_stack([np.ones(len(target)), spend])
        solution = non_negative_least_squares(design, target.to_numpy())
        new_residual = target - design @ solution
        if new_residual @ new_residual >= residual @ residual:
            break
        organic, residual = solution[0], new_residual
        rates = pd.Series(solution[1:], spend.columns)[solution[1:] > 0]
    return float(organic), rates


def _select_candidate_networks(
    network_days: DataFrame, residual: pd.Series, threshold: float, batch_size: int
) -> list[str]:
    spend = F.col("spend")
    projection = ratio(
        F.sum(spend * _lookup_or_zero(residual, F.col("day"))),
        F.sqrt(F.sum(spend * spend)),
    )
    candidates = (
        network_days.groupBy("network")
        .agg(projection.alias("pull"))
        .where(F.col("pull") > threshold)
    )
    return [
        row.network
        for row in candidates.orderBy(F.desc("pull"), "network").take(batch_size)
    ]


def _pivot_spend_by_day(
    network_days: DataFrame, networks: list[str], days: pd.Index
) -> pd.DataFrame:
    selected = network_days.where(F.col("network").isin(networks)).select(
        "day", "network", "spend"
    )
    long_form = pd.DataFrame(selected.collect(), columns=selected.columns)
    return (
        long_form.pivot(index="day", columns="network", values="spend")
        .reindex(days)
        .fillna(0.0)
    )


def _lookup_or_zero(values: pd.Series, key: Column) -> Column:
    """Look up `key` in `values`, defaulting to 0."""
    if values.empty:
        return F.lit(0.0)
    lookup_map = F.map_from_arrays(F.lit(values.index.tolist()), F.lit(values.tolist()))
    return F.zeroifnull(F.try_element_at(lookup_map, key))
