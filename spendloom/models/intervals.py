"""Bootstrap confidence intervals for each network's margin per install."""

import math
from collections.abc import Iterator
from datetime import date
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.metrics import COHORT_LTV_MULTIPLIER, projected_ltv
from spendloom.functions.numbers import ratio
from spendloom.funnel.rows import (
    ADSET_KEYS,
    MARGIN_MEASURES,
    get_named_campaign_rows,
    totals,
)
from spendloom.reports.cohorts import MATURED_COHORTS
from spendloom.settings import REPORT_DAY
from spendloom.sources.tables import read_funnel
from spendloom.workspace import materialize


def bootstrap_margin_intervals(
    funnel: DataFrame,
    confidence: float = 0.95,
    min_cohorts: int = 30,
    draws: int = 4_000,
    ltv_multiplier: float = COHORT_LTV_MULTIPLIER,
) -> DataFrame:
    """Return each network's `roas` with a confidence interval from resampling its cohorts.

    A cohort is one ad set's installs on one day. Uses a Poisson bootstrap with weights seeded by
    the cohort's key, so each partition aggregates all draws independently and the result is
    deterministic.
    """
    margin = projected_ltv(ltv_multiplier) - F.col("spend")
    aggregated = (
        get_named_campaign_rows(funnel)
        .groupBy("date", *ADSET_KEYS)
        .agg(*totals(*MARGIN_MEASURES))
    )
    seed = F.xxhash64("date", *ADSET_KEYS).alias("seed")
    cohorts = materialize(
        aggregated.where("installs > 0").select("network", seed, *MARGIN_MEASURES)
    )
    networks = materialize(
        cohorts.groupBy("network")
        .agg(F.count("*").alias("cohorts"), *totals(*MARGIN_MEASURES))
        .where(F.col("cohorts") >= min_cohorts)
        .select("network", "cohorts", ratio(margin, "installs").alias("roas"))
    )
    # Round to whole micro-units so that floating-point sums do not depend on row order.
    micros = [F.rint(measure * 1e6) for measure in (margin, F.col("installs"))]
    resampled = (
        cohorts.join(networks, "network", "semi")
        .select(
            "network", "seed", micros[0].alias("margin"), micros[1].alias("installs")
        )
        # Rows are small but CPU-intensive, so size-based partitioning would leave most cores idle.
        .repartition(funnel.sparkSession.sparkContext.defaultParallelism, "seed")
        .sortWithinPartitions("network")
        .mapInArrow(
            partial(_resample_partition, draws),
            "network string, draw long, margin double, n double",
        )
        .groupBy("network", "draw")
        .agg(ratio(F.sum("margin"), F.sum("n")).alias("roas"))
    )
    bounds = resampled.groupBy("network").agg(
        F.percentile("roas", (1 - confidence) / 2).alias("roas_low"),
        F.percentile("roas", (1 + confidence) / 2).alias("roas_high"),
    )
    return networks.join(bounds, "network")


def roas_confidence_intervals(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Compute 95% confidence intervals for network margins to separate real differences from noise.

    Returns one row per network with at least 30 cohorts in the `matured_d7_cohort` date range.
    """
    is_matured = MATURED_COHORTS.before(report_day).contains("date")
    return bootstrap_margin_intervals(read_funnel(spark, data_dir).where(is_matured))


def _resample_partition(
    draws: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's margin and install totals per network and bootstrap draw."""
    # Every cohort permutes the same exact Poisson quantiles, so none is oversampled by chance.
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(20)])
    weights = np.searchsorted(poisson_cdf, (np.arange(draws) + 0.5) / draws).astype(
        float
    )
    rows = (row for batch in batches for row in batch.to_pylist())
    for network, cohorts in groupby(rows, itemgetter("network")):
        margin, installs = np.zeros((2, draws))
        for cohort in cohorts:
            cohort_weights = np.random.default_rng(
                cohort["seed"] % 2**64
            ).permutation(weights)
            margin += cohort_weights * cohort["margin"]
            installs += cohort_weights * cohort["installs"]
        keys = {"network": [network] * draws, "draw": np.arange(draws)}
        yield pa.record_batch({**keys, "margin": margin, "n": installs})
