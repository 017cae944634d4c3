"""Cluster ad sets by cost per install, retention and lifetime value."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spendloom.analytics.adsets import adset_unit_economics
from spendloom.funnel.rows import ADSET_KEYS
from spendloom.reports.rankings import Ranking
from spendloom.settings import REPORT_DAY
from spendloom.workspace import materialize

_MIN_TASKS = 8
_POINTS_PER_TASK = 200_000


def cluster_adsets(
    economics: DataFrame, num_clusters: int = 5, max_steps: int = 500
) -> DataFrame:
    """Add a `cluster` column using k-means on standardized `d7_rr`, `ultv` and log `cpi`."""
    adsets = materialize(economics.select(*ADSET_KEYS, "cpi", "d7_rr", "ultv"))
    features = [F.col("d7_rr"), F.col("ultv"), F.log("cpi")]
    count, *scaling_stats = adsets.agg(
        F.count("*"), *map(_compute_scaling_stats, features)
    ).first()
    if count == 0:
        return adsets.withColumn("cluster", F.lit(0))

    point = F.array(
        *[
            _standardize(col, stats)
            for col, stats in zip(features, scaling_stats, strict=True)
        ]
    )
    points = adsets.withColumn("point", array_to_vector(point))
    # Centroid initialization depends on partitioning and row order. Deriving both from the data
    # makes the result independent of the Spark cluster size and the input partitioning.
    partitioned = points.repartition(
        max(_MIN_TASKS, count // _POINTS_PER_TASK), *ADSET_KEYS
    )
    kmeans = KMeans(
        featuresCol="point", predictionCol="cluster", k=num_clusters, seed=1, tol=0.01
    )
    model = kmeans.setMaxIter(max_steps + 1).fit(
        partitioned.sortWithinPartitions(*ADSET_KEYS)
    )
    if model.summary.numIter > max_steps:
        raise ArithmeticError(f"the clusters did not settle within {max_steps} steps")
    return model.transform(points).drop("point")


def adset_performance_clusters(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Assign ad sets to five performance clusters so they can be managed in groups.

    Returns one row per ad set with spend and more than 30 matured installs. Clustering is
    deterministic, but the cluster IDs are arbitrary labels.
    """
    economics = adset_unit_economics(spark, data_dir, report_day)
    is_eligible = (F.col("installs") > Ranking.install_floor) & (F.col("spend") > 0)
    return cluster_adsets(economics.where(is_eligible))


def _compute_scaling_stats(axis: Column) -> Column:
    stddev = F.when(F.min(axis) < F.max(axis), F.stddev_pop(axis))
    return F.struct(F.avg(axis).alias("mean"), stddev.alias("spread"))


def _standardize(axis: Column, stats: Row) -> Column:
    return (axis - stats.mean) / stats.spread if stats.spread else F.lit(0.0)
