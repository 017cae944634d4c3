"""Row numbering, top-k and latest-record selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.numbers import ColumnOrName


def with_position(
    df: DataFrame, order_by: Sequence[ColumnOrName], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based `position` to a final report. For large inputs, see `with_running_sums`."""
    position = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.select(position.alias("position"), "*")


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top `k` rows with their `position`. Each task keeps `k`, avoiding a full sort."""
    return with_position(df.orderBy(*order_by).limit(k), order_by)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top `k` rows per group. Spark applies the limit in each task before shuffling."""
    return with_position(df, order_by, keys).where(F.col("position") <= k)


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Return the latest record per group by `version_columns`, with the group's `aggregates`.

    Partial aggregation means that each task shuffles only one candidate row per group.
    """
    payload = F.struct(*[name for name in df.columns if name not in keys])
    latest_record = F.max_by(payload, F.struct(*version_columns)).alias("winner")
    latest_df = df.groupBy(*keys).agg(*aggregates, latest_record)
    return latest_df.select(*latest_df.columns[:-1], "winner.*")
