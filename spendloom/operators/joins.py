"""Join helpers for nullable or skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.workspace import materialize


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed `df` to an aggregate with one row per key.

    The aggregate is materialized first, so Spark knows its size and broadcasts it only if it is
    small. Otherwise both sides are shuffled and adaptive query execution (AQE) splits the skewed
    partitions, which it cannot do when the aggregation and the join share a stage.
    """
    return null_safe_join(df, materialize(lookup_df), keys, how)
