"""Data quality checks for audience rows that silently inflate or deflate reported user counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.numbers import total
from spendloom.reports.audience import ENGAGED_SEGMENTS, segment_day
from spendloom.sources.tables import read_segments
from spendloom.workspace import materialize

KNOWN_SEGMENTS = ["Light", *ENGAGED_SEGMENTS]


def profile_audience_quality(segments: DataFrame) -> DataFrame:
    """Compute present and missing market counts and defect metrics per date and edition."""
    copies, dau = F.col("copies"), F.col("dau")
    is_unlabelled = ~F.col("fq28_segment").isin(KNOWN_SEGMENTS).eqNullSafe(True)
    quality_metrics = {
        "row_count": total(copies),
        "repeated_rows": total(copies - 1),
        "repeated_dau": total((copies - 1) * dau),
        "unlabelled_dau": total(copies * dau, is_unlabelled),
        "null_counts": total(copies, dau.isNull() | F.col("four_wau").isNull()),
        "impossible_rows": total(copies, dau > F.col("four_wau")),
    }
    distinct_rows = segments.groupBy(*segments.columns).agg(
        F.count("*").alias("copies")
    )
    market_days = materialize(
        distinct_rows.groupBy(segment_day(), "edition", "market_id").agg(
            *[metric.alias(name) for name, metric in quality_metrics.items()]
        )
    )
    expected = market_days.unionByName(
        _find_missing_market_days(market_days), allowMissingColumns=True
    )
    return expected.groupBy("date", "edition").agg(
        F.count("row_count").alias("markets"),
        F.count_if(F.col("row_count").isNull()).alias("missing_markets"),
        *[total(name).alias(name) for name in quality_metrics],
    )


def audience_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the audience feed to distinguish real changes from data quality issues.

    One row per date and edition, including days with no data. A market is expected daily from its
    first appearance; on days without rows it counts toward `missing_markets` for its most frequent
    edition. `repeated_dau` is DAU from duplicate rows, and `unlabelled_dau` can never count as
    medium or heavy. `impossible_rows` counts rows where DAU exceeds 28-day active users.
    """
    return profile_audience_quality(read_segments(spark, data_dir))


def _find_missing_market_days(market_days: DataFrame) -> DataFrame:
    """Return (`date`, `edition`) per missing day from a market's first date to the table's last."""
    last_day = market_days.agg(F.max("date")).scalar()
    # The collected arrays are bounded by the number of calendar days.
    market_editions = market_days.groupBy("market_id", "edition").agg(
        F.sum("row_count").alias("rows"), F.collect_set("date").alias("days")
    )
    markets = market_editions.groupBy("market_id").agg(
        F.max(F.struct("rows", "edition"))["edition"].alias("edition"),
        F.flatten(F.collect_list("days")).alias("days"),
    )
    gaps = F.array_except(F.sequence(F.array_min("days"), last_day), "days")
    return markets.withColumn("gaps", gaps).select(
        F.explode("gaps").alias("date"), "edition"
    )
