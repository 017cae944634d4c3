"""Audience engagement by local market and frequency segment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.functions.numbers import finite_or_null, ratio
from spendloom.reports.audience import lasting_installs, segment_day
from spendloom.sources.tables import read_segments

MARKET_KEYS = ["edition", "market_id"]


def market_days(segments: DataFrame, measure: str) -> DataFrame:
    """Sum `measure` by edition, market and `date`, excluding rows with a null edition."""
    valid_segments = segments.where(F.col("edition").isNotNull())
    return valid_segments.groupBy(*MARKET_KEYS, segment_day()).agg(
        F.sum(measure).alias(measure)
    )


def compute_engaged_install_share(segments: DataFrame) -> DataFrame:
    """Compute daily installs and the medium/heavy user rate per market (null for recent days)."""
    cohorts = market_days(segments, "installs").join(
        lasting_installs(segments, MARKET_KEYS), [*MARKET_KEYS, "date"], "left"
    )
    return cohorts.withColumnRenamed("date", "install_day").withColumn(
        "mhu_rate", ratio("mhu_installs", "installs")
    )


def compute_wow_dau_growth(segments: DataFrame) -> DataFrame:
    """Compare each market's `dau` with exactly seven days earlier, with no fallback date."""
    week_ago_window = (
        Window.partitionBy(*MARKET_KEYS)
        .orderBy(F.unix_date("date"))
        .rangeBetween(-7, -7)
    )
    return (
        market_days(segments, "dau")
        .withColumn("dau_week_ago", F.max("dau").over(week_ago_window))
        .withColumn(
            "growth", ratio(F.col("dau") - F.col("dau_week_ago"), "dau_week_ago")
        )
    )


def compute_engagement_metrics(segments: DataFrame) -> DataFrame:
    """Compute stickiness, DAU share and per-user revenue, minutes and sessions for each segment."""
    segment_totals = segments.groupBy(segment_day(), "edition", "fq28_segment").agg(
        F.sum("dau").alias("dau"),
        F.sum("four_wau").alias("dau_28"),
        F.sum(finite_or_null("standard_ad_revenue")).alias("revenue"),
        F.sum(finite_or_null("time_spent_minutes")).alias("minutes"),
        F.sum("sessions").alias("sessions"),
    )
    edition_dau = F.sum("dau").over(Window.partitionBy("date", "edition"))
    return segment_totals.select(
        "date",
        "edition",
        "fq28_segment",
        "dau",
        "dau_28",
        ratio("dau", "dau_28").alias("stickiness"),
        ratio("dau", edition_dau).alias("dau_share"),
        ratio("revenue", "dau").alias("arpdau"),
        ratio("minutes", "dau").alias("minutes_per_user"),
        ratio("sessions", "dau").alias("sessions_per_user"),
    )


def mhu_install_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each market's installs were medium or heavy users 27 days later.

    One row per edition, market and install day. The rate is null for cohorts under 27 days old.
    """
    return compute_engaged_install_share(read_segments(spark, data_dir))


def market_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each market's daily active users with the same weekday a week earlier.

    One row per edition, market and day. `growth` is null if the earlier DAU is zero or missing.
    """
    return compute_wow_dau_growth(read_segments(spark, data_dir))


def segment_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report app usage and revenue for light, medium and heavy users.

    One row per day, edition and segment, including null labels. `stickiness` is the ratio of daily
    active users to 28-day active users.
    """
    return compute_engagement_metrics(read_segments(spark, data_dir))
