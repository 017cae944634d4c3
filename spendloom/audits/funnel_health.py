"""Data quality checks for incomplete, duplicate, malformed, misnamed and late funnel rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.functions.dates import report_start
from spendloom.functions.numbers import exact_sum, sum_money, ratio, sum_where, total
from spendloom.funnel.rows import (
    CAMPAIGN_KEYS,
    get_named_campaign_rows,
    totals,
    with_validated_measures,
    with_numeric_measures,
)
from spendloom.operators.joins import lookup_join
from spendloom.operators.ranking import get_latest_records
from spendloom.schemas import STRING
from spendloom.sources.tables import read_funnel
from spendloom.workspace import materialize


def count_defects(funnel: DataFrame) -> DataFrame:
    """Count rows with each defect type per date and network. A row may have multiple defects."""
    distinct_rows = funnel.groupBy(*funnel.columns).agg(F.count("*").alias("copies"))
    defects = {
        "null_campaigns": F.col("campaign_name").isNull(),
        "null_spend": F.col("spend").isNull(),
        "negative_spend": F.col("spend") < 0,
        "junk_rows": F.col("junk_cells") > 0,
        "over_retained": F.col("d7_retained") > F.col("installs"),
    }
    grouped = with_validated_measures(distinct_rows).groupBy("date", "network")
    return grouped.agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        *[
            sum_where(has_defect, "copies").alias(name)
            for name, has_defect in defects.items()
        ],
    )


def compute_late_data_gap(funnel: DataFrame) -> DataFrame:
    """Compare totals as of the report's start time with final totals, per date and network."""
    attributed = with_numeric_measures(funnel.where(F.col("network").isNotNull()))
    on_time = F.col("loaded_at") <= report_start("date")
    return attributed.groupBy("date", "network").agg(
        sum_money("spend", on_time).alias("spend_reported"),
        sum_money("spend").alias("spend_final"),
        total("installs", on_time).alias("installs_reported"),
        total("installs").alias("installs_final"),
        F.count_if(~on_time).alias("late_rows"),
        F.max("loaded_at").alias("complete_at"),
    )


def compute_arrival_delays(funnel: DataFrame) -> DataFrame:
    """Compute row count, spend and cumulative spend share by network and arrival delay in days."""
    days_after = F.datediff(F.col("loaded_at").cast("date"), "date").alias("days_after")
    delays = (
        funnel.where(F.col("network").isNotNull())
        .groupBy("network", days_after)
        .agg(F.count("*").alias("row_count"), *totals("spend"))
    )
    window = Window.partitionBy("network")
    cumulative_spend = exact_sum("spend", window.orderBy("days_after"))
    return delays.withColumn(
        "arrived_share", ratio(cumulative_spend, exact_sum("spend", window))
    )


def find_name_variants(funnel: DataFrame) -> DataFrame:
    """Find names differing from the highest-spend variant only in case, padding or Unicode form."""
    # Spark has no Unicode normalization. The UDF runs on distinct names rather than on every row.
    to_nfc = F.pandas_udf(lambda names: names.str.normalize("NFC"), STRING)
    normalized_keys = {
        f"plain_{name}": F.lower(F.trim(to_nfc(name))) for name in CAMPAIGN_KEYS
    }
    campaign_totals = (
        get_named_campaign_rows(funnel).groupBy(*CAMPAIGN_KEYS).agg(*totals("spend"))
    )
    variants = materialize(campaign_totals.withColumns(normalized_keys))

    canonical = get_latest_records(
        variants, list(normalized_keys), ["spend", *CAMPAIGN_KEYS]
    ).withColumnsRenamed({name: f"usual_{name}" for name in campaign_totals.columns})
    is_noncanonical = F.expr(
        "network <> usual_network OR campaign_name <> usual_campaign_name"
    )
    return (
        lookup_join(variants, canonical, list(normalized_keys))
        .where(is_noncanonical)
        .drop(*normalized_keys)
    )


def funnel_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, null-campaign, null-spend and malformed rows that the reports do not flag.

    One row per date and network. A null network forms its own group.
    """
    return count_defects(read_funnel(spark, data_dir))


def report_late_data_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily overview's totals with the final totals to identify reports to resend.

    One row per date and network. A funnel row is late if it arrived after 12:30 on the next day.
    """
    return compute_late_data_gap(read_funnel(spark, data_dir))


def funnel_arrival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each network's spend data latency, to show when a day can be considered complete.

    One row per network and delay in days, with the cumulative share of spend loaded by then.
    """
    return compute_arrival_delays(read_funnel(spark, data_dir))


def campaign_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name variants that cause part of a campaign's spend to be reported separately.

    One row per non-canonical variant, with its likely canonical name (the highest-spend variant).
    """
    return find_name_variants(read_funnel(spark, data_dir))
