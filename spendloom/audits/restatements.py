"""Audits of late-arriving and restated vendor data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.dates import report_start
from spendloom.functions.numbers import round_to_six_decimals, sum_money
from spendloom.ingest.payloads import (
    ACCOUNT_DAY_KEYS,
    RESPONSE_ORDER,
    get_latest_rows,
    is_valid_response,
    validate,
)
from spendloom.ingest.vendors import IRON_SOURCE, schema_for_columns
from spendloom.operators.joins import lookup_join
from spendloom.operators.running import with_previous_value
from spendloom.schemas import RESPONSE_HEADER
from spendloom.sources.tables import read_responses, read_table
from spendloom.workspace import materialize

_MAX_BROADCAST_DAYS = 1_000_000


def diff_consecutive_responses(responses: DataFrame) -> DataFrame:
    """Return the campaigns `added`, `removed` or `changed` between consecutive valid responses."""
    campaign_spend = materialize(
        _aggregate_campaign_spend(_filter_repeated_pulls(responses))
    )
    headers = campaign_spend.select(*RESPONSE_HEADER.names).distinct()
    paired = with_previous_value(
        headers, ACCOUNT_DAY_KEYS, RESPONSE_ORDER, F.col("response_id"), "before_id"
    )
    exploded_pairs = paired.where(F.col("before_id").isNotNull()).select(
        "response_id",
        F.posexplode(F.array("before_id", "response_id")).alias("side", "source_id"),
    )
    before, after = [F.when(F.col("side") == side, F.col("spend")) for side in (0, 1)]
    source_spend = campaign_spend.withColumnRenamed("response_id", "source_id")
    campaigns = (
        lookup_join(source_spend, exploded_pairs, ["source_id"], "inner")
        .groupBy(*ACCOUNT_DAY_KEYS, "response_id", "campaign_id")
        .agg(F.max(before).alias("spend_before"), F.max(after).alias("spend_after"))
    )
    change_type = (
        F.when(F.col("spend_before").isNull(), "added")
        .when(F.col("spend_after").isNull(), "removed")
        .otherwise("changed")
    )
    return campaigns.where(
        ~F.col("spend_before").eqNullSafe(F.col("spend_after"))
    ).select(
        *ACCOUNT_DAY_KEYS,
        "response_id",
        "campaign_id",
        change_type.alias("change_type"),
        "spend_before",
        "spend_after",
    )


def compute_freshness(responses: DataFrame) -> DataFrame:
    """Count on-time, late and never-loaded accounts and sum their spend, per network and day."""
    spend = F.aggregate(
        "rows",
        F.lit(0.0),
        lambda acc, row: round_to_six_decimals(acc + F.zeroifnull(row["spend"])),
    )
    validated = validate(responses, columns=schema_for_columns("spend")).withColumn(
        "spend", spend
    )
    is_on_time = F.col("fetched_at") <= report_start("ds")
    account_days = validated.groupBy(*ACCOUNT_DAY_KEYS).agg(
        _latest_spend(is_valid_response() & is_on_time).alias("at_report"),
        _latest_spend(is_valid_response()).alias("final"),
    )
    return account_days.groupBy("network", "ds").agg(
        F.count("at_report").alias("on_time"),
        (F.count("final") - F.count("at_report")).alias("late"),
        (F.count("*") - F.count("final")).alias("never_loaded"),
        sum_money("at_report").alias("spend_at_report"),
        sum_money("final").alias("spend_final"),
    )


def preview_replacements(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compare the row count and spend of each `incoming` account-day with its `stored` version."""
    tagged_dfs = [
        df.select("account_key", "date", "spend", F.lit(is_fresh).alias("is_fresh"))
        for df, is_fresh in ((stored, False), (incoming, True))
    ]
    is_fresh = F.col("is_fresh")
    return (
        DataFrame.unionByName(*tagged_dfs)
        .groupBy("account_key", "date")
        .agg(
            F.count_if(~is_fresh).alias("rows_before"),
            F.count_if(is_fresh).alias("rows_after"),
            sum_money("spend", ~is_fresh).alias("spend_before"),
            sum_money("spend", is_fresh).alias("spend_after"),
        )
        .where(F.col("rows_after") > 0)
    )


def restatement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spend changes between repeated pulls of an account-day, to help audit vendor bills.

    Returns one row per valid response and campaign whose spend differs from the previous valid
    response.
    """
    return diff_consecutive_responses(read_responses(spark, data_dir))


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each day's vendor data had been loaded when its report started.

    Returns one row per network and day, with counts of on-time, late and never-loaded accounts,
    the spend as of 12:30 the next day, and the final spend.
    """
    return compute_freshness(read_responses(spark, data_dir))


def replace_day_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the effect of `replace_day` without modifying the stored table.

    Returns one row per account-day that would be written, with its row count and spend before and
    after.
    """
    incoming = get_latest_rows(
        read_responses(spark, data_dir), schema_for_columns("spend"), [IRON_SOURCE]
    )
    return preview_replacements(
        read_table(spark, data_dir, "ironsource_stored"), incoming
    )


def _filter_repeated_pulls(responses: DataFrame) -> DataFrame:
    """Filter to account-days with more than one response, using only the header columns.

    This avoids parsing most response bodies, but the saving does not justify shuffling them. If
    there are too many repeated account-days to broadcast, the responses are returned unfiltered.
    """
    is_repeated = (F.min("response_id") < F.max("response_id")).alias("is_repeated")
    account_days = responses.groupBy("account_key", "ds").agg(is_repeated)
    repeated = materialize(account_days.where("is_repeated"))
    if repeated.count() > _MAX_BROADCAST_DAYS:
        return responses
    return responses.join(F.broadcast(repeated), ["account_key", "ds"], "semi")


def _aggregate_campaign_spend(responses: DataFrame) -> DataFrame:
    """Sum each valid response's spend by campaign in the task that parsed it, then deduplicate."""
    valid = validate(
        responses, columns=schema_for_columns("campaign_id", "spend")
    ).where(is_valid_response())
    deliveries = valid.withColumn("delivery", F.monotonically_increasing_id())
    exploded = deliveries.select(*RESPONSE_HEADER.names, "delivery", F.inline("rows"))
    grouped = exploded.groupBy(*RESPONSE_HEADER.names, "delivery", "campaign_id")
    return grouped.agg(sum_money("spend").alias("spend")).drop("delivery").distinct()


def _latest_spend(condition: Column) -> Column:
    return F.max_by("spend", F.when(condition, F.struct(*RESPONSE_ORDER)))
