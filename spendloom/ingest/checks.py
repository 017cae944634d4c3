"""Read-only checks for responses a load would reject and account-days that need another pull."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.errors import require_empty
from spendloom.functions.dates import DayRange
from spendloom.ingest.payloads import ACCOUNT_DAY_KEYS, is_valid_response, validate
from spendloom.ingest.vendors import DEFAULT_VENDORS, Vendor, belongs_to
from spendloom.settings import PULL_DAYS
from spendloom.sources.tables import read_responses, read_table


def expected_account_days(accounts_df: DataFrame, days: DayRange) -> DataFrame:
    """Return one row per account for each day in `days` on which it is active."""
    start_date = F.greatest("first_day", F.lit(days.first))
    end_date = F.least("last_day", F.lit(days.last))
    return accounts_df.where(start_date <= end_date).select(
        "network",
        "account_key",
        F.explode(F.sequence(start_date, end_date)).alias("ds"),
    )


def find_missing_account_days(
    accounts_df: DataFrame,
    responses_df: DataFrame,
    days: DayRange,
    vendors: Sequence[Vendor] = DEFAULT_VENDORS,
) -> DataFrame:
    """Return the expected account-days that have no valid response, with the reason for each."""
    response_stats_df = (
        validate(responses_df.where(days.contains("ds")), vendors)
        .groupBy(*ACCOUNT_DAY_KEYS)
        .agg(
            F.bool_or(is_valid_response()).alias("loaded"),
            F.count_distinct("response_id").alias("responses"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    reason = F.when(F.col("responses").isNull(), "no_response").otherwise("rejected")
    return (
        expected_account_days(accounts_df.where(belongs_to(vendors)), days)
        .join(response_stats_df, ACCOUNT_DAY_KEYS, "left")
        .where(~F.col("loaded").eqNullSafe(True))
        .select(
            *ACCOUNT_DAY_KEYS,
            reason.alias("reason"),
            F.zeroifnull("responses").alias("responses"),
            "last_fetched_at",
        )
    )


def check_payloads(
    spark: SparkSession, data_dir: str, fail_on_rejected: bool = False
) -> DataFrame:
    """Return the verdict for each distinct response: `ok` or the first rejection reason.

    The reasons are `unreadable` (not JSON), `no_envelope` (no record list), `empty`, `bad_value` (a
    record is not an object or a measure is not a number) and `wrong_day`.
    """
    validated_df = validate(read_responses(spark, data_dir))
    verdicts_df = validated_df.select(
        "response_id", *ACCOUNT_DAY_KEYS, "verdict"
    ).distinct()
    if fail_on_rejected:
        require_empty(
            verdicts_df.where(~is_valid_response()), "responses were rejected"
        )
    return verdicts_df


def check_missing_days(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = PULL_DAYS,
    fail_on_missing: bool = False,
) -> DataFrame:
    """List the account-days that are missing data and need to be pulled.

    Data is expected for each day in `days` on which the account is active. The `reason` is
    `no_response`, or `rejected` if every response was invalid.
    """
    accounts_df = read_table(spark, data_dir, "ad_accounts")
    missing_df = find_missing_account_days(
        accounts_df, read_responses(spark, data_dir), days
    )
    if fail_on_missing:
        require_empty(missing_df, "account-days have no data")
    return missing_df
