"""End-to-end pipeline from the vendor APIs to the daily tables."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.dates import DayRange, timestamp_ntz_literal
from spendloom.ingest.checks import find_missing_account_days
from spendloom.ingest.daily_tables import Warehouse
from spendloom.ingest.vendors import DEFAULT_VENDORS, Vendor
from spendloom.plans.handover import hand_over
from spendloom.plans.network_loads import load_days, summarize_loads
from spendloom.settings import PULL_DAYS
from spendloom.sources.landing import LandingZone
from spendloom.sources.tables import read_responses, read_table
from spendloom.sources.vendor_api import RecordedClient, VendorClient, pull_with_retries
from spendloom.workspace import scratch_space


def pull_missing_reports(
    accounts: DataFrame,
    client: VendorClient,
    landing_zone: LandingZone,
    days: DayRange,
    refresh_before: datetime | None = None,
) -> None:
    """Fetch account-days with no valid response in `landing_zone` and store every response there.

    Responses fetched before `refresh_before` are treated as stale. Days are processed in batches.
    """
    for batch in batched(days.days(), client.days_per_step):
        batch_range = DayRange(batch[0], batch[-1])
        landed_df = landing_zone.read(batch_range)
        if refresh_before:
            landed_df = landed_df.where(
                F.col("fetched_at") >= timestamp_ntz_literal(refresh_before)
            )
        missing_df = find_missing_account_days(
            accounts, landed_df, batch_range, landing_zone.vendors
        )
        with scratch_space(landing_zone.spark):
            responses = pull_with_retries(missing_df, client, landing_zone.vendors)
            landing_zone.land(responses.where(F.col("response_id").isNotNull()))


def pull_and_load(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = PULL_DAYS,
    output: str | None = None,
    client: VendorClient | None = None,
    vendors: Sequence[Vendor] = DEFAULT_VENDORS,
    stage: bool = False,
    publish: bool = False,
    refresh_before: datetime | None = None,
) -> DataFrame:
    """Pull missing reports for `days`, store the raw responses, and load the daily tables.

    When run nightly over a trailing window, this fetches the new day and backfills older gaps. Only
    accounts without a valid response are requested, so a restart uses no API quota for data that
    has already landed. To pick up restated spend, pass a UTC timestamp as `refresh_before`: reports
    fetched before it are requested again, and a valid response replaces the old one.

    `stage` also writes bulk-load files, and `publish` copies the days to the session's database.
    Without a `client`, stored responses are replayed. Returns one summary row per network and day.
    """
    client = client or RecordedClient(
        read_responses(spark, data_dir).where(days.contains("ds"))
    )
    warehouse = Warehouse.at(spark, output)
    landing_zone = LandingZone(spark, f"{warehouse.root}/landing", vendors)

    pull_missing_reports(
        read_table(spark, data_dir, "ad_accounts"),
        client,
        landing_zone,
        days,
        refresh_before,
    )
    finalize_load = partial(hand_over, warehouse, days, stage=stage, publish=publish)
    load_days(landing_zone.read(days), warehouse, days, vendors, finish=finalize_load)
    return summarize_loads(warehouse, days, vendors)
