"""Fetch one report per account and day, in parallel, through a pluggable client."""

import logging
import time
import tomllib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from pathlib import Path
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.dates import DayRange
from spendloom.ingest.checks import expected_account_days
from spendloom.ingest.payloads import (
    ACCOUNT_DAY_KEYS,
    RESPONSE_ORDER,
    is_valid_response,
    parse_bodies,
    with_verdict,
)
from spendloom.ingest.vendors import DEFAULT_VENDORS, Vendor, belongs_to
from spendloom.operators.joins import lookup_join
from spendloom.operators.ranking import top_k_per_group
from spendloom.schemas import DATE, LONG, REPORT_RESPONSES, STRING, TIMESTAMP, schema_of
from spendloom.settings import PULL_DAYS
from spendloom.sources.report_requests import Endpoint, ReportFetcher
from spendloom.sources.tables import read_responses, read_table
from spendloom.workspace import materialize

log = logging.getLogger(__name__)

_RESPONSE_SCHEMA = schema_of(
    network=STRING, account_key=LONG, ds=DATE, fetched_at=TIMESTAMP, body=STRING
)


class VendorClient(Protocol):
    """Interface for clients that execute report requests."""

    # Number of days to fetch before landing the responses. Limits the work lost on interruption.
    days_per_step: int

    def answer(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Add `response_id`, `fetched_at` and `body` to each (`network`, `account_key`, `ds`).

        Requests without a response are returned with a null body.
        """


@dataclass(frozen=True)
class LiveClient:
    """Calls `fetch(network, account_key, day)` on the executors in `connections` parallel tasks.

    `fetch` returns the response body. An exception fails only that request's current attempt.
    """

    fetch: Callable[[str, int, date], str | None]
    connections: int = 64
    retry_delay_seconds: float = 0
    days_per_step: int = 3

    @classmethod
    def from_file(cls, path: str) -> "LiveClient":
        """Create a client from a TOML file of client settings and `[endpoints.<network>]` tables."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        endpoints = {
            network: Endpoint(**endpoint).with_secrets()
            for network, endpoint in config.pop("endpoints").items()
        }
        return cls(ReportFetcher(endpoints), **config)

    def answer(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Fetch responses from the vendor APIs, recording `fetched_at` in UTC."""
        if attempt > 1 and self.retry_delay_seconds and not requests.isEmpty():
            time.sleep(self.retry_delay_seconds)
        fetch = self.fetch

        def fetch_response(network: str, account_key: int, day: date) -> tuple:
            try:
                body = fetch(network, account_key, day)
            except Exception as error:
                # Log only the exception type: the message may include a URL containing a secret.
                log.warning(
                    "%s account %s, %s: %s", network, account_key, day, type(error)
                )
                body = None
            return (
                network,
                account_key,
                day,
                pd.Timestamp.now("UTC").tz_localize(None),
                body,
            )

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            # Yield each response as it arrives to limit the task's memory usage.
            for batch in batches:
                for request in batch.itertuples(index=False):
                    yield pd.DataFrame([fetch_response(*request)])

        partitioned_df = requests.select(*ACCOUNT_DAY_KEYS).repartition(
            self.connections, *ACCOUNT_DAY_KEYS
        )
        return partitioned_df.mapInPandas(fetch_partition, _RESPONSE_SCHEMA).withColumn(
            "response_id", F.xxhash64(*ACCOUNT_DAY_KEYS, "fetched_at")
        )


@dataclass(frozen=True)
class RecordedClient:
    """Replays stored responses: attempt n returns the nth distinct response per account-day."""

    responses: DataFrame
    # Replaying uses no API quota, so large steps are cheap to rerun.
    days_per_step: int = 366

    def answer(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Return this attempt's responses. Each task shuffles at most `attempt` per account-day."""
        candidates = self.responses
        if attempt > 1:
            # Retries are rare, and only on a retry can a duplicate be mistaken for a new response.
            retry_responses = lookup_join(
                candidates, requests, ACCOUNT_DAY_KEYS, "semi"
            )
            candidates = retry_responses.dropDuplicates(["response_id"])
        ranked_df = top_k_per_group(
            candidates, ACCOUNT_DAY_KEYS, RESPONSE_ORDER, attempt
        )
        attempt_responses = ranked_df.where(F.col("position") == attempt).drop(
            "position"
        )
        return requests.join(attempt_responses, ACCOUNT_DAY_KEYS, "left")


def pull_with_retries(
    requests: DataFrame,
    client: VendorClient,
    vendors: Sequence[Vendor] = DEFAULT_VENDORS,
) -> DataFrame:
    """Return the responses from all attempts, with `verdict`, `attempts` so far and `is_last`.

    A request is retried until it gets a valid response or reaches its network's attempt limit.
    Each attempt is materialized so that losing an executor later does not repeat the API calls.
    """
    requests = requests.where(belongs_to(vendors))
    attempt_dfs = []
    for attempt in range(1, max(vendor.attempts for vendor in vendors) + 1):
        active_vendors = [vendor for vendor in vendors if vendor.attempts >= attempt]
        log.info(
            "attempt %d for %s",
            attempt,
            ", ".join(vendor.network for vendor in active_vendors),
        )
        parsed_df = parse_bodies(
            client.answer(requests.select(*ACCOUNT_DAY_KEYS), attempt), active_vendors
        )
        responses = materialize(
            with_verdict(parsed_df, active_vendors).select(
                *REPORT_RESPONSES.names, "verdict"
            )
        )

        should_retry = ~is_valid_response() & belongs_to(
            [v for v in active_vendors if v.attempts > attempt]
        )
        attempt_dfs.append(
            responses.withColumns(
                {"attempts": F.lit(attempt), "is_last": ~should_retry}
            )
        )
        requests = responses.where(should_retry)
    return reduce(DataFrame.unionByName, attempt_dfs)


def pull_reports(
    accounts: DataFrame,
    client: VendorClient,
    days: DayRange,
    vendors: Sequence[Vendor] = DEFAULT_VENDORS,
) -> DataFrame:
    """Return the final response for each open account-day, with its `verdict` and `attempts`."""
    responses = pull_with_retries(
        expected_account_days(accounts, days), client, vendors
    )
    return responses.where("is_last").drop("is_last")


def report_api_source(
    spark: SparkSession,
    data_dir: str,
    client: VendorClient | None = None,
    days: DayRange = PULL_DAYS,
) -> DataFrame:
    """Fetch each open account's vendor report for every day in `days`.

    Returns one row per request, with the number of `attempts`. `response_id` and `body` come from
    the valid response, or are null if all attempts failed. Replays stored responses if no `client`
    is provided.
    """
    client = client or RecordedClient(
        read_responses(spark, data_dir).where(days.contains("ds"))
    )
    responses = pull_reports(read_table(spark, data_dir, "ad_accounts"), client, days)
    response_cols = [
        F.when(is_valid_response(), F.col(name)).alias(name)
        for name in ("response_id", "body")
    ]
    return responses.select(*ACCOUNT_DAY_KEYS, "attempts", *response_cols)
