"""Resumable daily loads and backfills for multiple networks in a single run."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import partial, reduce
from itertools import batched
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.dates import DayRange, is_in_days
from spendloom.functions.numbers import sum_money
from spendloom.ingest.daily_tables import Warehouse, deduplicate_responses
from spendloom.ingest.payloads import RESPONSE_ORDER
from spendloom.ingest.vendors import DEFAULT_VENDORS, Vendor, belongs_to
from spendloom.operators.ranking import get_latest_records
from spendloom.plans.handover import hand_over
from spendloom.session import raise_failures
from spendloom.settings import BACKFILL_DAYS, RUN_STAMP
from spendloom.sources.tables import read_responses
from spendloom.workspace import Folder, cached

log = logging.getLogger(__name__)

# Batch size in days, which limits how much work an interrupted run can lose.
DAYS_PER_STEP = 31

_ACCOUNT_DATE_KEYS = ["network", "date", "account_key"]


def load_days(
    responses: DataFrame,
    warehouse: Warehouse,
    days: DayRange,
    vendors: Sequence[Vendor] = DEFAULT_VENDORS,
    reload: bool = False,
    days_per_step: int = DAYS_PER_STEP,
    finish: Callable[[Sequence[Vendor]], None] | None = None,
) -> None:
    """Load `days` for all `vendors` with a single scan of the response bodies.

    Each loaded day gets a completion marker with a fingerprint of its responses. Unless `reload`
    is set, a restart skips days whose responses are unchanged. Restarts and multi-batch loads scan
    the response headers to find the pending days. A network's failure is raised only after the
    other networks have been loaded and passed to the `finish` callback.
    """
    filtered_df = responses.where(days.contains("ds"))
    failures = _try_load_vendors(
        filtered_df, warehouse, days, vendors, reload, days_per_step
    )
    if len(failures) > 1:
        # One network's unreadable file fails the shared scans, so retry each network separately.
        for vendor in [
            vendor for vendor in vendors if failures.pop(vendor.network, None)
        ]:
            failures |= _try_load_vendors(
                filtered_df, warehouse, days, [vendor], reload, days_per_step
            )
    try:
        if finish and (
            loaded_vendors := [v for v in vendors if v.network not in failures]
        ):
            finish(loaded_vendors)
    finally:
        raise_failures(failures)


def summarize_loads(
    warehouse: Warehouse, days: DayRange, vendors: Sequence[Vendor] = DEFAULT_VENDORS
) -> DataFrame:
    """Summarize loaded rows and rejected responses per network and day, including empty days."""
    networks = F.explode(F.lit([vendor.network for vendor in vendors])).alias("network")
    dates = F.explode(F.sequence(F.lit(days.first), F.lit(days.last)))
    dfs = [warehouse.spark.range(1).select(networks).withColumn("date", dates)]
    for vendor in vendors:
        stored_df = warehouse.common_rows(vendor, ["spend"], days)
        dfs.append(stored_df.withColumn("is_row", F.lit(True)))
        dfs.append(warehouse.refusals(vendor, days).withColumn("is_row", F.lit(False)))
    account_totals_df = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        .groupBy(*_ACCOUNT_DATE_KEYS)
        .agg(
            F.count_if("is_row").alias("row_count"),
            F.count_if(~F.col("is_row")).alias("rejected"),
            sum_money("spend").alias("spend"),
        )
    )
    is_loaded = F.col("row_count") > 0
    return account_totals_df.groupBy("network", "date").agg(
        F.count_if(is_loaded).alias("accounts_loaded"),
        F.count_if(~is_loaded & (F.col("rejected") > 0)).alias("accounts_failed"),
        F.sum("rejected").alias("responses_rejected"),
        F.sum("row_count").alias("row_count"),
        sum_money("spend").alias("spend"),
    )


def failed_accounts(
    warehouse: Warehouse, days: DayRange, vendors: Sequence[Vendor] = DEFAULT_VENDORS
) -> DataFrame:
    """Return the latest response and its reason for account-days with only rejected responses."""
    rejected_df = reduce(
        DataFrame.unionByName, [warehouse.refusals(v, days) for v in vendors]
    )
    stored_df = reduce(
        DataFrame.unionByName, [warehouse.common_rows(v, [], days) for v in vendors]
    )
    loaded_keys_df = stored_df.select(*_ACCOUNT_DATE_KEYS).distinct()
    return get_latest_records(rejected_df, _ACCOUNT_DATE_KEYS, RESPONSE_ORDER).join(
        loaded_keys_df, _ACCOUNT_DATE_KEYS, "anti"
    )


def daily_load_run(
    spark: SparkSession,
    data_dir: str,
    run_stamp: datetime = RUN_STAMP,
    output: str | None = None,
    vendors: Sequence[Vendor] = DEFAULT_VENDORS,
    stage: bool = False,
    publish: bool = False,
) -> DataFrame:
    """Load one day for all networks and return one summary row per network.

    The day is the date of `run_stamp`, with no time zone conversion. An account fails if it has
    responses but none are valid. Failed accounts and their rejection reasons are written to
    `<output>/runs/<day>/failed_accounts`.
    """
    day = DayRange(run_stamp.date(), run_stamp.date())
    warehouse = Warehouse.at(spark, output)

    def finalize_load(loaded_vendors: Sequence[Vendor]) -> None:
        path = f"{warehouse.root}/runs/{day.first}/failed_accounts"
        failed_accounts(warehouse, day, loaded_vendors).write.parquet(
            path, mode="overwrite"
        )
        hand_over(warehouse, day, loaded_vendors, stage, publish)

    load_days(
        read_responses(spark, data_dir), warehouse, day, vendors, finish=finalize_load
    )
    return summarize_loads(warehouse, day, vendors).drop("date")


def backfill_range(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = BACKFILL_DAYS,
    output: str | None = None,
    vendors: Sequence[Vendor] = DEFAULT_VENDORS,
    reload: bool = False,
    stage: bool = False,
    publish: bool = False,
) -> DataFrame:
    """Backfill a date range for all networks in a resumable run.

    Days outside the range are unchanged. Returns one row per network and day, with zeros for days
    that have no data.
    """
    warehouse = Warehouse.at(spark, output)
    finalize_load = partial(hand_over, warehouse, days, stage=stage, publish=publish)
    load_days(
        read_responses(spark, data_dir),
        warehouse,
        days,
        vendors,
        reload,
        finish=finalize_load,
    )
    return summarize_loads(warehouse, days, vendors).select(
        "network",
        "date",
        F.col("accounts_loaded").alias("accounts"),
        "row_count",
        "spend",
    )


def _try_load_vendors(
    responses: DataFrame,
    warehouse: Warehouse,
    days: DayRange,
    vendors: Sequence[Vendor],
    reload: bool,
    days_per_step: int,
) -> dict[str, BaseException]:
    """Load the pending days for all `vendors` together and return any errors by network."""
    progress_root = f"{warehouse.root}/progress"
    marker_dirs = {
        vendor: Folder(warehouse.spark, f"{progress_root}/{vendor.network}")
        for vendor in vendors
    }
    checksum = F.xxhash64("response_id").cast("decimal(19,0)")
    is_resuming = not reload and _has_completion_markers(marker_dirs, days)
    if is_resuming or len(days.days()) > days_per_step:
        checksummed_df = responses.withColumn("checksum", checksum)
        return _load_pending_days(
            checksummed_df, warehouse.try_load, marker_dirs, reload, days_per_step
        )
    # Everything fits in one batch, so one scan both parses the responses and computes fingerprints.
    with cached(
        deduplicate_responses(responses, vendors, F.sum(checksum).alias("checksum"))
    ) as deduplicated_df:
        load_fn = partial(warehouse.try_load, as_settled=True)
        return _load_pending_days(
            deduplicated_df, load_fn, marker_dirs, reload, days_per_step
        )


def _has_completion_markers(
    marker_dirs: Mapping[Vendor, Folder], days: DayRange
) -> bool:
    completed_days = {
        name.partition("_")[0]
        for folder in marker_dirs.values()
        for name in folder.names()
    }
    return any(str(day) in completed_days for day in days.days())


def _load_pending_days(
    responses: DataFrame,
    load_fn: Callable[[Sequence[Vendor], DataFrame], dict[str, BaseException]],
    marker_dirs: Mapping[Vendor, Folder],
    reload: bool,
    days_per_step: int,
) -> dict[str, BaseException]:
    """Load pending days in batches and mark them done. `responses` needs a `checksum` column."""
    vendors = list(marker_dirs)
    try:
        pending = _get_pending_markers(responses, marker_dirs, reload)
    except (Py4JJavaError, PySparkException) as error:
        return {vendor.network: error for vendor in vendors}

    failures: dict[str, BaseException] = {}
    for batch in batched(sorted(set().union(*pending.values())), days_per_step):
        batch_vendors = [
            v
            for v in vendors
            if v.network not in failures and pending[v].keys() & batch
        ]
        if not batch_vendors:
            continue
        predicates = [
            belongs_to([v]) & is_in_days("ds", pending[v].keys() & batch)
            for v in batch_vendors
        ]
        failures |= load_fn(batch_vendors, responses.where(reduce(or_, predicates)))
        for vendor in (
            vendor for vendor in batch_vendors if vendor.network not in failures
        ):
            for day in pending[vendor].keys() & batch:
                marker_dirs[vendor].mark(pending[vendor][day])
            log.info(
                "%s: loaded the due days from %s to %s",
                vendor.network,
                batch[0],
                batch[-1],
            )
    return failures


def _get_pending_markers(
    responses: DataFrame, marker_dirs: Mapping[Vendor, Folder], reload: bool
) -> dict[Vendor, dict[date, str]]:
    """Map each vendor's pending days to marker names that change whenever a response arrives.

    Response bodies are not read. Markers are computed before the load so that a response arriving
    during it is not treated as loaded.
    """
    marker_col = F.concat_ws("_", "ds", F.hex(F.xxhash64(F.sum("checksum")))).alias(
        "mark"
    )
    markers = (
        responses.where(belongs_to(list(marker_dirs)))
        .groupBy("network", "ds")
        .agg(marker_col)
        .collect()
    )
    pending = {}
    for vendor, folder in marker_dirs.items():
        completed = set() if reload else folder.names()
        vendor_markers = [row for row in markers if row.network == vendor.network]
        pending[vendor] = {
            row.ds: row.mark for row in vendor_markers if row.mark not in completed
        }
    return pending
