from datetime import datetime, timedelta, timezone
from unittest.mock import patch

import pytest

from spendloom.errors import RejectedInputError
from spendloom.functions.dates import DayRange
from spendloom.ingest.daily_tables import (
    Warehouse,
    load_adwords,
    load_ironsource,
    replace_day,
)
from spendloom.ingest.vendors import IRON_SOURCE, PINSIGHT
from spendloom.plans.network_loads import daily_load_run, load_days
from spendloom.schemas import REPORT_RESPONSES
from spendloom.sinks.partitioned_table import PartitionedTable
from spendloom.sources.landing import LandingZone
from tests.comparison import assert_same_rows
from tests.rows import (
    SimulatedCrash,
    add_file,
    campaigns_body,
    cost_body,
    day,
    list_data_files,
    create_df,
    response,
    collect_tuples,
)

FIRST = response(5, campaigns_body(a=100, b=200))
RESTATED_RESPONSE = response(1, campaigns_body(a=150), hours=50)
TIED_LOWER_ID_RESPONSE = response(0, campaigns_body(a=999), hours=50)
LATER_INVALID_RESPONSE = response(9, campaigns_body(a="pending"), hours=70)
OTHER_ACCOUNT_RESPONSE = response(2, campaigns_body(z=700), account=2)
OTHER_DAY_RESPONSE = response(3, campaigns_body(a=300), offset=-1)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def read_stored_rows(warehouse):
    return warehouse.rows(IRON_SOURCE).select(
        "account_key", "date", "campaign_id", "spend"
    )


@pytest.mark.parametrize(
    "deliveries",
    [
        [
            [
                FIRST,
                RESTATED_RESPONSE,
                RESTATED_RESPONSE,
                TIED_LOWER_ID_RESPONSE,
                LATER_INVALID_RESPONSE,
                LATER_INVALID_RESPONSE,
                OTHER_ACCOUNT_RESPONSE,
            ]
        ],
        [
            [FIRST, OTHER_ACCOUNT_RESPONSE],
            [RESTATED_RESPONSE, LATER_INVALID_RESPONSE],
            [TIED_LOWER_ID_RESPONSE, LATER_INVALID_RESPONSE],
        ],
        [
            [LATER_INVALID_RESPONSE, RESTATED_RESPONSE],
            [OTHER_ACCOUNT_RESPONSE, FIRST],
            [RESTATED_RESPONSE],
        ],
    ],
    ids=["at once", "in order", "out of order"],
)
def test_load_keeps_latest_valid_response_regardless_of_arrival_order(
    spark, warehouse, deliveries
):
    for batch in deliveries:
        warehouse.load(IRON_SOURCE, create_df(spark, REPORT_RESPONSES, batch))
    assert_same_rows(
        read_stored_rows(warehouse), [(1, day(0), "a", 1.5), (2, day(0), "z", 7.0)]
    )
    rejected_df = warehouse.rejects(IRON_SOURCE).read()
    assert collect_tuples(rejected_df, "response_id", "account_key", "reason") == [
        (9, 1, "bad_value")
    ]


def test_rejects_are_recorded_per_network_without_duplicates(spark, warehouse):
    no_body = response(20, None, "pinsight", offset=-30)
    no_account = response(21, "", "pinsight", account=None)
    edge_cases = [
        FIRST,
        LATER_INVALID_RESPONSE,
        no_body,
        no_body,
        no_account,
        response(22, "", network=None),
    ]
    for batch in ([], edge_cases, edge_cases):
        warehouse.load_together(
            [IRON_SOURCE, PINSIGHT], create_df(spark, REPORT_RESPONSES, batch)
        )
    assert collect_tuples(warehouse.rejects(IRON_SOURCE).read(), "response_id") == [
        (9,)
    ]
    assert_same_rows(
        warehouse.rejects(PINSIGHT)
        .read()
        .select("response_id", "account_key", "ds", "reason"),
        [(20, 1, day(-30), "unreadable"), (21, None, day(0), "unreadable")],
    )


def test_load_filters_to_requested_date_range(spark, tmp_path):
    data_dir = add_file(
        tmp_path, "report_responses", [RESTATED_RESPONSE, OTHER_DAY_RESPONSE]
    )
    loaded_df = load_ironsource(spark, data_dir, DayRange(day(-1), day(-1)))
    assert collect_tuples(loaded_df, "date", "spend") == [(day(-1), 3.0)]


def test_fail_on_rejected_raises_before_writing_to_table(spark, warehouse):
    responses_df = create_df(spark, REPORT_RESPONSES, [FIRST, LATER_INVALID_RESPONSE])
    with pytest.raises(RejectedInputError, match="bad_value"):
        warehouse.load(IRON_SOURCE, responses_df, fail_on_rejected=True)
    assert warehouse.daily_table(IRON_SOURCE).days() == set()


def test_merge_into_existing_table_is_idempotent(spark, tmp_path, warehouse):
    existing_row = {
        "date": day(0),
        "network": "iron_source",
        "campaign_id": "old",
        "spend": 1.0,
    }
    add_file(
        tmp_path,
        "ironsource_stored",
        [{**existing_row, "account_key": key} for key in (1, 3, 3)],
    )
    data_dir = add_file(
        tmp_path,
        "report_responses",
        [RESTATED_RESPONSE, response(7, {"data": []}, account=3)],
    )
    for _ in range(2):
        replace_day(spark, data_dir, warehouse.root)
    assert_same_rows(
        read_stored_rows(warehouse),
        [(1, day(0), "a", 1.5), *[(3, day(0), "old", 1.0)] * 2],
    )


def test_restart_retries_only_failed_network(spark, tmp_path, warehouse):
    pinsight_response = response(8, cost_body("$2.50"), "pinsight")
    data_dir = add_file(
        tmp_path,
        "report_responses",
        [FIRST, pinsight_response, response(7, "", account=3)],
    )
    # Late evening in New York is already the next day in UTC.
    run_timestamp = datetime(2024, 2, 7, 23, 30, tzinfo=timezone(timedelta(hours=-5)))
    original_upsert = PartitionedTable.upsert

    def fail_for_pinsight(self, *args):
        if self.path.endswith("pinsight"):
            raise SimulatedCrash
        original_upsert(self, *args)

    with patch.object(PartitionedTable, "upsert", fail_for_pinsight):
        with pytest.raises(ExceptionGroup, match="failed: pinsight"):
            daily_load_run(
                spark,
                data_dir,
                run_timestamp,
                warehouse.root,
                [IRON_SOURCE, PINSIGHT],
                stage=True,
            )
    assert list_data_files(f"{warehouse.root}/staged/iron_source")
    assert list_data_files(f"{warehouse.root}/runs/2024-02-07/failed_accounts")
    files_before_restart = list_data_files(warehouse.daily_table(IRON_SOURCE).path)

    summary_df = daily_load_run(
        spark, data_dir, run_timestamp, warehouse.root, [IRON_SOURCE, PINSIGHT]
    )
    assert_same_rows(
        summary_df, [("iron_source", 1, 1, 1, 2, 3.0), ("pinsight", 1, 0, 0, 1, 2.5)]
    )
    assert (
        list_data_files(warehouse.daily_table(IRON_SOURCE).path) == files_before_restart
    )
    failed_df = spark.read.parquet(f"{warehouse.root}/runs/2024-02-07/failed_accounts")
    assert collect_tuples(failed_df, "network", "account_key", "reason") == [
        ("iron_source", 3, "unreadable")
    ]


def test_backfill_reloads_only_incomplete_and_changed_days(spark, warehouse):
    original_try_load = Warehouse.try_load
    attempted_days = []

    def fail_on_second_call(self, vendors, responses):
        attempted_days.append(responses.first().ds)
        if len(attempted_days) == 2:
            raise SimulatedCrash
        return original_try_load(self, vendors, responses)

    def backfill(*responses, reload=False):
        responses_df = create_df(spark, REPORT_RESPONSES, responses)
        day_range = DayRange(day(-5), day(0))
        with patch.object(Warehouse, "try_load", fail_on_second_call):
            load_days(
                responses_df,
                warehouse,
                day_range,
                [IRON_SOURCE],
                reload,
                days_per_step=1,
            )

    with pytest.raises(SimulatedCrash):
        backfill(OTHER_DAY_RESPONSE, FIRST)
    backfill(OTHER_DAY_RESPONSE, FIRST)
    backfill(OTHER_DAY_RESPONSE, FIRST)
    assert attempted_days == [day(-1), day(0), day(0)]
    backfill(OTHER_DAY_RESPONSE, FIRST, RESTATED_RESPONSE)
    backfill(OTHER_DAY_RESPONSE, reload=True)
    assert attempted_days[3:] == [day(0), day(-1)]
    assert_same_rows(
        read_stored_rows(warehouse), [(1, day(-1), "a", 3.0), (1, day(0), "a", 1.5)]
    )


def test_restart_skips_unchanged_days_loaded_in_single_scan(spark, warehouse):
    no_account = response(6, campaigns_body(n=100), account=None)
    no_body = response(7, None)
    edge_cases = [
        FIRST,
        RESTATED_RESPONSE,
        RESTATED_RESPONSE,
        no_account,
        no_body,
        no_body,
        response(8, "", network=None),
    ]

    def backfill(*responses):
        responses_df = create_df(spark, REPORT_RESPONSES, responses)
        load_days(
            responses_df, warehouse, DayRange(day(-1), day(0)), [IRON_SOURCE, PINSIGHT]
        )

    backfill()
    backfill(*edge_cases)
    assert_same_rows(
        read_stored_rows(warehouse), [(1, day(0), "a", 1.5), (None, day(0), "n", 1.0)]
    )
    assert collect_tuples(warehouse.rejects(IRON_SOURCE).read(), "response_id") == [
        (7,)
    ]
    with patch.object(Warehouse, "try_load", side_effect=SimulatedCrash):
        backfill(*edge_cases)
        with pytest.raises(SimulatedCrash):
            backfill(*edge_cases, TIED_LOWER_ID_RESPONSE)


def test_corrupt_file_does_not_block_other_networks(spark, tmp_path, warehouse):
    landing_zone = LandingZone(spark, str(tmp_path), [IRON_SOURCE, PINSIGHT])
    day_range = DayRange(day(), day())
    landing_zone.land(
        create_df(
            spark,
            REPORT_RESPONSES,
            [RESTATED_RESPONSE, response(8, cost_body(), "pinsight")],
        )
    )
    for file in list_data_files(tmp_path / "pinsight"):
        file.write_text("deliberately corrupted for the test")
    with pytest.raises(ExceptionGroup, match="failed: pinsight"):
        load_days(landing_zone.read(), warehouse, day_range, landing_zone.vendors)
    assert_same_rows(read_stored_rows(warehouse), [(1, day(0), "a", 1.5)])


def test_restating_one_account_rewrites_only_one_file_in_partition(spark, warehouse):
    for account in (1, 2, 3):
        account_response = response(
            10 + account, campaigns_body(a=100), account=account
        )
        warehouse.load(
            IRON_SOURCE, create_df(spark, REPORT_RESPONSES, [account_response])
        )
    files_before = list_data_files(warehouse.root)
    warehouse.load(IRON_SOURCE, create_df(spark, REPORT_RESPONSES, [RESTATED_RESPONSE]))
    assert (
        len(files_before) == 3
        and len(files_before - list_data_files(warehouse.root)) == 1
    )
    assert sorted(
        collect_tuples(read_stored_rows(warehouse), "account_key", "spend")
    ) == [(1, 1.5), (2, 1), (3, 1)]


def test_adwords_load_overwrites_only_days_in_batch(spark, tmp_path, warehouse):
    def load_batch(batch_name, *rows):
        batch = [
            {"date": day(n), "network": network, "spend": cost}
            for n, network, cost in rows
        ]
        data_dir = add_file(tmp_path / batch_name, "other_network_spend", batch)
        return load_adwords(spark, data_dir, output=warehouse.root).select(
            "date", "spend"
        )

    load_batch("first", (-1, "adwords", 1.0), (0, "adwords", 2.0), (0, "adwords", 3.0))
    restated_df = load_batch(
        "second", (0, "adwords", 4.0), (0, "adwords", 4.0), (-1, "radio", 9.0)
    )
    assert_same_rows(restated_df, [(day(-1), 1.0), (day(0), 4.0), (day(0), 4.0)])
