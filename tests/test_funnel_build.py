"""Test building the funnel from spend and attributed installs against hand-computed values."""

import pytest

from spendloom.expected_sql import expected_sql
from spendloom.functions.dates import DayRange
from spendloom.funnel.build import build_funnel, funnel_match_audit, spend_allocation
from spendloom.funnel.typed_table import funnel_typed_table
from spendloom.ingest.unified import unified_network_stats
from spendloom.operators import dealing
from spendloom.schemas import TABLES
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.rows import (
    add_file,
    cost_body,
    day,
    list_data_files,
    funnel_row,
    response,
    collect_tuples,
)

CAMPAIGN_RECORD = {
    "campaign_name": "Camp",
    "data": [{"country_code": "US", "expense": 800, "installs": 10}],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("sources")
    responses = [
        response(1, {"data": [CAMPAIGN_RECORD]}),
        response(2, cost_body("$90.00"), "pinsight"),
    ]
    installs = [
        (1, day(), "pinsight", "a", "x", "US", True, 0.1),
        (1, day(), "pinsight", "a", "x", "US", True, 0.1),
        (2, day(), "pinsight", "a", "x", "US", False, 0.2),
        (3, day(), "pinsight", None, None, "NA", None, None),
        (4, day(), "adwords", "s", None, "US", False, 2.0),
        (5, day(), None, None, None, "US", True, 9.0),
        *[
            (n, day(), "iron_source", "Camp ", "x", "US", None, None)
            for n in range(10, 20)
        ],
    ]
    add_file(data_dir, "report_responses", responses)
    add_file(
        data_dir, "other_network_spend", [(day(), "adwords", "s", None, "US", -1.5)] * 2
    )
    return add_file(data_dir, "attributed_installs", installs)


def test_builds_all_networks_without_double_counting_misspelled_campaign_installs(
    spark, data
):
    assert_same_rows(
        build_funnel(spark, data).drop("date", "loaded_at"),
        [
            ("pinsight", None, None, 90.0, "3", "1", "0.3", None),
            ("adwords", "s", None, -3.0, "1", "0", "2.0", "US"),
            ("iron_source", "Camp", None, 8.0, "0", None, None, "US"),
            ("iron_source", "Camp ", None, None, "10", None, None, "US"),
        ],
    )


def test_allocates_coarse_grained_spend_in_proportion_to_installs(spark, data):
    assert_same_rows(
        spend_allocation(spark, data).drop("date"),
        [
            ("pinsight", "a", "x", "US", 60.0, 2, 1, 0.3),
            ("pinsight", None, None, "NA", 30.0, 1, None, None),
            ("adwords", "s", None, "US", -3.0, 1, 0, 2.0),
            ("iron_source", "Camp", None, "US", 8.0, 0, None, None),
            ("iron_source", "Camp ", "x", "US", None, 10, None, None),
        ],
    )


def test_audit_reports_unmatched_spend_and_installs(spark, data):
    assert_same_rows(
        funnel_match_audit(spark, data).drop("date"),
        [
            ("pinsight", 90.0, 0.0, 3, 0, 1.0),
            ("adwords", -3.0, 0.0, 1, 0, 1.0),
            ("iron_source", 0.0, 8.0, 0, 10, 0.0),
        ],
    )


@pytest.mark.parametrize("job", [build_funnel, spend_allocation, funnel_match_audit])
def test_matches_reference_query_with_hot_billing_key_and_split_day(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 2_000)
    hot_key_rows = [
        (n, day(), "pinsight", f"c{n % 50}", None, "US", n % 3 == 0, 0.5)
        for n in range(12_000)
    ]
    regular_rows = [
        (-n, day(), "iron_source", "Camp", f"a{n % 7}", "US", None, 0.5)
        for n in range(1, 99)
    ]
    # These installs match the billing key exactly, so they are grouped with the spend rows.
    exact_match_rows = [
        (20_000, day(), "pinsight", None, None, None, True, None),
        (20_001, day(), "iron_source", "Camp", None, "US", True, None),
    ]
    other_spend_rows = [
        (day(), "pinsight", f"c{n}", None, "US", n or None) for n in range(60)
    ]
    responses = [
        response(1, {"data": [CAMPAIGN_RECORD]}),
        response(2, cost_body("$90.00"), "pinsight"),
    ]
    add_file(tmp_path, "report_responses", responses)
    add_file(tmp_path, "other_network_spend", other_spend_rows * 2)
    add_file(
        tmp_path, "attributed_installs", hot_key_rows + regular_rows + exact_match_rows
    )
    data_dir = add_file(
        tmp_path, "attributed_installs", hot_key_rows[::5] + regular_rows[::5]
    )
    assert_matches_sql(job(spark, data_dir), expected_sql(job.__name__), data_dir)


@pytest.mark.parametrize(
    "job", [funnel_typed_table, unified_network_stats, build_funnel]
)
def test_rerun_clears_stale_partitions_and_preserves_out_of_range_ones(
    spark, tmp_path, job
):
    def write_input_tables(dir_name, offsets):
        rows_by_table = {
            "funnel": [funnel_row(n) for n in offsets],
            "ironsource_stored": [
                {"date": day(n), "network": "iron_source"} for n in offsets
            ],
            "report_responses": [
                response(n, cost_body(), "pinsight", offset=n) for n in offsets
            ],
        }
        for table in TABLES:
            add_file(tmp_path / dir_name, table, rows_by_table.get(table, []))
        return str(tmp_path / dir_name)

    output_dir = str(tmp_path / "output")
    job(spark, write_input_tables("before", [-2, -1, 0]), output=output_dir)
    out_of_range_files = list_data_files(f"{output_dir}/date={day(-2)}")
    rerun_df = job(
        spark, write_input_tables("after", [0]), DayRange(day(-1), day(0)), output_dir
    )
    assert sorted(collect_tuples(rerun_df, "date")) == [(day(-2),), (day(0),)]
    assert list_data_files(f"{output_dir}/date={day(-2)}") == out_of_range_files
    assert job(spark, write_input_tables("nothing", []), output=output_dir).isEmpty()
