"""Test the physical plan properties that the jobs rely on to scale."""

import re
from collections import Counter

import pytest

from spendloom.cli import find_jobs
from spendloom.ingest.vendors import DEFAULT_VENDORS
from spendloom.session import session_settings

JOBS = find_jobs()


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    def explain(job_name):
        capsys.readouterr()
        with session_settings(spark, {"spark.sql.debug.maxToStringFields": "200"}):
            JOBS[job_name](spark, small_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("dau_forecast", "LessThanOrEqual(dt,2024-02-04)", "four_wau"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of, name, pushed, unread):
    plan = plan_of(name)
    assert pushed in re.search("PushedFilters: .*", plan)[0]
    assert unread not in re.search("ReadSchema: .*", plan)[0]
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name", ["campaign_name_history", "payload_field_drift", "load_freshness"]
)
def test_bodies_are_scanned_once_parsed_once_and_never_shuffled(plan_of, name):
    plan = plan_of(name)
    assert plan.count("ReadSchema") == 1
    # Each vendor has one parse for all bodies and one fallback parse for the few that get flagged.
    parsed_types = re.findall(
        r"from_json\(StructField\(frame_\w+,ArrayType\((\w+)", plan
    )
    assert Counter(parsed_types) == dict.fromkeys(
        ["StructType", "StringType"], len(DEFAULT_VENDORS)
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any("body#" in columns for columns in shuffle_inputs)


def test_global_campaign_ranking_avoids_single_partition_window(plan_of):
    partition_keys = re.findall(
        r"windowspecdefinition\((\w+)", plan_of("campaign_spend_concentration")
    )
    assert set(partition_keys) == {"_slice"}
