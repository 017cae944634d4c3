"""Test multi-batch streams, including a crash between writing and checkpointing a batch."""

import os
import time
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spendloom.expected_sql import expected_sql
from spendloom.ingest.vendors import IRON_SOURCE, PINSIGHT
from spendloom.schemas import FUNNEL, REPORT_RESPONSES
from spendloom.sources.landing import LandingZone
from spendloom.sources.tables import stream_table
from spendloom.streaming.funnel_feed import CleanFunnel, SpendAlerts
from spendloom.streaming.response_feed import (
    FailureRecovery,
    IncrementalIngest,
    PayloadHealth,
    stream_failure_recovery,
)
from spendloom.streaming.totals import (
    AudienceTotals,
    NetworkTotals,
    stream_network_totals,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.rows import (
    SimulatedCrash,
    add_file,
    campaigns_body,
    cost_body,
    day,
    list_data_files,
    create_df,
    funnel_row,
    response,
    collect_tuples,
)


def backdate(file):
    """Set a file's timestamps to 30 days ago to simulate a move or copy that preserves mtime."""
    os.utime(file, (time.time() - 30 * 86_400,) * 2)


@pytest.mark.parametrize(
    ("job_type", "table", "statement"),
    [
        (NetworkTotals, "funnel", "stream_network_totals"),
        (AudienceTotals, "kpi_segments", "stream_kpi_overview"),
        (CleanFunnel, "funnel", "stream_funnel_dedup"),
        (SpendAlerts, "funnel", "stream_spend_alerts"),
        (IncrementalIngest, "report_responses", "incremental_ingest"),
        (PayloadHealth, "report_responses", "stream_payload_health"),
        (FailureRecovery, "report_responses", "stream_failure_recovery"),
    ],
)
def test_processes_rows_exactly_once_with_restart_and_backdated_file(
    spark, awkward_tables, tmp_path, job_type, table, statement
):
    rows = pq.read_table(Path(awkward_tables, f"{table}.parquet")).to_pylist()
    add_file(tmp_path, table, rows[::3])
    data_dir = add_file(tmp_path, table, rows[1::3])
    original_apply = job_type.apply
    applied_batch_ids = []

    def crash_once_after_second_batch(self, batch_df, batch_id):
        original_apply(self, batch_df, batch_id)
        applied_batch_ids.append(batch_id)
        if applied_batch_ids == [0, 1]:
            raise SimulatedCrash

    def run_job():
        stream_df = stream_table(spark, data_dir, table, files_per_batch=1)
        with patch.object(job_type, "apply", crash_once_after_second_batch):
            return job_type(spark, str(tmp_path / "job")).run(stream_df)

    with pytest.raises(StreamingQueryException):
        run_job()
    add_file(tmp_path, table, rows[2::3])
    backdate(tmp_path / f"{table}.parquet" / "part-2.parquet")
    assert_matches_sql(run_job(), expected_sql(statement), data_dir)
    assert applied_batch_ids == [0, 1, 1, 2]


def test_late_rows_create_update_and_withdraw_alerts(spark, tmp_path):
    job = SpendAlerts(spark, str(tmp_path / "job"), threshold=10)

    def process_batch(*rows):
        data_dir = add_file(tmp_path, "funnel", rows)
        return job.run(stream_table(spark, data_dir, "funnel")).select(
            "date", "spend_change"
        )

    sentinel_rows = [funnel_row(date=date.min), funnel_row(date=date.max)]
    assert_same_rows(
        process_batch(funnel_row(-1, 6.4), funnel_row(1, 40.0), *sentinel_rows), []
    )
    assert_same_rows(
        process_batch(funnel_row(0, 16.4)), [(day(0), 10.0), (day(1), 23.6)]
    )
    assert_same_rows(process_batch(funnel_row(0, 20.0)), [(day(0), 30.0)])
    assert collect_tuples(job.alerts.read().where("withdrawn"), "date") == [(day(1),)]


def test_failure_stays_open_until_later_successful_response(spark, tmp_path):
    def process_batch(*responses):
        data_dir = add_file(tmp_path, "report_responses", responses)
        failures_df = stream_failure_recovery(spark, data_dir, str(tmp_path / "job"))
        return collect_tuples(
            failures_df, "response_id", "recovery_id", "recovery_seconds"
        )

    body = campaigns_body(a=1)
    assert process_batch(response(1, body, hours=24), response(2, "", hours=25)) == [
        (2, None, None)
    ]
    assert process_batch(response(3, body, hours=25 + 1.9 / 3600)) == [(2, 3, 1)]
    assert process_batch(response(4, body, hours=25), response(0, body, hours=25)) == [
        (2, 0, 0)
    ]


def test_streams_date_partitioned_source(spark, tmp_path):
    df = create_df(
        spark, FUNNEL, [funnel_row(0, 2.0), funnel_row(0, 3.0), funnel_row(1, 4.0)]
    )
    df.write.partitionBy("date").parquet(str(tmp_path / "funnel.parquet"))
    totals_df = stream_network_totals(spark, str(tmp_path))
    assert_same_rows(totals_df.select("date", "spend"), [(day(0), 5.0), (day(1), 4.0)])


def test_ingests_responses_as_they_land(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path / "zone"), [IRON_SOURCE, PINSIGHT])
    job = IncrementalIngest(spark, str(tmp_path / "job"), zone.vendors)
    query = job.start(zone.stream(), every="0 seconds")

    def process_batch(*responses):
        zone.land(create_df(spark, REPORT_RESPONSES, responses))
        query.processAllAvailable()
        return job.result().select("network", "date", "response_id")

    try:
        assert_same_rows(
            process_batch(response(1, campaigns_body(a=1))),
            [("iron_source", day(0), 1)],
        )
        restated_response = response(2, campaigns_body(a=2), hours=50)
        latest_df = process_batch(
            restated_response, response(3, cost_body(), "pinsight", offset=-1)
        )
        assert_same_rows(
            latest_df, [("iron_source", day(0), 2), ("pinsight", day(-1), 3)]
        )
    finally:
        query.stop()


def test_ingests_backdated_file_from_landing_zone(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path / "zone"), [PINSIGHT])
    job = IncrementalIngest(spark, str(tmp_path / "job"), zone.vendors)
    zone.land(
        create_df(spark, REPORT_RESPONSES, [response(1, cost_body(), "pinsight")])
    )
    job.run(zone.stream())
    zone.land(
        create_df(
            spark, REPORT_RESPONSES, [response(2, cost_body(), "pinsight", offset=-1)]
        )
    )
    backdate(*list_data_files(tmp_path / "zone" / "pinsight" / f"ds={day(-1)}"))
    assert sorted(collect_tuples(job.run(zone.stream()), "response_id")) == [(1,), (2,)]
