from unittest.mock import patch

import pytest

from spendloom.funnel.summary import (
    AdsetSummary,
    adset_daily_upsert,
    collect_file_load_ranges,
)
from spendloom.schemas import FUNNEL
from spendloom.sources.tables import read_funnel
from tests.comparison import assert_same_rows
from tests.rows import (
    SimulatedCrash,
    add_file,
    day,
    list_data_files,
    create_df,
    funnel_row,
    make_timestamp,
)

FIRST_CUTOFF = make_timestamp(day(1), 12)
SECOND_CUTOFF = make_timestamp(day(2), 12)

ROWS = [
    funnel_row(0, 0.1, loaded_at=FIRST_CUTOFF),
    funnel_row(-1, 7.0, loaded_at=FIRST_CUTOFF),
    funnel_row(0, 0.2, loaded_at=SECOND_CUTOFF),
    funnel_row(1, 5.0, loaded_at=SECOND_CUTOFF),
    funnel_row(1, None, loaded_at=make_timestamp(day(30), 0)),
]


def test_crash_between_merge_and_commit_does_not_double_count(spark, tmp_path):
    summary = AdsetSummary(spark, str(tmp_path))
    funnel_df = create_df(spark, FUNNEL, ROWS)
    summary.advance(funnel_df, FIRST_CUTOFF)
    untouched_files = list_data_files(tmp_path / f"date={day(-1)}")
    original_add = AdsetSummary.add

    def crash_after_merge(self, df, run):
        original_add(self, df, run)
        raise SimulatedCrash

    with patch.object(AdsetSummary, "add", crash_after_merge), pytest.raises(
        SimulatedCrash
    ):
        summary.advance(funnel_df, SECOND_CUTOFF)
    summary.advance(funnel_df)
    final_files = list_data_files(tmp_path)
    for cutoff in (FIRST_CUTOFF, SECOND_CUTOFF, None):
        summary.advance(funnel_df, cutoff)

    assert untouched_files < final_files == list_data_files(tmp_path)
    assert_same_rows(
        summary.table.read().select("date", "row_count", "spend", "last_run"),
        [(day(-1), 1, 7.0, 1), (day(0), 2, 0.3, 2), (day(1), 2, 5.0, 3)],
    )


def test_file_skipping_preserves_malformed_late_and_duplicate_rows(spark, tmp_path):
    null_adset_row = funnel_row(
        0, 1.0, adset_name=None, installs=" 2 ", loaded_at=FIRST_CUTOFF
    )
    rows_by_file = [
        ROWS,
        [],
        [null_adset_row, null_adset_row],
        [funnel_row(0, None, adset_name="-", installs="n/a", loaded_at=SECOND_CUTOFF)],
        [funnel_row(0, 9.0, campaign_name=None), funnel_row(0, 9.0, network=None)],
        [funnel_row(0, 9.0, loaded_at=None)],
    ]
    for rows in rows_by_file:
        data_dir = add_file(tmp_path, "funnel", rows)
    # The second run is empty, and a cutoff earlier than the previous one does not start a run.
    cutoffs = [
        FIRST_CUTOFF,
        make_timestamp(day(1), 13),
        SECOND_CUTOFF,
        FIRST_CUTOFF,
        None,
    ]
    summary_df = adset_daily_upsert(spark, data_dir, cutoffs)
    assert_same_rows(
        summary_df.select(
            "date", "adset_name", "row_count", "spend", "installs", "last_run"
        ),
        [
            (day(-1), "a", 1, 7.0, 0.0, 1),
            (day(0), "a", 2, 0.3, 0.0, 3),
            (day(0), "-", 3, 2.0, 4.0, 3),
            (day(1), "a", 2, 5.0, 0.0, 4),
        ],
    )


def test_reads_file_added_after_load_ranges_were_collected(spark, tmp_path):
    data_dir = add_file(tmp_path, "funnel", [funnel_row(9)])
    load_ranges = collect_file_load_ranges(read_funnel(spark, data_dir))
    add_file(tmp_path, "funnel", [funnel_row(0)])
    summary = AdsetSummary(spark, str(tmp_path / "summary"))
    summary.advance(read_funnel(spark, data_dir), FIRST_CUTOFF, load_ranges)
    assert_same_rows(summary.table.read().select("date", "row_count"), [(day(0), 1)])


def test_empty_funnel_returns_empty_summary(spark, tmp_path):
    assert adset_daily_upsert(spark, add_file(tmp_path, "funnel", [])).isEmpty()
