"""Test report section contents and row order on inputs small enough to verify by hand."""

import csv

import pytest

from spendloom.audits.revisions import find_revised_cells
from spendloom.schemas import FUNNEL, KPI_ARRIVALS, KPI_SEGMENTS
from tests.comparison import assert_same_rows
from tests.rows import (
    add_file,
    day,
    create_df,
    funnel_row,
    make_timestamp,
    segment_row,
    collect_tuples,
)

# Day offset from the report date, then funnel columns `network` through `total_predicted_value`.
FUNNEL_ROWS = [
    (0, "facebook", "c1", "a1", 1200.50, "400", None, None),
    (0, "facebook", "c1", None, 99.50, "n/a", None, None),
    (0, "pinsight", None, None, 50.00, "0", None, None),
    (0, "liftoff_ios", "c2", "a1", 300.00, "100", None, None),
    (0, None, "c3", "a1", 10.00, "5", None, None),
    (-1, "facebook", "c1", "a1", 1000.00, "250", None, None),
    (-1, "liftoff_ios", "c2", "a1", 800.00, "200", None, None),
    (-5, "facebook", "c1", "a1", 999.00, "99", "9", "9"),
    (-6, "facebook", "c1", "a1", 62.00, "31", "10", "31"),
    (-7, "iron_source", "c4", None, 30.00, "30", "3", "90"),
    (-8, "facebook", "blocked_a", "a2", 200.00, "40", "10", "20"),
    (-14, "iron_source", "c5", None, 100.00, "50", "0", "100"),
    (-15, "iron_source", "c5", None, 20.00, "10", "0", "20"),
    (-20, "facebook", "c1", "a1", 5000.00, "12.0", "1", "2"),
    (-25, None, "c3", "a1", 10.00, "4", "1", "2"),
    (-26, "facebook", "c1", "a1", 777.00, "77", "7", "7"),
    (1, "facebook", "c1", "a1", 555.00, "55", None, None),
]

SEGMENT_COLUMNS = [
    "edition",
    "fq28_segment",
    "dau",
    "four_wau",
    "standard_ad_revenue",
    "installs",
]
SEGMENT_ROWS = [
    (0, "en_US", "Heavy", 100, 300, 10.25, 0),
    (0, "en_US", "Light", 1000, 5000, 20.25, 40),
    (0, "ja_JP", "Heavy", 9000, 9000, 900.0, 900),
    (-1, "en_US", "Medium", 201, 401, 5.025, 10),
    (-7, "en_US", None, 50, 60, 1.0, 5),
    (-15, "en_US", "Heavy", 7, 7, 7.0, 7),
]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")
    funnel = [
        funnel_row(offset, **dict(zip(FUNNEL.names[1:8], values, strict=True)))
        for offset, *values in FUNNEL_ROWS
    ]
    segments = [
        segment_row(offset, **dict(zip(SEGMENT_COLUMNS, values, strict=True)))
        for offset, *values in SEGMENT_ROWS
    ]
    mature_cohort_row = segment_row(26, days_since_install="exactly_27d", four_wau=3)
    add_file(data_dir, "funnel", funnel)
    return add_file(data_dir, "kpi_segments", [*segments, mature_cohort_row])


def assert_lines(section_df, expected_rows):
    numbered_rows = [
        pytest.approx((position, *row))
        for position, row in enumerate(expected_rows, start=1)
    ]
    assert collect_tuples(section_df) == numbered_rows


def test_revisions_list_only_formatted_values_changed_by_late_data(spark):
    rows = [
        funnel_row(0, 10.0, installs="5", loaded_at=make_timestamp(day(1), 12.5)),
        funnel_row(0, 0.001, installs="n/a", loaded_at=make_timestamp(day(1), 12.6)),
        funnel_row(
            0,
            2.0,
            network="pinsight",
            campaign_name=None,
            loaded_at=make_timestamp(day(9), 0),
        ),
    ]
    # Market 1 arrived on time and again later, market 2 only late; market 4 has no arrival record.
    segments_df = create_df(
        spark, KPI_SEGMENTS, [segment_row(market_id=n, installs=n) for n in (1, 2, 4)]
    )
    arrival_rows = [
        (n, str(day(0)), make_timestamp(day(1), hours))
        for n, hours in ((1, 12.5), (1, 40), (2, 12.6))
    ]
    arrivals_df = create_df(spark, KPI_ARRIVALS, arrival_rows)
    revised_df = find_revised_cells(
        create_df(spark, FUNNEL, rows), segments_df, arrivals_df, day(0)
    )
    assert_same_rows(
        revised_df.drop("section"),
        [
            (1, 2, "network", "Total", "pinsight"),
            (1, 2, "spend", "$10.00", "$2.00"),
            (1, 2, "installs", "5", "0"),
            (1, 2, "cpi", "$2.00", None),
            (1, 3, "network", None, "Total"),
            (1, 3, "spend", None, "$12.00"),
            (1, 3, "installs", None, "5"),
            (1, 3, "cpi", None, "$2.40"),
            (2, 1, "installs", "5", "7"),
        ],
    )
