"""Test delimited files and the landing zone. The edge-case text is synthetic."""

import pytest
from hypothesis import strategies as st

from spendloom.functions.dates import DayRange
from spendloom.ingest.vendors import IRON_SOURCE, PINSIGHT
from spendloom.schemas import (
    REPORT_RESPONSES,
)
from spendloom.sources.landing import LandingZone, count_records
from spendloom.sources.tables import read_responses
from tests.comparison import assert_same_rows
from tests.rows import add_file, cost_body, day, create_df, response, collect_tuples

EDGE_CASE_TEXT = st.text(alphabet=" ,\"'\\\t\r\n#Né🚀\u2028", max_size=6)
DOUBLES = st.floats(allow_nan=False, allow_infinity=False, allow_subnormal=False)


def test_landing_deduplicates_responses_and_preserves_content(spark, tmp_path):
    responses = [
        response(1, cost_body(), "pinsight", hours=25.0000001),
        response(2, '{"data": [\r\n{"cost": "\\u00e9 🚀', "pinsight"),
        response(3, None, offset=-1),
        response(4, "", offset=-1),
    ]
    zone = LandingZone(spark, str(tmp_path), [IRON_SOURCE, PINSIGHT])
    zone.land(create_df(spark, REPORT_RESPONSES, responses[:3] * 2))
    zone.land(create_df(spark, REPORT_RESPONSES, responses))
    assert_same_rows(zone.read(), [row.values() for row in responses])
    assert zone.read(DayRange(day(0), day(5))).count() == 2
    assert (tmp_path / "pinsight" / "ds=2024-02-07").is_dir()


def test_large_body_round_trips_without_truncation(spark, tmp_path):
    body = {"data": [{"cost": "$1.00", "note": "x" * 1000}] * 21_000}
    zone = LandingZone(spark, str(tmp_path / "zone"), [PINSIGHT])
    data_dir = add_file(tmp_path, "report_responses", [response(1, body, "pinsight")])
    zone.land(read_responses(spark, data_dir))
    assert collect_tuples(count_records(zone.read()), "record_count") == [(21_000,)]
