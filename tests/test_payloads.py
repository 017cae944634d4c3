import json
from datetime import date

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from spendloom.errors import RejectedInputError
from spendloom.functions.dates import DayRange
from spendloom.ingest.checks import check_missing_days, check_payloads
from spendloom.ingest.payloads import get_latest_rows, validate
from spendloom.ingest.vendors import DIGITAL_TURBINE, FACEBOOK, IRON_SOURCE, PINSIGHT
from spendloom.schemas import REPORT_RESPONSES
from tests.comparison import assert_same_rows
from tests.rows import add_file, cost_body, day, create_df, response, collect_tuples

TODAY = "2024-02-07"
VALID_BODY = json.dumps(cost_body())

# Synthetic test data, including deliberately malformed bodies.
VERDICT_CASES = [
    ("pinsight", None, "unreadable"),
    ("pinsight", "", "unreadable"),
    ("pinsight", " \n", "unreadable"),
    ("pinsight", VALID_BODY[:-1], "unreadable"),
    ("pinsight", VALID_BODY[:-2], "unreadable"),
    ("pinsight", VALID_BODY + "<p>Timed out</p>", "unreadable"),
    ("pinsight", VALID_BODY + VALID_BODY, "unreadable"),
    ("pinsight", f"{VALID_BODY},{VALID_BODY}", "unreadable"),
    ("pinsight", VALID_BODY + "]}", "unreadable"),
    ("pinsight", VALID_BODY + ',{"end_of_body":true}]} <html>', "unreadable"),
    ("pinsight", f'1],"items":[{VALID_BODY}', "unreadable"),
    ("pinsight", json.dumps(VALID_BODY), "no_envelope"),
    ("pinsight", VALID_BODY.replace('"', "'"), "unreadable"),
    ("pinsight", '{"data": [{"cost": NaN, "conversions": 1}]}', "unreadable"),
    ("pinsight", "null", "no_envelope"),
    ("pinsight", "42", "no_envelope"),
    ("pinsight", f"[{VALID_BODY}]", "no_envelope"),
    ("pinsight", {"error": {"code": 4}}, "no_envelope"),
    ("pinsight", {"data": "[]"}, "no_envelope"),
    ("pinsight", {"data": {"cost": "1", "conversions": "1"}}, "no_envelope"),
    ("pinsight", {"Data": [{"cost": "1", "conversions": "1"}]}, "no_envelope"),
    ("pinsight", {"data": []}, "empty"),
    ("pinsight", {"data": [{"conversions": "1"}, 3]}, "bad_value"),
    ("pinsight", {"data": [{"conversions": "1"}, None]}, "bad_value"),
    ("pinsight", cost_body(cost="free"), "bad_value"),
    ("pinsight", cost_body(cost=""), "bad_value"),
    ("pinsight", cost_body(conversions="1.5"), "bad_value"),
    ("pinsight", cost_body(conversions=None), "bad_value"),
    ("pinsight", cost_body(cost=None), "ok"),
    ("pinsight", f"\n {VALID_BODY}\r\n", "ok"),
    ("iron_source", {"data": [{"data": [{"installs": 12.0}]}]}, "bad_value"),
    ("iron_source", {"data": [{"data": [{"expense": True}]}]}, "bad_value"),
    ("iron_source", {"data": [{"data": ["US"]}]}, "bad_value"),
    ("iron_source", {"data": [{"data": [{"clicks": 2**63}]}]}, "bad_value"),
    ("iron_source", {"data": [{}]}, "ok"),
    ("digital_turbine", {"performance": []}, "empty"),
    ("digital_turbine", {"performance": ['{"campaigns": [{}]}']}, "empty"),
    ("digital_turbine", {"performance": [{}, {"campaigns": [{}]}]}, "empty"),
    ("digital_turbine", {"performance": [{"campaigns": [[]]}]}, "bad_value"),
    (
        "digital_turbine",
        {"performance": [{"campaigns": [{}]}, 7, {"campaigns": "x"}]},
        "ok",
    ),
    (
        "facebook",
        {"data": [{"date_start": TODAY}, {"date_start": "2024-02-06"}]},
        "wrong_day",
    ),
    ("facebook", {"data": [{"date_start": TODAY}, {}]}, "wrong_day"),
    ("facebook", {"data": [{}]}, "wrong_day"),
    ("facebook", {"data": [{"spend": "n/a"}]}, "bad_value"),
    (
        "facebook",
        {"data": [{"date_start": TODAY, "unknown": {"spend": "n/a"}}] * 2},
        "ok",
    ),
]


def parse_body_rows(spark, vendor, body):
    responses_df = create_df(
        spark, REPORT_RESPONSES, [response(1, body, vendor.network)]
    )
    return get_latest_rows(responses_df, vendor.field_schema, [vendor]).select(
        *vendor.field_schema.names
    )


def test_validate_assigns_first_matching_verdict(spark):
    responses = [
        response(n, body, network) for n, (network, body, _) in enumerate(VERDICT_CASES)
    ]
    validated_df = validate(create_df(spark, REPORT_RESPONSES, responses))
    verdict_by_id = dict(collect_tuples(validated_df, "response_id", "verdict"))
    assert [
        (network, body, verdict_by_id[n])
        for n, (network, body, _) in enumerate(VERDICT_CASES)
    ] == VERDICT_CASES


def test_facebook_ids_keep_precision_and_missing_fields_are_null(spark):
    ad = {"ad_id": 90071992547409931, "ad_name": " É\n", "clicks": "40", "spend": 12.34}
    parsed_df = parse_body_rows(
        spark, FACEBOOK, {"data": [{**ad, "date_start": TODAY}] * 2}
    )
    result_df = parsed_df.select(
        "ad_id", "ad_name", "clicks", "spend", "reach", "adset_name"
    )
    assert_same_rows(
        result_df, [("90071992547409931", " É\n", 40, 12.34, None, None)] * 2
    )


def test_ironsource_explodes_countries_and_keeps_campaigns_without_any(spark):
    countries = [
        {"country_code": "US", "expense": 12345, "clicks": "90"},
        {"expense": "1"},
    ]
    campaigns = [
        {"campaign_id": 21, "campaign_name": "c4", "data": countries},
        {"campaign_id": 22, "data": []},
        {"campaign_id": 23, "data": None},
    ]
    assert_same_rows(
        parse_body_rows(spark, IRON_SOURCE, {"data": campaigns}),
        [
            ("c4", "21", 123.45, None, 90, None, "US"),
            ("c4", "21", 0.01, None, None, None, None),
            (None, "22", None, None, None, None, None),
            (None, "23", None, None, None, None, None),
        ],
    )


def test_digital_turbine_reads_only_the_first_performance_element(spark):
    country = {
        "countryCode": "NA",
        "spend": 75.5,
        "installCount": 50,
        "cpi": 9.99,
        "ctr": None,
    }
    first = {
        "campaigns": [{"campaignId": 31, "campaignName": "c7", "countries": [country]}]
    }
    second = {"campaigns": [{"campaignId": 33, "countries": [{"spend": "tbd"}]}]}
    parsed_df = parse_body_rows(
        spark, DIGITAL_TURBINE, {"performance": [first, second]}
    )
    assert_same_rows(parsed_df, [("c7", "31", 75.5, 50, None, None, "NA", 9.99, None)])


def test_pinsight_parses_formatted_numbers(spark):
    records = [
        {"cost": "$1,234.50", "conversions": "1,020"},
        {"cost": "-$3.00", "conversions": 0},
    ]
    assert_same_rows(
        parse_body_rows(spark, PINSIGHT, {"data": records}), [(1234.5, 1020), (-3.0, 0)]
    )


JSON_VALUES = st.recursive(
    st.none()
    | st.integers()
    | st.floats(-1e9, 1e9)
    | st.sampled_from(["", "x", "[{}]", "{}"]),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(
        st.sampled_from(["k", "campaigns", "countries", "spend"]), children
    ),
    max_leaves=5,
).map(json.dumps)

FIRST_ELEMENT_CASES = {
    '{"campaigns":[{"campaignName":"[x]","countries":[{"spend":1.50,"installCount":12%s}]}]}': "ok",
    '{"campaigns":[{"campaignId":1.50,"countries":"none"%s}]}': "ok",
    '{"campaigns":[{"countries":[{"installCount":12.0%s}]}]}': "bad_value",
    '{"campaigns":[{"countries":["{}"]%s}]}': "bad_value",
    '{"campaigns":["{}"]%s}': "bad_value",
    '{"campaigns":"[{}]"%s}': "empty",
    '[{"campaigns":[{}]%s}]': "empty",
}


@given(st.lists(JSON_VALUES, min_size=20))
@example(["5", '{"k":1,"k":2,"campaigns":"x"}', "1e999", '{"end_of_body":true}'])
def test_validate_ignores_trailing_elements_and_unknown_fields(spark, extras):
    variants = [("", "")] + [(f',"new":{extra}', f",{extra}") for extra in extras]
    responses = [
        response(
            response_id,
            f'{{"performance":[{template % unknown_field}{trailing}]}}',
            "digital_turbine",
        )
        for response_id, template in enumerate(FIRST_ELEMENT_CASES)
        for unknown_field, trailing in variants
    ]
    vendor = DIGITAL_TURBINE
    validated_df = validate(
        create_df(spark, REPORT_RESPONSES, responses), [vendor], vendor.field_schema
    )
    result_df = (
        validated_df.select("response_id", "verdict", "rows").distinct().drop("rows")
    )
    assert_same_rows(result_df, enumerate(FIRST_ELEMENT_CASES.values()))


def test_strict_checks_raise_on_rejected_responses_and_missing_days(spark, tmp_path):
    account = {"account_key": 1, "network": "pinsight", "first_day": date(2020, 1, 1)}
    add_file(tmp_path, "ad_accounts", [account])
    data_dir = add_file(
        tmp_path, "report_responses", [response(1, VALID_BODY, "pinsight")]
    )
    check_payloads(spark, data_dir, fail_on_rejected=True)
    check_missing_days(spark, data_dir, DayRange(day(0), day(0)), fail_on_missing=True)

    add_file(
        tmp_path, "report_responses", [response(2, {"data": []}, "pinsight", offset=1)]
    )
    with pytest.raises(RejectedInputError, match="1 responses were rejected.*empty"):
        check_payloads(spark, data_dir, fail_on_rejected=True)
    with pytest.raises(RejectedInputError, match="2 account-days have no data"):
        check_missing_days(
            spark, data_dir, DayRange(day(0), day(2)), fail_on_missing=True
        )
