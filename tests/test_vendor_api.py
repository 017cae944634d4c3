"""Test report fetching. No test opens a connection; all hosts and credentials are fake."""

import json
from urllib.parse import parse_qsl, urlsplit

import pytest

from spendloom.functions.dates import DayRange
from spendloom.schemas import AD_ACCOUNTS
from spendloom.sources.report_requests import Endpoint, ReportFetcher
from spendloom.sources.vendor_api import LiveClient, pull_reports
from tests.comparison import assert_same_rows
from tests.rows import campaigns_body, cost_body, day, create_df


def test_live_requests_retry_up_to_per_network_limit(spark, tmp_path):
    bodies = {
        "pinsight": json.dumps(cost_body()),
        "iron_source": json.dumps(campaigns_body(a=1)),
    }

    def fetch_with_transient_failures(network, account_key, report_date):
        with open(tmp_path / f"{network}-{account_key}-{report_date}", "a") as call_log:
            call_log.write("x")
            if call_log.tell() <= account_key:
                raise ConnectionError
        return bodies[network]

    networks = ["iron_source", "iron_source", "pinsight", "pinsight"]
    accounts_df = create_df(
        spark, AD_ACCOUNTS, [(*pair, day(0), None) for pair in enumerate(networks)]
    )
    client = LiveClient(fetch_with_transient_failures, connections=2)
    responses_df = pull_reports(accounts_df, client, DayRange(day(-3), day(0)))
    for _ in range(2):
        assert_same_rows(
            responses_df.select("account_key", "ds", "attempts", "body"),
            [
                (0, day(0), 1, bodies["iron_source"]),
                (1, day(0), 1, None),
                (2, day(0), 3, bodies["pinsight"]),
                (3, day(0), 3, None),
            ],
        )
    assert [len(call_log.read_text()) for call_log in sorted(tmp_path.iterdir())] == [
        1,
        1,
        3,
        3,
    ]


def test_request_targets_single_account_and_date():
    endpoint = Endpoint(
        "https://stats.invalid/{account}", {"Authorization": "x"}, {"api_key": "k"}
    )
    fetcher = ReportFetcher(
        {"pinsight": endpoint}, lambda url, headers: f"{url} {headers}"
    )
    assert fetcher("pinsight", 7, day(0)) == (
        "https://stats.invalid/7?start_date=2024-02-07&end_date=2024-02-07&api_key=k"
        " {'Authorization': 'x'}"
    )
    assert "api_key" not in repr(fetcher)


def test_pagination_concatenates_pages_and_raises_on_invalid_page():
    pages = {
        None: {"data": [1, 2], "paging": {"cursors": {"after": "p2"}, "next": "more"}},
        "p2": {"data": [3], "paging": {"cursors": {"after": "p3"}}},
    }

    def get_page(url, headers):
        return json.dumps(pages[dict(parse_qsl(urlsplit(url).query)).get("after")])

    fetcher = ReportFetcher(
        {"facebook": Endpoint("https://insights.invalid/{account}")}, get_page
    )
    assert json.loads(fetcher("facebook", 1, day(0))) == {"data": [1, 2, 3]}
    pages["p2"] = {"error": "quota"}
    with pytest.raises(KeyError):
        fetcher("facebook", 1, day(0))


def test_client_config_resolves_secrets_from_environment(tmp_path, monkeypatch):
    path = tmp_path / "vendors.toml"
    path.write_text("""
        connections = 4
        [endpoints.pinsight]
        url = "https://stats.invalid/{account}"
        parameters = { api_key = "${MADE_UP_KEY}" }
    """)
    with pytest.raises(KeyError, match="MADE_UP_KEY"):
        LiveClient.from_file(str(path))
    monkeypatch.setenv("MADE_UP_KEY", "k")
    endpoint = Endpoint("https://stats.invalid/{account}", parameters={"api_key": "k"})
    assert LiveClient.from_file(str(path)) == LiveClient(
        ReportFetcher({"pinsight": endpoint}), 4
    )


def test_pagination_raises_on_cursor_cycle():
    page = json.dumps(
        {"data": [1], "paging": {"cursors": {"after": "same"}, "next": "more"}}
    )
    fetcher = ReportFetcher(
        {"facebook": Endpoint("https://insights.invalid")}, lambda *_: page
    )
    with pytest.raises(ValueError, match="lead back"):
        fetcher("facebook", 1, day(0))
