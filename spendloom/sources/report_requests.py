"""HTTP requests for each vendor's account-day report, for use as `LiveClient.fetch`."""

import json
import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from string import Template
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from spendloom.ingest.vendors import FACEBOOK

# Query parameters for each vendor API. A request always covers a single day.
REQUEST_PARAMETERS = {
    "facebook": {
        "level": "ad",
        "time_range[since]": "{day}",
        "time_range[until]": "{day}",
        "limit": "3000",
        "fields": ",".join(column.key for column in FACEBOOK.fields),
    },
    "iron_source": {
        "start_date": "{day}",
        "end_date": "{day}",
        "add_campaign_name": "1",
    },
    "digital_turbine": {"startDate": "{day}", "endDate": "{day}"},
    "pinsight": {"start_date": "{day}", "end_date": "{day}"},
}

_TIMEOUT_SECONDS = 300


def http_get(url: str, headers: Mapping[str, str]) -> str:
    """Send a GET request and return the response body as text."""
    with urlopen(
        Request(url, headers=dict(headers)), timeout=_TIMEOUT_SECONDS
    ) as response:
        return response.read().decode("utf-8")


@dataclass(frozen=True)
class Endpoint:
    """An API's URL and credentials. `url` may contain `{account}` and `{day}` placeholders."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    parameters: Mapping[str, str] = field(default_factory=dict, repr=False)

    def with_secrets(self) -> "Endpoint":
        """Expand `${NAME}` environment variables in headers and parameters, raising if unset."""

        def expand_env_vars(values: Mapping[str, str]) -> dict[str, str]:
            return {
                name: Template(text).substitute(os.environ)
                for name, text in values.items()
            }

        return Endpoint(
            self.url, expand_env_vars(self.headers), expand_env_vars(self.parameters)
        )


@dataclass(frozen=True)
class ReportFetcher:
    """Fetches one account's report for one day from its network's endpoint."""

    endpoints: Mapping[str, Endpoint]
    get: Callable[[str, Mapping[str, str]], str] = http_get
    # A report is stored as a single value, so fail an oversized request before it crashes a worker.
    max_characters: int = 1 << 29

    def __call__(self, network: str, account_key: int, day: date) -> str:
        """Return the raw response body, merging paginated reports into a single body."""
        endpoint = self.endpoints[network]
        url = endpoint.url.format(account=account_key, day=day)
        query = {
            name: value.format(day=day)
            for name, value in REQUEST_PARAMETERS.get(network, {}).items()
        }

        def get_page(**cursor: str) -> str:
            query_string = urlencode({**query, **endpoint.parameters, **cursor})
            return self.get(f"{url}?{query_string}", endpoint.headers)

        pages, seen_cursors = [get_page()], set()
        while cursor := _get_next_cursor(pages[-1]):
            if cursor in seen_cursors:
                raise ValueError("the report's pages lead back to an earlier one")
            if sum(map(len, pages)) > self.max_characters:
                raise ValueError(
                    f"the report is longer than {self.max_characters} characters"
                )
            seen_cursors.add(cursor)
            pages.append(get_page(after=cursor))
        if len(pages) == 1:
            return pages[0]
        # A malformed later page raises here, so a partial report is never treated as complete.
        return json.dumps(
            {"data": [row for page in pages for row in json.loads(page)["data"]]}
        )


def _get_next_cursor(body: str) -> str | None:
    try:
        paging = json.loads(body)["paging"]
        has_more = paging["next"]
    except (ValueError, KeyError, TypeError):
        return None
    return paging["cursors"]["after"] if has_more else None
