"""Small test tables dense with edge cases. All data is synthetic, including malformed text."""

import json
import math
from pathlib import Path
from random import Random

from tests.rows import add_file, day, funnel_row, make_timestamp, response, segment_row

# The NFC and NFD forms of "é" look alike. The last two sort differently in UTF-16 and code point order.
NAMES = [
    "c1",
    "C1",
    " c1 ",
    "",
    None,
    "blocked_a",
    'a,"b"\t\\\nz',
    "é",
    "é",
    "Ａ",
    "🚀",
]
NETWORKS = [
    "facebook",
    "iron_source",
    "pinsight",
    "liftoff_ios",
    "Liftoff",
    "Total",
    "",
    None,
]
VENDOR_NETWORKS = ["facebook", "iron_source", "digital_turbine", "pinsight"]
EDGE_CASE_NUMBERS = ["12.0", "12.5", " 12 ", "3.25E0", "+7", "-3", ".5", "0", None]
INVALID_NUMBERS = [
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    "\\N",
    "1,204",
    "",
    "7d",
    "0x1p3",
    "5\n",
    "1_000",
]
INVALID_BODIES = [
    None,
    "",
    '{"data":[{',
    "<html>down</html>",
    '{"error":1}',
    '{"data":[]}',
    "[]",
]
PULL_DAY_OFFSETS = [-40, -30, -1, 0]


def write_edge_case_tables(data_dir: Path) -> str:
    rng = Random(7)
    tables = {
        "funnel": _make_funnel_rows(rng),
        "kpi_segments": _make_segment_rows(rng),
        "report_responses": _make_response_rows(rng),
        "ironsource_stored": _stored(rng),
    }
    for name, rows in tables.items():
        rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows_with_duplicates)
        for part in range(3):
            add_file(data_dir, name, rows_with_duplicates[part::3])
    add_file(data_dir, "ad_accounts", _make_account_rows())
    add_file(data_dir, "ironsource_staged", _make_staged_rows(rng))
    zero_install_rows = [
        funnel_row(-n, campaign_name="idle", installs="0") for n in range(4)
    ]
    add_file(data_dir, "funnel", zero_install_rows)
    add_file(data_dir, "other_network_spend", _make_other_spend_rows(rng) * 2)
    add_file(data_dir, "attributed_installs", _make_install_rows(rng))
    return add_file(data_dir, "kpi_arrivals", _make_arrival_rows(rng))


def _make_dimensions(rng: Random, networks: list[str | None]) -> dict:
    return {
        "date": day(rng.choice(PULL_DAY_OFFSETS)),
        "network": rng.choice(networks),
        "campaign_name": rng.choice(NAMES),
        "adset_name": rng.choice(["a", None]),
        "country_code": rng.choice(["US", "NA", None]),
    }


def _make_other_spend_rows(rng: Random) -> list[dict]:
    amounts = [12.5, 0.0, -3.25, None]
    networks = ["adwords", "Adwords"]
    return [
        {**_make_dimensions(rng, networks), "spend": rng.choice(amounts)}
        for _ in range(150)
    ]


def _make_install_rows(rng: Random) -> list[dict]:
    installs = [
        {
            "install_id": install_id,
            **_make_dimensions(rng, [*VENDOR_NETWORKS, "adwords", "facebook ", None]),
            "d7_active": rng.choice([True, False, None]),
            "predicted_value": rng.choice([0.1, 0.2, 2.0, None]),
        }
        for install_id in range(900)
    ]
    return installs + installs[::7]


def _make_arrival_rows(rng: Random) -> list[dict]:
    return [
        {
            "market_id": rng.randrange(2),
            "dt": day(offset).isoformat(),
            "loaded_at": make_timestamp(day(offset), rng.choice([30, 900])),
        }
        for offset in rng.choices(range(-45, 6), k=100)
    ]


def _make_funnel_rows(rng: Random) -> list[dict]:
    def random_metric() -> str | None:
        return rng.choice(
            [str(rng.randrange(60))] * 50 + EDGE_CASE_NUMBERS + INVALID_NUMBERS
        )

    def make_row(offset: int, **dimensions: str | None) -> dict:
        amount = rng.randrange(1, 30_000) / 100
        return funnel_row(
            offset,
            rng.choice(
                [amount] * 12 + [None, 0.0, -amount, 100.0, 0.123456, amount * 40]
            ),
            installs=random_metric(),
            d7_retained=random_metric(),
            total_predicted_value=random_metric(),
            adset_name=rng.choice(["a", "-", None]),
            country_code=rng.choice(["US", "NA", None]),
            loaded_at=make_timestamp(day(offset), rng.choice([26, 36.5, 36.5001, 500])),
            **dimensions,
        )

    days = [offset for offset in range(-27, 2) if offset not in (-4, -18)]
    daily_rows = [
        make_row(offset, campaign_name=name) for offset in days for name in ("c1", "🚀")
    ]
    random_rows = [
        make_row(offset, network=rng.choice(NETWORKS), campaign_name=rng.choice(NAMES))
        for offset in days * 25
    ]
    return [*daily_rows, *random_rows, make_row(3, network=None)]


def _make_segment_rows(rng: Random) -> list[dict]:
    def random_count() -> int | None:
        return rng.choice([rng.randrange(900)] * 9 + [0, None, 2**32])

    def random_amount() -> float | None:
        return rng.choice(
            [rng.randrange(80_000) / 8] * 6 + [None, math.nan, math.inf, -0.5]
        )

    return [
        segment_row(
            offset,
            edition=rng.choice(["en_US"] * 4 + ["en_us", "ja_JP", None]),
            fq28_segment=rng.choice(["Light", "Medium", "Heavy", "heavy", None]),
            days_since_install=rng.choice(["exactly_27d", "other", None]),
            market_id=rng.randrange(2),
            standard_ad_revenue=random_amount(),
            time_spent_minutes=random_amount(),
            **{
                name: random_count()
                for name in ("dau", "four_wau", "sessions", "installs")
            },
        )
        for offset in rng.choices(range(-45, 6), k=350)
    ]


def _make_response_rows(rng: Random) -> list[dict]:
    ids = rng.sample(range(1000), 260)
    rows = []
    for response_id in ids:
        network = rng.choice(VENDOR_NETWORKS)
        offset = rng.choice(PULL_DAY_OFFSETS)
        payload = json.dumps(
            _make_response_body(rng, network, offset), indent=rng.choice([None, 1])
        )
        body = rng.choice(INVALID_BODIES) if rng.random() < 0.2 else payload
        account_key = VENDOR_NETWORKS.index(network) * 10 + rng.randrange(6)
        hours = rng.choice([25, 25.0001, 36.5, 90])
        rows.append(response(response_id, body, network, account_key, offset, hours))
    return rows


def _make_response_body(rng: Random, network: str, offset: int) -> dict:
    def random_count() -> object:
        number = rng.randrange(20)
        return rng.choice([number, str(number)] * 25 + [None] * 5 + [1.5, "n/a"])

    def random_amount() -> object:
        number = rng.choice([1.5, 1.51, 3.0, -2.25, 120.75])
        return rng.choice([number, str(number)] * 20 + [None] * 5 + ["free"])

    def make_campaign(id_key: str, name_key: str) -> dict:
        campaign_id = rng.randrange(40)
        name = rng.choice(
            [NAMES[campaign_id % len(NAMES)]] * 2 + [f"chain {campaign_id // 2}"]
        )
        return {id_key: rng.choice([campaign_id] * 9 + [None]), name_key: name}

    def make_list(factory: object, min_size: int = 1) -> list:
        return [factory() for _ in range(rng.randint(min_size, 2))]

    def make_ad_row() -> dict:
        report_date = day(offset + (rng.random() < 0.05)).isoformat()
        ids = {"adset_id": rng.choice(["1", None]), "ad_id": "90071992547409931"}
        metrics = {
            "impressions": random_count(),
            "clicks": random_count(),
            "spend": random_amount(),
        }
        return {
            **make_campaign("campaign_id", "campaign_name"),
            **ids,
            **metrics,
            "date_start": report_date,
        }

    def make_expense_row() -> dict:
        metrics = {
            "expense": random_count(),
            "clicks": random_count(),
            "installs": random_count(),
        }
        return {
            "country_code": rng.choice(["US", "NA", None]),
            "Extra": None,
            **metrics,
        }

    def make_country_row() -> dict:
        return {
            "countryCode": "US",
            "spend": random_amount(),
            "installCount": random_count(),
            "cpi": random_amount(),
        }

    def make_cost_row() -> dict:
        raw_cost = rng.choice(["$1,234.50", "-$3.00", "$-3.00", "7", None] * 3 + [""])
        return {
            "cost": raw_cost,
            "conversions": rng.choice(["1,020", "0", 4] * 4 + [None]),
        }

    if network == "iron_source":
        keys = ("campaign_id", "campaign_name")
        return {
            "data": make_list(
                lambda: {
                    **make_campaign(*keys),
                    "data": make_list(make_expense_row, 0) or None,
                }
            )
        }
    if network == "digital_turbine":
        keys = ("campaignId", "campaignName")
        campaigns = make_list(
            lambda: {
                **make_campaign(*keys),
                "countries": make_list(make_country_row, 0),
            }
        )
        return {
            "performance": [{"campaigns": campaigns}, *make_list(lambda: "ignored", 0)]
        }
    return {"data": make_list(make_ad_row if network == "facebook" else make_cost_row)}


def _make_account_rows() -> list[dict]:
    periods = [
        (day(-400), None),
        (day(-1), day(0)),
        (day(-400), day(-300)),
        (day(0), day(-9)),
    ]
    return [
        {
            "account_key": n * 10 + i,
            "network": network,
            "first_day": first,
            "last_day": last,
        }
        for n, network in enumerate(VENDOR_NETWORKS)
        for i, (first, last) in enumerate(periods)
    ]


def _stored(rng: Random) -> list[dict]:
    return [
        {
            "account_key": rng.randrange(10, 18),
            "date": day(rng.choice([-41, -40, -30])),
            "network": "iron_source",
            "campaign_name": rng.choice([*NAMES, "\\N", "line\r\nbreak"]),
            "campaign_id": rng.choice(["7", "", None]),
            "spend": rng.choice([0.5, 50.0, -1234.56, None]),
            "clicks": rng.choice([3, -1, 2**40, None]),
        }
        for _ in range(60)
    ]


def _make_staged_rows(rng: Random) -> list[dict]:
    def make_tsv_line(offset: int) -> str:
        report_date = rng.choice(
            [str(day(offset))] * 30 + [str(day(1)), "2024-02-30", "2024-2-7"]
        )
        name = rng.choice(["c1", " é ", '"a\t""b"""', "back\\slash", "", '""', "\\N"])
        spend = rng.choice(["1.5", "-2", "\\N", ""] * 6 + ["n/a", " 1"])
        fields = [report_date, "iron_source", name, "7", spend, "1", "\\N", "3", "NA"]
        return "\t".join(rng.choice([fields] * 25 + [fields[:5], [*fields, "USD"], []]))

    def make_staged_file(file_id: int, offset: int) -> dict:
        content = "\n".join(make_tsv_line(offset) for _ in range(rng.randint(1, 3)))
        return {
            "file_id": file_id,
            "account_key": rng.randrange(10, 16),
            "ds": day(offset),
            "staged_at": make_timestamp(day(0), rng.randrange(2)),
            "content": rng.choice([content + "\n"] * 6 + [content, content, "", None]),
        }

    return [
        make_staged_file(file_id, rng.choice([-42, -41, -40])) for file_id in range(50)
    ]
