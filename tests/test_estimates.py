"""Test that each estimate matches the exact value within its documented error bound."""

import math

import pytest

from spendloom.analytics.estimates import (
    approx_active_adsets,
    approx_cpi_quantiles,
    approx_heavy_campaigns,
)
from spendloom.expected_sql import expected_sql
from tests.comparison import connect_duckdb
from tests.rows import add_file, funnel_row, collect_tuples


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory):
    """Write a funnel table where one network has too many ad sets for a sketch to be exact."""
    rows = [
        funnel_row(
            -(n % 3),
            1 + n * 7919 % 5003 / 10,
            adset_name=str(n),
            installs=str(1 + n % 7),
        )
        for n in range(60_000)
    ]
    concat_collision_rows = [
        funnel_row(network="joined", campaign_name="abcde"[:n], adset_name="abcde"[n:])
        for n in range(6)
    ]
    return add_file(
        tmp_path_factory.mktemp("crowded"), "funnel", rows + concat_collision_rows
    )


@pytest.fixture(params=["medium_tables", "awkward_tables", "crowded_tables"])
def data(request):
    return request.getfixturevalue(request.param)


def test_active_adsets(spark, data):
    exact_result = connect_duckdb(data).execute("""
        WITH active AS (
            SELECT DISTINCT network, date, (campaign_name, coalesce(adset_name, '-')) AS adset
            FROM funnel WHERE spend > 0 AND network IS NOT NULL AND campaign_name IS NOT NULL
        )
        SELECT d.network, d.date,
               count(DISTINCT adset) FILTER (a.date = d.date), count(DISTINCT adset)
        FROM (SELECT DISTINCT network, date FROM active) d
        JOIN active a ON a.network = d.network AND a.date BETWEEN d.date - 27 AND d.date
        GROUP BY ALL
    """)
    estimates = sorted(collect_tuples(approx_active_adsets(spark, data)))
    for estimated, exact in zip(
        estimates, sorted(exact_result.fetchall()), strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=1)


def test_cpi_quantiles(spark, data):
    exact_result = connect_duckdb(data).execute(f"""
        SELECT network, date_trunc('week', date)::DATE, list_sort(list(spend / n_installs))
        FROM ({expected_sql("parsed_funnel")})
        WHERE network IS NOT NULL AND spend > 0 AND n_installs > 0
        GROUP BY ALL
    """)
    estimates = sorted(collect_tuples(approx_cpi_quantiles(spark, data)))
    for row, (network, week, values) in zip(
        estimates, sorted(exact_result.fetchall()), strict=True
    ):
        n = len(values)
        assert row[:3] == (network, week, n)
        for q, estimate in zip((0.1, 0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n + 1), n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_heavy_campaigns(spark, data):
    exact_result = connect_duckdb(data).execute("""
        SELECT campaign_name, sum(spend) FROM funnel
        WHERE campaign_name IS NOT NULL AND spend > 0 GROUP BY ALL
    """)
    spend_by_campaign = dict(exact_result.fetchall())
    total = sum(spend_by_campaign.values())
    estimates = collect_tuples(approx_heavy_campaigns(spark, data))
    heavy_hitters = {
        name for name, spend in spend_by_campaign.items() if spend >= 0.002 * total
    }
    assert heavy_hitters <= {row[0] for row in estimates}
    for name, estimate, total_spend in estimates:
        assert spend_by_campaign[name] >= 0.001 * total
        assert (estimate, total_spend) == pytest.approx(
            (spend_by_campaign[name], total)
        )
