"""Test the models against held-out data, brute-force solutions and inputs with known results."""

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendloom.analytics.adsets import adset_unit_economics
from spendloom.expected_sql import expected_sql
from spendloom.funnel.rows import ADSET_KEYS, CAMPAIGN_KEYS
from spendloom.models.budget import budget_reallocation, reallocate_budget
from spendloom.models.clusters import adset_performance_clusters, cluster_adsets
from spendloom.models.cohort_rates import (
    d7_retention_model,
    early_value_model,
    predict_per_install,
)
from spendloom.models.efficiency import country_adjusted_efficiency
from spendloom.models.forecast import dau_forecast, forecast_users
from spendloom.models.install_lift import (
    fit_install_lift,
    install_lift_model,
    non_negative_least_squares,
)
from spendloom.models.intervals import (
    bootstrap_margin_intervals,
    roas_confidence_intervals,
)
from spendloom.models.scorecards import cohort_model_scorecard, compute_forecast_errors
from spendloom.schemas import DOUBLE, FUNNEL, KPI_SEGMENTS, STRING, schema_of
from spendloom.session import session_settings
from spendloom.sources.tables import read_funnel
from tests.comparison import assert_same_rows, connect_duckdb
from tests.rows import day, create_df, funnel_row, segment_row, collect_tuples


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def data(request):
    return request.getfixturevalue(request.param)


def local(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def query_duckdb(data_dir, sql):
    cursor = connect_duckdb(data_dir).execute(sql)
    return pd.DataFrame(
        cursor.fetchall(), columns=[column[0] for column in cursor.description]
    )


@pytest.mark.parametrize(
    ("model", "outcome", "most"),
    [(d7_retention_model, "n_retained", 1), (early_value_model, "n_value", 1e9)],
)
def test_cohort_models_beat_mean_baseline_on_holdout(
    spark, medium_tables, model, outcome, most
):
    cohorts = query_duckdb(
        medium_tables,
        f"""SELECT date, network, campaign_name, coalesce(adset_name, '-') AS adset_name,
                   country_code, sum(n_installs) AS installs,
                   if(count({outcome}) = count(*), sum({outcome}) / sum(n_installs), NULL) AS label
            FROM ({expected_sql("parsed_funnel")})
            WHERE n_installs > 0 AND network IS NOT NULL AND campaign_name IS NOT NULL
            GROUP BY 1, 2, 3, 4, 5""",
    )
    is_holdout = cohorts["date"] > day(-15)
    training = cohorts[~is_holdout].dropna(subset="label")
    predictions = local(model(spark, medium_tables))
    scored = predictions.merge(cohorts[is_holdout], validate="one_to_one")
    assert len(scored) == len(predictions) == is_holdout.sum()

    rate_col = predictions.columns[-1]
    holdout = scored.dropna(subset="label")
    mean = np.average(training["label"], weights=training["installs"])
    model_error, baseline_error = [
        (holdout["installs"] * (holdout["label"] - prediction) ** 2).sum()
        for prediction in (holdout[rate_col], mean)
    ]
    assert scored[rate_col].between(0, most).all()
    assert model_error < 0.6 * baseline_error


def test_cohort_rates_avoid_label_leakage_and_handle_unseen_names(spark):
    history = [
        funnel_row(-9, campaign_name="sticky", installs="10000", d7_retained="4000"),
        funnel_row(-9, campaign_name="leaky", installs="10000", d7_retained="1000"),
        funnel_row(-8, campaign_name="leaky", installs="10000", d7_retained="9000"),
        funnel_row(-8, campaign_name="leaky", installs="1", d7_retained="n/a"),
    ]
    holdout = [
        funnel_row(
            0, campaign_name=name, adset_name="new", installs="9000", d7_retained="0"
        )
        for name in ("sticky", "leaky", "unseen")
    ]
    rates_df = predict_per_install(
        create_df(spark, FUNNEL, history + holdout), "d7_retained", day(-1)
    )
    expected = {"sticky": 0.4, "leaky": 0.1, "unseen": 0.25}
    assert dict(collect_tuples(rates_df, "campaign_name", "rate")) == pytest.approx(
        expected, abs=0.005
    )


def test_scorecard_matches_row_level_scoring(spark, awkward_tables):
    cohorts = query_duckdb(
        awkward_tables,
        f"""SELECT date, network, campaign_name, coalesce(adset_name, '-') AS adset_name,
                   country_code, sum(n_installs) AS installs,
                   if(count(n_value) = count(*), sum(n_value) / sum(n_installs), NULL) AS label
            FROM ({expected_sql("parsed_funnel")})
            WHERE n_installs > 0 AND network IS NOT NULL AND campaign_name IS NOT NULL
            GROUP BY 1, 2, 3, 4, 5 HAVING label IS NOT NULL""",
    )
    training = cohorts[cohorts["date"] <= day(-15)]
    mean = np.average(training["label"], weights=training["installs"])
    expected = []
    scored = local(early_value_model(spark, awkward_tables)).merge(cohorts)
    for network, group in scored.groupby("network"):
        label = group["label"]
        prediction = group["value_per_install"]
        terms = [label, prediction, (prediction - label) ** 2, (mean - label) ** 2]
        mean_actual, mean_predicted, mse, baseline_mse = np.average(
            terms, axis=1, weights=group["installs"]
        )
        expected.append(
            (network, len(group), mean_actual, mean_predicted, mse / baseline_mse)
        )
    scores_df = cohort_model_scorecard(spark, awkward_tables)
    assert_same_rows(
        scores_df.where("outcome = 'total_predicted_value'").drop("outcome"), expected
    )


def test_backtest_forecasts_each_week_from_prior_data_only(spark):
    # Linear growth of 1 user per day is forecast exactly, until a level shift of 100 on day 1.
    rows = [
        *[segment_row(n, dau=1000 + n + 100 * (n > 0)) for n in range(-50, 8)],
        *[segment_row(n, market_id=2, dau=None) for n in range(-50, 8)],
        *[segment_row(n, market_id=3, dau=9) for n in range(-20, 8)],
        segment_row(3, edition=None, dau=10**9),
    ]
    first_week_total = 7 * 997
    second_week_total = 7 * 1104
    assert_same_rows(
        compute_forecast_errors(
            create_df(spark, KPI_SEGMENTS, rows), [day(-7), day(0)]
        ),
        [
            (day(-7), "en_US", 7, 0.0, 0.0, 49 / first_week_total),
            (
                day(0),
                "en_US",
                7,
                -700 / second_week_total,
                700 / second_week_total,
                749 / second_week_total,
            ),
        ],
    )


def test_forecast_beats_mean_baseline_on_following_week(spark, medium_tables):
    actual = query_duckdb(medium_tables, expected_sql("market_days")).fillna({"dau": 0})
    dau_by_market = actual[actual["date"] <= day(-3)].groupby(["edition", "market_id"])[
        "dau"
    ]
    baselines = dau_by_market.agg(["mean", "count"]).query("count >= 28").reset_index()
    forecast = local(dau_forecast(spark, medium_tables))
    scored = forecast.merge(baselines).merge(actual)
    assert len(forecast) == 7 * len(baselines) and len(scored) >= 100
    model_error, baseline_error = [
        (scored["dau"] - scored[c]).abs().sum() for c in ("dau_forecast", "mean")
    ]
    assert model_error < 0.5 * baseline_error


def test_forecast_extrapolates_trend_with_weekly_seasonality(spark):
    def expected_dau(offset):
        return 1000 + 5 * offset + 200 * (day(offset).weekday() >= 5)

    rows = [
        *[
            segment_row(n, market_id=1, dau=expected_dau(n))
            for n in range(-40, 1)
            if n % 11
        ],
        *[segment_row(n, market_id=2, dau=-10 * n) for n in range(-40, 1) if n % 7],
        *[segment_row(n, market_id=3, dau=5) for n in range(-26, 9)],
        segment_row(1, market_id=1, dau=10**9),
    ]
    assert_same_rows(
        forecast_users(create_df(spark, KPI_SEGMENTS, rows), day(0)).drop("edition"),
        [
            row
            for n in range(1, 8)
            for row in ((1, day(n), expected_dau(n)), (2, day(n), 0.0))
        ],
    )


def test_forecast_is_robust_to_duplicate_and_missing_days(spark):
    rows = [segment_row(n, dau=None if n == -9 else 1000) for n in [*range(-40, 1), -1]]
    forecast = local(forecast_users(create_df(spark, KPI_SEGMENTS, rows), day(0)))
    assert list(forecast["dau_forecast"]) == pytest.approx([1000] * 7, rel=0.01)


def test_reallocation_matches_binary_search_for_scale_factor(spark, data):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = local(budget_reallocation(spark, data))
    assert len(result) > 20
    for _, adsets in result.groupby("network"):
        spend = adsets["spend"].to_numpy()
        value = adsets["predicted_value"].to_numpy()
        low, high = 0, (2 * spend / value).max()
        for _ in range(100):
            factor = (low + high) / 2
            allocation = np.clip(value * factor, spend / 2, spend * 2)
            low, high = (
                (factor, high) if allocation.sum() < spend.sum() else (low, factor)
            )
        assert adsets["new_spend"].to_numpy() == pytest.approx(allocation)


def test_reallocation_handles_all_adsets_at_bounds_and_single_adset_networks(spark):
    schema = schema_of(
        **dict.fromkeys(ADSET_KEYS, STRING), spend=DOUBLE, predicted_value=DOUBLE
    )
    adsets = [
        ("n", "c", "poor", 0.2, 0.001),
        ("n", "c", "rich", 0.1, 9e6),
        ("m", "c", "only", 7.0, 3.0),
    ]
    result_df = reallocate_budget(create_df(spark, schema, adsets)).select(
        "adset_name", "new_spend"
    )
    assert_same_rows(result_df, [("poor", 0.1), ("rich", 0.2), ("only", 7.0)])


def test_efficiency_factors_reproduce_campaign_and_country_totals(spark, data):
    cells = query_duckdb(
        data,
        f"""SELECT network, campaign_name, country_code,
                   sum(money)::DOUBLE AS spend, sum(n_installs) AS installs
            FROM ({expected_sql("parsed_funnel")})
            WHERE network IS NOT NULL AND campaign_name IS NOT NULL AND country_code IS NOT NULL
            GROUP BY 1, 2, 3 HAVING sum(money) > 0 AND sum(n_installs) > 0""",
    )
    fit = local(country_adjusted_efficiency(spark, data))
    assert_same_rows(
        fit[cells.columns].itertuples(index=False), cells.itertuples(index=False)
    )
    expected_installs = fit["spend"] * fit["campaign_factor"] * fit["country_factor"]
    assert fit["fitted_installs"].to_numpy() == pytest.approx(
        expected_installs.to_numpy()
    )
    for keys, factor_col in (
        (CAMPAIGN_KEYS, "campaign_factor"),
        ("country_code", "country_factor"),
    ):
        groups = fit.groupby(keys)
        assert (groups[factor_col].nunique() == 1).all() and (fit[factor_col] > 0).all()
        fitted_ratio = groups["fitted_installs"].sum() / groups["installs"].sum()
        assert fitted_ratio.between(0.99, 1.01).all()


@pytest.mark.parametrize("seed", range(40))
def test_nnls_matches_brute_force_subset_search(seed):
    rng = np.random.default_rng(seed)
    design = rng.normal(size=(rng.integers(2, 12), 6))
    design *= 10.0 ** rng.integers(-3, 6, size=6)
    design[:, 5] = 3 * design[:, 4]
    target = rng.normal(size=len(design))

    errors = [target @ target]
    for size in range(1, 6):
        for subset in itertools.combinations(range(5), size):
            x = np.linalg.lstsq(design[:, subset], target)[0]
            if (x >= 0).all():
                errors.append(((target - design[:, subset] @ x) ** 2).sum())

    x = non_negative_least_squares(design, target)
    assert (x >= 0).all()
    assert ((target - design @ x) ** 2).sum() == pytest.approx(min(errors), abs=1e-9)


def test_lift_coefficients_satisfy_kkt_conditions(spark, data):
    daily_totals = query_duckdb(
        data,
        """SELECT date, network, coalesce(sum(spend), 0) AS spend, any_value(target) AS target
           FROM funnel JOIN (SELECT dt::DATE AS date, coalesce(sum(installs), 0)::DOUBLE AS target
                             FROM kpi_segments WHERE edition = 'en_US' GROUP BY 1) USING (date)
           WHERE network IS NOT NULL GROUP BY 1, 2""",
    )
    spend = daily_totals.pivot(index="date", columns="network", values="spend").fillna(
        0
    )
    target = daily_totals.groupby("date")["target"].first().to_numpy()
    fit = local(install_lift_model(spark, data)).set_index("network").loc[spend.columns]
    assert fit["spend"].to_numpy() == pytest.approx(spend.sum().to_numpy())

    design = np.column_stack([np.ones(len(spend)), spend])
    x = np.array([*fit["organic_installs"].unique(), *fit["installs_per_dollar"]])
    scale = np.linalg.norm(design, axis=0) * np.linalg.norm(target)
    neg_gradient = design.T @ (target - design @ x) / scale
    assert (
        (x >= 0).all()
        and (neg_gradient < 1e-7).all()
        and (neg_gradient[x > 0] > -1e-7).all()
    )


def test_lift_is_recovered_when_networks_are_fetched_one_at_a_time(spark):
    spends = np.random.default_rng(3).integers(0, 100, size=(20, 3))
    funnel = [
        funnel_row(-n, float(spend), network=name)
        for n, row in enumerate(spends)
        for name, spend in zip("abc", row, strict=True)
    ]
    segments = [
        segment_row(-n, installs=int(50 + row @ [2, 0, 3]))
        for n, row in enumerate(spends)
    ]
    fit_df = fit_install_lift(
        create_df(spark, FUNNEL, funnel), create_df(spark, KPI_SEGMENTS, segments), 1
    )
    assert_same_rows(fit_df.drop("spend"), [("a", 2, 50), ("b", 0, 50), ("c", 3, 50)])


def test_intervals_match_cohort_level_bootstrap(spark, data):
    cohorts = query_duckdb(
        data,
        f"""SELECT network, (3.04 * worth - money)::DOUBLE AS margin, n_installs AS installs
            FROM ({expected_sql("adset_days")})
            WHERE date BETWEEN DATE '2024-01-13' AND DATE '2024-01-30' AND n_installs > 0
            QUALIFY count(*) OVER (PARTITION BY network) >= 30 ORDER BY ALL""",
    )
    intervals = local(roas_confidence_intervals(spark, data)).set_index("network")
    assert set(intervals.index) == set(cohorts["network"])
    for network, group in cohorts.groupby("network"):
        margin = group["margin"].to_numpy()
        installs = group["installs"].to_numpy()
        sample_idx = np.random.default_rng(5).integers(
            len(group), size=(3000, len(group))
        )
        low, high = np.quantile(
            margin[sample_idx].sum(1) / installs[sample_idx].sum(1), [0.025, 0.975]
        )
        count, roas, *bounds = intervals.loc[network]
        assert (count, roas) == pytest.approx(
            (len(group), margin.sum() / installs.sum())
        )
        assert bounds == pytest.approx([low, high], abs=0.1 * (high - low))


def test_intervals_do_not_depend_on_partitioning(spark, awkward_tables):
    funnel_df = read_funnel(spark, awkward_tables)
    interval_dfs = [
        bootstrap_margin_intervals(funnel_df.repartition(n), draws=500) for n in (1, 5)
    ]
    single_partition, multi_partition = [
        sorted(collect_tuples(df)) for df in interval_dfs
    ]
    assert single_partition == multi_partition


def test_clusters_converge_with_low_within_cluster_variance(spark, medium_tables):
    clustered = local(adset_performance_clusters(spark, medium_tables))
    points = np.column_stack(
        [clustered["d7_rr"], clustered["ultv"], np.log(clustered["cpi"])]
    )
    points = (points - points.mean(0)) / points.std(0)
    assert set(clustered["cluster"]) == set(range(5))
    centroids = np.array([points[clustered["cluster"] == n].mean(0) for n in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == clustered["cluster"]).mean() >= 0.97
    assert ((points - centroids[clustered["cluster"]]) ** 2).sum() <= 0.4 * (
        points**2
    ).sum()


def test_clusters_do_not_depend_on_partitioning(spark, small_tables):
    economics_df = adset_unit_economics(spark, small_tables).where(F.col("cpi") > 0)
    single_partition, multi_partition = [
        sorted(collect_tuples(cluster_adsets(economics_df.repartition(n))))
        for n in (1, 5)
    ]
    assert single_partition == multi_partition


def test_identical_adsets_form_one_cluster(spark):
    schema = schema_of(
        **dict.fromkeys(ADSET_KEYS, STRING), cpi=DOUBLE, d7_rr=DOUBLE, ultv=DOUBLE
    )
    adsets_df = create_df(
        spark, schema, [("n", "c", name, 2.0, 0.1, 3.0) for name in "abc"]
    )
    assert collect_tuples(cluster_adsets(adsets_df), "cluster") == [(0,)] * 3


@pytest.mark.parametrize("prefix", ["a", "b", "c"])
def test_outlier_cohorts_widen_interval_regardless_of_name(spark, prefix):
    spends = np.array([-3000.0, 3000.0, *np.linspace(-20, 20, 38)])
    rows = [
        funnel_row(-10, spend, adset_name=f"{prefix}{n}", installs="100")
        for n, spend in enumerate(spends)
    ]
    bootstrap_margins = (
        np.random.default_rng(0).choice(-spends, (20_000, 40)).sum(1) / 4000
    )
    low, high = np.quantile(bootstrap_margins, [0.025, 0.975])
    (bounds,) = collect_tuples(
        bootstrap_margin_intervals(create_df(spark, FUNNEL, rows)),
        "roas_low",
        "roas_high",
    )
    assert bounds == pytest.approx((low, high), abs=0.05 * (high - low))


def test_fit_raises_on_non_convergence(spark, small_tables):
    with pytest.raises(ArithmeticError):
        non_negative_least_squares(np.eye(2), np.ones(2), steps_per_column=0)
    with pytest.raises(ArithmeticError):
        cluster_adsets(
            adset_unit_economics(spark, small_tables).where("cpi > 0"), max_steps=1
        )
