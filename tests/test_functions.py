import math
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendloom.functions.dates import (
    DayRange,
    Lookback,
    timestamp_ntz_literal,
    report_start,
    week_start,
)
from spendloom.functions.numbers import (
    exact_sum,
    finite_or_null,
    sum_money,
    round_to_long,
    ratio,
)
from spendloom.functions.parsing import day_from, integer_from, number_from
from spendloom.schemas import DATE, DOUBLE, LONG, STRING, schema_of
from spendloom.session import session_settings
from tests.rows import create_df, collect_tuples


def evaluate(spark, expression, data_type, values):
    """Evaluate `expression` on a DataFrame whose only column, `x`, contains `values`."""
    df = create_df(spark, schema_of(x=data_type), [(value,) for value in values])
    return [result for (result,) in collect_tuples(df.select(expression))]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "accepted", "refused"),
    [
        (
            number_from,
            {
                "12": 12.0,
                "-1.5": -1.5,
                "+.5": 0.5,
                "5.": 5.0,
                "3.10E0": 3.1,
                "1e-400": 0.0,
            },
            [
                "",
                ".",
                "1.2.3",
                "1e",
                "1d",
                "0x1p3",
                "NaN",
                "inf",
                "1e999",
                "9" * 400,
                " 1",
                "1\n",
            ],
        ),
        (
            integer_from,
            {"12": 12, "+7": 7, "007": 7, str(-(2**63)): -(2**63)},
            ["", "-", "12.0", "1e2", str(2**63), "1,204", "١٢", " 1", "1\n"],
        ),
        (
            day_from,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024-02", "2024-02-09T00", "2024-02-09\n"],
        ),
    ],
)
def test_parses_valid_input_and_returns_null_otherwise(
    spark, ansi, parse, accepted, refused
):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(
            spark, F.expr(parse("x")), STRING, [*accepted, *refused, None]
        )
    assert parsed == [*accepted.values(), *[None] * (len(refused) + 1)]


@given(st.lists(st.decimals(-(10**7), 10**7, places=6), min_size=100, max_size=200))
def test_exact_sum_equals_decimal_arithmetic_under_any_partitioning(spark, amounts):
    df = create_df(spark, schema_of(x=DOUBLE), [(float(amount),) for amount in amounts])
    for num_partitions in (1, 7):
        assert df.repartition(num_partitions).agg(exact_sum("x")).first()[0] == float(
            sum(amounts)
        )


@pytest.mark.parametrize(
    "amounts",
    [[0.1] * 10, [1e15, 0.01, -1e15], [0.0078125], [-0.0078125], [0.0000004] * 5],
)
def test_exact_sum_rounds_each_amount_to_six_decimals(spark, amounts):
    expected = sum(
        Decimal(str(x)).quantize(Decimal("1e-6"), ROUND_HALF_UP) for x in amounts
    )
    assert evaluate(spark, exact_sum("x"), DOUBLE, amounts) == [float(expected)]


def test_exact_sum_does_not_overflow_on_large_amounts(spark):
    assert evaluate(spark, exact_sum("x"), DOUBLE, [1e30, 1e30, 0.5]) == [
        pytest.approx(2e30)
    ]


@given(
    st.lists(
        st.text("0123456789" * 2 + ".+-eExXpPdf,_/ \t\n\0", max_size=6), min_size=400
    )
)
def test_number_parsing_matches_reference_regex(spark, texts):
    pattern = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
    numbers = [float(text) if pattern.fullmatch(text) else math.inf for text in texts]
    expected = [number if math.isfinite(number) else None for number in numbers]
    assert evaluate(spark, F.expr(number_from("x")), STRING, texts) == expected


def test_all_null_input_returns_null_for_exact_sum_and_zero_for_sum_money(spark):
    assert evaluate(spark, exact_sum("x"), DOUBLE, [None]) == [None]
    assert evaluate(spark, sum_money("x"), DOUBLE, [None]) == [0.0]


def test_zero_divisors_and_non_finite_numbers_return_null(spark):
    assert evaluate(spark, ratio(F.lit(3), "x"), LONG, [2, 0, None]) == [
        1.5,
        None,
        None,
    ]
    values = [1.0, math.nan, math.inf, -math.inf]
    assert evaluate(spark, finite_or_null("x"), DOUBLE, values) == [
        1.0,
        None,
        None,
        None,
    ]


def test_round_to_long_rounds_half_away_from_zero(spark):
    assert evaluate(spark, round_to_long(F.col("x")), DOUBLE, [30.5, -30.5, 0.49]) == [
        31,
        -31,
        0,
    ]


def test_lookback_report_days_is_inverse_of_before(spark):
    lookback = Lookback(14, 6)
    install_day = date(2024, 2, 20)
    (report_days,) = evaluate(spark, lookback.report_days("x"), DATE, [install_day])
    candidates = DayRange(date(2024, 2, 1), date(2024, 3, 31)).days()
    assert report_days == [
        day for day in candidates if install_day in lookback.before(day).days()
    ]


def test_day_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        DayRange(date(2024, 2, 2), date(2024, 2, 1))


def test_weeks_start_on_monday(spark):
    sunday = date(2024, 2, 4)
    monday = date(2024, 2, 5)
    assert evaluate(spark, week_start("x"), DATE, [sunday, monday]) == [
        date(2024, 1, 29),
        monday,
    ]


def test_report_start_ignores_dst_transitions(spark):
    is_expected_start = report_start("x").isin(
        timestamp_ntz_literal(datetime(2024, 3, 10, 12, 30)),
        timestamp_ntz_literal(datetime(2024, 10, 6, 12, 30)),
    )
    assert evaluate(
        spark, is_expected_start, DATE, [date(2024, 3, 9), date(2024, 10, 5)]
    ) == [True, True]
