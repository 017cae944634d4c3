"""Numeric helpers for safe division and for sums that are independent of partitioning."""

import math
from collections.abc import Callable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

ColumnOrName = Column | str

_MILLION = 1e6


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, returning an existing `Column` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(column) < math.inf, as_column(column))


def exact_sum(amount: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Sum amounts rounded to six decimals over a group or `window`; null if there are no values.

    Whole units and millionths are summed separately as whole numbers, so the result is independent
    of summation order. This is as exact as casting each row to a decimal, is several times faster,
    and does not overflow on extreme values. The resulting double preserves all six decimals into
    the billions, so results can safely be compared and re-aggregated.
    """
    amount = as_column(amount)
    sign, whole = F.signum(amount), F.rint(amount)
    fraction = F.floor((amount - whole) * sign * _MILLION + 0.5) * F.floor(sign)
    units, micros = [
        F.sum(n).over(window) if window else F.sum(n) for n in (whole, fraction)
    ]
    return (units * _MILLION + micros) / _MILLION


def round_to_six_decimals(amount: Column) -> Column:
    """Round to six decimals to remove floating-point error from adding or subtracting exact sums."""
    return F.rint(amount * _MILLION) / _MILLION


def unrounded_sum(amount: ColumnOrName) -> Column:
    """Compute `exact_sum` and add back the residuals beyond six decimals."""
    rounded = round_to_six_decimals(as_column(amount))
    return exact_sum(rounded) + F.sum(as_column(amount) - rounded)


def sum_money(amount: ColumnOrName, condition: Column | None = None) -> Column:
    """Compute `exact_sum` with an optional filter, treating nulls and empty input as 0."""
    return F.zeroifnull(
        exact_sum(amount if condition is None else F.when(condition, as_column(amount)))
    )


def total(column: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum counts with an optional filter, treating nulls and empty input as 0.

    Counts have no rounding error, so they do not need `exact_sum`.
    """
    return F.zeroifnull(
        F.sum(column if condition is None else F.when(condition, as_column(column)))
    )


def sum_where(condition: Column, column: ColumnOrName) -> Column:
    """Sum `column` over the rows matching `condition`; all other rows contribute 0."""
    return F.sum(F.when(condition, as_column(column)).otherwise(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null for a null operand or a zero denominator."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def ratio_in_cents(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    round_fn: Callable[[Column, int], Column] = F.round,
) -> Column:
    """Divide and round to two places, using decimals because doubles cannot reliably detect ties.

    Operands that overflow the decimal type have already lost cent precision and are divided as
    doubles.
    """
    operands = [
        as_column(col).try_cast("decimal(24,6)") for col in (numerator, denominator)
    ]
    exact = round_fn(F.try_divide(*operands), 2).cast("double")
    return F.coalesce(exact, round_fn(ratio(numerator, denominator), 2))


def round_to_long(column: Column) -> Column:
    """Round to a 64-bit integer, with ties away from zero. A plain cast would truncate."""
    return F.round(column).cast("long")
