"""Funnel row parsing rules shared by all jobs.

The funnel stores counts and predicted value as strings, some of them malformed. Most jobs parse
leniently: a malformed value becomes null and contributes 0, and the rest of the row is kept. The
matured cohort table parses strictly: any invalid value rejects the whole row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.numbers import ColumnOrName, exact_sum, unrounded_sum
from spendloom.functions.parsing import integer_from, is_unparseable, number_from

CAMPAIGN_KEYS = ["network", "campaign_name"]
ADSET_KEYS = [*CAMPAIGN_KEYS, "adset_name"]
NO_ADSET = "-"

TEXT_MEASURES = ["installs", "d7_retained", "total_predicted_value"]
MEASURES = ["spend", *TEXT_MEASURES]
MONEY_MEASURES = ["spend", "total_predicted_value"]
MARGIN_MEASURES = ["spend", "installs", "total_predicted_value"]


def lenient(measure: str) -> str:
    """Build SQL to parse a string measure as a double.

    Accepts ` 12 ` and `3.1E0`, but yields null for `n/a` and `1,204`.
    """
    return number_from(f"trim({measure})")


def parse_strict(measure: str) -> str:
    """Build SQL to parse a measure like `lenient`, but require counts to be in integer format."""
    return (
        lenient(measure)
        if measure in MONEY_MEASURES
        else integer_from(f"trim({measure})")
    )


def with_numeric_measures(funnel: DataFrame) -> DataFrame:
    """Convert the string measures present in `funnel` to doubles using `lenient` parsing."""
    measures = [name for name in funnel.columns if name in TEXT_MEASURES]
    return funnel.withColumns(
        {measure: F.expr(lenient(measure)) for measure in measures}
    )


def with_validated_measures(
    funnel: DataFrame, parser: Callable[[str], str] = lenient
) -> DataFrame:
    """Parse the string measures with `parser` and count each row's failures in `junk_cells`."""
    parsed = funnel.withColumns({f"_{m}": F.expr(parser(m)) for m in TEXT_MEASURES})
    invalid_count_sql = " + ".join(
        f"int({is_unparseable(m, f'_{m}')})" for m in TEXT_MEASURES
    )
    output_columns = [
        F.col(f"_{c}").alias(c) if c in TEXT_MEASURES else c for c in funnel.columns
    ]
    return parsed.select(*output_columns, F.expr(invalid_count_sql).alias("junk_cells"))


def passes_strict_parsing(measures: Sequence[str] = TEXT_MEASURES) -> Column:
    """Check that each of a row's string measures is null or accepted by `parse_strict`."""
    return ~F.expr(
        " OR ".join(
            is_unparseable(measure, parse_strict(measure)) for measure in measures
        )
    )


def with_adset_default(funnel: DataFrame) -> DataFrame:
    """Fill null ad set names with `-`, since some networks have no ad sets."""
    return funnel.fillna({"adset_name": NO_ADSET})


def get_named_campaign_rows(funnel: DataFrame) -> DataFrame:
    """Keep rows with a network and campaign, parse their measures and fill null ad set names."""
    has_names = F.col("network").isNotNull() & F.col("campaign_name").isNotNull()
    return with_numeric_measures(with_adset_default(funnel.where(has_names)))


def sum_of(measure: str, values: ColumnOrName | None = None) -> Column:
    """Sum a numeric measure, or `values` under its name. Only spend is rounded to six decimals."""
    sum_fn = {"spend": exact_sum, "total_predicted_value": unrounded_sum}.get(
        measure, F.sum
    )
    return sum_fn(measure if values is None else values).alias(measure)


def totals(*measures: str) -> list[Column]:
    """Aggregate each measure with `sum_of`, defaulting to 0 when it has no values."""
    return [F.zeroifnull(sum_of(measure)).alias(measure) for measure in measures]


def filter_to_report_days(df: DataFrame, funnel: DataFrame) -> DataFrame:
    """Keep rows whose `report_day` is a date in the funnel.

    The number of distinct dates is bounded, so they are safe to broadcast.
    """
    report_days = funnel.select(F.col("date").alias("report_day")).distinct()
    return df.join(F.broadcast(report_days), "report_day", "semi")
