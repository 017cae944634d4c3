"""Compare a daily report as originally sent with the same report built from current data."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.dates import REPORT_WINDOW, report_start
from spendloom.funnel.rows import (
    ADSET_KEYS,
    MEASURES,
    passes_strict_parsing,
    sum_of,
    with_numeric_measures,
)
from spendloom.operators.joins import lookup_join
from spendloom.reports.sections import (
    CELL_KEYS,
    FUNNEL_WINDOW,
    as_cells,
    report_sections,
)
from spendloom.settings import EDITION, REPORT_DAY
from spendloom.sources.tables import read_funnel, read_segments, read_table
from spendloom.workspace import materialize


def find_revised_cells(
    funnel: DataFrame, segments: DataFrame, arrivals: DataFrame, report_day: date
) -> DataFrame:
    """Return the report cells whose `as_sent` and `now` text differ, with null for a missing cell.

    Each input is scanned once, and both versions of the report are built from its aggregates.
    """
    cutoff = report_start(F.lit(report_day))
    in_window = REPORT_WINDOW.before(report_day).contains_text("dt")
    aggregates = [
        _aggregate_funnel(
            funnel.where(FUNNEL_WINDOW.before(report_day).contains("date")), cutoff
        ),
        _aggregate_audience(
            segments.where(in_window), arrivals.where(in_window), cutoff
        ),
    ]
    on_time_aggregates = [df.where("in_time") for df in aggregates]
    as_sent = as_cells(report_sections(*on_time_aggregates, report_day), "as_sent")
    current = as_cells(report_sections(*aggregates, report_day), "now")
    return as_sent.join(current, CELL_KEYS, "full").where(
        ~F.col("as_sent").eqNullSafe(F.col("now"))
    )


def report_revisions(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """List revisions to a day's report caused by late-arriving funnel and audience rows.

    Returns one row per cell whose formatted value has changed. Changes too small to display are
    omitted, so an empty result means the report does not need to be resent.
    """
    funnel = read_funnel(spark, data_dir)
    segments = read_segments(spark, data_dir)
    return find_revised_cells(
        funnel, segments, read_table(spark, data_dir, "kpi_arrivals"), report_day
    )


def _aggregate_funnel(funnel: DataFrame, cutoff: Column) -> DataFrame:
    """Pre-aggregate the funnel by ad set and day, into rows that produce the same report."""
    flags = {
        "in_time": F.col("loaded_at") <= cutoff,
        "is_strict": passes_strict_parsing(),
    }
    parsed = with_numeric_measures(funnel.withColumns(flags))
    aggregated = parsed.groupBy("date", *ADSET_KEYS, *flags).agg(*map(sum_of, MEASURES))

    def format_strict_count(col_name: str) -> Column:
        return F.when(F.col("is_strict"), F.col(col_name).cast("long").cast("string"))

    string_measures = {
        "installs": format_strict_count("installs").otherwise(
            F.col("installs").cast("string")
        ),
        # Only the strictly parsed section reads this column, and it must still reject invalid rows.
        "d7_retained": format_strict_count("d7_retained").otherwise("refused"),
        "total_predicted_value": F.col("total_predicted_value").cast("string"),
    }
    return materialize(aggregated.withColumns(string_measures))


def _aggregate_audience(
    segments: DataFrame, arrivals: DataFrame, cutoff: Column
) -> DataFrame:
    """Sum audience rows across markets. A market-day is late only if all its arrivals are late."""
    first_arrivals = arrivals.groupBy("market_id", "dt").agg(
        F.min("loaded_at").alias("arrived")
    )
    late_arrivals = first_arrivals.where(F.col("arrived") > cutoff)
    return materialize(
        lookup_join(
            segments.where(F.col("edition") == EDITION),
            late_arrivals,
            ["market_id", "dt"],
        )
        .groupBy(
            "dt", "edition", "fq28_segment", F.col("arrived").isNull().alias("in_time")
        )
        .agg(*[F.sum(name).alias(name) for name in ("dau", "four_wau", "installs")])
    )
