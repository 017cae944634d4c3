"""Typed funnel table, with string measures parsed to numbers once for downstream readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.dates import DayRange
from spendloom.funnel.rows import (
    passes_strict_parsing,
    with_adset_default,
    with_validated_measures,
)
from spendloom.schemas import schema_of
from spendloom.sinks.partitioned_table import PartitionedTable
from spendloom.sources.tables import read_funnel
from spendloom.workspace import generate_output_path


def cast_funnel_rows(funnel_df: DataFrame) -> DataFrame:
    """Cast measures to numbers and add a `junk_cells` count and `strict_ok` flag to every row."""
    flagged_df = funnel_df.withColumn(
        "whole_counts", passes_strict_parsing(["installs", "d7_retained"])
    )
    typed_df = with_validated_measures(with_adset_default(flagged_df))
    strict_ok = F.col("whole_counts") & (F.col("junk_cells") == 0)
    return typed_df.withColumn("strict_ok", strict_ok).drop("whole_counts")


def funnel_typed_table(
    spark: SparkSession,
    data_dir: str,
    days: DayRange | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the funnel with numeric measures, partitioned by date, and return the table.

    All rows are kept, and unparseable values become null. A run overwrites `days`, or the whole
    table, so a day that no longer has source rows ends up empty.
    """
    typed_df = cast_funnel_rows(read_funnel(spark, data_dir))
    path = output or generate_output_path(spark, "typed_funnel")
    table = PartitionedTable(spark, path, schema_of(typed_df.schema))
    table.replace_range(typed_df, days)
    return table.read()
