"""Combine the daily rows of all networks under a common schema."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.dates import DayRange
from spendloom.ingest.daily_tables import Warehouse
from spendloom.ingest.payloads import get_latest_rows
from spendloom.ingest.vendors import DEFAULT_VENDORS, Vendor, schema_for_columns
from spendloom.schemas import DATE, LONG, STRING, schema_of
from spendloom.sinks.partitioned_table import PartitionedTable
from spendloom.sources.tables import read_responses
from spendloom.workspace import generate_output_path

COMMON_COLUMNS = [
    "campaign_id",
    "campaign_name",
    "adset_name",
    "country_code",
    "spend",
    "impressions",
    "clicks",
    "installs",
    "conversions",
]

_KEY_SCHEMA = schema_of(date=DATE, network=STRING, account_key=LONG)


@dataclass(frozen=True)
class VendorRows:
    """Reader for the rows of each account-day's latest valid response.

    Rows are read from the daily tables under `warehouse`. If it is not set, the raw responses are
    parsed instead, which gives the same rows at several times the cost.
    """

    spark: SparkSession
    data_dir: str
    warehouse: str | None = None
    vendors: Sequence[Vendor] = DEFAULT_VENDORS

    def read(self, *column_names: str, days: DayRange | None = None) -> DataFrame:
        """Read the given columns for `days`, or for all days, with `date` and the response header.

        Columns that a network does not report are null rather than 0, and conversions are never
        treated as installs.
        """
        if self.warehouse:
            warehouse = Warehouse.existing(self.spark, self.warehouse)
            vendor_dfs = [
                warehouse.common_rows(vendor, column_names, days)
                for vendor in self.vendors
            ]
            return reduce(DataFrame.unionByName, vendor_dfs)
        responses_df = read_responses(self.spark, self.data_dir)
        filtered_df = responses_df.where(days.contains("ds")) if days else responses_df
        return get_latest_rows(
            filtered_df, schema_for_columns(*column_names), self.vendors
        )


def unified_network_stats(
    spark: SparkSession,
    data_dir: str,
    days: DayRange | None = None,
    output: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Write all networks' daily rows to one table with a common schema, and return it.

    It has one row for each row of the per-network tables. A run overwrites `days`, or the whole
    table, so a day without a valid response ends up empty.
    """
    path = output or generate_output_path(spark, "network_stats")
    table = PartitionedTable(
        spark, path, schema_of(_KEY_SCHEMA, schema_for_columns(*COMMON_COLUMNS))
    )
    unified_df = VendorRows(spark, data_dir, warehouse).read(*COMMON_COLUMNS, days=days)
    table.replace_range(unified_df, days)
    return table.read()
