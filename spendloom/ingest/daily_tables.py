"""One typed, date-partitioned table per network, upserted by account-day from new pulls."""

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.errors import require_empty
from spendloom.functions.dates import DayRange, month_start
from spendloom.ingest.payloads import (
    ACCOUNT_DAY_KEYS,
    RESPONSE_ORDER,
    flatten,
    is_valid_response,
    validate,
)
from spendloom.ingest.vendors import (
    DIGITAL_TURBINE,
    FACEBOOK,
    IRON_SOURCE,
    PINSIGHT,
    Vendor,
    belongs_to,
    schema_for_columns,
)
from spendloom.operators.dealing import count_rows_per_day
from spendloom.operators.ranking import get_latest_records
from spendloom.schemas import DATE, LONG, RESPONSE_HEADER, STRING, TIMESTAMP, schema_of
from spendloom.session import run_and_collect_failures, raise_failures, run_concurrently
from spendloom.sinks.partitioned_table import PartitionedTable
from spendloom.sources.tables import read_responses, read_table
from spendloom.workspace import Folder, cached, generate_output_path

ADWORDS = "adwords"

_ADOPTED = "_adopted"

# Each stored row tracks its source response, so an older pull cannot overwrite a newer one.
_LINEAGE_SCHEMA = schema_of(fetched_at=TIMESTAMP, response_id=LONG)
_ORIGIN_SCHEMA = schema_of(_LINEAGE_SCHEMA, network=STRING, account_key=LONG, date=DATE)

_REJECTS_SCHEMA = schema_of(RESPONSE_HEADER, reason=STRING, month=DATE)


@dataclass(frozen=True)
class Warehouse:
    """The daily tables under `<root>/daily` and the rejected responses under `<root>/rejected`."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Return the warehouse at `root`, defaulting to an empty one in the shared directory."""
        return cls(spark, root or generate_output_path(spark, "warehouse"))

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open the warehouse at `root`. Raise if missing, so a mistyped path cannot look empty."""
        if not Folder(spark, f"{root}/daily").exists():
            raise FileNotFoundError(f"there are no daily tables under {root}")
        return cls(spark, root)

    def daily_table(self, vendor: Vendor) -> PartitionedTable:
        """Return a network's daily table, with lineage columns `fetched_at` and `response_id`."""
        path = f"{self.root}/daily/{vendor.network}"
        schema = schema_of(vendor.table_schema, _LINEAGE_SCHEMA)
        return PartitionedTable(self.spark, path, schema, sliced=True)

    def rejects(self, vendor: Vendor) -> PartitionedTable:
        """Return a network's table of rejects and reasons. It is small, so partitioned by month."""
        path = f"{self.root}/rejected/{vendor.network}"
        return PartitionedTable(self.spark, path, _REJECTS_SCHEMA, "month")

    def load(
        self, vendor: Vendor, responses_df: DataFrame, fail_on_rejected: bool = False
    ) -> None:
        """Replace each account-day's stored rows with those of its latest valid response.

        An invalid response is recorded and replaces nothing. With `fail_on_rejected`, it also
        aborts the load before the table changes. The result does not depend on how responses are
        batched, ordered or duplicated.
        """
        self.load_together([vendor], responses_df, fail_on_rejected)

    def load_together(
        self,
        vendors: Sequence[Vendor],
        responses_df: DataFrame,
        fail_on_rejected: bool = False,
    ) -> None:
        """Like `load`, but load several networks in a single scan of `responses_df`."""
        raise_failures(self.try_load(vendors, responses_df, fail_on_rejected))

    def try_load(
        self,
        vendors: Sequence[Vendor],
        responses_df: DataFrame,
        fail_on_rejected: bool = False,
        as_settled: bool = False,
    ) -> dict[str, BaseException]:
        """Like `load_together`, but return the errors of the networks that failed.

        Set `as_settled` to load a cached result of `deduplicate_responses` without another scan.
        """
        cache_context = (
            nullcontext(responses_df)
            if as_settled
            else cached(deduplicate_responses(responses_df, vendors))
        )
        with cache_context as deduplicated_df:
            valid_df = flatten(deduplicated_df.where(is_valid_response()))
            rejected_df = deduplicated_df.where(~is_valid_response()).select(
                *RESPONSE_HEADER.names, F.col("verdict").alias("reason")
            )
            try:
                # This also materializes the cache; otherwise each write would start a job to do so.
                reject_counts = _count_rows_per_month(rejected_df, vendors)
            except (Py4JJavaError, PySparkException) as error:
                return {vendor.network: error for vendor in vendors}
            reject_tasks = {
                f"{v.network} rejects": partial(
                    self._record, v, rejected_df, reject_counts[v]
                )
                for v in vendors
            }
            upsert_tasks = {
                f"{v.network} rows": partial(
                    self._store, v, valid_df.where(belongs_to([v]))
                )
                for v in vendors
            }
            if fail_on_rejected:
                run_concurrently(self.spark, reject_tasks)
                require_empty(rejected_df, "responses were rejected")
            failures = run_and_collect_failures(
                self.spark,
                upsert_tasks if fail_on_rejected else reject_tasks | upsert_tasks,
            )
        return {task_name.split()[0]: error for task_name, error in failures.items()}

    def adopt(self, vendor: Vendor, df: DataFrame) -> None:
        """Import externally loaded rows once, treating them as older than any response."""
        folder = Folder(self.spark, self.daily_table(vendor).path)
        if _ADOPTED not in folder.names():
            null_lineage = {
                field.name: F.lit(None).cast(field.dataType)
                for field in _LINEAGE_SCHEMA
            }
            self._store(vendor, df.withColumns(null_lineage))
            folder.mark(_ADOPTED)

    def rows(self, vendor: Vendor, days: DayRange | None = None) -> DataFrame:
        """Read a network's rows for `days`, or for all days, without the lineage columns."""
        return (
            self.daily_table(vendor).read(days and days.days()).to(vendor.table_schema)
        )

    def common_rows(
        self, vendor: Vendor, column_names: Sequence[str], days: DayRange | None = None
    ) -> DataFrame:
        """Read a network's keys, lineage and requested columns in the schema all networks share."""
        fields = {
            name: field for name in column_names if (field := vendor.field_for(name))
        }
        stored_df = self.daily_table(vendor).read(days and days.days())
        renamed_columns = [
            F.col(field.column).alias(name) for name, field in fields.items()
        ]
        return stored_df.select(*_ORIGIN_SCHEMA.names, *renamed_columns).to(
            schema_of(_ORIGIN_SCHEMA, schema_for_columns(*column_names))
        )

    def refusals(self, vendor: Vendor, days: DayRange) -> DataFrame:
        """Read a network's rejected responses for `days`, with `ds` renamed to `date`."""
        stored_df = self.rejects(vendor).read(
            {day.replace(day=1) for day in days.days()}
        )
        return (
            stored_df.where(days.contains("ds"))
            .withColumnRenamed("ds", "date")
            .drop("month")
        )

    def _record(
        self, vendor: Vendor, rejected_df: DataFrame, sizes: Mapping[date, int]
    ) -> None:
        vendor_df = rejected_df.where(belongs_to([vendor])).withColumn(
            "month", month_start("ds")
        )
        self.rejects(vendor).append_new(vendor_df, ["response_id"], sizes=sizes)

    def _store(self, vendor: Vendor, df: DataFrame) -> None:
        self.daily_table(vendor).upsert(df, ["account_key"], RESPONSE_ORDER)


def deduplicate_responses(
    responses_df: DataFrame, vendors: Sequence[Vendor], *aggregations: Column
) -> DataFrame:
    """Return each account-day's latest valid response with its `rows`, and each distinct reject.

    `aggregations` are computed over all deliveries in a row's group, including superseded ones.
    """
    validated_df = validate(
        responses_df, vendors, schema_of(*[v.field_schema for v in vendors])
    )
    # Rejects are grouped only with their own duplicates, so one shuffle deduplicates both kinds.
    keyed_df = validated_df.withColumn(
        "refused_id", F.when(~is_valid_response(), F.col("response_id"))
    )
    return get_latest_records(
        keyed_df, [*ACCOUNT_DAY_KEYS, "refused_id"], RESPONSE_ORDER, *aggregations
    )


def load_network(
    responses_df: DataFrame,
    vendor: Vendor,
    days: DayRange | None = None,
    output: str | None = None,
    fail_on_rejected: bool = False,
) -> DataFrame:
    """Load a network's responses for `days`, or for all days, and return its whole daily table."""
    warehouse = Warehouse.at(responses_df.sparkSession, output)
    filtered_df = responses_df.where(days.contains("ds")) if days else responses_df
    warehouse.load(vendor, filtered_df, fail_on_rejected)
    return warehouse.rows(vendor)


def load_facebook(
    spark: SparkSession,
    data_dir: str,
    days: DayRange | None = None,
    output: str | None = None,
    fail_on_rejected: bool = False,
) -> DataFrame:
    """Load facebook's daily table: one row per ad and day.

    Each account-day uses its latest valid response. A response containing another day's records is
    rejected, since it would otherwise overwrite that day.
    """
    responses_df = read_responses(spark, data_dir)
    return load_network(responses_df, FACEBOOK, days, output, fail_on_rejected)


def load_ironsource(
    spark: SparkSession,
    data_dir: str,
    days: DayRange | None = None,
    output: str | None = None,
    fail_on_rejected: bool = False,
) -> DataFrame:
    """Load iron_source's daily table: one row per campaign, country and day.

    Each account-day uses its latest valid response. Spend is converted from cents to dollars, and a
    campaign without countries keeps one row with null measures.
    """
    responses_df = read_responses(spark, data_dir)
    return load_network(responses_df, IRON_SOURCE, days, output, fail_on_rejected)


def load_digital_turbine(
    spark: SparkSession,
    data_dir: str,
    days: DayRange | None = None,
    output: str | None = None,
    fail_on_rejected: bool = False,
) -> DataFrame:
    """Load digital_turbine's daily table: one row per campaign, country and day.

    Each account-day uses its latest valid response. Only the first `performance` element is
    read, and the vendor's own `cpi` and `ctr` are kept as sent.
    """
    responses_df = read_responses(spark, data_dir)
    return load_network(responses_df, DIGITAL_TURBINE, days, output, fail_on_rejected)


def load_pinsight(
    spark: SparkSession,
    data_dir: str,
    days: DayRange | None = None,
    output: str | None = None,
    fail_on_rejected: bool = False,
) -> DataFrame:
    """Load pinsight's daily table: cost and conversions, without campaign detail.

    Each account-day uses its latest valid response. Measures arrive as formatted strings such as
    `$1,234.50`, and a record without conversions invalidates the response.
    """
    responses_df = read_responses(spark, data_dir)
    return load_network(responses_df, PINSIGHT, days, output, fail_on_rejected)


def load_adwords(
    spark: SparkSession,
    data_dir: str,
    days: DayRange | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load adwords' daily table: spend by ad set, country and day.

    This network's report is read from `other_network_spend`. Each day in the input overwrites its
    whole partition. As with the other networks, days absent from the input are left unchanged.
    """
    spend_df = read_table(spark, data_dir, "other_network_spend").where(
        F.col("network") == ADWORDS
    )
    path = f"{Warehouse.at(spark, output).root}/daily/{ADWORDS}"
    table = PartitionedTable(spark, path, spend_df.schema)
    table.replace_days(spend_df.where(days.contains("date")) if days else spend_df)
    return table.read()


def replace_day(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import the existing iron_source table and upsert the new pulls into it.

    A valid response replaces all existing rows for its account-day, including those of campaigns
    missing from the response. All other rows are unchanged.
    """
    warehouse = Warehouse.at(spark, output)
    warehouse.adopt(IRON_SOURCE, read_table(spark, data_dir, "ironsource_stored"))
    warehouse.load(IRON_SOURCE, read_responses(spark, data_dir))
    return warehouse.rows(IRON_SOURCE)


def _count_rows_per_month(
    df: DataFrame, vendors: Sequence[Vendor]
) -> dict[Vendor, dict[date, int]]:
    """Count rows per network and month of `ds` in a single pass."""
    partition_keys_df = df.select(
        F.struct("network", month_start("ds")).alias("folder")
    )
    row_counts = count_rows_per_day(partition_keys_df, "folder")
    return {
        vendor: {
            month: n
            for (network, month), n in row_counts.items()
            if network == vendor.network
        }
        for vendor in vendors
    }
