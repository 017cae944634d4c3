"""Readers for the input tables.

Each table is a Parquet file or directory at `<data_dir>/<name>.parquet`, unless the session setting
`spark.spendloom.table.<name>` specifies a catalog table, such as a Hive or JDBC catalog table.
Predicate pushdown and column pruning apply in either case.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from spendloom.schemas import TABLES
from spendloom.workspace import Folder

TABLE_SETTING = "spark.spendloom.table.{}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. No files are opened until an action runs."""
    schema = TABLES[name]
    if table := _get_catalog_table_name(spark, name):
        return spark.read.table(table).to(schema)
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet").to(schema)


def read_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read spend and outcomes for each daily install cohort, by ad set and country."""
    return read_table(spark, data_dir, "funnel")


def read_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read audience metrics by day, market, frequency segment and install age."""
    return read_table(spark, data_dir, "kpi_segments")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw vendor responses. Each response covers a full day for one ad account."""
    return read_table(spark, data_dir, "report_responses")


def read_all_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's declared columns, followed by any extra columns in the source."""
    table = _get_catalog_table_name(spark, name)
    schema = TABLES[name]
    df = (
        spark.read.table(table)
        if table
        else spark.read.parquet(f"{data_dir}/{name}.parquet")
    )
    extra_fields = [
        field for field in df.schema if field.name.lower() not in schema.names
    ]
    return df.to(StructType([*schema, *extra_fields]))


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Build a stream reader that picks up new files regardless of modification time.

    Moved or copied files may keep old timestamps, and by default Spark silently skips files more
    than a week older than the newest one it has seen.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table's existing and future files as a stream.

    A backlog is processed in micro-batches of `files_per_batch`, so a restart replays at most one.
    """
    schema = TABLES[name]
    path = f"{data_dir}/{name}.parquet"
    reader = build_file_stream_reader(spark, files_per_batch)
    if table := _get_catalog_table_name(spark, name):
        return reader.table(table).to(schema)
    if not Folder(spark, path).exists():
        # A file stream only accepts a single file through a glob pattern, hence the braces.
        path = f"{data_dir}/{{{name}.parquet}}"
    return reader.schema(schema).parquet(path).to(schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from query plans."""
    return spark.range(1).select().to(schema).limit(0)


def _get_catalog_table_name(spark: SparkSession, name: str) -> str | None:
    return spark.conf.get(TABLE_SETTING.format(name), None)
