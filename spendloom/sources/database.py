"""Tables in a relational database, written and read in parallel over JDBC."""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import timedelta
from urllib.parse import urlparse
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from spendloom.functions.dates import DayRange
from spendloom.schemas import TIMESTAMP
from spendloom.workspace import generate_output_path

URL_SETTING = "spark.spendloom.jdbc.url"
CONNECTIONS_SETTING = "spark.spendloom.jdbc.connections"

# Tables created here get a hash bucket column, so even a single large day is read in parallel.
_SLICE = "read_slice"
_SLICES = 1024

_STAGING_ATTEMPTS = 3

# In the embedded database, parallel writers may block on each other's table locks for a long time.
_NO_LOCK_TIMEOUT = "'derby.locks.waitTimeout', '-1'"


@dataclass(frozen=True)
class Database:
    """A JDBC database and its connection settings. Every table has a `date` column.

    Timestamps are transferred as strings because JDBC shifts them by the JVM's time zone.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    # Maximum number of tasks that access the database concurrently.
    connections: int = 8
    # Small days are batched into one transaction up to this row count. A day is never split.
    rows_per_transaction: int = 1_000_000

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database":
        """The database named by `spark.spendloom.jdbc.url`."""
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        return cls(
            spark, url, connections=int(spark.conf.get(CONNECTIONS_SETTING, "8"))
        )

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the `configured` database, falling back to a new embedded one in local mode.

        An embedded database is visible only to its own process, so a cluster must set the JDBC URL.
        """
        is_local_mode = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
        if spark.conf.get(URL_SETTING, None) or not is_local_mode:
            return cls.configured(spark)
        db_path = urlparse(generate_output_path(spark, "database")).path
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.file", f"{db_path}.log"
        )
        embedded_db = cls(spark, f"jdbc:derby:{db_path};create=true")
        embedded_db.transact(
            f"CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY({_NO_LOCK_TIMEOUT})"
        )
        return embedded_db

    def has_table(self, table: str) -> bool:
        """Return whether `table` exists, comparing names case-insensitively."""
        with self._connection() as connection:
            catalog = connection.getCatalog()
            schema = connection.getSchema()
            tables = connection.getMetaData().getTables(catalog, schema, "%", None)
            while tables.next():
                if tables.getString("TABLE_NAME").lower() == table.lower():
                    return True
        return False

    def create_if_absent(self, table: str, df: DataFrame) -> None:
        """Create `table` from `df` if it is missing, by renaming a fully loaded staging table."""
        if self.has_table(table):
            return
        staging_table = self._stage(df)
        is_derby = self.url.startswith("jdbc:derby:")
        rename_sql = (
            f"RENAME TABLE {staging_table}"
            if is_derby
            else f"ALTER TABLE {staging_table} RENAME"
        )
        self.transact(f"{rename_sql} TO {table}")

    def replace_groups(self, table: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df`, replacing all existing rows that match on date and `keys`.

        The executors load a staging table. The database then deletes and inserts each day in one
        transaction, so a group is never seen missing or partially loaded, even after a failure.
        """
        keys, day_ranges = list(
            dict.fromkeys(["date", *keys])
        ), self._transaction_spans(df)
        columns = df.columns + ([_SLICE] if self._is_sliced(table) else [])
        column_list = ", ".join(map(self._quoted, columns))
        staging_table = self._stage(df, indexed=keys)
        join_condition = " AND ".join(
            f"s.{key} = {table}.{key}" for key in map(self._quoted, keys)
        )
        try:
            for day_range in day_ranges:
                date_filter = f"{self._quoted('date')} BETWEEN {{d '{day_range.first}'}} AND {{d '{day_range.last}'}}"
                exists_in_staging = (
                    f"EXISTS (SELECT 1 FROM {staging_table} s WHERE {join_condition})"
                )
                self.transact(
                    f"DELETE FROM {table} WHERE {date_filter} AND {exists_in_staging}",
                    f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table} WHERE {date_filter}",
                )
        finally:
            self.transact(f"DROP TABLE {staging_table}")

    def read(
        self, table: str, schema: StructType, days: DayRange | None = None
    ) -> DataFrame:
        """Read the columns in `schema`, pushing the optional `days` filter down to the database."""
        custom_schema = ", ".join(
            f"{name} string" for name in _get_timestamp_columns(schema)
        )
        reader = self._reader(table).option("customSchema", custom_schema)
        table_schema = self._schema(table)
        numeric_columns = [
            column.name
            for column in table_schema
            if isinstance(column.dataType, NumericType)
        ]
        if _SLICE in numeric_columns:
            df = reader.load(partitionColumn=_SLICE, lowerBound=0, upperBound=_SLICES)
        elif numeric_columns:
            df = reader.jdbc(
                self.url, table, predicates=self._shares_by(numeric_columns[0])
            )
        elif day_range := days or self._stored_days(table):
            upper_bound = day_range.last + timedelta(1)
            df = reader.load(
                partitionColumn="date",
                lowerBound=day_range.first,
                upperBound=upper_bound,
            )
        else:
            df = reader.load()
        if days:
            df = df.where(days.contains("date"))
        return df.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema]
        )

    def columns_of(self, table: str, declared_schema: StructType) -> StructType:
        """Return `declared_schema` followed by any additional data columns in `table`."""
        known_names = {*declared_schema.names, _SLICE}
        extra_fields = [
            column
            for column in self._schema(table)
            if column.name.lower() not in known_names
        ]
        return StructType([*declared_schema, *extra_fields])

    def transact(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction, rolling back on failure."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _transaction_spans(self, df: DataFrame) -> list[DayRange]:
        """Batch days into one date range per transaction, collecting only per-day row counts."""
        day_ranges, batch_size = [], 0
        for day, count in sorted(df.groupBy("date").count().collect()):
            if day_ranges and batch_size + count <= self.rows_per_transaction:
                day_ranges[-1], batch_size = (
                    DayRange(day_ranges[-1].first, day),
                    batch_size + count,
                )
            else:
                day_ranges.append(DayRange(day, day))
                batch_size = count
        return day_ranges

    def _stage(self, df: DataFrame, indexed: Sequence[str] = ("date", _SLICE)) -> str:
        """Write `df` exactly once to a new staging table and return the table name.

        A task that loses its executor just after committing is retried and writes duplicates. This
        can only add rows, so a row count check detects it and the table is written again.
        """
        expected_count = df.count()
        timestamp_casts = {
            name: F.col(name).cast("string")
            for name in _get_timestamp_columns(df.schema)
        }
        slice_id = F.pmod(
            F.xxhash64(F.monotonically_increasing_id()), F.lit(_SLICES)
        ).cast("int")
        # Slice IDs depend on row order, so assign them after the shuffle. Otherwise a retried task
        # could route rows differently, dropping some and duplicating others at the same row count.
        writer = (
            df.repartition(self.connections)
            .withColumns({**timestamp_casts, _SLICE: slice_id})
            .write
        )
        for _ in range(_STAGING_ATTEMPTS):
            staging_table = f"staged_{uuid4().hex[:16]}"
            writer.jdbc(self.url, staging_table, properties=dict(self.properties))
            if (
                self._select(f"COUNT(*) AS n FROM {staging_table}").first()[0]
                == expected_count
            ):
                column_list = ", ".join(map(self._quoted, indexed))
                self.transact(
                    f"CREATE INDEX {staging_table}_ix ON {staging_table} ({column_list})"
                )
                return staging_table
            self.transact(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"repeated tasks doubled rows in all {_STAGING_ATTEMPTS} attempts"
        )

    def _schema(self, table: str) -> StructType:
        return self._reader(table).load().schema

    def _is_sliced(self, table: str) -> bool:
        return _SLICE in self._schema(table).names

    def _shares_by(self, numeric_column: str) -> list[str]:
        """Build one JDBC partition predicate per connection for an externally created table.

        Each row matches exactly one. The hash is the fractional part of the value times the golden
        ratio (Fibonacci hashing), which any database can compute and which splits even a single day.
        """
        scaled_expr = f"COALESCE({self._quoted(numeric_column)}, 0) * 0.6180339887E0"
        bucket_expr = f"({scaled_expr} - FLOOR({scaled_expr})) * {self.connections}"
        lower_bounds = [
            "1 = 1",
            *(f"{bucket_expr} >= {bound}" for bound in range(1, self.connections)),
        ]
        upper_bounds = [
            *(f"{bucket_expr} < {bound}" for bound in range(1, self.connections)),
            "1 = 1",
        ]
        return [
            f"{low} AND {high}"
            for low, high in zip(lower_bounds, upper_bounds, strict=True)
        ]

    def _stored_days(self, table: str) -> DayRange | None:
        date_column = self._quoted("date")
        min_date, max_date = self._select(
            f"MIN({date_column}) AS lo, MAX({date_column}) AS hi FROM {table}"
        ).first()
        return DayRange(min_date, max_date) if min_date else None

    def _select(self, clause: str) -> DataFrame:
        return self._reader(f"(SELECT {clause}) q").load()

    def _reader(self, source: str) -> DataFrameReader:
        options = {
            "numPartitions": self.connections,
            "fetchsize": 10_000,
            **self.properties,
        }
        return self.spark.read.format("jdbc").options(
            url=self.url, dbtable=source, **options
        )

    def _quoted(self, column: str) -> str:
        dialects = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        return dialects.get(self.url).quoteIdentifier(column)

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


def _get_timestamp_columns(schema: StructType) -> list[str]:
    return [column.name for column in schema if column.dataType == TIMESTAMP]
