"""Base class for streaming jobs.

These jobs accept arbitrarily late data, so watermarks cannot be used to evict state. Spark's state
store therefore only holds state bounded by the number of dates. State that grows with data volume
is kept in date-partitioned tables, and each micro-batch reads only the affected partitions.
"""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spendloom.session import partition_discovery_settings
from spendloom.sinks.partitioned_table import PartitionedTable
from spendloom.workspace import generate_output_path, scratch_space

log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under `location`.

    Spark replays the unfinished micro-batch on restart, so `apply` must be idempotent.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = location or generate_output_path(spark, "stream")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Define the streaming transformations. New and updated rows are passed to `apply`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's tables."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, running until caught up or at an interval like `"1 minute"`."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._process)
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        # A streaming query captures the session settings at startup.
        with partition_discovery_settings(self.spark):
            return writer.start()

    def run(self, stream: DataFrame, every: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate and return the result."""
        self.start(stream, every).awaitTermination()
        return self.result()

    def table(
        self, name: str, schema: StructType, day_column: str = "date"
    ) -> PartitionedTable:
        """Return a partitioned table under the job's location."""
        return PartitionedTable(
            self.spark, f"{self.location}/{name}", schema, day_column
        )

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_space(self.spark):
            self.apply(batch, batch_id)
        log.info("%s applied batch %d", type(self).__name__, batch_id)
