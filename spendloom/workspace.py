"""Storage shared by all executors, used for intermediate results and default outputs."""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spendloom.session import preferred_settings

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Let AQE coalesce cached plans. Otherwise a small result keeps thousands of shuffle partitions.
_CACHED_PLAN_AQE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# Directory names of intermediate results written in the innermost `scratch_space` block, if any.
_scratch_names: ContextVar[list[str] | None] = ContextVar("scratch_names", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single machine may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="spendloom-"))
    return context.getCheckpointDir()


def generate_output_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory for a job with no output location."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"
    log.info("no output location was given, using %s", path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared directory as Parquet and read them back.

    This truncates lineage in a way that survives executor loss, freezes nondeterministic results
    and gives the planner accurate size statistics. The files are deleted when the enclosing
    `scratch_space` block exits, or at application exit if there is no such block.
    """
    spark = rows.sparkSession
    shared_folder = Folder(spark, get_shared_folder(spark))
    name = f"step-{uuid4().hex}"
    rows.write.parquet(f"{shared_folder.path}/{name}")
    scratch_names = _scratch_names.get()
    if scratch_names is None:
        shared_folder.remove_at_exit(name)
    else:
        scratch_names.append(name)
    return spark.read.schema(rows.schema).parquet(f"{shared_folder.path}/{name}")


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the block's `materialize` output on exit so long-running streams don't accumulate it."""
    names: list[str] = []
    token = _scratch_names.set(names)
    try:
        yield
    finally:
        _scratch_names.reset(token)
        for name in names:
            Folder(spark, get_shared_folder(spark)).remove(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Partitions lost with an executor are recomputed."""
    with preferred_settings(rows.sparkSession, _CACHED_PLAN_AQE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._to_path(self.path))

    def names(self) -> set[str]:
        """Return the names of direct children, or an empty set if the directory does not exist."""
        if not self.exists():
            return set()
        # Concatenate in the JVM: fetching years of daily partitions one by one takes seconds.
        statuses = self._files.listStatus(self._to_path(self.path))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return {path.rpartition("/")[2] for path in listing.splitlines()}

    def mark(self, name: str) -> None:
        """Create a marker file. It is empty, so creation is atomic."""
        self._files.create(self._to_path(self.path, name)).close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry that the caller created in this run. The target must not exist."""
        source = self._to_path(self.path, name)
        target = self._to_path(self.path, new_name)
        if self._files.exists(target):
            raise FileExistsError(f"{self.path} already holds {new_name}")
        if not self._files.rename(source, target):
            raise OSError(f"could not rename {name} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete an entry that the caller created in this run."""
        self._files.delete(self._to_path(self.path, name), True)

    def remove_at_exit(self, name: str) -> None:
        """Like `remove`, but defer deletion until the application exits."""
        self._files.deleteOnExit(self._to_path(self.path, name))
