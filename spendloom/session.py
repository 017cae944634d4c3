"""Spark session creation, configuration, and concurrent job execution."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# None of these settings affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE use a shuffled hash join instead of sort-merge when the build-side partitions fit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended settings; master and sizing come from `spark-submit`."""
    builder = SparkSession.builder.appName("spendloom")
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def preferred_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply performance settings that are not already set on the session."""
    # Settings are unset on exit rather than restored, so concurrent threads cannot leak them.
    added_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in added_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in added_keys:
            spark.conf.unset(name)


def partition_discovery_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a `preferred_settings` context tuned for accessing many partition directories."""
    num_cores = spark.sparkContext.defaultParallelism
    settings = {
        # Opening a small day's file costs more than writing it, so use all cores for small data too.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores,
    }
    return preferred_settings(spark, settings)


def run_and_collect_failures(
    spark: SparkSession,
    steps: Mapping[str, Callable[[], object]],
    max_workers: int | None = None,
) -> dict[str, BaseException]:
    """Run independent steps to completion, all at once by default, and return errors by name."""
    # The steps share the session, so keep its settings applied until all of them have finished.
    with partition_discovery_settings(spark), ThreadPoolExecutor(
        max_workers or max(len(steps), 1)
    ) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(step)
            )
            for name, step in steps.items()
        }
    return {
        name: error for name, future in futures.items() if (error := future.exception())
    }


def raise_failures(failures: Mapping[str, BaseException]) -> None:
    """Raise any step failures as a single `ExceptionGroup`."""
    if failures:
        raise ExceptionGroup(f"failed: {', '.join(failures)}", list(failures.values()))


def run_concurrently(
    spark: SparkSession,
    steps: Mapping[str, Callable[[], object]],
    max_workers: int | None = None,
) -> None:
    """Run independent steps concurrently to completion, then raise any failures together."""
    raise_failures(run_and_collect_failures(spark, steps, max_workers))
