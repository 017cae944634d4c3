"""Checkpoint pipeline stages so that a later run can resume after the last completed one."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.workspace import Folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_LINEAGE_MARKER = ".made-from-"


def fingerprint(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> str:
    """Hash the path, size and modification time of all files in `tables` without reading them."""
    paths = [f"{data_dir}/{name}.parquet" for name in tables]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.agg(
        F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()[0]


def resume(
    stages: Sequence[tuple[str, Stage]],
    docs: DataFrame,
    data_dir: str,
    output_dir: str,
    input_id: str,
) -> DataFrame:
    """Run `stages` on `docs`, skipping completed ones. `input_id` identifies the input version.

    Each attempt writes to a new directory under `<output_dir>/<stage>`, then adds a lineage marker
    recording its input. Nothing is overwritten, and partial or stale output is never reused.
    """
    spark = docs.sparkSession
    for name, stage in stages:
        stage_dir, marker_suffix = (
            Folder(spark, f"{output_dir}/{name}"),
            f"{_LINEAGE_MARKER}{input_id}",
        )
        markers = [
            entry for entry in stage_dir.names() if entry.endswith(marker_suffix)
        ]
        attempt_id = (
            min(markers).removesuffix(marker_suffix) if markers else uuid4().hex
        )
        if not markers:
            stage(spark, docs, data_dir).write.parquet(f"{stage_dir.path}/{attempt_id}")
            stage_dir.mark(attempt_id + marker_suffix)
        docs = spark.read.parquet(f"{stage_dir.path}/{attempt_id}")
        input_id = attempt_id
    return docs
