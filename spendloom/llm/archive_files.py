"""Read and write multi-member gzip files in any folder accessible to Spark.

Tasks open files directly when Arrow supports the file system: local or mounted folders, S3, GCS,
Azure, and HDFS with `libhdfs`. Other file systems fall back to Spark's built-in file sources. These
cannot seek, so each task reads a whole file (at most 2 GB) and output files are kept small.
"""

import io
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendloom.llm.frames import Columns, map_slices, slice_batches
from spendloom.workspace import Folder

GZIP = 16 + zlib.MAX_WBITS

_SUFFIX, _TEXT_SUFFIX = ".warc.gz", ".txt"
_BUFFER_BYTES = 1 << 20
_SLICES_PER_FILE = 64
_EMPTY_MEMBER = zlib.compress(b"", wbits=GZIP)

MemberEncoder = Callable[[dict], bytes]


def write_members(rows: DataFrame, member_of: MemberEncoder, folder: str) -> int:
    """Write one gzip member per row, batching by `payload` size, and return the member count."""
    write = _write_in_tasks if _is_arrow_accessible(folder) else _write_as_lines
    return write(rows, member_of, folder) or 0


def list_splits(spark: SparkSession, folder: str, split_bytes: int) -> DataFrame:
    """Return the file splits as (`uri`, `start`, `end`), plus `content` if Arrow has no access."""
    files = spark.read.load(folder, "binaryFile", pathGlobFilter=f"*{_SUFFIX}").where(
        "length > 0"
    )
    if not _is_arrow_accessible(folder):
        return files.selectExpr("path AS uri", "0 AS start", "length AS end", "content")
    start = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes)))
    splits = files.select(F.col("path").alias("uri"), start.alias("start"))
    partitioned_splits = splits.repartitionByRange(
        max(splits.count(), 1), "uri", "start"
    )
    return partitioned_splits.withColumn("end", F.col("start") + split_bytes)


def open_file(uri: str, content: bytes | None = None) -> io.BufferedReader:
    """Open the file for a `list_splits` row, reading from `content` if it is provided."""
    if content is not None:
        return io.BufferedReader(io.BytesIO(content))
    fs, path = _resolve_filesystem(unquote(uri))
    return io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES)


def _write_in_tasks(
    rows: DataFrame, member_of: MemberEncoder, folder: str
) -> int | None:
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            row
            for batch in slice_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        yield pa.record_batch(
            {"members": [_write_file(folder, map(member_of, records))]}
        )

    return (
        rows.mapInArrow(write_partition, "members long")
        .agg(F.sum("members"))
        .first()[0]
    )


def _write_file(folder: str, members: Iterator[bytes]) -> int:
    """Write this task's output to a temporary file, then rename it so retries are idempotent."""
    first = next(members, None)
    if first is None:
        return 0
    fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_{uuid4().hex}.unfinished"
    count = 0
    with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
        for member in chain([first], members):
            file.write(member)
            count += 1
    fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}{_SUFFIX}")
    return count


def _write_as_lines(
    rows: DataFrame, member_of: MemberEncoder, folder: str
) -> int | None:
    """Write gzip members with Spark's text writer, using their final zero byte as the separator.

    The writer accepts arbitrary bytes but always appends a line separator. A member ends with the
    most significant byte of its uncompressed size, which is zero below 16 MiB. A line ending in any
    other byte is padded with an empty member, which gzip readers skip.
    """

    def encode_line(batch: pa.RecordBatch) -> Columns:
        line = b"".join(map(member_of, batch.to_pylist()))
        terminated = line if line.endswith(b"\0") else line + _EMPTY_MEMBER
        return {"line": pa.array([terminated[:-1]]), "members": pa.array([len(batch)])}

    metrics = Observation()
    lines = map_slices(rows, encode_line, "line binary, members long", column="payload")
    lines = lines.observe(metrics, F.sum("members").alias("members")).selectExpr(
        "string(line)"
    )
    writer = lines.write.mode("append").option("maxRecordsPerFile", _SLICES_PER_FILE)
    writer.text(folder, compression="none", lineSep="\0")
    output_dir = Folder(rows.sparkSession, folder)
    for name in output_dir.names():
        if name.endswith(_TEXT_SUFFIX):
            output_dir.rename(name, name.removesuffix(_TEXT_SUFFIX) + _SUFFIX)
    return metrics.get["members"]


def _is_arrow_accessible(folder: str) -> bool:
    try:
        _resolve_filesystem(folder)
    except (pa.ArrowException, OSError):
        return False
    return True


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Spark-style (not percent-encoded) location."""
    has_scheme = re.match(r"[\w+.-]+:/", location)
    uri = (
        quote(location, safe=":/@")
        if has_scheme
        else Path(location).absolute().as_uri()
    )
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))
