"""A WARC archive writer for web pages, and a splittable reader.

An archive is a sequence of gzip members with one record each. It has no index, so each task scans
its byte range for the gzip magic number, accepts a candidate only if it decompresses to a WARC
header, and reads every record that starts in the range, even if it ends outside it. A compressed
archive embedded verbatim in a record would also pass this check, but cannot occur in a UTF-8
payload.
"""

import io
import re
import string
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spendloom.llm.archive_files import GZIP, list_splits, open_file, write_members
from spendloom.llm.frames import broadcast_if_small, stored
from spendloom.workspace import Folder

DAMAGED = "damaged"
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

# Constants defined by gzip (RFC 1952) and WARC 1.1 (ISO 28500).
_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_READ_BYTES, _BATCH_BYTES = 1 << 14, 4 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    compression_level: int = 3,
) -> int:
    """Write one record per (`page_id`, `url`, `html`) row to a new directory and return the count.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest id gets a response record and
    the others get revisit records. Rows tied for that id are all responses. Null ids sort lowest,
    and the header for a null id or URL is omitted.
    """
    if Folder(pages.sparkSession, output_dir).names():
        raise FileExistsError(f"{output_dir} is not empty")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = pages.select("page_id", "url", payload, F.sha1(payload).alias("digest"))
    originals = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
    )
    originals = stored(originals.where(F.col("copies") > 1).drop("copies"))
    records = pages.join(broadcast_if_small(originals), "digest", "left")

    def compress_record(row: dict) -> bytes:
        return zlib.compress(_record(date, **row), compression_level, GZIP)

    return write_members(records, compress_record, output_dir)


def read_archives(
    spark: SparkSession, input_dir: str, split_bytes: int = 32 << 20
) -> DataFrame:
    """Read `*.warc.gz` files in splits of `split_bytes`, with one `RECORD_SCHEMA` row per record.

    Header names are lowercased. The payload of an HTTP message is its raw body. A truncated or
    corrupt gzip member produces a row of type `DAMAGED`, and reading continues.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in (row for batch in batches for row in batch.to_pylist()):
            for row in read_split(**split):
                rows.append(row)
                buffered_bytes += len(row.get("payload", b"")) + _READ_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    return list_splits(spark, input_dir, split_bytes).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def read_split(
    uri: str, start: int, end: int, content: bytes | None = None
) -> Iterator[dict]:
    """Yield the records of all gzip members that start in the byte range [`start`, `end`)."""
    with open_file(uri, content) as file:
        # A member is expected at the start of the file and immediately after each member.
        expected_offset = 0
        offset = _find_next_gzip_header(file, start, end) if start else 0
        while offset is not None:
            member, next_offset = _decompress_member(file, offset)
            records = None if next_offset is None else _parse_records(member)
            # An empty member has no WARC header to validate, so accept it only where expected.
            if records or (records is not None and offset == expected_offset):
                yield from (
                    {"path": uri, "offset": offset, **record} for record in records
                )
                expected_offset = file.seek(next_offset)
                offset = (
                    expected_offset if expected_offset < end and file.peek(1) else None
                )
            else:
                if offset == expected_offset or member.startswith(_WARC_MAGIC):
                    yield {"path": uri, "offset": offset, "record_type": DAMAGED}
                offset = _find_next_gzip_header(file, offset + 1, end)


def _find_next_gzip_header(file: io.BufferedReader, start: int, end: int) -> int | None:
    for offset in range(start, end, _READ_BYTES):
        file.seek(offset)
        block = file.read(min(_READ_BYTES, end - offset) + len(_GZIP_MAGIC) - 1)
        if (index := block.find(_GZIP_MAGIC)) >= 0:
            return offset + index
    return None


def _decompress_member(
    file: io.BufferedReader, offset: int
) -> tuple[bytes, int | None]:
    """Decompress a candidate gzip member and return its content and end offset.

    Unless the member is complete and either empty or WARC, return only its first bytes and None.
    """
    file.seek(offset)
    decompressor = zlib.decompressobj(GZIP)
    prefix = b""
    parts = []
    try:
        while not decompressor.eof and _WARC_MAGIC.startswith(prefix):
            block = decompressor.unconsumed_tail or file.read(_READ_BYTES)
            if not block:
                break
            if prefix == _WARC_MAGIC:
                parts.append(decompressor.decompress(block))
            else:
                prefix += decompressor.decompress(block, len(_WARC_MAGIC) - len(prefix))
    except zlib.error:
        return prefix, None
    if not decompressor.eof or prefix not in (b"", _WARC_MAGIC):
        return prefix, None
    return b"".join([prefix, *parts]), file.tell() - len(decompressor.unused_data)


def _parse_records(content: bytes) -> list[dict] | None:
    """Parse a member's records (usually one), or return None if any is malformed."""
    records, offset = [], 0
    while offset < len(content):
        header_end = content.find(_BLANK_LINE, offset)
        if header_end < 0 or not content.startswith(_WARC_MAGIC, offset):
            return None
        unfolded = re.sub(
            r"\r\n[ \t]+", " ", content[offset:header_end].decode(errors="replace")
        )
        fields = [line.partition(":") for line in unfolded.split("\r\n")[1:]]
        headers = {name.strip().lower(): value.strip() for name, _, value in fields}
        length = headers.get("content-length", "")
        block_start = header_end + len(_BLANK_LINE)
        if not length.isdecimal() or "warc-type" not in headers:
            return None
        block_end = block_start + int(length)
        if content[block_end : block_end + len(_BLANK_LINE)] != _BLANK_LINE:
            return None
        payload = content[block_start:block_end]
        if headers.get("content-type", "").startswith("application/http"):
            payload = payload.partition(_BLANK_LINE)[2]
        record_type = headers["warc-type"]
        records.append(
            {"record_type": record_type, "headers": headers, "payload": payload}
        )
        offset = block_end + len(_BLANK_LINE)
    return records


def _record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    def make_record_id(page: int | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{date}/{page}/{digest}').urn}>"

    is_revisit = original not in (None, page_id)
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    block = http_header % len(payload) + _BLANK_LINE + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = make_record_id(original)
        headers["Refers-To-Page-ID"] = original
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
