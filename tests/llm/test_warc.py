"""Test WARC write/read round trips. The pages and corrupt files are synthetic."""

import gzip
import random
from hashlib import sha1
from uuid import uuid4

import pytest

from spendloom.llm.queries import archived_pages
from spendloom.llm.tables import SCHEMAS
from spendloom.llm.warc import DAMAGED, read_archives, read_split, write_archives
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, prose


def record(payload):
    header = b"WARC/1.0\r\nWARC-Type:\r\n resource\r\nContent-Length: %d\r\n\r\n" % len(
        payload
    )
    return header + payload + b"\r\n\r\n"


def read_in_splits(path, split_bytes):
    offsets = range(0, path.stat().st_size, split_bytes)
    rows = [
        row
        for start in offsets
        for row in read_split(path.as_uri(), start, start + split_bytes)
    ]
    return [row.get("payload", row["record_type"]) for row in rows]


@pytest.fixture
def hadoop_only(spark, tmp_path):
    """Return a ViewFS URI for `tmp_path` that Hadoop can open but Arrow cannot."""
    mount_table = f"mounts{uuid4().hex}"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./shared", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/shared"


def test_only_large_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    large, small = "é" * 500, "x" * 999
    pages = [
        (3, large),
        (9, large),
        (9, large),
        (None, large),
        (1, small),
        (2, small),
        (4, None),
    ]
    rows = [
        (page_id, "http://site.example/\r\nPage-ID: 0", html) for page_id, html in pages
    ]
    create_df(spark, rows, SCHEMAS["pages"]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    large_digest, small_digest, empty_digest = [
        sha1(html.encode()).hexdigest() for html in (large, small, "")
    ]
    assert_same_rows(
        archived_pages(spark, str(tmp_path)),
        [
            *[(page_id, 1000, large_digest, "revisit", 9) for page_id in (3, None)],
            *[(9, 1000, large_digest, "response", None)] * 2,
            *[(page_id, 999, small_digest, "response", None) for page_id in (1, 2)],
            (4, 0, empty_digest, "response", None),
        ],
    )


def test_small_splits_return_each_payload_exactly_once(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 30_000),
        record(b"nested").decode(),
        *map(prose, range(30)),
    ]
    output_dir = str(tmp_path / "odd name 100%")
    pages_df = create_df(
        spark, [(n, None, text) for n, text in enumerate(texts)], SCHEMAS["pages"]
    )
    assert write_archives(pages_df, output_dir) == len(texts)
    records_df = read_archives(spark, output_dir, split_bytes=3_000)
    payloads_df = records_df.selectExpr("headers['page-id']", "payload")
    assert dict(payloads_df.collect()) == {
        str(n): (text or "").encode() for n, text in enumerate(texts)
    }
    assert payloads_df.count() == len(texts)
    for path in tmp_path.rglob("*.*"):
        assert gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


def test_writes_standard_archives_to_hadoop_only_filesystem(
    spark, tmp_path, hadoop_only
):
    texts = [*EDGE_CASE_TEXTS, "x" * (1 << 24), *map(prose, range(30))]
    pages_df = create_df(
        spark, [(n, None, text) for n, text in enumerate(texts)], SCHEMAS["pages"]
    )
    assert write_archives(pages_df, f"{hadoop_only}/all") == len(texts)
    records_df = read_archives(spark, f"{hadoop_only}/all")
    assert_same_rows(
        records_df.selectExpr("int(headers['page-id'])", "sha1(payload)"),
        [(n, sha1((text or "").encode()).hexdigest()) for n, text in enumerate(texts)],
    )
    decompressed = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("all/*.warc.gz")
    ]
    assert sum(content.count(b"WARC/1.1\r\n") for content in decompressed) == len(texts)

    assert (
        write_archives(create_df(spark, [], SCHEMAS["pages"]), f"{hadoop_only}/none")
        == 0
    )
    assert read_archives(spark, f"{hadoop_only}/none").collect() == []


@pytest.mark.parametrize("size", [1, 7, 10_000])
def test_skips_empty_gzip_members(tmp_path, size):
    empty_member = gzip.compress(b"")
    path = tmp_path / "padded.warc.gz"
    outer_member = gzip.compress(record(empty_member + b"tail"), compresslevel=0)
    path.write_bytes(
        empty_member
        + outer_member
        + empty_member
        + gzip.compress(record(b"last"))
        + empty_member
    )
    assert read_in_splits(path, size) == [empty_member + b"tail", b"last"]


@pytest.mark.parametrize("size", [1, 2, 7, 64, 10_000])
def test_split_boundaries_and_embedded_magic_bytes_do_not_affect_records(
    tmp_path, size
):
    payloads = [b"", b"\x1f\x8b\x08" * 9, gzip.compress(b"WARM, not a record"), b"last"]
    members = [gzip.compress(record(payload), compresslevel=0) for payload in payloads]
    path = tmp_path / "plain.warc.gz"
    path.write_bytes(
        b"".join(members) + gzip.compress(record(b"two") + record(b"in one"))
    )
    assert read_in_splits(path, size) == [*payloads, b"two", b"in one"]


@pytest.mark.parametrize("size", [50, 10_000])
def test_reports_corrupt_gzip_members_without_dropping_valid_ones(tmp_path, size):
    good, bad = [
        gzip.compress(record(payload))
        for payload in (b"good", random.Random(0).randbytes(400))
    ]
    path = tmp_path / "damaged.warc.gz"
    path.write_bytes(good + bad[:-8] + bytes(8) + good + bad[:300])
    assert read_in_splits(path, size) == [b"good", DAMAGED, b"good", DAMAGED]
