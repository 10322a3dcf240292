"""Test lossless round trips through the archive and WARC files."""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.samples import with_conflicting_columns
from tillwatch.llm import archive
from tillwatch.llm.warc import base32_sha1, read_warc_files, write_warc_files
from tillwatch.runtime import small_table
from tillwatch.sources.tables import read_table, write_table

# Synthetic test data: a payload and a URL that mimic WARC record boundaries.
WARC_LIKE_PAYLOAD = (
    "a\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 1\r\n\r\n"
)
PAGES = [
    (5, "http://example.org/a", "<p>é🙂</p>"),
    (3, "http://example.org/b c\r\nPage-ID: 99", "<p>é🙂</p>"),
    (None, None, "<p>é🙂</p>"),
    (7, None, None),
    (8, "", ""),
    (9, "http://example.org/d", WARC_LIKE_PAYLOAD),
    (9, "http://example.org/d", WARC_LIKE_PAYLOAD),
    (10, "http://example.org/e", "long " * 400_000),
    *(
        (page_id, "http://example.org/hot", "<p>a popular page</p>")
        for page_id in range(20, 50)
    ),
]


def record(warc_type: str, record_id: int, block: bytes, *headers: str) -> bytes:
    fields = [
        f"warc-type:{warc_type}",
        f"WARC-Record-ID: <urn:test:{record_id}>",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.0", *fields, "\r\n"]).encode() + block + b"\r\n\r\n"


HTTP = "Content-Type: application/http; msgtype=response"
IMAGE = bytes(range(256)) + b"\r\n\r\n\xff"
RECORDS = [
    record("warcinfo", 0, b"software: test\r\n"),
    record("response", 1, b"HTTP/1.0 200 OK\r\nX-Name: \xe9\r\n\r\n" + IMAGE, HTTP),
    record("resource", 2, IMAGE),
    record(
        "revisit",
        3,
        b"HTTP/1.0 304 Not Modified\r\n\r\n",
        HTTP,
        "WARC-Refers-To: <urn:test:1>",
    ),
    record("revisit", 4, b"", HTTP, "WARC-Refers-To: <urn:test:elsewhere>"),
    record("response", 5, b"HTTP/1.0 200 cut short\r\n", HTTP),
]


def pages(spark, rows):
    return with_conflicting_columns(
        small_table(spark, rows, "page_id long, url string, html string")
    )


@pytest.mark.parametrize("least", [0, 14])
def test_pages_round_trip_with_duplicates_as_revisits_of_smallest_id(
    spark, tmp_path, any_joins, least
):
    archive.archive_pages(pages(spark, PAGES), str(tmp_path), min_revisit_bytes=least)
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        min_id = min(
            other_id
            for other_id, _, other_html in PAGES
            if other_id and (other_html or "") == (html or "")
        )
        type_and_ref = (
            ("revisit", min_id)
            if page_id != min_id and len(payload) >= least
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                *type_and_ref,
                payload,
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            )
        )
    actual_df = archive.read_pages(spark, str(tmp_path))
    assert_same_rows(
        actual_df.drop("url").withColumn("digest", base32_sha1(F.col("payload"))),
        expected,
    )
    assert read_table(spark, str(tmp_path), "payloads").count() == 5


def test_archive_round_trips_through_warc_files(spark, tmp_path):
    source_dir, warc_dir, target_dir = (
        str(tmp_path / name) for name in ("first", "files", "second")
    )
    archive.archive_pages(pages(spark, PAGES), source_dir)
    write_warc_files(
        archive.read_records(spark, source_dir), warc_dir, records_per_file=7
    )
    archive.archive_records(read_warc_files(spark, warc_dir), target_dir)
    assert_same_rows(
        archive.read_records(spark, target_dir), archive.read_records(spark, source_dir)
    )
    urls = {
        row.url for row in archive.read_pages(spark, target_dir).select("url").collect()
    }
    assert {"about:blank", "http://example.org/b%20c%0D%0APage-ID:%2099"} < urls


def test_external_records_are_rebuilt_byte_for_byte(spark, tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, RECORDS)))
    (tmp_path / "again.warc").write_bytes(RECORDS[1])
    records_df = read_warc_files(spark, f"{tmp_path}/*.warc*").union(
        small_table(spark, [(None,)], "record binary")
    )
    archive.archive_records(records_df, str(tmp_path / "archive"))
    rebuilt_df = archive.read_records(spark, str(tmp_path / "archive"))
    assert_same_rows(
        rebuilt_df,
        zip(
            [*RECORDS, RECORDS[1]],
            [b"software: test\r\n", *[IMAGE] * 3, b"", b"", IMAGE],
        ),
    )
    write_warc_files(rebuilt_df, str(tmp_path / "out"))
    assert_same_rows(
        read_warc_files(spark, str(tmp_path / "out")), rebuilt_df.select("record")
    )


def test_reading_truncated_or_corrupt_data_raises(spark, tmp_path):
    # The truncated file and the corrupt payload are synthetic test data.
    (tmp_path / "cut.warc").write_bytes(RECORDS[1][:-9])
    with pytest.raises(PySparkException, match="cut short"):
        read_warc_files(spark, str(tmp_path / "cut.warc")).collect()
    valid_dir = str(tmp_path / "sound")
    corrupt_dir = str(tmp_path / "damaged")
    archive.archive_pages(pages(spark, PAGES[:1]), valid_dir)
    write_table(read_table(spark, valid_dir, "headers"), corrupt_dir, "headers")
    write_table(
        read_table(spark, valid_dir, "payloads").withColumn("payload", F.lit(b"other")),
        corrupt_dir,
        "payloads",
    )
    with pytest.raises(PySparkException, match="damaged payload"):
        archive.read_records(spark, corrupt_dir).collect()


def test_content_hash_collision_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "_address", lambda _: F.lit(b"same"))
    with pytest.raises(ValueError, match="same SHA-256"):
        archive.archive_pages(pages(spark, PAGES[:5]), str(tmp_path))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive.archive_pages(pages(spark, []), str(tmp_path))
    assert archive.read_pages(spark, str(tmp_path)).collect() == []
