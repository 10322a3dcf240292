"""Utilities for building and parsing WARC 1.1 (ISO 28500) headers, and for reading and writing WARC files.

A record consists of a ``head``, a payload and two trailing CRLFs. The head contains the WARC header and,
if the record carries an HTTP message, the HTTP header.
"""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.runtime import ship_package

BLANK_LINE = b"\r\n\r\n"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets used by Spark's ``conv`` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONTENT_LENGTH = re.compile(rb"(?im)^Content-Length:[ \t]*(\d+)")
_RECORDS_PER_BATCH = 64


def base32_sha1(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32, the format used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        )
        return F.translate(F.concat(*chunks), _CONV_DIGITS, _BASE32_DIGITS)

    # Bind the digest to a lambda variable so the payload is hashed only once.
    return F.transform(F.array(F.sha1(payload)), hex_to_base32)[0]


def header(fields: Mapping[str, Column]) -> Column:
    """Build a WARC header, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))


def record_id(*parts: Column) -> Column:
    """Build a deterministic, name-based UUID so that reruns write identical records."""
    digest = F.md5(F.to_json(F.array(*(part.cast("string") for part in parts))))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def target_uri(url: Column) -> Column:
    """Percent-encode whitespace in a URL so it cannot corrupt the header. Nulls become ``about:blank``."""
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(url, F.lit("about:blank"))


def extract_header(record: Column) -> Column:
    """Extract the WARC header as a string from a record or its ``head``."""
    return F.substring_index(record.cast("string"), BLANK_LINE.decode(), 1)


def field(warc_header: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null if it is absent."""
    values = F.regexp_extract_all(
        warc_header, F.lit(rf"\n(?i){name}:[ \t]*([^\r\n]*)"), 1
    )
    return F.get(values, 0)


def split_records(records_df: DataFrame) -> DataFrame:
    """Split each non-null binary ``record`` into ``head`` and ``payload`` columns."""
    record = F.col("record")
    warc_header = extract_header(F.col("record"))
    body_end = F.octet_length(record) - len(BLANK_LINE)
    has_http = field(warc_header, "Content-Type").startswith("application/http")
    headers = F.when(
        has_http, F.substring_index(record.cast("string"), BLANK_LINE.decode(), 2)
    ).otherwise(warc_header)
    trailer_check = F.when(
        ~F.endswith(record, F.lit(BLANK_LINE)),
        F.raise_error("a WARC record lacks its blank line"),
    )
    head_size = trailer_check.otherwise(
        F.least(F.octet_length(headers) + len(BLANK_LINE), body_end)
    )
    sized_df = records_df.filter(record.isNotNull()).select(
        record, head_size.alias("size")
    )
    size = F.col("size")
    return sized_df.select(
        F.substring(record, 1, size).alias("head"),
        F.substring(record, size + 1, body_end - size).alias("payload"),
    )


def write_warc_files(
    records_df: DataFrame, folder: str, records_per_file: int = 20_000
) -> None:
    """Write the binary column ``record`` to gzipped WARC files in a new folder."""
    # Strip the final line feed: the text writer passes bytes through unchanged and appends it as the separator.
    unterminated = F.substring("record", 1, F.octet_length("record") - 1).cast("string")
    writer = records_df.filter(F.col("record").isNotNull()).select(unterminated).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        folder, compression="gzip", lineSep="\n"
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a ``record`` column. Truncated or malformed records fail the read.

    Each task holds one raw file in memory and decompresses it one record at a time.
    """
    ship_package(spark)
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(_parse_warc_files, "record binary")
    )


def _parse_warc_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (
        record
        for batch in batches
        for content in batch["content"]
        for record in _iter_records(content.as_py())
    )
    for chunk in batched(records, _RECORDS_PER_BATCH):
        yield pa.record_batch({"record": pa.array(chunk, pa.binary())})


def _iter_records(content: bytes) -> Iterator[bytes]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    while head := stream.readline():
        while not head.endswith(BLANK_LINE) and (line := stream.readline()):
            head += line
        if not head.startswith(b"WARC/") or not (
            length_match := _CONTENT_LENGTH.search(head)
        ):
            raise ValueError(f"not a WARC header: {head[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(
                f"a WARC record is cut short or misstates its length: {head[:200]!r}"
            )
        yield head + block + BLANK_LINE
