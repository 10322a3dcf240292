"""A content-addressed web archive that deduplicates payloads and reconstructs every record losslessly.

An archive is a folder with two tables. ``headers`` stores the exact ``head`` bytes of every record and the
``address`` (SHA-256) of its payload. ``payloads`` maps each address to its bytes. Payloads that share an
address are compared byte for byte on write, and their hashes are verified on read.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import warc
from tillwatch.llm.frames import lookup_join, salted_join
from tillwatch.operators.columns import named
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import read_table, write_table

EPOCH = "1970-01-01T00:00:00Z"


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: str = EPOCH,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write a new archive with one WARC record per page, using the UTF-8 encoded HTML as the payload.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id becomes
    a response record and the rest become revisit records that refer to it. Smaller pages are always response
    records, but their payloads are still deduplicated.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and null ids sort last. Duplicate
    rows produce identical records. Other columns are ignored, and empty input produces an empty archive.
    """
    payload = F.coalesce(named(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(
        named(id_col).alias("id"), named(url_col).alias("url"), payload.alias("payload")
    )
    rows = rows.withColumn("address", _address("payload"))
    metadata_cols = {
        "size": F.octet_length("payload"),
        "sha1": warc.base32_sha1(F.col("payload")),
    }
    metadata = materialize(rows.withColumns(metadata_cols).drop("payload"))
    duplicates = _find_duplicate_addresses(metadata, F.min("id").alias("first_id"))

    page_id, first_id = F.col("id"), F.col("first_id")
    is_revisit = (
        first_id.isNotNull()
        & ~page_id.eqNullSafe(first_id)
        & (F.col("size") >= min_revisit_bytes)
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": warc.record_id(page_id, F.col("sha1")),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": warc.target_uri(F.col("url")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, warc.IDENTICAL_PAYLOAD),
        "WARC-Refers-To": F.when(is_revisit, warc.record_id(first_id, F.col("sha1"))),
        "Page-ID": page_id,
        "Refers-To-Page-ID": F.when(is_revisit, first_id),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": len(warc.HTTP_HEADER)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    head = F.concat(warc.header(fields), F.lit(warc.HTTP_HEADER)).cast("binary")
    headers = lookup_join(metadata, duplicates, "address", spread=page_id)
    _write_payloads(rows, duplicates, folder, spread=page_id)
    write_table(
        headers.select(head.alias("head"), "address", (~is_revisit).alias("embedded")),
        folder,
        "headers",
    )


def archive_records(records: DataFrame, folder: str) -> None:
    """Write a new archive from existing WARC records of any type, read from the binary column ``record``.

    A revisit record resolves to the payload of the record it refers to, or to an empty payload if that record
    is not in the input. Null records are skipped, duplicates are kept, and empty input produces an empty archive.
    """
    rows = warc.split_records(records).withColumn("address", _address("payload"))
    warc_header = warc.extract_header(F.col("head"))
    head = F.col("head")
    is_empty_revisit = (warc.field(warc_header, "WARC-Type") == "revisit") & (
        F.octet_length("payload") == 0
    )
    refers_to = F.when(is_empty_revisit, warc.field(warc_header, "WARC-Refers-To"))
    metadata = materialize(rows.select("head", "address", refers_to.alias("refers_to")))
    originals = (
        metadata.filter(F.isnull("refers_to"))
        .groupBy(warc.field(warc_header, "WARC-Record-ID").alias("refers_to"))
        .agg(F.min("address").alias("original"))
    )
    headers = salted_join(metadata, originals, "refers_to", spread=head).select(
        "head",
        F.coalesce("original", "address").alias("address"),
        F.isnull("original").alias("embedded"),
    )
    _write_payloads(rows, _find_duplicate_addresses(metadata), folder, spread=head)
    write_table(headers, folder, "headers")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return every archived ``record`` byte for byte with its full ``payload``, including for revisit records.

    The read fails if a payload is missing or its hash does not match its address.
    """
    payloads = read_table(spark, folder, "payloads").filter(
        _address("payload") == F.col("address")
    )
    joined = salted_join(
        read_table(spark, folder, "headers"), payloads, "address", spread=F.col("head")
    )
    integrity_error = F.raise_error(
        F.concat(F.lit("absent or damaged payload "), F.hex("address"))
    )
    embedded_payload = F.when(F.col("embedded"), F.col("payload")).otherwise(F.lit(b""))
    record = F.concat("head", embedded_payload, F.lit(warc.BLANK_LINE)).alias("record")
    return joined.withColumn("payload", F.coalesce("payload", integrity_error)).select(
        record, "payload"
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the archived records into ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``."""
    records = read_records(spark, folder).select(
        warc.extract_header(F.col("record")).alias("header"), "payload"
    )
    warc_header = F.col("header")
    return records.select(
        warc.field(warc_header, "Page-ID").try_cast("long").alias("page_id"),
        warc.field(warc_header, "WARC-Target-URI").alias("url"),
        warc.field(warc_header, "WARC-Type").alias("record_type"),
        warc.field(warc_header, "Refers-To-Page-ID")
        .try_cast("long")
        .alias("refers_to"),
        "payload",
    )


def _address(payload_col: str) -> Column:
    return F.unhex(F.sha2(payload_col, 256))


def _find_duplicate_addresses(metadata: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the payload addresses shared by more than one record."""
    address_counts = metadata.groupBy("address").agg(
        F.count("*").alias("copies"), *extra_aggs
    )
    return materialize(address_counts.filter(F.col("copies") > 1))


def _write_payloads(
    rows: DataFrame, duplicates: DataFrame, folder: str, spread: Column
) -> None:
    """Write payloads deduplicated by their bytes. Only duplicates need a shuffle, after map-side deduplication."""
    with_counts = lookup_join(
        rows, duplicates.select("address", "copies"), "address", spread
    )
    unique = with_counts.filter(F.isnull("copies")).select("address", "payload")
    deduplicated = materialize(
        with_counts.filter(F.col("copies") > 1).select("address", "payload").distinct()
    )
    if deduplicated.count() != duplicates.count():
        raise ValueError(
            "different payloads have the same SHA-256, or the input changed while it was read"
        )
    write_table(unique.union(deduplicated), folder, "payloads")
