"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, some segment differs
in at most one bit. Each segment is therefore indexed with each bit in turn as a wildcard. An equi-join on these
variants finds all candidate pairs, which are verified by full distance. Fingerprints are deduplicated first.

A wildcard is encoded as a cleared bit, so the variants at a segment's zero bits all equal the segment itself.
That value is stored once and is the only row needed on the other side of the join.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillwatch.llm.components import connected_components
from tillwatch.llm.frames import lookup_join, pack_row, unpack_row
from tillwatch.llm.hamming import BITS, distance, bit_flip_masks, mask, split_bit_ranges
from tillwatch.llm.texts import iter_utf8_bytes, text_blocks, text_or_empty
from tillwatch.operators.columns import named
from tillwatch.runtime import collection_literal, ship_package
from tillwatch.sources.scratch import materialize

HASH_SEED = 42
MAX_DISTANCE = 4
BLOCK_BYTES = 1 << 18
# Maximum size of a bucket (fingerprints sharing a segment value) that is compared pairwise.
HOT_BUCKET_THRESHOLD = 64


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are linked, and grouping is transitive. Words are
    split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle is treated as one shingle.
    A null or empty text has fingerprint 0 and is matched like any other.

    Duplicate rows are preserved. ``component_id`` is null only if every id in the component is null. Other
    columns are ignored, and empty input returns an empty result.
    """
    texts = docs.select(
        named(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    grouped = _with_component_id(texts, shingle_words, max_distance)
    return grouped.select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.col("smallest").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by ``near_duplicate_groups``.

    The row with the smallest id is kept, with nulls ordered last. Rows with the same id and text are deduplicated.
    Texts are shuffled only if such rows exist, or if there are too many ids to drop for a broadcast join.
    """
    doc_id = named(id_col)
    text = text_or_empty(text_col)
    row_key = F.struct(
        doc_id.isNull().alias("last"),
        doc_id.alias("id"),
        F.xxhash64(text).alias("text"),
    )
    texts = docs.select(row_key.alias("id"), text.alias("text"))
    grouped = _with_component_id(texts, shingle_words, max_distance)
    key_counts = grouped.groupBy(
        "id", (F.col("id") == F.col("smallest")).alias("leads")
    ).count()
    duplicates = materialize(key_counts.filter("NOT leads OR count > 1"))
    deduped = lookup_join(
        pack_row(docs, id=row_key),
        duplicates.filter("NOT leads"),
        "id",
        F.spark_partition_id(),
        "left_anti",
    )
    if not duplicates.filter("leads").isEmpty():
        row_number = F.row_number().over(Window.partitionBy("id").orderBy("id"))
        deduped = deduped.withColumn("copy", row_number).filter(F.col("copy") == 1)
    return unpack_row(deduped)


def fingerprint_links(
    fingerprints: DataFrame,
    max_distance: int,
    hot_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return enough edges (``a``, ``b``) to connect all distinct fingerprints within ``max_distance`` bits.

    A segment value shared by more than ``hot_threshold`` fingerprints is a hot bucket. To avoid quadratic
    comparisons, its fingerprints and their neighbours are linked by ``_link_hot_buckets``, which is also exact.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    bit_ranges = split_bit_ranges(max_distance // 2 + 1)
    fingerprint = F.col("fingerprint")
    flip = F.col("flip")
    values = F.array(
        *(fingerprint.bitwiseAND(mask(bit_range)) for bit_range in bit_ranges)
    )
    segments = fingerprints.select(
        fingerprint, F.posexplode(values).alias("segment", "value")
    )
    hot_variants = _explode_bit_flips(
        segments.groupBy("segment", "value")
        .count()
        .filter(F.col("count") > hot_threshold),
        bit_ranges,
    )
    hot_keys = materialize(
        hot_variants.groupBy("key").agg(F.bool_or(flip == 0).alias("crowded"))
    )
    flagged = lookup_join(
        segments.withColumn("key", F.struct("segment", "value")),
        hot_keys,
        "key",
        spread=fingerprint,
    )

    non_hot = flagged.filter("crowded IS NOT TRUE")
    variants = _explode_bit_flips(non_hot, bit_ranges).filter(
        F.col("value").bitwiseAND(flip) == flip
    )
    # Force a sort-merge join: Spark estimates exploded rows at their input size and would broadcast the variants.
    pairs = variants.select("key.*", fingerprint.alias("other")).join(
        non_hot.hint("merge"), ["segment", "value"]
    )
    verified = pairs.filter(
        distance("fingerprint", "other").between(1, max_distance)
    ).select(
        F.least(fingerprint, "other").alias("a"),
        F.greatest(fingerprint, "other").alias("b"),
    )
    hot_fingerprints = materialize(
        flagged.filter("crowded IS NOT NULL").select(fingerprint).distinct()
    )
    return verified.union(_link_hot_buckets(hot_fingerprints, max_distance)).distinct()


def _explode_bit_flips(segments: DataFrame, bit_ranges: list[range]) -> DataFrame:
    """Emit a row for each segment value and each single-bit ``flip`` of it, with the result as the join ``key``."""
    flip_masks = collection_literal(
        [bit_flip_masks(bits, 1) for bits in bit_ranges], "array<array<long>>"
    )[F.col("segment")]
    flipped = F.col("value").bitwiseXOR(F.col("flip")).alias("value")
    return segments.withColumn("flip", F.explode(flip_masks)).withColumn(
        "key", F.struct("segment", flipped)
    )


def _link_hot_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link nearby fingerprints through their midpoints in Hamming space, at a fixed cost per fingerprint.

    All fingerprints around a midpoint are within ``max_distance`` of its hub, so a star replaces pairwise edges.
    """
    flip_masks = collection_literal(
        bit_flip_masks(range(BITS), (max_distance + 1) // 2), "array<long>"
    )
    exploded = fingerprints.select(
        F.col("fingerprint").alias("b"), F.explode(flip_masks).alias("step")
    )
    midpoint_window = Window.partitionBy(F.col("b").bitwiseXOR(F.col("step")))
    hub = F.min(F.when(F.bit_count("step") <= max_distance // 2, F.col("b"))).over(
        midpoint_window
    )
    return exploded.select(hub.alias("a"), "b").filter(F.col("a") != F.col("b"))


def _with_component_id(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    ship_package(docs.sparkSession)
    hashed = materialize(
        docs.select(
            "id", _fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    vertices = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )
    labels = connected_components(fingerprint_links(vertices, max_distance)).toDF(
        "fingerprint", "label"
    )
    # Most documents have no exact or near duplicates, so exclude them from the lookup tables below.
    duplicates = materialize(
        vertices.join(labels, "fingerprint", "left").filter(
            "copies > 1 OR label IS NOT NULL"
        )
    )
    linked = duplicates.filter("label IS NOT NULL")
    min_ids = materialize(linked.groupBy("label").agg(F.min("id").alias("smallest")))
    resolved = lookup_join(
        linked, min_ids, "label", spread=F.col("fingerprint")
    ).select("fingerprint", "smallest")
    component_ids = materialize(
        resolved.union(duplicates.filter("label IS NULL").select("fingerprint", "id"))
    )
    grouped = lookup_join(hashed, component_ids, "fingerprint", spread=F.col("id"))
    return grouped.withColumn("smallest", F.coalesce("smallest", "id"))


def _fingerprint_column(text: Column, shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text, shingle_words)
                for text in iter_utf8_bytes(texts)
            ],
            pa.int64(),
        )

    return simhash(text)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: a bit is set if it is set in more than half of the shingle hashes."""
    bit_counts, num_shingles, words = np.zeros(BITS, np.int64), 0, []
    for block in text_blocks(text, BLOCK_BYTES):
        words += block.lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
        del words[: len(hashes)]
    if words and not num_shingles:
        return _compute_fingerprint(text, len(words))
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )
