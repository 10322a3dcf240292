"""Benchmark contamination detection using only DataFrame functions.

A window is a sequence of consecutive word shingles with the same length as a benchmark item. Its SimHash
weights each shingle by its inverse document frequency (IDF) across items. Fingerprints are split into blocks
so that any pair within the Hamming radius has a block that differs by at most two bits. Item blocks are
indexed with all such bit flips, so an equi-join finds every window within the radius of an item. Candidates
are then verified with exact weighted Jaccard similarity.

Out-of-vocabulary (OOV) shingles, which appear in no item, are excluded from the SimHash and only lower the
similarity. Windows with too many of them cannot meet the threshold, so they are not fingerprinted, and clean
text is never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.llm.frames import lookup_join, pack_row, unpack_row
from tillwatch.llm.hamming import BITS, distance, bit_flip_masks, mask, split_bit_ranges
from tillwatch.llm.texts import text_or_empty
from tillwatch.operators.columns import named
from tillwatch.runtime import collection_literal
from tillwatch.sources.scratch import materialize

WORD = r"[\p{L}\p{M}\p{N}]+"
FLIPS_PER_BLOCK = 2
# The Bloom filter of benchmark shingles has at most 2 ** FILTER_BITS rows, regardless of benchmark size.
FILTER_BITS = 21


@dataclass(frozen=True)
class BenchmarkIndex:
    """Materialized lookup tables for a benchmark, reusable across corpora."""

    shingle_words: int
    radius: int
    shortest: int
    longest: int
    foreign_weight: int
    weights: DataFrame
    contents: DataFrame
    items: DataFrame
    blocks: DataFrame


def index_benchmark(
    benchmark: DataFrame,
    shingle_words: int = 5,
    radius: int = 14,
    id_col: str = "item_id",
    text_col: str = "text",
) -> BenchmarkIndex:
    """Compute shingle weights, then fingerprint and index the benchmark items.

    Words are lower-cased runs of letters and digits, and shingles are identified by a 64-bit hash. A text
    shorter than ``shingle_words`` forms a single shingle, so such an item only matches documents with exactly
    the same words. Items without words never match. Items with identical words are deduplicated, keeping the
    smallest id.

    A near-duplicate at similarity 0.8 has a mean Hamming distance of 7, and exceeds 14 in about 1 in 400 cases.
    """
    tokenized = benchmark.select(
        named(id_col).alias("item_id"), _extract_words(text_col).alias("words")
    )
    texts = (
        tokenized.groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.xxhash64("words"))
    )
    counts = materialize(
        _explode_shingles(texts, shingle_words)
        .groupBy("item", "item_id", "shingle")
        .count()
    )
    item_count = max(counts.select("item").distinct().count(), 1)
    # Integer IDF: the weight grows by one each time the number of items containing the shingle halves.
    idf = F.length(F.bin(F.floor(item_count / F.count("*"))))
    weights = materialize(counts.groupBy("shingle").agg(idf.alias("weight")))
    tf_idf = lookup_join(counts, weights, "shingle", spread=F.col("item")).withColumn(
        "weight", F.expr("weight * count")
    )
    item_totals = tf_idf.groupBy("item", "item_id").agg(
        F.sum("count").cast("int").alias("size"),
        F.sum("weight").alias("item_weight"),
        _sum_bit_weights().alias("votes"),
    )
    items = materialize(
        item_totals.withColumn("item_print", _majority_fingerprint("item_weight")).drop(
            "votes"
        )
    )
    min_size, max_size = items.agg(F.min("size"), F.max("size")).first()

    flip_masks = collection_literal(
        [bit_flip_masks(block, FLIPS_PER_BLOCK) for block in _block_bit_ranges(radius)],
        "array<array<long>>",
    )
    with_flips = _with_blocks(items, radius).withColumn(
        "flip", F.explode(flip_masks[F.col("block")])
    )
    blocks = with_flips.select(
        _block_key(F.col("item_print").bitwiseXOR(F.col("flip"))), "item", "item_print"
    )
    item_shingles = tf_idf.select(
        F.struct("item", "shingle").alias("content"), F.col("weight").alias("in_item")
    )
    return BenchmarkIndex(
        shingle_words=shingle_words,
        radius=radius,
        shortest=min_size or 1,
        longest=max_size or 1,
        foreign_weight=item_count.bit_length(),
        weights=weights,
        contents=materialize(item_shingles),
        items=items.select("item", "item_id", "item_weight"),
        blocks=materialize(blocks),
    )


def find_leaks(
    docs: DataFrame,
    index: BenchmarkIndex,
    threshold: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Return one row per distinct text and matching item, with ``digest`` (the text's MD5), ``item_id`` and the
    best window's ``similarity``, ``start_word`` and ``end_word``. Ties are broken by the earliest window.

    Word offsets are zero-based and end-exclusive, and cover the window's shingles that occur in the benchmark.
    A window may extend beyond the text; out-of-bounds positions count as mismatches.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    spans = _build_shingle_spans(
        _match_indexed_shingles(docs, index, text_col), index, threshold
    )
    # Deduplicate spans so that a passage shared by many documents is searched only once.
    distinct_spans = materialize(spans.select("stretch", "room", "ahead").distinct())
    probes = _with_blocks(
        _fingerprint_windows(distinct_spans, index, threshold), index.radius
    )
    probes = probes.select(
        _block_key(F.col("print")),
        "stretch",
        "known",
        "span",
        "size",
        "known_weight",
        "print",
    )
    candidates = (
        lookup_join(
            probes, index.blocks, "block_key", spread=F.col("stretch"), how="inner"
        )
        .filter(distance("print", "item_print") <= index.radius)
        .select("stretch", "known", "span", "size", "known_weight", "item")
        .distinct()
    )
    verified = _with_similarity(materialize(candidates), distinct_spans, index).filter(
        F.col("similarity") >= threshold
    )
    matches = materialize(
        verified.select("stretch", "item", "item_id", "similarity", "span")
    )
    doc_matches = lookup_join(
        spans.drop("room", "ahead"),
        matches,
        "stretch",
        spread=F.col("digest"),
        how="inner",
    )
    end_word = F.least(
        F.col("position") + F.col("span") + index.shingle_words - 1, "word_count"
    )
    window = F.struct(
        "similarity", F.col("position").alias("start_word"), end_word.alias("end_word")
    )
    best_window = F.min_by(
        window, F.struct(-F.col("similarity"), "position", end_word)
    ).alias("best")
    return (
        doc_matches.groupBy("digest", "item", "item_id")
        .agg(best_window)
        .select("digest", "item_id", "best.*")
    )


def flag_contamination(
    docs: DataFrame,
    index: BenchmarkIndex,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the ``find_leaks`` match details for each row's most similar item.

    Ties are broken by the smallest item id. Clean rows, including null and empty texts, have ``n_items`` 0 and
    null match details. Duplicate rows are kept, existing columns with the same names are overwritten, and empty
    input produces empty output.
    """
    match_cols = ["item_id", "similarity", "start_word", "end_word"]
    closest = F.min(F.struct((-F.col("similarity")).alias("loss"), *match_cols)).alias(
        "closest"
    )
    leaks = (
        find_leaks(docs, index, threshold, text_col)
        .groupBy("digest")
        .agg(F.count("*").alias("n_items"), closest)
    )
    summary = materialize(leaks.select("digest", "n_items", "closest.*"))
    flagged = lookup_join(
        pack_row(docs, digest=_digest(text_col)),
        summary,
        "digest",
        spread=F.col("row")[id_col],
    )
    flagged = flagged.fillna({"n_items": 0}).withColumn(
        "contaminated", F.col("n_items") > 0
    )
    return unpack_row(flagged, "contaminated", "n_items", *match_cols)


def decontaminate(
    docs: DataFrame,
    index: BenchmarkIndex,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag and return the rest unchanged."""
    contaminated_digests = materialize(
        find_leaks(docs, index, threshold, text_col).select("digest").distinct()
    )
    packed = pack_row(docs, digest=_digest(text_col))
    return unpack_row(
        lookup_join(
            packed,
            contaminated_digests,
            "digest",
            spread=F.col("row")[id_col],
            how="left_anti",
        )
    )


def _match_indexed_shingles(
    docs: DataFrame, index: BenchmarkIndex, text_col: str
) -> DataFrame:
    """Return the position and weight of every indexed shingle in each distinct text."""
    bucket = F.shiftrightunsigned("shingle", BITS - FILTER_BITS).alias("cell")
    bloom_bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = F.broadcast(
        index.weights.groupBy(bucket).agg(F.bit_or(bloom_bits).alias("filled"))
    )
    tokenized = docs.select(
        _digest(text_col).alias("digest"), _extract_words(text_col).alias("words")
    )
    candidates = (
        _explode_shingles(tokenized, index.shingle_words)
        .select(
            "digest", F.size("words").alias("word_count"), "position", "shingle", bucket
        )
        .join(bloom_filter, "cell")
        .filter(bloom_bits.bitwiseAND(F.bitwise_not("filled")) == 0)
        .drop("cell", "filled")
        .distinct()
    )
    return lookup_join(
        materialize(candidates),
        index.weights,
        "shingle",
        spread=F.col("digest"),
        how="inner",
    )


def _build_shingle_spans(
    matched_shingles: DataFrame, index: BenchmarkIndex, threshold: float
) -> DataFrame:
    """For each matched shingle, collect the context needed to score windows in which it is the first match.

    ``ahead`` holds the matched shingles within the length of the longest item, and ``room`` is the number of
    immediately preceding OOV shingles. ``stretch`` is a hash of both and identifies the span.
    """
    position = F.col("position")
    doc_window = Window.partitionBy("digest").orderBy("position")
    lookahead = F.collect_list(F.struct("position", "shingle", "weight")).over(
        doc_window.rangeBetween(0, index.longest - 1)
    )
    preceding_gap = F.least(
        position - F.lag(position).over(doc_window) - 1, F.lit(index.longest)
    )
    relative_lookahead = F.transform(
        "ahead", lambda entry: entry.withField("position", entry["position"] - position)
    )
    return (
        matched_shingles.select(
            "digest",
            "word_count",
            "position",
            preceding_gap.alias("room"),
            lookahead.alias("ahead"),
        )
        .filter(F.size("ahead") / index.shortest >= threshold)
        .withColumn("ahead", relative_lookahead)
        .withColumn("stretch", F.xxhash64("room", "ahead"))
    )


def _fingerprint_windows(
    spans: DataFrame, index: BenchmarkIndex, threshold: float
) -> DataFrame:
    """Compute the SimHash for windows of each ``size`` that contain a span's first ``known`` matched shingles."""
    span_window = Window.partitionBy("stretch").orderBy("position")
    cumulative_window = span_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefixes = spans.select("stretch", "room", F.inline("ahead")).select(
        "stretch",
        F.row_number().over(span_window).alias("known"),
        (F.col("position") + 1).alias("span"),
        (F.col("room") + F.lead("position").over(span_window)).alias("widest"),
        F.sum("weight").over(cumulative_window).alias("known_weight"),
        _sum_bit_weights(cumulative_window).alias("votes"),
    )
    # OOV shingles have the maximum weight, so the fraction of matched shingles is an upper bound on similarity.
    max_size = F.least(
        "widest", F.ceil(F.col("known") / threshold), F.lit(index.longest)
    ).cast("int")
    min_size = F.greatest("span", F.lit(index.shortest))
    return (
        prefixes.filter(min_size <= max_size)
        .withColumn("print", _majority_fingerprint("known_weight"))
        .withColumn("size", F.explode(F.sequence(min_size, max_size)))
    )


def _with_similarity(
    candidates: DataFrame, spans: DataFrame, index: BenchmarkIndex
) -> DataFrame:
    """Add the weighted Jaccard ``similarity`` of each window-item pair, treating shingles as multisets."""
    window_shingles = (
        candidates.join(spans, "stretch")
        .select(*candidates.columns, F.inline(F.slice("ahead", 1, F.col("known"))))
        .groupBy(*candidates.columns, "shingle")
        .agg(F.sum("weight").alias("in_window"))
        .withColumn("content", F.struct("item", "shingle"))
    )
    overlaps = (
        lookup_join(
            window_shingles,
            index.contents,
            "content",
            spread=F.col("stretch"),
            how="inner",
        )
        .groupBy(*candidates.columns)
        .agg(F.sum(F.least("in_window", "in_item")).alias("shared"))
    )
    window_weight = (
        F.col("known_weight") + (F.col("size") - F.col("known")) * index.foreign_weight
    )
    similarity = F.col("shared") / (
        window_weight + F.col("item_weight") - F.col("shared")
    )
    return lookup_join(
        overlaps, index.items, "item", spread=F.col("stretch")
    ).withColumn("similarity", similarity)


def _extract_words(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty(text_col)), F.lit(WORD), 0)


def _digest(text_col: str) -> Column:
    return F.md5(text_or_empty(text_col))


def _explode_shingles(df: DataFrame, shingle_words: int) -> DataFrame:
    """Explode ``words`` into one row per shingle, with its start ``position`` and ``shingle`` hash."""
    word_count = F.size("words")
    positions = F.when(
        word_count > 0,
        F.sequence(F.lit(0), F.greatest(word_count - shingle_words, F.lit(0))),
    )
    shingle = F.xxhash64(
        *(F.get("words", F.col("position") + offset) for offset in range(shingle_words))
    )
    return df.withColumn("position", F.explode(positions)).withColumn(
        "shingle", shingle
    )


def _sum_bit_weights(window: WindowSpec | None = None) -> Column:
    """For each bit position, sum the weights of the shingles whose hash has that bit set."""
    bit_sums = [F.expr(f"sum(weight * getbit(shingle, {bit}))") for bit in range(BITS)]
    return F.array(
        *(bit_sum.over(window) if window else bit_sum for bit_sum in bit_sums)
    )


def _majority_fingerprint(total_weight_col: str) -> Column:
    bits = F.transform(
        "votes",
        lambda bit_sum: F.when(2 * bit_sum > F.col(total_weight_col), "1").otherwise(
            "0"
        ),
    )
    return F.conv(F.array_join(bits, ""), 2, -10).cast("long")


def _block_bit_ranges(radius: int) -> list[range]:
    return split_bit_ranges(radius // (FLIPS_PER_BLOCK + 1) + 1)


def _with_blocks(df: DataFrame, radius: int) -> DataFrame:
    masks = collection_literal(
        [mask(block) for block in _block_bit_ranges(radius)], "array<long>"
    )
    return df.select("*", F.posexplode(masks).alias("block", "mask"))


def _block_key(fingerprint: Column) -> Column:
    return F.xxhash64("size", "block", fingerprint.bitwiseAND(F.col("mask"))).alias(
        "block_key"
    )
