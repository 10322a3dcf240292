"""Mix data sources to target weights using only DataFrame functions.

Each document is keyed by a hash of its id. A source is sampled in key order, over multiple epochs if needed,
until its token budget is reached. Keys are uniform, so equal-width key ranges split each source evenly. Prefix
sums are computed within each range and combined with per-range offsets, which avoids shuffling an entire
source into one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.draws import DEFAULT_SEED, random_fraction
from tillwatch.functions.numbers import finite_or_null
from tillwatch.llm.frames import pack_row, shuffle_partitions, unpack_row
from tillwatch.llm.texts import first_words, text_or_empty, word_count
from tillwatch.operators.columns import named
from tillwatch.operators.ordering import look_back, with_position
from tillwatch.sources.scratch import materialize

RANGES_PER_TASK = 8


def cyclic_weights(
    df: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(df.select(named(source_col).alias("source")).distinct())
    indexed_df = with_position(
        sources.withColumn("last", F.isnull("source")),
        "place",
        ["last", "source"],
        start=0,
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("place") % len(cycle)).cast("int")
    ]
    return indexed_df.select("source", weight.alias("weight"))


def allocate_token_budget(
    df: DataFrame,
    weights: DataFrame,
    size: Column,
    total: float | None = None,
    max_epochs: int = 3,
    seed: int = DEFAULT_SEED,
    id_col: str = "doc_id",
    source_col: str = "source",
    tie_break: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` (the source's budget) and ``taken`` (tokens sampled from the row).

    ``weights`` has the columns ``source`` and ``weight``. The ``total`` budget, which defaults to the input's
    token count, is split across sources by weight. Each target is capped at ``max_epochs`` times the source's
    size, and the excess is redistributed to the other sources. Each source contributes exactly its rounded
    target, so one of its rows may be partially sampled.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and multiple
    weights for a source are summed. Null or negative sizes count as 0. Rows with duplicate or null ids are
    preserved, with ties broken by size and ``tie_break``. Output columns overwrite existing columns of the
    same name, and empty input returns an empty DataFrame.
    """
    size = F.greatest(size.cast("long"), F.lit(0))
    tie_breaker = F.lit(0) if tie_break is None else tie_break
    # Hash rows with null ids by content to avoid skewing them all into one key range.
    hash_input = F.struct(
        named(id_col), F.when(named(id_col).isNull(), F.struct(size, tie_breaker))
    )
    key = random_fraction(hash_input, "mix", seed)
    keyed_df = pack_row(
        df,
        key_range=F.floor(key * (RANGES_PER_TASK * shuffle_partitions(df))),
        group=F.struct(named(source_col).alias("source")),
        key=key,
        size=size,
        tie=tie_breaker,
    )
    range_sizes = materialize(
        keyed_df.groupBy("key_range", "group").agg(F.sum("size").alias("size"))
    )
    offsets = range_sizes.select(
        "key_range",
        "group",
        _exclusive_running_sum(["group"], ["key_range"]).alias("start"),
    )
    targets = _compute_source_targets(range_sizes, weights, total, max_epochs)
    joined_df = keyed_df.join(offsets.join(targets, "group"), ["key_range", "group"])

    order_cols = ["key", F.col("row")[id_col], "size", "tie"]
    token_offset = F.col("start") + _exclusive_running_sum(
        ["key_range", "group"], order_cols
    )
    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    partial_epoch_tokens = F.least(
        F.greatest(budget % epoch_size - token_offset, F.lit(0)), "size"
    )
    sampled_tokens = (
        F.call_function("div", budget, epoch_size) * F.col("size")
        + partial_epoch_tokens
    )
    return unpack_row(
        joined_df.withColumn("taken", sampled_tokens),
        "size",
        "source_size",
        "target",
        "taken",
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    total: float | None = None,
    max_epochs: int = 3,
    seed: int = DEFAULT_SEED,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Build the mixed dataset, with one row per sampled document and zero-based ``epoch``.

    Budgets are measured in words, and ``n_words`` is the row's word count. A text that exceeds the remaining
    budget is truncated after the last word that fits. Null and empty texts are never sampled; see
    ``allocate_token_budget`` for other edge cases.
    """
    text = text_or_empty(text_col)
    packed_df = pack_row(
        docs,
        doc_id=named(id_col),
        source=named(source_col),
        size=word_count(text),
        tie=F.xxhash64(text),
    )
    allocated_df = allocate_token_budget(
        packed_df,
        weights,
        F.col("size"),
        total,
        max_epochs,
        seed,
        tie_break=F.col("tie"),
    )
    size = F.col("size")
    num_sampled = F.col("taken")
    full_text = F.col("row")[text_col]
    exploded_df = (
        allocated_df.filter(num_sampled > 0)
        .withColumn(
            "epoch",
            F.explode(
                F.sequence(
                    F.lit(0), F.call_function("div", num_sampled - 1, size).cast("int")
                )
            ),
        )
        .withColumn("n_words", F.least(size, num_sampled - F.col("epoch") * size))
    )
    truncated_text = F.when(
        F.col("n_words") < size, first_words(full_text, F.col("n_words"))
    ).otherwise(full_text)
    return unpack_row(
        exploded_df.withColumn(
            "row", F.col("row").withField(f"`{text_col}`", truncated_text)
        ),
        "epoch",
        "n_words",
    )


def _exclusive_running_sum(
    partition_cols: Sequence[str], order_cols: Sequence[str | Column]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("size").over(window), F.lit(0))


def _compute_source_targets(
    range_sizes: DataFrame, weights: DataFrame, total: float | None, max_epochs: int
) -> DataFrame:
    """Split the total budget by weight, subject to per-source caps, using non-iterative water-filling.

    Sources saturate in order of cap / weight. For each source, assuming that all preceding sources are capped
    gives a tokens-per-weight rate for the rest. The maximum of these rates is the correct one.
    """
    positive_weights = (
        weights.filter(finite_or_null(F.col("weight")) > 0)
        .groupBy(F.struct("source").alias("group"))
        .agg(F.sum(F.col("weight").cast("double")).alias("weight"))
    )
    source_sizes = range_sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(positive_weights, "group", "left").fillna({"weight": 0.0})
    )
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    running_totals = look_back(
        sources.withColumn("full_at", F.try_divide(cap, weight)),
        group=[],
        order=["full_at", "group"],
        sums={"full_tokens": cap, "full_weight": weight},
        totals={"all_tokens": F.col("source_size"), "all_weight": weight},
    )
    remaining_tokens = (F.col("all_tokens") if total is None else F.lit(total)) - F.col(
        "full_tokens"
    )
    rate = running_totals.agg(
        F.max(
            F.try_divide(remaining_tokens, F.col("all_weight") - F.col("full_weight"))
        )
    ).first()[0]
    return sources.select(
        "group", "source_size", F.least(cap, weight * (rate or 0.0)).alias("target")
    )
