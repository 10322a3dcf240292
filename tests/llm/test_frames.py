"""Test the helpers shared by all corpus operators."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import setting
from tillwatch.llm.frames import with_struct_fields, salted_join
from tillwatch.llm.texts import text_blocks, word_batches


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    skewed_df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.enabled", False),
    ):
        joined_df = salted_join(skewed_df, lookup_df, "key", spread=F.col("id"))
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("value"))
            .collect()
        ]
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_struct_fields_replace_columns_with_same_name(spark):
    df = spark.sql("SELECT 1 AS Score, 2 AS twice, 3 AS twice, 4 AS row")
    result_df = with_struct_fields(df, F.struct((F.col("row") + 1).alias("score")))
    assert result_df.columns == ["twice", "twice", "row", "score"]
    assert tuple(result_df.first()) == (2, 3, 4, 5)


@given(st.lists(st.text("aé \n\x0b\x1c ", max_size=30), max_size=8), st.integers(1, 20))
def test_batches_and_blocks_contain_each_word_exactly_once(texts, batch_size):
    expected = [
        (word, row) for row, text in enumerate(texts) for word in text.encode().split()
    ]
    batches = word_batches(pa.array(["skipped", *texts]).slice(1), batch_size)
    assert [
        (word.encode(), row)
        for words, rows in batches
        for word, row in zip(words.to_pylist(), rows)
    ] == expected
    blocks = [
        (block, row)
        for row, text in enumerate(texts)
        for block in text_blocks(text.encode(), batch_size)
    ]
    assert [(word, row) for block, row in blocks for word in block.split()] == expected
