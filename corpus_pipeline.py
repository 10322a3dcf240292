"""Build a training mix from raw documents: quality and language filtering, deduplication, decontamination and mixing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Each stage
processes the full output of the previous one, and all but the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm.decontamination import decontaminate, index_benchmark
from tillwatch.llm.language import fit_languages, filter_by_language
from tillwatch.llm.mixing import cyclic_weights, mix_documents
from tillwatch.llm.quality import fit_quality, filter_by_quality
from tillwatch.llm.queries import SOURCE_WEIGHTS
from tillwatch.llm.simhash import drop_near_duplicates
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. No-op unless both classes have labelled examples."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return filter_by_quality(docs, model) if len(model.classes) == 2 else docs


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that clearly match none of the corpus languages. No-op if no document has a ``lang``."""
    model = fit_languages(docs)
    return filter_by_language(docs, model) if model.languages else docs


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, index_benchmark(read_table(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight, returning one row per selected document and epoch."""
    return mix_documents(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", deduplicate),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
