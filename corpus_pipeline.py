"""Pipeline from raw documents to packed training sequences: quality filtering, deduplication, source mixing, packing.

Each stage takes a SparkSession, the output of the previous stage, and the input data directory.
All stages except the last preserve the schema of `documents`.
"""

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.llm.corpus import read_corpus_table
from quarterwatt.llm.exact_dedup import drop_exact_duplicates
from quarterwatt.llm.frames import store
from quarterwatt.llm.jaccard_join import drop_near_duplicates
from quarterwatt.llm.quality import fit_quality_model, filter_by_quality
from quarterwatt.llm.queries import (
    MIN_QUALITY_SCORE,
    pack_documents,
    build_training_mix,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on `labels`, including those with null or empty text."""
    return filter_by_quality(
        docs,
        fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels")),
        MIN_QUALITY_SCORE,
    )


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring whitespace differences and keeping the first document of each group."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Documents are never split, and each appears 0, 1 or 2 times."""
    return build_training_mix(docs).whole_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including repeated rows, into sequences of at most 4,096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
