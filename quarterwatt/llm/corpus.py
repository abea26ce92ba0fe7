"""Helpers for reading corpus tables and preparing them as operator input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from quarterwatt.cluster import ship_package, spread
from quarterwatt.llm.frames import broadcast_if_small, store
from quarterwatt.sources.tables import get_table_path
from quarterwatt.validation import require_columns

DOC_ID = "doc_id"
TEXT = "text"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_REQUIRED_COLUMNS = {
    "documents": (DOC_ID, TEXT),
    "labels": (DOC_ID, "quality"),
    "embeddings": ("vec_id", "embedding", "label"),
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Open `documents`, `labels` or `embeddings`. Fails on a missing column."""
    df = spark.read.parquet(get_table_path(data_dir, name))
    require_columns(df, _REQUIRED_COLUMNS[name], name)
    return df


def configure_text_tasks(spark: SparkSession) -> None:
    """Ship the package to executors and limit Arrow batches to 8 MB, unless the session sets its own limit.

    Batches are buffered off-heap in several copies, and again in every Python worker.
    """
    ship_package(spark)
    spark.conf.set(_BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, "8m"))


def drop_null_ids(documents_df: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id`, keeping all columns."""
    return documents_df.where(col(DOC_ID).isNotNull())


def select_texts(documents_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select `doc_id`, a non-null `text` and `extra_columns`, partitioned so Python tasks can use every core."""
    require_columns(documents_df, (DOC_ID, TEXT), "documents")
    configure_text_tasks(documents_df.sparkSession)
    text = coalesce(col(TEXT).cast("string"), lit(""))
    return spread(
        drop_null_ids(documents_df).select(
            col(DOC_ID).cast("long"), text.alias(TEXT), *extra_columns
        )
    )


def deduplicate_by_keep_id(documents_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Deduplicate the documents listed in `groups_df` to one row per `keep_id`, preserving the schema.

    Unlisted documents pass through, and are not shuffled as long as `groups_df` is small enough to broadcast.
    """
    groups_df = store(groups_df.select(col(DOC_ID).alias("listed_id"), "keep_id"))
    lookup_df = broadcast_if_small(groups_df, 40)
    valid_df = drop_null_ids(documents_df)
    join_condition = valid_df[DOC_ID] == lookup_df["listed_id"]
    canonical_df = valid_df.join(
        lookup_df,
        join_condition & (lookup_df["listed_id"] == lookup_df["keep_id"]),
        "left_semi",
    )
    return valid_df.join(lookup_df, join_condition, "left_anti").union(
        canonical_df.dropDuplicates([DOC_ID])
    )


def total_text_bytes(documents_df: DataFrame) -> int:
    """Return the total size of the `text` column in UTF-8 bytes."""
    return documents_df.agg(F.sum(octet_length(TEXT))).first()[0] or 0


def assign_fold(num_folds: int) -> Column:
    """Return each document's fold for holdout evaluation: the CRC-32 of its id as a string, modulo `num_folds`."""
    return crc32(col(DOC_ID).cast("string")) % num_folds
