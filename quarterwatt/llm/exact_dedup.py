"""Exact deduplication: find candidates with the cuckoo filter index, then verify them on the full text.

Texts are duplicates if they are identical after collapsing each run of whitespace to a single space. Texts
are not trimmed, so a whitespace-only text differs from an empty one. A null text is treated as empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_replace, sha2, unhex

from quarterwatt.llm.corpus import DOC_ID, TEXT, deduplicate_by_keep_id, select_texts
from quarterwatt.llm.digest_index import DigestIndex
from quarterwatt.llm.frames import broadcast_if_small, store, with_duplicate_groups
from quarterwatt.llm.words import WHITE_SPACE


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space. For speed, the pattern skips single spaces."""
    return regexp_replace(text, rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]", " ")


def text_digests(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and `digest` (SHA-256 of the normalised text) in the format `DigestIndex` expects."""
    return select_texts(documents).select(DOC_ID, _digest(normalise_whitespace(TEXT)))


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `digest`, `keep_id` (the smallest id among duplicates) and `group_size` for each row.

    All digests are inserted into a new index. A document whose digest never hits the filter is unique.
    Only the remaining candidates have their text shuffled and compared, which eliminates false positives.
    Each occurrence of a repeated row counts towards `group_size`.
    """
    digests = store(text_digests(documents))
    _, hits = DigestIndex.empty(documents.sparkSession, digests.count()).insert(digests)
    candidate_ids = store(
        digests.join(broadcast_if_small(hits, 96), "digest", "left_semi").select(DOC_ID)
    )
    candidate_ids = broadcast_if_small(candidate_ids, 32)
    candidate_texts = (
        select_texts(documents)
        .join(candidate_ids, DOC_ID, "left_semi")
        .withColumn(TEXT, normalise_whitespace(TEXT))
    )
    verified_df = with_duplicate_groups(store(candidate_texts), [TEXT], DOC_ID).select(
        DOC_ID,
        _digest(col(TEXT)),
        col("first_id").alias("keep_id"),
        col("copies").alias("group_size"),
    )
    unique_df = digests.join(candidate_ids, DOC_ID, "left_anti")
    return verified_df.unionByName(
        unique_df.withColumns(
            {"keep_id": col(DOC_ID), "group_size": lit(1).cast("long")}
        )
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Drop duplicate texts and repeated rows, keeping one row with the smallest id per group and all columns."""
    return deduplicate_by_keep_id(
        documents, find_exact_duplicates(documents).where(col("group_size") > 1)
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256)).alias("digest")
