"""Corpus operators with production settings, exposed as queries over a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, sha2, size

from quarterwatt.llm.corpus import DOC_ID, TEXT, assign_fold, read_corpus_table
from quarterwatt.llm.embedding_dedup import VEC_ID, cluster_embeddings
from quarterwatt.llm.exact_dedup import find_exact_duplicates
from quarterwatt.llm.jaccard_join import cluster_by_jaccard
from quarterwatt.llm.language import fit_language_model, identify_languages
from quarterwatt.llm.mixing import (
    MixResult,
    MixSettings,
    cyclic_weights,
    document_sizes,
    mix_sources,
)
from quarterwatt.llm.packing import tokenize_and_split, pack_pieces
from quarterwatt.llm.quality import fit_quality_model, score_quality
from quarterwatt.llm.substring_dedup import remove_repeated_windows
from quarterwatt.llm.suffix_dedup import remove_repeats
from quarterwatt.llm.token_files import read_token_files, write_token_files
from quarterwatt.llm.tokenizing import Vocabulary
from quarterwatt.storage.workspace import make_scratch_folder

MIN_QUALITY_SCORE = 0.3
SEQUENCE_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = min(doc_id) OVER equal AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW equal AS (PARTITION BY content)
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, holding out a quarter of the documents from training."""
    documents = read_corpus_table(spark, data_dir)
    is_held_out = assign_fold(4) == 2
    predictions = identify_languages(
        documents, fit_language_model(documents.where(~is_held_out))
    )
    return predictions.select(
        DOC_ID, is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, holding out a fifth of the labels from training."""
    documents = read_corpus_table(spark, data_dir)
    is_held_out = assign_fold(5) == 0
    model = fit_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted_label = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        DOC_ID, is_held_out.alias("held_out"), "score", predicted_label
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once and summarize the result per document."""
    return remove_repeats(read_corpus_table(spark, data_dir), least_bytes=200).select(
        DOC_ID,
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping the first occurrence, and summarize the result per document."""
    deduplicated = remove_repeated_windows(
        read_corpus_table(spark, data_dir), window_words=20
    )
    return deduplicated.select(
        DOC_ID, "n_words", "n_removed", sha2(TEXT, 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    clusters = cluster_by_jaccard(read_corpus_table(spark, data_dir))
    return clusters.select(
        DOC_ID, "class_id", "n_links", (col(DOC_ID) == col("class_id")).alias("kept")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component, using a cosine threshold of 0.98 within its label."""
    clusters = cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), least_cosine=0.98
    )
    is_canonical = col(VEC_ID) == col("class_id")
    return clusters.select(
        VEC_ID,
        "n_links",
        col("class_id").alias("component_id"),
        is_canonical.alias("kept"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the canonical id, size and text digest of its exact-duplicate group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir)).select(
        DOC_ID,
        "keep_id",
        "group_size",
        (col(DOC_ID) == col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into sequences of at most 4,096 tokens and return the position of each document piece."""
    return pack_documents(read_corpus_table(spark, data_dir), tokenizer_dir)


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents with EOS id 1, replacing each piece's token ids with their CRC-32."""
    vocabulary = Vocabulary.load(
        documents.sparkSession, "word_bpe_49k.json", end_id=1, folder=tokenizer_dir
    )
    pieces = tokenize_and_split(documents, vocabulary, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to token files with EOS id 2, then read them back and summarize each document."""
    path = output_dir or make_scratch_folder(spark, "tokens")
    vocabulary = Vocabulary.load(
        spark, "byte_bpe_50k.json", end_id=2, folder=tokenizer_dir
    )
    write_token_files(read_corpus_table(spark, data_dir), path, vocabulary)
    return read_token_files(spark, path).select(
        DOC_ID, "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    return build_training_mix(read_corpus_table(spark, data_dir)).taken()


def build_training_mix(documents: DataFrame) -> MixResult:
    """Build a mix 1.5 times the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs."""
    sizes = document_sizes(documents)
    return mix_sources(
        sizes,
        cyclic_weights(sizes, SOURCE_WEIGHTS),
        MixSettings(share=1.5, max_epochs=2),
    )
