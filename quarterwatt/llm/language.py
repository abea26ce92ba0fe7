"""Language identification using kernel ridge regression with a string kernel.

The blended spectrum kernel counts the character n-grams, up to a maximum length, that two texts share. It
is normalised so that self-similarity is 1. N-grams are feature-hashed into a presence matrix, so all kernel
values for a batch come from one matrix product. The regression is one-vs-rest and is restricted to a small
set of landmark texts (Nystroem approximation).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, when

from quarterwatt.llm.corpus import DOC_ID, TEXT, select_texts
from quarterwatt.llm.frames import balanced_sample, store

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_BATCH_ROWS = 64
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageSettings:
    """Model hyperparameters. Training uses at most `sample_rows` documents, roughly balanced across languages."""

    sample_rows: int = 8192
    landmarks: int = 256
    longest_gram: int = 4
    column_bits: int = 16
    ridge: float = 0.01
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    `weights` is the landmark presence matrix times the coefficients, so scoring needs only one matrix product.
    """

    languages: list[str]
    weights: np.ndarray
    settings: LanguageSettings

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's top-scoring language and its share of the positive scores. Ties are broken by name."""
        batch_scores = [
            features @ self.weights
            for features in ngram_presence_batches(texts, self.settings)
        ]
        scores = np.concatenate([np.zeros((0, len(self.languages))), *batch_scores])
        clipped_scores = np.maximum(scores, 1e-12)
        return pa.array(self.languages).take(scores.argmax(axis=1)), clipped_scores.max(
            axis=1
        ) / clipped_scores.sum(axis=1)


def ngram_presence_batches(
    texts: pa.Array, settings: LanguageSettings
) -> Iterator[np.ndarray]:
    """Yield batches of L2-normalised n-gram presence vectors for the full, lowercased texts.

    The output buffer is reused, so each batch overwrites the previous one.
    """
    buffer = np.empty((_BATCH_ROWS, 1 << settings.column_bits), np.float32)
    for start in range(0, len(texts), _BATCH_ROWS):
        batch = texts.slice(start, _BATCH_ROWS).to_pylist()
        for row, text in zip(buffer, batch):
            presence = _extract_ngrams(text, settings)
            np.multiply(
                presence, np.float32(np.count_nonzero(presence) ** -0.5), out=row
            )
        yield buffer[: len(batch)]


def fit_language_model(
    labelled_df: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model on a bounded sample of the documents that have a `lang` and contain at least one letter.

    If there are no such documents, `identify_languages` returns `und` for every text.
    """
    sample = balanced_sample(
        labelled_df, DOC_ID, "lang", settings.sample_rows, settings.seed
    )
    train_df = store(select_texts(labelled_df).join(broadcast(sample), DOC_ID)).where(
        col(TEXT).rlike(_LETTER_PATTERN)
    )
    languages = sorted(row.lang for row in train_df.select("lang").distinct().collect())
    if not languages:
        return LanguageModel(
            [], np.zeros((1 << settings.column_bits, 0), np.float32), settings
        )
    feature_indices, landmarks = _build_landmark_matrix(train_df, settings)
    products = _kernel_products(
        train_df, languages, feature_indices, landmarks, settings
    )
    gram, rhs = np.hsplit(products, [len(landmarks)])
    coefficients = np.linalg.lstsq(
        gram + settings.ridge * (landmarks @ landmarks.T), rhs, rcond=1e-10
    )[0]
    weights = np.zeros((1 << settings.column_bits, len(languages)), np.float32)
    weights[feature_indices] = landmarks.T @ coefficients.astype(np.float32)
    return LanguageModel(languages, weights, settings)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and a `score` in [0, 1] per row. Texts with no letters get `und` and score 0."""
    texts = select_texts(documents)
    if not model.languages:
        return texts.select(
            DOC_ID, lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = broadcast_model.value.predict(batch[TEXT])
            yield batch.drop_columns(TEXT).append_column(
                "lang", languages
            ).append_column("score", pa.array(scores))

    texts = texts.withColumn("has_letter", col(TEXT).rlike(_LETTER_PATTERN))
    return texts.mapInArrow(
        predict_batches, "doc_id long, has_letter boolean, lang string, score double"
    ).select(
        DOC_ID,
        when(col("has_letter"), col("lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        when(col("has_letter"), col("score")).otherwise(0.0).alias("score"),
    )


def _extract_ngrams(text: str, settings: LanguageSettings) -> np.ndarray:
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    presence = np.zeros(1 << settings.column_bits, bool)
    ngram_hashes = np.ones(len(code_points) + 1, np.uint32) * _HASH_MULTIPLIER
    for offset in range(settings.longest_gram):
        ngram_hashes = (ngram_hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        presence[(ngram_hashes >> (32 - settings.column_bits)).astype(np.intp)] = True
    return presence


def _build_landmark_matrix(
    train_df: DataFrame, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices used by any landmark and the normalised presence matrix over those features."""

    @arrow_udf("binary")
    def pack_ngram_bitmaps(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.packbits(_extract_ngrams(text, settings)).tobytes()
                for text in texts.to_pylist()
            ],
            "binary",
        )

    landmark_ids = (
        train_df.select(DOC_ID, "draw")
        .orderBy("draw", DOC_ID)
        .limit(settings.landmarks)
    )
    bitmaps_df = (
        train_df.join(broadcast(landmark_ids), DOC_ID, "left_semi")
        .select(DOC_ID, pack_ngram_bitmaps(TEXT))
        .distinct()
    )
    presence = np.unpackbits(
        [np.frombuffer(bitmap, np.uint8) for _, bitmap in sorted(bitmaps_df.collect())],
        axis=1,
    )
    feature_indices = np.flatnonzero(presence.any(axis=0))
    return feature_indices, presence[:, feature_indices] / np.sqrt(
        presence.sum(axis=1, keepdims=True, dtype=np.float32)
    )


def _kernel_products(
    train_df: DataFrame,
    languages: list[str],
    feature_indices: np.ndarray,
    landmarks: np.ndarray,
    settings: LanguageSettings,
) -> np.ndarray:
    """Compute `K.T @ [K Y]`, where K is the example-by-landmark kernel matrix and Y holds the one-hot labels."""
    broadcast_landmarks = train_df.sparkSession.sparkContext.broadcast(
        (feature_indices, landmarks)
    )
    shape = (len(landmarks), len(landmarks) + len(languages))

    def sum_partition_products(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        indices, basis = broadcast_landmarks.value
        total = np.zeros(shape)
        for batch in filter(len, batches):
            kernels = np.vstack(
                [
                    features.take(indices, axis=1) @ basis.T
                    for features in ngram_presence_batches(batch[TEXT], settings)
                ]
            )
            one_hot_labels = np.equal.outer(
                batch["lang"].to_numpy(zero_copy_only=False), languages
            )
            total += kernels.T.astype(np.float64) @ np.hstack([kernels, one_hot_labels])
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = select_texts(train_df, "lang").mapInArrow(
        sum_partition_products, "cell long, value double"
    )
    cell_totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return cell_totals["value"].to_numpy().reshape(shape)
