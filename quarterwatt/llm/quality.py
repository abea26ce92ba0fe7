"""Compression-based quality classifier: good text compresses better with a dictionary trained on good text."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from quarterwatt.llm.corpus import (
    DOC_ID,
    TEXT,
    drop_null_ids,
    configure_text_tasks,
    select_texts,
)
from quarterwatt.llm.frames import balanced_sample, store

_NEWTON_STEPS = 100


@dataclass(frozen=True)
class QualitySettings:
    """Training options. At most `sample_rows` labelled documents are used, each providing one dictionary training excerpt.

    Dictionaries are small and built from short segments, so they capture style rather than memorise specific texts.
    """

    sample_rows: int = 6000
    excerpt_bytes: int = 1024
    window_bytes: int = 256
    dictionary_bytes: int = 16_384
    segment_bytes: int = 32
    level: int = 3
    seed: int = 42


@dataclass(frozen=True)
class DictionaryPair:
    """Two Zstandard dictionaries, one trained on good text and one on bad text."""

    good: bytes
    bad: bytes
    settings: QualitySettings

    @classmethod
    def train(
        cls, excerpts: np.ndarray, is_good: np.ndarray, settings: QualitySettings
    ) -> "DictionaryPair":
        """Train both dictionaries on labelled excerpts."""
        return cls(
            _train_dictionary(excerpts[is_good], settings),
            _train_dictionary(excerpts[~is_good], settings),
            settings,
        )

    def savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes saved by the good dictionary relative to the bad one, and the byte size, for each text.

        Every window is compressed independently. Otherwise, further into a long text, the compressor
        would match against the text's earlier content instead of the dictionary.
        """
        good_compressor = self._compressor(self.good)
        bad_compressor = self._compressor(self.bad)
        window_bytes = self.settings.window_bytes
        saved_bytes = np.zeros(len(texts), np.int64)
        sizes = np.zeros(len(texts), np.int64)
        for row, text in enumerate(texts):
            content = memoryview(text.as_buffer() or b"")
            windows = (
                content[start : start + window_bytes]
                for start in range(0, len(content), window_bytes)
            )
            saved_bytes[row] = sum(
                len(bad_compressor.compress(window))
                - len(good_compressor.compress(window))
                for window in windows
            )
            sizes[row] = len(content)
        return saved_bytes, sizes

    def _compressor(self, dictionary: bytes) -> zstandard.ZstdCompressor:
        dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        return zstandard.ZstdCompressor(
            self.settings.level,
            dict_data,
            write_content_size=False,
            write_dict_id=False,
        )


@dataclass(frozen=True)
class QualityModel:
    """Logistic model of a text's compression savings per byte, averaged over dictionary pairs.

    Savings are unreliable on only a few bytes, so they are smoothed with `prior_bytes` pseudo-bytes at the
    median rate, `prior_saving`. Scores of very short texts therefore shrink towards that of a typical text.
    """

    pairs: Sequence[DictionaryPair]
    prior_saving: float
    slope: float
    intercept: float
    prior_bytes: int = 64

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is good, or 0 for null or empty texts."""
        saved_bytes, sizes = np.mean(
            [pair.savings(texts) for pair in self.pairs], axis=0
        )
        savings_per_byte = (saved_bytes + self.prior_saving * self.prior_bytes) / (
            sizes + self.prior_bytes
        )
        return np.where(
            sizes > 0, _sigmoid(self.slope * savings_per_byte + self.intercept), 0.0
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit on a bounded sample of the documents whose `quality` in `labels` is 0 or 1; other labels are ignored.

    Uses two-fold cross-fitting: each fold is measured with dictionaries trained on the other, so calibration uses
    out-of-sample savings. With fewer than two classes, the model predicts the smoothed fraction of good labels.
    """
    valid_labels = labels.where(col("quality").isin(0, 1))
    sample = balanced_sample(
        valid_labels, DOC_ID, "quality", settings.sample_rows, settings.seed
    )
    examples = (
        select_texts(documents).where(col(TEXT) != "").join(broadcast(sample), DOC_ID)
    )
    examples = store(examples.withColumn("half", pmod(xxhash64(TEXT), lit(2))))

    num_offsets = greatest(octet_length(TEXT) - settings.excerpt_bytes, lit(0)) + 1
    excerpt = substring(
        col(TEXT).cast("binary"),
        pmod(F.hash(DOC_ID), num_offsets) + 1,
        settings.excerpt_bytes,
    )
    train_table = examples.select(
        DOC_ID, "quality", "label_rows", "half", excerpt.alias("excerpt")
    ).toArrow()
    train_table = train_table.sort_by([(DOC_ID, "ascending"), ("quality", "ascending")])
    excerpts = train_table["excerpt"].to_numpy()
    folds = train_table["half"].to_numpy()
    is_good = train_table["quality"].to_numpy() == 1
    if is_good.all() or not is_good.any():
        odds = (is_good.sum() + 1) / ((~is_good).sum() + 1)
        return QualityModel(
            [DictionaryPair(b"", b"", settings)], 0.0, 0.0, float(np.log(odds))
        )

    pairs = [
        DictionaryPair.train(excerpts[folds != fold], is_good[folds != fold], settings)
        for fold in (0, 1)
    ]
    saved_bytes, sizes = _measure_compression_savings(examples, pairs)
    weights = train_table["label_rows"].to_numpy() / np.where(
        is_good, is_good.sum(), (~is_good).sum()
    )
    prior_saving = float(
        np.quantile(saved_bytes / sizes, 0.5, weights=weights, method="inverted_cdf")
    )
    savings_per_byte = (saved_bytes + prior_saving * QualityModel.prior_bytes) / (
        sizes + QualityModel.prior_bytes
    )
    return QualityModel(
        pairs, prior_saving, *fit_platt_scaling(savings_per_byte, is_good, weights)
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score` for every row, based only on its full text. Null or empty texts score 0."""
    return select_texts(documents).select(
        DOC_ID, _make_scorer(model)(TEXT).alias("score")
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least `min_score`, preserving all columns."""
    configure_text_tasks(documents.sparkSession)
    return drop_null_ids(documents).where(
        _make_scorer(model)(col(TEXT).cast("string")) >= min_score
    )


def fit_platt_scaling(
    values: np.ndarray, is_good: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by damped Newton's method. Platt's smoothed targets keep them finite for separable classes."""
    targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    design_matrix = np.column_stack([values, np.ones(len(values))])

    def loss(params: np.ndarray) -> float:
        logits = design_matrix @ params
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    params = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design_matrix @ params)
        hessian = (design_matrix.T * (weights * probs * (1 - probs))) @ design_matrix
        step = np.linalg.lstsq(
            hessian, design_matrix.T @ (weights * (probs - targets))
        )[0]
        best_params = min(
            (params - step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(best_params) >= loss(params):
            break
        params = best_params
    return float(params[0]), float(params[1])


def _make_scorer(model: QualityModel) -> Callable[[Column | str], Column]:
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score


def _measure_compression_savings(
    examples: DataFrame, pairs: Sequence[DictionaryPair]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the out-of-fold savings and sizes of the full sampled texts, ordered by `doc_id`."""

    def measure_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, pair in enumerate(pairs):
                rows = batch.filter(batch["half"].to_numpy() == fold)
                yield pa.record_batch(
                    [rows[DOC_ID], *pair.savings(rows[TEXT])], [DOC_ID, "saved", "size"]
                )

    measurements = select_texts(examples, "half").mapInArrow(
        measure_partition, "doc_id long, saved long, size long"
    )
    measurements = measurements.toArrow().sort_by(DOC_ID)
    return measurements["saved"].to_numpy(), measurements["size"].to_numpy()


def _train_dictionary(excerpts: np.ndarray, settings: QualitySettings) -> bytes:
    """Train on deduplicated lines so boilerplate does not dominate. Fall back to the raw lines if there are too few."""
    lines = list(
        dict.fromkeys(
            line for excerpt in excerpts for line in excerpt.splitlines(keepends=True)
        )
    )
    try:
        return zstandard.train_dictionary(
            settings.dictionary_bytes,
            lines,
            k=settings.segment_bytes,
            d=6,
            level=settings.level,
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(lines)[: settings.dictionary_bytes]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
