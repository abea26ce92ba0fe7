"""Tests for language identification and the quality classifier on held-out and edge-case documents."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from quarterwatt.llm import queries
from quarterwatt.llm.corpus import read_corpus_table
from quarterwatt.llm.frames import balanced_sample
from quarterwatt.llm.language import (
    LanguageSettings,
    fit_language_model,
    identify_languages,
    ngram_presence_batches,
)
from quarterwatt.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    fit_platt_scaling,
    score_quality,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_by_key,
    make_random_text,
)

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "el": "αβγδεζ"}


def make_spam_text(seed: int, num_words: int = 100) -> str:
    """Generate synthetic spam text."""
    return make_random_text(seed, num_words).upper().replace(" ", "!! $$$ ")


def make_labels_df(spark, quality_by_id: dict):
    return spark.createDataFrame(
        list(quality_by_id.items()), "doc_id long, quality int"
    )


def test_kernel_counts_shared_ngrams_of_every_length():
    texts = ["The cat sat", "the bat"]
    left_ngrams, right_ngrams = (
        {
            f" {t.lower()} "[i : i + n]
            for n in (1, 2, 3, 4)
            for i in range(len(t) + 3 - n)
        }
        for t in texts
    )
    (features,) = ngram_presence_batches(pa.array(texts), LanguageSettings())
    assert features[0] @ features[1] == pytest.approx(
        len(left_ngrams & right_ngrams)
        / math.sqrt(len(left_ngrams) * len(right_ngrams)),
        rel=1e-5,
    )


def test_fit_matches_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    languages = [*ALPHABETS] * 8
    texts = [
        make_random_text(seed, 20, ALPHABETS[language])
        for seed, language in enumerate(languages)
    ]
    model = fit_language_model(
        make_documents_df(spark, dict(enumerate(texts)), lang=languages)
    )
    (features,) = ngram_presence_batches(pa.array(texts), model.settings)
    kernel = features @ features.T
    targets = np.equal.outer(languages, model.languages)
    expected = kernel @ np.linalg.solve(
        kernel + model.settings.ridge * np.eye(len(features)), targets
    )
    np.testing.assert_allclose(features @ model.weights, expected, atol=1e-3)

    trailing_greek_text = "1 " * 100_000 + make_random_text(99, 30, ALPHABETS["el"])
    edge_cases = dict(enumerate([*EDGE_CASE_TEXTS, trailing_greek_text]))
    predictions = collect_by_key(
        identify_languages(make_documents_df(spark, edge_cases), model),
        "lang_pred",
        "score",
    )
    for doc_id, text in edge_cases.items():
        assert (predictions[doc_id] == ("und", 0.0)) == (
            not any(map(str.isalpha, text or ""))
        )
        assert 0 <= predictions[doc_id][1] <= 1
    assert predictions[len(EDGE_CASE_TEXTS)][0] == "el"
    assert identify_languages(make_documents_df(spark, {}), model).collect() == []


def test_language_is_undetermined_without_valid_training_examples(spark):
    docs_df = make_documents_df(
        spark, {1: "some words", 2: None, 3: "123"}, lang=[None, "en", "en"]
    )
    predictions_df = identify_languages(
        docs_df.union(docs_df), fit_language_model(docs_df)
    )
    assert [row.lang_pred for row in predictions_df.collect()] == ["und"] * 6


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    rows = (
        queries.document_languages(spark, medium_dir)
        .join(read_corpus_table(spark, medium_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_quality_recall_and_false_positive_rate_on_held_out_documents(
    spark, medium_dir
):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    rows = queries.quality_scores(spark, medium_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert (
        np.mean([row.predicted for row in rows if row.held_out and row.quality]) >= 0.98
    )
    assert (
        np.mean([row.predicted for row in rows if row.held_out and not row.quality])
        <= 0.2
    )


def test_quality_score_uses_full_text_and_handles_edge_cases(spark):
    texts = {
        seed: make_spam_text(seed) if seed % 4 == 0 else make_random_text(seed, 100)
        for seed in range(80)
    }
    labels_df = make_labels_df(
        spark,
        {**{seed: int(seed % 4 > 0) for seed in range(78)}, 78: None, 79: 7, 500: 1},
    )
    model = fit_quality_model(
        make_documents_df(spark, texts), labels_df.union(labels_df)
    )

    mostly_spam = f"{make_random_text(90, 500)} {make_spam_text(90, 20_000)}"
    mostly_good = f"{make_spam_text(91, 500)} {make_random_text(91, 20_000)}"
    docs_df = make_documents_df(
        spark, dict(enumerate([mostly_spam, mostly_good, *EDGE_CASE_TEXTS]))
    )
    scores = [
        score
        for _, (score,) in sorted(
            collect_by_key(score_quality(docs_df, model), "score").items()
        )
    ]
    assert (
        scores[0] < 0.3 < scores[1]
        and scores[2:4] == [0, 0]
        and all(0 <= score <= 1 for score in scores)
    )
    filtered_df = filter_by_quality(docs_df.union(docs_df), model, 0.3)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == 2 * sum(
        score >= 0.3 for score in scores
    )
    assert score_quality(make_documents_df(spark, {}), model).collect() == []


@pytest.mark.parametrize(
    ("qualities", "share"), [({}, 0.5), ({1: 1, 2: 1}, 0.75), ({1: 0}, 1 / 3)]
)
def test_score_falls_back_to_smoothed_prior_with_fewer_than_two_classes(
    spark, qualities, share
):
    docs_df = make_documents_df(
        spark, {1: make_random_text(1, 30), 2: make_random_text(2, 30)}
    )
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, make_labels_df(spark, qualities))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([share, share])


def test_platt_scaling_recovers_known_parameters():
    rng = np.random.default_rng(0)
    raw_scores = rng.normal(size=50_000)
    is_positive = rng.random(len(raw_scores)) < 1 / (1 + np.exp(1 - 3 * raw_scores))
    assert fit_platt_scaling(
        raw_scores, is_positive, np.ones(len(raw_scores))
    ) == pytest.approx((3, -1), abs=0.1)


def test_balanced_sample_caps_size_and_keeps_rare_labels(spark):
    df = spark.range(5000).withColumn(
        "label", when(col("id") < 10, "rare").when(col("id") < 4000, "common")
    )
    counts_df = (
        balanced_sample(df, "id", "label", rows=100, seed=1).groupBy("label").count()
    )
    assert dict(counts_df.collect()) == {"rare": 10, "common": 90}
