"""Tests for substring deduplication: repeated bytes via suffix arrays and repeated word windows via doubling."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, size

from quarterwatt.llm import occurrences, queries
from quarterwatt.llm.arrays import flatten_bytes
from quarterwatt.llm.corpus import select_texts
from quarterwatt.llm.passages import find_anchored_runs, find_candidate_passages
from quarterwatt.llm.substring_dedup import (
    longest_repeated_windows,
    remove_repeated_windows,
)
from quarterwatt.llm.suffix_array import EnhancedSuffixArray
from quarterwatt.llm.suffix_dedup import remove_repeats, find_maximal_repeats
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assign_ids,
    make_documents_df,
    replace_random_words,
    collect_by_key,
    make_random_text,
    load_texts,
)

BOILERPLATE = make_random_text(1, 60)
LONG_TEXT = make_random_text(2, 15_000)
TEXTS = assign_ids(
    [
        *EDGE_CASE_TEXTS,
        *(
            f"{make_random_text(seed, seed % 40)}\n{BOILERPLATE} {make_random_text(-seed, 30, 'aäöü')}"
            for seed in range(10, 50)
        ),
        *(
            replace_random_words(make_random_text(3, 200), seed, 2)
            for seed in range(12)
        ),
        *[make_random_text(4, 50)] * 3,
        LONG_TEXT,
        LONG_TEXT[32_600:33_100],
        f"{make_random_text(5, 50)} then again {make_random_text(5, 50)}",
        "la " * 400,
        "a" * 200,
        "b" * 201,
        *(marker + make_random_text(6, 100)[:199] + marker for marker in "12"),
        *(marker + make_random_text(7, 100)[:200] + marker for marker in "34"),
        *(f"{marker} {make_random_text(8, 19)} {marker}" for marker in "56"),
        *(
            f"{marker} {make_random_text(9, 20)} {marker}".replace(" ", separator)
            for marker, separator in zip("78", (" ", "\t\n"))
        ),
    ]
)


def collect_byte_results(df) -> dict:
    return collect_by_key(df, "n_bytes", "n_removed", size("spans"), "kept")


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\0a\xff"), min_size=3, max_size=14).map(bytes),
        min_size=1,
        unique=True,
    )
)
def test_suffix_array_maximal_repeats_and_positions_match_brute_force(passages):
    suffix_array = EnhancedSuffixArray.build(
        *flatten_bytes(pa.array(passages)), np.zeros(len(passages), bool), least=3
    )
    positions = list(zip(suffix_array.passage.tolist(), suffix_array.offset.tolist()))
    actual = {}
    for length, first, count in zip(*suffix_array.maximal_repeats()):
        row, start = positions[first]
        actual[passages[row][start : start + length]] = set(
            positions[first : first + count]
        )
    assert actual == brute_force.maximal_repeats(passages, least=3)


@settings(max_examples=100)
@given(st.lists(st.text("ab", max_size=60), min_size=1), st.integers(1, 12))
def test_runs_cover_each_window_once_and_identical_windows_share_an_anchor(
    texts, anchor_bytes
):
    anchor_by_window, window_positions = {}, []
    for run in find_anchored_runs(pa.array(texts), 12, anchor_bytes):
        for start in range(run["start"], run["start"] + run["length"] - 11):
            window_positions.append((run["doc_id"], start))
            assert (
                anchor_by_window.setdefault(
                    texts[run["doc_id"]][start : start + 12], run["key"]
                )
                == run["key"]
            )
    assert window_positions == [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - 11)
    ]


@pytest.mark.parametrize(("least_bytes", "crowd"), [(200, 1000), (200, 3), (31, 1000)])
def test_removed_bytes_match_brute_force(spark, least_bytes, crowd):
    cleaned_df = remove_repeats(make_documents_df(spark, TEXTS), least_bytes, crowd)
    assert collect_byte_results(cleaned_df) == brute_force.remove_repeated_bytes(
        TEXTS, least_bytes
    )


def test_distinct_passages_per_anchor_stay_within_limit(spark):
    passages_df = find_candidate_passages(
        select_texts(make_documents_df(spark, TEXTS)), window=200, crowd=3
    )
    assert (
        passages_df.groupBy("anchor")
        .agg(count_distinct("passage").alias("n"))
        .agg(F.max("n"))
        .first()[0]
        <= 3
    )


def test_repeat_groups_list_all_occurrences_and_cover_removed_bytes(spark):
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in TEXTS.items()}
    groups = {}
    occurrence_counts = {}
    covered_offsets = {doc_id: set() for doc_id in TEXTS}
    for group_id, length, doc_id, start in find_maximal_repeats(
        make_documents_df(spark, TEXTS)
    ).collect():
        groups.setdefault(group_id, []).append(
            (encoded_texts[doc_id][start : start + length], doc_id)
        )
        covered_offsets[doc_id].update(range(start, start + length))
    for members in groups.values():
        (substring,) = {substring for substring, _ in members}
        assert len(members) > 1 and len(substring) >= 200
        occurrence_counts[substring] = len(members)
    assert [
        occurrence_counts[text.encode()]
        for text in (
            f"\n{BOILERPLATE} ",
            make_random_text(4, 50),
            make_random_text(5, 50),
        )
    ] == [40, 3, 2]
    expected = brute_force.remove_repeated_bytes(TEXTS, 200)
    assert {doc_id: len(offsets) for doc_id, offsets in covered_offsets.items()} == {
        doc_id: row[1] for doc_id, row in expected.items()
    }


@pytest.mark.parametrize("window", [20, 13, 3])
def test_removed_words_match_brute_force(spark, window):
    cleaned_df = remove_repeated_windows(make_documents_df(spark, TEXTS), window)
    assert collect_by_key(
        cleaned_df, "n_words", "n_removed", "text"
    ) == brute_force.without_repeated_windows(TEXTS, window)


def test_result_is_unchanged_when_shuffle_partitions_exceed_per_chunk_limit(
    spark, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", 7)
    monkeypatch.setattr(occurrences, "MAX_PARCELS_PER_CHUNK", 2)
    cleaned_df = remove_repeated_windows(
        make_documents_df(spark, TEXTS), window_words=10
    )
    assert collect_by_key(
        cleaned_df, "n_words", "n_removed", "text"
    ) == brute_force.without_repeated_windows(TEXTS, 10)


def test_anchor_keys_are_evenly_distributed_across_buckets():
    keys = find_anchored_runs(pa.array([LONG_TEXT]), window=200, anchor_bytes=100)[
        "key"
    ]
    assert np.bincount((keys >> 61).astype(int), minlength=8).min() > len(keys) / 10


def test_window_is_kept_when_only_its_halves_repeat(spark):
    first_half = make_random_text(1, 10)
    second_half = make_random_text(2, 10)
    texts = {
        1: f"{first_half} x {second_half}",
        2: f"{second_half} {first_half}",
        3: f"{first_half} {second_half}",
    }
    assert collect_by_key(
        remove_repeated_windows(make_documents_df(spark, texts)), "n_removed"
    ) == {1: (0,), 2: (0,), 3: (0,)}


def test_window_size_doubles_until_no_candidates_remain(spark):
    texts = {
        1: make_random_text(1, 45),
        2: make_random_text(1, 100),
        3: f"{make_random_text(1, 12)} end",
        4: make_random_text(2, 50),
    }
    assert collect_by_key(
        longest_repeated_windows(make_documents_df(spark, texts)), "window_words"
    ) == {1: (40,), 2: (40,), 3: (10,)}


@pytest.mark.parametrize("operator", [remove_repeats, remove_repeated_windows])
def test_duplicate_rows_count_as_one_document_and_null_ids_are_dropped(spark, operator):
    docs_df = make_documents_df(spark, {1: BOILERPLATE, None: BOILERPLATE})
    assert operator(docs_df.union(docs_df)).select("doc_id", "n_removed").collect() == [
        (1, 0),
        (1, 0),
    ]


@pytest.mark.parametrize("operator", [remove_repeats, remove_repeated_windows])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, {})).collect() == []


def test_queries_match_brute_force_on_sample_corpus(spark, small_dir):
    texts = load_texts(small_dir)
    assert collect_by_key(
        queries.repeated_bytes(spark, small_dir),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ) == {
        doc_id: (*counts, sha256(kept_bytes).hexdigest())
        for doc_id, (*counts, kept_bytes) in brute_force.remove_repeated_bytes(
            texts, 200
        ).items()
    }
    assert collect_by_key(
        queries.repeated_windows(spark, small_dir),
        "n_words",
        "n_removed",
        "kept_sha256",
    ) == {
        doc_id: (*counts, sha256(kept_text.encode()).hexdigest())
        for doc_id, (*counts, kept_text) in brute_force.without_repeated_windows(
            texts, 20
        ).items()
    }
