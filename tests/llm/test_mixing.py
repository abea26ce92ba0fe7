"""Tests for source mixing: word targets, shard quotas and block selection."""

from collections import Counter

import pytest

from quarterwatt.llm import queries
from quarterwatt.llm.mixing import (
    MixSettings,
    cyclic_weights,
    document_sizes,
    mix_sources,
)
from tests.llm.brute_force import split_words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assign_ids,
    make_documents_df,
    collect_by_key,
    make_random_text,
)

TEXTS = assign_ids(
    [
        *EDGE_CASE_TEXTS,
        *(make_random_text(seed, 5 + seed % 70) for seed in range(200)),
        make_random_text(1, 3000),
        None,
    ]
)
SOURCES = [
    *(["hot", "hot", "hot", "B", "a", None, "null", "é", "hot", ""] * 21),
    "one long text",
    "no words",
]
SETTINGS = MixSettings(share=1.5, max_epochs=2, block_words=16, shard_blocks=50)


def compute_redistributed_targets(source_sizes: Counter) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets, word_budget = {}, 1.5 * source_sizes.total()
    while capped_sources := [
        source
        for source in weights
        if word_budget * weights[source] / sum(weights.values())
        > 2 * source_sizes[source]
    ]:
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            word_budget -= targets[source]
            del weights[source]
    return targets | {
        source: word_budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def build_mix(rows, settings=SETTINGS):
    sizes_df = document_sizes(rows)
    return mix_sources(sizes_df, cyclic_weights(sizes_df, (5, 2, 1)), settings)


@pytest.fixture(scope="module")
def rows(spark):
    return make_documents_df(spark, TEXTS, source=SOURCES)


@pytest.fixture(scope="module")
def mix(rows):
    return build_mix(rows)


def test_source_totals_are_within_one_block_of_redistributed_targets(mix):
    source_sizes = Counter()
    sampled_words = Counter()
    result_rows = mix.taken().collect()
    for text, source in zip(TEXTS.values(), SOURCES, strict=True):
        source_sizes[source] += len(split_words(text))
    targets = compute_redistributed_targets(source_sizes)
    assert {row.doc_id: row.size for row in result_rows} == {
        doc_id: len(split_words(text)) for doc_id, text in TEXTS.items()
    }
    for row in result_rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= SETTINGS.block_words
        for source, target in targets.items()
    )
    assert (
        max(
            Counter(
                row.source for row in result_rows if row.size and row.taken % row.size
            ).values()
        )
        <= 2
    )


def test_weights_cycle_over_many_sources_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    sources = [*sorted(["", "\uff5e", "🙂", *(f"host{i}" for i in range(3000))]), None]
    sources_df = spark.createDataFrame(
        [(source,) for source in sources[::-1] * 2], "source string"
    )
    expected = {source: ((5, 2, 1)[i % 3],) for i, source in enumerate(sources)}
    assert collect_by_key(cyclic_weights(sources_df, (5, 2, 1)), "weight") == expected


def test_quotas_match_sequential_sainte_lague_allocation(mix):
    sources = mix.targets.orderBy("source_key").collect()
    allocated_blocks = Counter()
    expected = Counter()
    for block in range(round(sum(row.target for row in sources) / 16)):
        eligible_sources = [
            row
            for row in sources
            if 16 * allocated_blocks[row.source_key] < 2 * row.source_size
        ]
        selected_key = max(
            eligible_sources,
            key=lambda row: row.target / (2 * allocated_blocks[row.source_key] + 1),
        ).source_key
        allocated_blocks[selected_key] += 1
        expected[block // 50, selected_key] += 1
    assert {
        (row.shard, row.source_key): row.quota for row in mix.quotas.collect()
    } == expected


def test_no_word_repeats_until_its_source_is_exhausted(mix):
    spans = mix.spans.collect()
    sample_counts = Counter(
        (row.doc_id, position)
        for row in spans
        for position in range(row.start, row.start + row.length)
    )
    for source in set(SOURCES):
        source_docs = [
            (doc_id, text)
            for (doc_id, text), doc_source in zip(TEXTS.items(), SOURCES)
            if doc_source == source
        ]
        distinct_counts = {
            sample_counts.pop((doc_id, position), 0)
            for doc_id, text in source_docs
            for position in range(len(split_words(text)))
        }
        assert distinct_counts <= {0, 1} or distinct_counts <= {1, 2}
    assert not sample_counts


def test_mix_depends_on_seed_but_not_partitioning(rows, mix, configure):
    baseline = collect_by_key(mix.taken(), "taken")
    configure("spark.sql.shuffle.partitions", 9)
    assert collect_by_key(build_mix(rows.repartition(5)).taken(), "taken") == baseline
    assert (
        collect_by_key(
            build_mix(rows, MixSettings(1.5, 2, 16, 50, seed=1)).taken(), "taken"
        )
        != baseline
    )


def test_whole_document_counts_approximate_word_sampling_rate(rows, mix):
    mixed_df = mix.whole_documents(rows)
    assert mixed_df.columns == rows.columns and set(mixed_df.collect()) <= set(
        rows.collect()
    )
    doc_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert all(
        abs(doc_counts[row.doc_id] - row.taken / max(row.size, 1)) < 1
        for row in mix.taken().collect()
    )


def test_duplicate_row_counts_twice_and_source_without_weight_is_not_sampled(spark):
    docs_df = make_documents_df(
        spark,
        {1: make_random_text(1, 32), 2: make_random_text(2, 32), None: "x"},
        source=["a", "b", "a"],
    )
    docs_df = docs_df.union(docs_df.where("doc_id = 1"))
    mix = mix_sources(
        document_sizes(docs_df),
        spark.createDataFrame([("a", 1)], ["source", "weight"]),
        SETTINGS,
    )
    assert collect_by_key(mix.taken(), "size", "taken") == {1: (64, 128), 2: (32, 0)}
    assert mix.whole_documents(docs_df).count() == 4


@pytest.mark.parametrize("texts", [{}, {1: None}])
def test_corpus_without_words_returns_empty_mix(spark, texts):
    mix = queries.build_training_mix(
        make_documents_df(spark, texts, source=["a"] * len(texts))
    )
    assert collect_by_key(mix.taken(), "size", "target", "taken") == dict.fromkeys(
        texts, (0, 0, 0)
    )
