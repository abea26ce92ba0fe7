"""Tests for tokenization, Huffman coding, token files and sequence packing."""

import math
import os
import zlib
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from quarterwatt.llm import queries
from quarterwatt.llm.arrays import lengths_to_offsets, concat_ranges
from quarterwatt.llm.huffman import HuffmanCode, limited_code_lengths
from quarterwatt.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from quarterwatt.llm.packing_plan import find_best_plan, plan_packing
from quarterwatt.llm.token_files import read_token_files, write_token_files
from quarterwatt.llm.tokenizing import FragmentEncoder, Vocabulary
from quarterwatt.validation import InputError
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assign_ids,
    make_documents_df,
    collect_by_key,
    make_random_text,
    load_texts,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
TEXTS = assign_ids(
    [
        *EDGE_CASE_TEXTS,
        make_random_text(1, 20_000),
        *(make_random_text(seed, seed) for seed in range(60)),
        *["same"] * 30,
    ]
)
FRAGMENTS = [*" \n\t.,!?'sAe1é́  　Σ東\0", "  ", "'ll", ".\n", "word", "<|endoftext|>"]


def load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def encode_reference_ids(
    tokenizer_name: str, texts: dict, end_id: int
) -> dict[int, np.ndarray]:
    encode = load_tokenizer(tokenizer_name).encode
    encoded = {
        key: encode(text or "", add_special_tokens=False)
        for key, text in sorted(texts.items())
    }
    return {
        key: np.array([*encoding.ids, end_id], "<u4")
        for key, encoding in encoded.items()
    }


def assert_contiguous(sequence_ids, offsets, lengths, capacity: int) -> None:
    end_offsets = {}
    for sequence_id, offset, length in sorted(zip(sequence_ids, offsets, lengths)):
        assert offset == end_offsets.get(sequence_id, 0)
        end_offsets[sequence_id] = offset + length
    assert max(end_offsets.values(), default=0) <= capacity


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_fragment_encoder_matches_full_text_encoding(name):
    reference_tokenizer = load_tokenizer(name)
    encoder = FragmentEncoder(load_tokenizer(name), memory_bytes=5000)
    assert encoder.cuts_words

    @settings(max_examples=1000)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]

    assert_encodings_match()


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    prefix_space_tokenizer = load_tokenizer(BYTES)
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    ids, _ = FragmentEncoder(prefix_space_tokenizer).encode(
        pa.array(["One, two.\nThree"])
    )
    assert ids.tolist() == prefix_space_tokenizer.encode("One, two.\nThree").ids


@settings(max_examples=60)
@given(
    st.lists(st.integers(0, 12).map(lambda power: 3**power), min_size=2, max_size=6),
    st.integers(3, 4),
)
def test_limited_code_lengths_are_optimal(counts, max_bits):
    lengths = limited_code_lengths(np.array(counts), max_bits).tolist()
    valid_lengths = [
        bits
        for bits in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**n for n in bits) <= 1
    ]
    assert tuple(lengths) in valid_lengths
    assert math.sumprod(lengths, counts) == min(
        math.sumprod(bits, counts) for bits in valid_lengths
    )


def test_codes_are_canonical_and_blocks_decode_independently():
    code = HuffmanCode(np.array([2, 0, 1, 3, 3], np.uint8))
    data, _, bit_offsets = code.encode(np.array([0, 2, 3, 4, 2]), np.array([0, 5]))
    assert "".join(map(str, np.unpackbits(data))) == "10" "0" "110" "111" "0" "000000"
    assert code.decode(data, bit_offsets[[3, 0]], np.array([2, 3])).tolist() == [
        4,
        2,
        0,
        2,
        3,
    ]


def test_max_length_codes_round_trip():
    code = HuffmanCode(limited_code_lengths(2 ** np.arange(40), max_bits=24))
    ids = np.random.default_rng(0).integers(40, size=5000)
    offsets = np.array([0, 1, 700, 5000])
    data, byte_offsets, _ = code.encode(ids, offsets)
    assert code.lengths.max() == 24
    assert (
        code.decode(data, 8 * byte_offsets[:-1], np.diff(offsets)).tolist()
        == ids.tolist()
    )
    with pytest.raises(ValueError, match="room for 40 codes"):
        limited_code_lengths(np.ones(40, int), max_bits=5)


@pytest.mark.parametrize(
    "texts", [TEXTS, {5: None}, {}], ids=["odd", "one id", "empty"]
)
def test_token_files_round_trip_in_document_order(spark, tmp_path, texts):
    path = str(tmp_path / "tokens")
    expected = encode_reference_ids(BYTES, texts, end_id=2)
    vocabulary = Vocabulary.load(spark, BYTES, end_id=2)
    write_token_files(
        make_documents_df(spark, texts),
        path,
        vocabulary,
        block_tokens=16,
        shard_tokens=9999,
    )
    starts = lengths_to_offsets([len(ids) for ids in expected.values()])
    assert collect_by_key(
        read_token_files(spark, path), "start", "n_tokens", "ids"
    ) == {
        doc_id: (start, len(ids), ids.tobytes())
        for start, (doc_id, ids) in zip(starts, expected.items())
    }
    shards = [
        pq.read_table(shard) for shard in sorted(Path(path, "shards").glob("*.parquet"))
    ]
    assert [
        doc_id for shard in shards for doc_id in shard["doc_id"].to_pylist()
    ] == list(expected)
    assert set(collect_by_key(read_token_files(spark, path, (0, 200)))) == {
        key for key in expected if 0 <= key <= 200
    }


def test_writing_and_packing_preserve_duplicate_rows(spark, tmp_path):
    documents_df = make_documents_df(spark, {1: "a", None: "b"})
    vocabulary = Vocabulary.load(spark, BYTES, end_id=70_000)
    write_token_files(
        documents_df.union(documents_df), str(tmp_path / "tokens"), vocabulary
    )
    ids = encode_reference_ids(BYTES, {1: "a"}, 70_000)[1].tobytes()
    assert sorted(read_token_files(spark, str(tmp_path / "tokens")).collect()) == [
        (1, 0, 2, ids),
        (1, 2, 2, ids),
    ]
    packed_df = pack_pieces(
        tokenize_and_split(documents_df.union(documents_df), vocabulary, 8), 8
    )
    assert sorted(packed_df.select("doc_id", "sequence_id", "offset").collect()) == [
        (1, 0, 0),
        (1, 0, 2),
    ]


@settings(max_examples=150)
@given(
    st.lists(st.integers(0, 40), min_size=1, max_size=50),
    st.integers(1, 12),
    st.sampled_from([0.1, 0.25, 0.5]),
)
def test_packing_plan_places_all_pieces_without_gaps_or_overflow(
    counts, groups, large_share
):
    histogram = np.array([0, *counts])
    plan = plan_packing(histogram, groups, large_share)
    lengths = np.repeat(np.arange(len(histogram)), histogram)
    sequence_ids, offsets = plan.place(lengths, concat_ranges(0, histogram))
    assert_contiguous(sequence_ids, offsets, lengths, len(counts))
    assert set(sequence_ids) == set(range(plan.sequences))


def test_configuration_packing_beats_best_fit_decreasing_worst_case():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = np.array([6, 6, 6, 12]) * 10**9
    assert plan_packing(histogram, groups=5, large_share=1.0).sequences == 11 * 10**9
    assert plan_packing(histogram, groups=5, large_share=0.2).sequences == 9 * 10**9


def test_realistic_histogram_packs_close_to_lower_bound():
    lengths = (
        np.random.default_rng(0).lognormal(6.4, 0.9, 1_000_000).astype(int) % 4096 + 1
    )
    assert (
        find_best_plan(np.bincount(lengths, minlength=4097)).sequences
        <= 1.001 * lengths.sum() / 4096
    )


def test_assembled_sequences_contain_all_pieces_at_assigned_offsets(spark):
    packed_df = pack_pieces(
        tokenize_and_split(
            make_documents_df(spark, TEXTS), Vocabulary.load(spark, WORDS, 1), 100
        ),
        100,
    )
    sequences = collect_by_key(assemble_sequences(packed_df), "ids")
    pieces = packed_df.orderBy("doc_id", "piece").collect()
    assert_contiguous(
        *zip(*((row.sequence_id, row.offset, row.length) for row in pieces)),
        capacity=100,
    )
    actual = dict.fromkeys(TEXTS, b"")
    for row in pieces:
        assert row.start == 100 * row.piece == len(actual[row.doc_id]) // 4
        actual[row.doc_id] += sequences[row.sequence_id][0][
            4 * row.offset : 4 * (row.offset + row.length)
        ]
    assert actual == {
        doc_id: ids.tobytes()
        for doc_id, ids in encode_reference_ids(WORDS, TEXTS, end_id=1).items()
    }


def test_packing_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            tokenize_and_split(
                make_documents_df(spark, {}), Vocabulary.load(spark, WORDS, 1), 8
            ),
            8,
        ).collect()
        == []
    )
    with pytest.raises(InputError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            8,
        )


def test_query_checksums_match_reference_token_ids(spark, small_dir):
    texts = load_texts(small_dir)
    assert collect_by_key(
        queries.token_file_round_trip(spark, small_dir), "ids_crc32"
    ) == {
        doc_id: (zlib.crc32(ids),)
        for doc_id, ids in encode_reference_ids(BYTES, texts, end_id=2).items()
    }
    assert sorted(
        queries.packed_sequences(spark, small_dir)
        .select("doc_id", "start", "ids_crc32")
        .collect()
    ) == [
        (doc_id, start, zlib.crc32(ids[start : start + 4096]))
        for doc_id, ids in encode_reference_ids(WORDS, texts, end_id=1).items()
        for start in range(0, len(ids), 4096)
    ]
