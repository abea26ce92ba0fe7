"""Tests for the cuckoo filter, the digest index built on it, and exact deduplication."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from quarterwatt.llm import exact_dedup, queries
from quarterwatt.llm.cuckoo import DIGEST_DTYPE, CuckooFilter, DigestSet
from quarterwatt.llm.digest_index import DigestIndex
from quarterwatt.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    text_digests,
)
from tests.comparison import assert_same_rows, connect_duckdb
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assign_ids,
    make_documents_df,
    collect_by_key,
    make_random_text,
)


def make_digests(numbers) -> np.ndarray:
    return np.frombuffer(
        b"".join(sha256(b"%d" % number).digest() for number in numbers), DIGEST_DTYPE
    )


@settings(max_examples=100)
@given(st.lists(st.tuples(st.booleans(), st.lists(st.integers(0, 99), max_size=60))))
def test_digest_set_matches_builtin_set(operations):
    digest_set, expected = DigestSet(), set()
    for is_insertion, numbers in operations:
        (digest_set.insert if is_insertion else digest_set.delete)(
            make_digests(numbers)
        )
        expected = expected | set(numbers) if is_insertion else expected - set(numbers)
        digest_set = DigestSet(
            digest_set.keys.tobytes(), digest_set.filter.table.tobytes()
        )
        assert digest_set.contains(make_digests(range(100))).tolist() == [
            number in expected for number in range(100)
        ]
        assert np.count_nonzero(digest_set.filter.table) == len(expected)


def test_cuckoo_filter_overflows_only_near_capacity():
    assert CuckooFilter.empty(1024).insert(make_digests(range(3700)))
    assert not CuckooFilter.empty(1024).insert(make_digests(range(4096)))


def test_resize_preserves_digests_and_false_positives_are_rare_and_harmless():
    digest_set = DigestSet()
    absent_digests = make_digests(range(-200_000, 0))
    for start in range(0, 60_000, 4096):
        digest_set.insert(make_digests(range(start, start + 4096)))
    assert 0 < digest_set.filter.may_contain(absent_digests).mean() < 1 / 4000
    assert not digest_set.contains(absent_digests).any()
    digest_set.delete(absent_digests)
    assert digest_set.filter.may_contain(make_digests(range(60_000))).all()


def test_index_persists_inserts_and_deletes_across_runs(spark, tmp_path):
    def make_digests_df(*texts):
        return text_digests(make_documents_df(spark, dict(enumerate(texts))))

    def collect_texts(df):
        text_by_digest = {sha256(text.encode()).digest(): text for text in "abcde"}
        return sorted(text_by_digest[bytes(row.digest)] for row in df.collect())

    index, duplicates_df = DigestIndex.empty(spark, 10).insert(
        make_digests_df(*"abbbc")
    )
    assert collect_texts(duplicates_df) == ["b"]
    index.delete(make_digests_df(*"ce")).save(str(tmp_path / "index"))
    index, duplicates_df = DigestIndex.load(spark, str(tmp_path / "index")).insert(
        make_digests_df(*"acd")
    )
    assert collect_texts(duplicates_df) == ["a"]
    assert collect_texts(index.live(make_digests_df(*"abcde"))) == [*"abcd"]


def test_query_matches_reference_sql_on_sample_and_edge_case_documents(
    spark, medium_dir, tmp_path
):
    whitespace_variants = ["a b", "a  b", "a\tb", "a \r\n b", " a b", "a b", "A b"]
    texts = assign_ids(
        [
            *EDGE_CASE_TEXTS * 2,
            *whitespace_variants,
            *["hot"] * 500,
            *[make_random_text(1, 50_000)] * 2,
            make_random_text(1, 50_001),
        ]
    )
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for data_dir in (medium_dir, str(tmp_path)):
        with connect_duckdb(data_dir) as conn:
            assert_same_rows(
                queries.exact_duplicates(spark, data_dir),
                pa.table(conn.sql(queries.EXACT_DUPLICATES_SQL)),
            )


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    colliding_digest = lit(bytes(32)).alias("digest")
    monkeypatch.setattr(
        exact_dedup, "text_digests", lambda df: df.select("doc_id", colliding_digest)
    )
    result_df = find_exact_duplicates(
        make_documents_df(spark, {1: "a", 2: "b", 3: "a"})
    )
    assert collect_by_key(result_df, "keep_id", "group_size") == {
        1: (1, 2),
        2: (2, 1),
        3: (1, 2),
    }


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = make_documents_df(spark, {4: "a  b", 2: "a b", 7: "c", 8: "d", None: "e"})
    deduped_df = drop_exact_duplicates(docs_df.union(docs_df.where("doc_id = 7")))
    assert deduped_df.columns == docs_df.columns
    assert sorted(deduped_df.collect()) == sorted(
        docs_df.where("doc_id IN (2, 7, 8)").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_documents_df(spark, {})).collect() == []
