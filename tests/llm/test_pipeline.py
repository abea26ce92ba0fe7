"""End-to-end tests for the corpus pipeline and its stages."""

import re
import shutil
from collections import Counter

import corpus_pipeline
from quarterwatt.llm.corpus import read_corpus_table
from quarterwatt.llm.frames import store
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, with_colliding_columns


def test_each_stage_transforms_previous_stage_output(spark, medium_dir):
    corpus_df = with_colliding_columns(read_corpus_table(spark, medium_dir))
    edge_case_df = make_documents_df(
        spark, dict(enumerate(EDGE_CASE_TEXTS, start=-100))
    )
    docs_df = corpus_df.union(corpus_df.where("doc_id < 20")).unionByName(
        edge_case_df, allowMissingColumns=True
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, medium_dir))
        results[name] = docs_df.collect()
        assert name == "pack" or docs_df.columns == corpus_df.columns
    texts_by_stage = {
        name: {row.doc_id: row.text for row in rows}
        for name, rows in results.items()
        if name != "pack"
    }

    labels = read_corpus_table(spark, medium_dir, "labels").collect()
    assert sum(
        (row.doc_id in texts_by_stage["quality"]) == row.quality for row in labels
    ) >= 0.97 * len(labels)
    min_id_by_text = {
        re.sub("[ \t-\r]+", " ", text): doc_id
        for doc_id, text in sorted(texts_by_stage["quality"].items(), reverse=True)
    }
    assert sorted(row.doc_id for row in results["exact_dedup"]) == sorted(
        min_id_by_text.values()
    )
    components = brute_force.find_jaccard_components(texts_by_stage["exact_dedup"])
    assert sorted(row.doc_id for row in results["near_dedup"]) == sorted(
        {min_id for _, min_id in components.values()}
    )
    doc_counts = Counter(row.doc_id for row in results["mix"])
    assert set(results["mix"]) < set(results["near_dedup"]) and set(
        doc_counts.values()
    ) == {1, 2}
    assert (
        Counter(row.doc_id for row in results["pack"] if row.piece == 0) == doc_counts
    )


def test_empty_corpus_returns_no_sequences(spark, small_dir, tmp_path):
    read_corpus_table(spark, small_dir).limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    shutil.copy(f"{small_dir}/labels.parquet", tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
