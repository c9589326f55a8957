import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reachmill.llm.corpus import read_table
from reachmill.operators.rows import create_small_dataframe
from reachmill.sources.workspace import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import rows

PLANTED_RECORDS = [
    *EDGE_CASE_TEXTS,
    (20, generate_text(20, 2_000)),
    (21, generate_text(20, 2_001)),
    (22, generate_text(22, 100)),
]


def write_corpus(spark, corpus_dir, records):
    docs = documents(spark, records).withColumn(
        "lang", F.expr("IF(doc_id > 5, 'xx', NULL)")
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    items = create_small_dataframe(
        spark, [(1, generate_text(22, 20))], "item_id long, text string"
    )
    items.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return read_table(spark, corpus_dir, "documents")


def test_each_stage_removes_expected_documents(spark, tmp_path):
    docs, removed_ids = write_corpus(spark, tmp_path, PLANTED_RECORDS), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, tmp_path))
        assert (
            filtered_df.dtypes == docs.dtypes and filtered_df.exceptAll(docs).isEmpty()
        )
        removed_ids[name], docs = [
            doc_id for (doc_id,) in rows(docs.exceptAll(filtered_df), "doc_id")
        ], filtered_df
    assert removed_ids == {
        # Documents 6, 7 and 11 contain letters but do not resemble the only language in the training data.
        "language_id": [3, 4, 5, 6, 7, 10, 11],
        "exact_dedup": [None, 1, 1],
        "simhash_near_dedup": [21],
        "benchmark_decontamination": [22],
    }
    packed_df = corpus_pipeline.run(spark, tmp_path)
    assert rows(packed_df.where("start = 0"), "doc_id") == rows(docs, "doc_id")


@pytest.mark.parametrize("records", [[], [(1, None)]], ids=["empty", "all rejected"])
def test_output_is_empty_without_valid_documents(spark, tmp_path, records):
    write_corpus(spark, tmp_path, records)
    assert corpus_pipeline.run(spark, tmp_path).collect() == []
