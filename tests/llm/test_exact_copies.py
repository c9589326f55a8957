from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from reachmill.llm import queries
from reachmill.llm.corpus import read_table
from reachmill.llm.exact_copies import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
)
from reachmill.sqlspec import load_statement
from tests.llm.corpora import documents
from tests.support import assert_matches_sql, sort_rows, rows


def brute_force_exact_duplicates(records):
    digests = [sha256((text or "").encode().lower()).hexdigest() for _, text in records]
    for (doc_id, _), digest in zip(records, digests):
        group = [
            other_id
            for (other_id, _), other_digest in zip(records, digests)
            if other_digest == digest
        ]
        canonical_id = max(
            (other_id for other_id in group if other_id is not None), default=None
        )
        yield doc_id, canonical_id, len(group), doc_id == canonical_id, digest


def test_groups_match_brute_force(docs, records):
    assert rows(find_exact_duplicates(docs)) == sort_rows(
        brute_force_exact_duplicates(records)
    )


def test_deduplication_keeps_one_complete_row_per_text(docs, records):
    deduplicated_df = drop_exact_duplicates(docs)
    canonical_ids = {
        digest: canonical_id
        for _, canonical_id, _, _, digest in brute_force_exact_duplicates(records)
    }
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows(deduplicated_df, "doc_id", "row") == sort_rows(
        (doc_id, "row") for doc_id in canonical_ids.values()
    )


@pytest.mark.parametrize("counters", [4, 64])
def test_result_does_not_depend_on_which_groups_are_broadcast(spark, counters):
    records = [(n, "Hot" if n % 3 == 0 else f"text {n % 100}") for n in range(600)]
    docs = documents(spark, records)
    expected = sort_rows(brute_force_exact_duplicates(records))
    assert rows(find_exact_duplicates(docs, counters)) == expected
    assert rows(drop_exact_duplicates(docs, counters), "doc_id") == [
        r[:1] for r in expected if r[3]
    ]


def test_text_is_not_shuffled_when_there_are_few_duplicates(spark, sample, explain):
    deduplicated_df = drop_exact_duplicates(
        read_table(spark, sample, "documents"), counters=4
    )
    assert "hashpartitioning" not in explain(deduplicated_df)
    expected_df = queries.exact_copy_groups(spark, sample).where("kept")
    assert rows(deduplicated_df, "doc_id") == rows(expected_df, "doc_id")


def test_small_sketch_finds_heavy_hitter_with_exact_count(spark):
    digest = F.expr("CAST(IF(id % 3 = 0, -1, id) AS string) AS text_sha256")
    digests = spark.range(30_000).select(F.col("id").alias("doc_id"), digest)
    heavy_hitters = rows(find_heavy_hitters(digests, counters=32))
    assert heavy_hitters[0] == ("-1", 29_997, 10_000) and len(heavy_hitters) <= 32


def test_job_matches_reference_sql(spark, sample):
    groups = queries.exact_copy_groups(spark, sample)
    assert assert_matches_sql(groups, sample, load_statement("exact_copy_groups")) > 0
