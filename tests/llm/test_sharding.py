import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from reachmill.llm import queries
from reachmill.llm.sharding import assign_shards, build_group_edges, shard_rows
from reachmill.operators.rows import create_small_dataframe
from tests.llm.corpora import column, documents
from tests.support import sort_rows, rows


def assert_balanced_shards(assignments, num_shards: int) -> dict:
    """Assert that shards are balanced with contiguous slots; return a doc_id-to-shard mapping."""
    assignments, slots = rows(assignments, "doc_id", "shard", "slot"), defaultdict(list)
    for _, shard, slot in assignments:
        slots[shard].append(slot)
    sizes = [len(slots[shard]) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(assignments)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return {doc_id: shard for doc_id, shard, _ in assignments}


def test_assigns_a_shard_to_every_edge_case_row(spark, docs, records, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assignments_df = queries.document_shards(spark, tmp_path, shards=3)
    assert_balanced_shards(assignments_df, 3)
    encoded = ((doc_id, (text or "").encode()) for doc_id, text in records)
    expected = sort_rows(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded
    )
    assert rows(assignments_df, "doc_id", "size", "text_crc32") == expected


def test_oversized_group_fills_a_shard(spark, small_hot_keys):
    docs = documents(spark, [(n, "hot" if n % 3 == 0 else str(n)) for n in range(600)])
    shard_by_doc = assert_balanced_shards(
        assign_shards(docs, build_group_edges(docs, "text"), 10), 10
    )
    assert max(Counter(shard_by_doc[n] for n in range(0, 600, 3)).values()) == 60


def test_swaps_reduce_edge_cut_when_shards_are_full(spark):
    rng = random.Random(1)
    pairs = [(n, n ^ 1) for n in range(400)] + [
        (n, rng.randrange(400)) for n in range(40)
    ]
    edges_df = create_small_dataframe(
        spark, [*pairs, (1, 1), (1, None), (2, 999)], "doc_id long, neighbour long"
    )
    assignments_df = assign_shards(
        spark.range(400).toDF("doc_id"), edges_df, 4, tolerance=0.1, slack=0
    )
    shard_by_doc = assert_balanced_shards(assignments_df, 4)
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in pairs
    ) < 0.25 * len(pairs)


def test_fully_grouped_corpus_splits_few_groups(spark):
    docs = documents(spark, [(n // 2, str(n // 10)) for n in range(4_000)])
    assignments_df = shard_rows(docs, "text", 40)
    assert_balanced_shards(assignments_df, 40)
    shard_counts = Counter(
        text for text, _ in set(rows(assignments_df, "text", "shard"))
    )
    assert (
        len(shard_counts) == 400
        and sum(count > 1 for count in shard_counts.values()) <= 40
    )


def test_small_graph_achieves_minimum_balanced_cut(spark):
    triangles = [(a, b) for a, b in combinations(range(15), 2) if a // 3 == b // 3]
    edges_df = create_small_dataframe(spark, triangles, "doc_id long, neighbour long")

    def count_cut_edges(shard_by_doc: dict) -> int:
        return sum(shard_by_doc[src] != shard_by_doc[dst] for src, dst in triangles)

    min_cut = min(
        count_cut_edges({n: n in half for n in range(15)})
        for half in combinations(range(15), 7)
    )
    assert (
        count_cut_edges(
            assert_balanced_shards(
                assign_shards(spark.range(15).toDF("doc_id"), edges_df, 2), 2
            )
        )
        == min_cut
    )


def test_job_colocates_duplicate_texts(spark, sample):
    shard_by_doc = assert_balanced_shards(queries.document_shards(spark, sample), 40)
    shards_by_text = defaultdict(set)
    for doc_id, text in column(sample, "documents", "text").items():
        shards_by_text[text].add(shard_by_doc[doc_id])
    assert len(shards_by_text) < len(shard_by_doc) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )
